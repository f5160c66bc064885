"""Builders for small test inputs. Rows are dicts, and omitted columns default to null."""

import os
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterbell import schemas

FIRST_DAY = date(2024, 1, 1)
LANDED_AT = datetime(2024, 2, 1, tzinfo=UTC)

TABLE_SCHEMAS = {
    "prices": schemas.PRICES,
    "institutional_flows": schemas.FLOWS,
    "raw_archive": schemas.ARCHIVE_EXPORT,
    "ingest_log": schemas.INGEST_LOG,
    "ticker_lists": schemas.TICKER_LISTS,
    "holdings": schemas.HOLDINGS,
    "trades": schemas.TRADES,
    "vendor_prices": schemas.VENDOR_PRICES,
    "vendor_flows": schemas.VENDOR_FLOWS,
    "exchange_months": schemas.EXCHANGE_MONTHS,
    "dividends": schemas.DIVIDENDS,
    "news": schemas.NEWS,
    "company_accounts": schemas.COMPANY_ACCOUNTS,
    "model_replies": schemas.MODEL_REPLIES,
}


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def arrow(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict] = ()
) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every table as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def series(ticker: str = "1000", **columns: Sequence) -> list[dict]:
    """Build rows for one ticker on consecutive days from a list of values per column."""
    return [
        {
            "ticker": ticker,
            "date": day(offset),
            **dict(zip(columns, values, strict=True)),
        }
        for offset, values in enumerate(zip(*columns.values(), strict=True))
    ]


def make_bars(
    closes: Sequence, ticker: str = "1000", **columns: Sequence
) -> list[dict]:
    """Build bars on consecutive days, with every price column defaulting to the close."""
    prices = dict.fromkeys(("open", "high", "low", "close", "adj_close"), closes)
    return series(ticker, **{**prices, "volume": [1000] * len(closes), **columns})


def price_record(record_id: int, close: float | None, **fields) -> dict:
    return {
        "record_id": record_id,
        "fetch_id": 1,
        "fetched_at": LANDED_AT,
        "series": "raw",
        "date": "2024-01-02",
        "stock_id": "1000",
        "close": close,
        **fields,
    }


def flow_record(record_id: int, buy: int | None, **fields) -> dict:
    return {
        "record_id": record_id,
        "fetch_id": 1,
        "fetched_at": LANDED_AT,
        "date": "2024-01-02",
        "stock_id": "1000",
        "name": "Foreign_Investor",
        "buy": buy,
        "sell": 0,
        **fields,
    }


def make_sighting(news_id: int, url: str | None, minutes: int = 0, **fields) -> dict:
    fetched_at = LANDED_AT + timedelta(minutes=minutes)
    return {"news_id": news_id, "url": url, "fetched_at": fetched_at, **fields}


def make_ticker_list(list_name: str, *tickers: str) -> list[dict]:
    return [
        {"list_name": list_name, "list_type": "static", "ticker": ticker}
        for ticker in tickers
    ]


def make_index_membership(
    ticker: str, valid_from: date | None = None, valid_to: date | None = None
) -> dict:
    """Build a ticker's membership row for the index named 'index'."""
    entry = {"list_name": "index", "list_type": "index_constituents", "ticker": ticker}
    return {**entry, "valid_from": valid_from, "valid_to": valid_to}


def corrupt_files(directory: Path, pattern: str) -> None:
    """Zero out the matching files so that any read fails, preserving size and timestamps."""
    files = list(directory.glob(pattern))
    assert files, pattern
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
