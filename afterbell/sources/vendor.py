"""Transform the vendor's landed records into canonical prices and flows.

The input contains duplicates and refetches, and a ticker and date can be restated any number of
times. Every step therefore uses partial aggregation to combine rows before the shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when
from pyspark.sql.types import StructType

from afterbell import schemas
from afterbell.functions.numeric import or_zero, thousands_to_shares
from afterbell.functions.text import is_ticker, iso_date
from afterbell.operators.keyed import latest_per_key
from afterbell.operators.skew import lookup_join
from afterbell.schemas import BAR_KEY, assert_schema

# Maps each flow column to the vendor investor names it aggregates.
_INVESTOR_NAMES = {
    "foreign_net_shares": ("Foreign_Investor", "Foreign_Dealer_Self"),
    "trust_net_shares": ("Investment_Trust",),
    "dealer_net_shares": ("Dealer_self", "Dealer_Hedging"),
}
# Maps each OHLCV column to its vendor field.
_BAR_FIELDS = {
    "open": "open",
    "high": "max",
    "low": "min",
    "close": "close",
    "volume": "trading_volume",
}


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return records with a valid ticker and date, keyed by ``ticker`` and a parsed ``date``."""
    return (
        records.withColumnRenamed("stock_id", "ticker")
        .withColumn("date", iso_date(col("date")))
        .filter(is_ticker(col("ticker")) & col("date").isNotNull())
    )


def select_common_fields(records_by_dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Union the columns common to all datasets, tagging each row with its ``dataset``."""
    common_columns = ("record_id", "fetch_id", "fetched_at", "stock_id", "date")
    tagged_dfs = (
        df.select(lit(name).alias("dataset"), *common_columns)
        for name, df in records_by_dataset.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def get_rejected_records(records_by_dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct records :func:`get_valid_records` drops, flagging the failed checks."""
    return (
        select_common_fields(records_by_dataset)
        .select(
            "dataset",
            "record_id",
            "fetch_id",
            "stock_id",
            col("date").alias("date_text"),
            (~is_ticker(col("stock_id"))).alias("bad_ticker"),
            iso_date(col("date")).isNull().alias("bad_date"),
            "fetched_at",
        )
        .filter(col("bad_ticker") | col("bad_date"))
        .distinct()
    )


def to_prices(records: DataFrame) -> DataFrame:
    """Deduplicate valid price records into one bar per ticker and date.

    All OHLCV values come from the latest raw record. The adjusted close must come from the same
    fetch, since an older one may predate a dividend; if missing, it falls back to the raw close.
    """
    raw_id = when(col("series") == "raw", col("record_id"))
    adjusted_id = when(col("series") == "adjusted", col("record_id"))
    adj_close = coalesce(max_by("close", adjusted_id), max_by("close", raw_id))
    bars_by_fetch = records.groupBy(*BAR_KEY, "fetch_id").agg(
        F.max(raw_id).alias("raw_id"),
        *(max_by(field, raw_id).alias(name) for name, field in _BAR_FIELDS.items()),
        adj_close.alias("adj_close"),
    )
    bars = latest_per_key(
        bars_by_fetch.filter(col("raw_id").isNotNull()), BAR_KEY, "raw_id"
    )
    return assert_schema(
        bars.select(schemas.PRICES.names), schemas.PRICES, "vendor prices"
    )


def aggregate_flows_by_fetch(
    records: DataFrame, in_thousands: bool = False
) -> DataFrame:
    """Sum net shares for the three investor types per ticker, date and fetch.

    A record with an unknown investor name or a null buy or sell contributes zero, but still
    produces an output row.
    """

    def get_shares(side: str) -> Column:
        return thousands_to_shares(col(side)) if in_thousands else col(side)

    net_shares = get_shares("buy") - get_shares("sell")
    net_columns = [
        or_zero(when(col("name").isin(*names), net_shares)).alias(series)
        for series, names in _INVESTOR_NAMES.items()
    ]
    return (
        records.select(*BAR_KEY, "fetch_id", "record_id", *net_columns)
        .distinct()
        .groupBy(*BAR_KEY, "fetch_id")
        .agg(*(F.sum(series).alias(series) for series in _INVESTOR_NAMES))
    )


def to_flows(records: DataFrame, in_thousands: bool = False) -> DataFrame:
    """Aggregate valid flow records into net shares per ticker and date, using the latest fetch.

    Set ``in_thousands`` for sources that report in thousands of shares.
    """
    flows = latest_per_key(
        aggregate_flows_by_fetch(records, in_thousands), BAR_KEY, "fetch_id"
    )
    return assert_schema(flows.drop("fetch_id"), schemas.FLOWS, "vendor flows")


def live_price_records(records: DataFrame) -> DataFrame:
    """Compact valid price records to those that can still affect a bar as more data arrives.

    Keeps the latest raw record per ticker and date. Also keeps the latest adjusted record of each
    fetch, because that fetch's raw record may arrive late.
    """
    adjusted_fetch_id = when(col("series") == "adjusted", col("fetch_id"))
    known_series_df = records.filter(col("series").isin("raw", "adjusted"))
    keyed_df = known_series_df.withColumn("slot", adjusted_fetch_id)
    return latest_per_key(keyed_df, [*BAR_KEY, "series", "slot"], "record_id").drop(
        "slot"
    )


def live_flow_records(records: DataFrame) -> DataFrame:
    """Compact valid flow records to those from the latest fetch of each ticker and date."""
    latest_fetches = records.groupBy(*BAR_KEY).agg(F.max("fetch_id").alias("fetch_id"))
    return lookup_join(
        records.distinct(),
        latest_fetches,
        latest_fetches.columns,
        spread_by=["record_id"],
        how="left_semi",
    )


@dataclass(frozen=True)
class Dataset:
    """A vendor feed, with its landing schema and its transformation to canonical rows."""

    name: str
    landed_schema: StructType
    to_canonical: Callable[[DataFrame], DataFrame]
    live_records: Callable[[DataFrame], DataFrame]

    def parse(self, records: DataFrame) -> DataFrame:
        """Convert landed records to canonical rows, dropping invalid tickers and dates."""
        return self.to_canonical(get_valid_records(records))


PRICES = Dataset("prices", schemas.VENDOR_PRICES, to_prices, live_price_records)
FLOWS = Dataset("flows", schemas.VENDOR_FLOWS, to_flows, live_flow_records)
DATASETS = (PRICES, FLOWS)
SOURCE_NAME = "vendor"
