import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from afterbell import schemas
from afterbell.jobs import ingest
from afterbell.jobs.positions import load_positions
from afterbell.jobs.quarantine import quarantine_records
from afterbell.jobs.rebuild import rebuild
from afterbell.jobs.repair import repair_prices
from afterbell.plans.ingest import rebuild_preview
from afterbell.sources import lists, vendor
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import (
    ARCHIVE,
    FLOWS,
    INGEST_LOG,
    POSITIONS,
    PRICES,
    Warehouse,
)
from tests.builders import (
    arrow,
    make_bars,
    day,
    flow_record,
    make_df,
    make_ticker_list,
    price_record,
    series,
    corrupt_files,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Four days of data for two tickers. Ticker 2000 has a flow record with an invalid date."""
    keys = [
        {"stock_id": t, "date": day(n).isoformat()}
        for t in ("1000", "2000")
        for n in range(4)
    ]
    response_body = json.dumps({"data": [["113/01/04", *"00000", "3"]]})
    folder = write_tables(
        tmp_path_factory.mktemp("landed"),
        ticker_lists=make_ticker_list("universe", "1000", "2000"),
        vendor_prices=[price_record(n, n, **key) for n, key in enumerate(keys)],
        vendor_flows=[
            *(flow_record(n, n, **key) for n, key in enumerate(keys)),
            flow_record(99, 1, stock_id="2000", date="2024-02-30"),
        ],
        exchange_months=[
            {
                "payload_id": n,
                "ticker": ticker,
                "month_start": day(0),
                "body": response_body,
            }
            for n, ticker in enumerate(["1000", "2000"])
        ],
    )
    return MarketData(spark, folder)


def read_tables(warehouse, *specs):
    return [values(warehouse[spec].read(), *spec.schema.names) for spec in specs]


def test_ingest_stores_valid_units_logs_failures_and_validates_closes(data, warehouse):
    summary = ingest.ingest(data, warehouse, start=day(0), end=day(3))
    assert str(summary) == (
        "8 prices rows, 4 flows rows, 0 units up to date, 1 failed, 1 of 2 checked closes mismatch"
    )
    assert values(summary.validation.mismatches, "ticker", "primary_close") == [
        ("2000", 7)
    ]
    log = warehouse[INGEST_LOG].read()
    assert values(log, "dataset", "ticker", "rows", "status", "message") == [
        ("flows", "1000", 4, "ok", ""),
        ("flows", "2000", 0, "error", "record 99 has no valid date"),
        ("prices", "1000", 4, "ok", ""),
        ("prices", "2000", 4, "ok", ""),
    ]

    folders_before = [warehouse[spec].folders() for spec in (PRICES, FLOWS, ARCHIVE)]
    rerun = ingest.ingest(data, warehouse, start=day(0), end=day(3), validate=False)
    assert (rerun.n_rows, rerun.n_skipped, rerun.validation) == (
        {"prices": 0, "flows": 0},
        3,
        None,
    )
    assert [
        warehouse[spec].folders() for spec in (PRICES, FLOWS, ARCHIVE)
    ] == folders_before


def test_ingest_resumes_from_watermark_unless_forced(spark, data, warehouse):
    options = {
        "start": day(0),
        "tickers": lists.create_tickers_df(spark, ["1000"]),
        "validate": False,
    }
    ingest.ingest(data, warehouse, end=day(0), **options)
    resumed = ingest.ingest(data, warehouse, end=day(3), **options)
    assert values(resumed.units, "start_date", "n_rows") == [(day(1), 3)] * 2

    tables_before = read_tables(warehouse, PRICES, FLOWS, ARCHIVE)
    forced = ingest.ingest(data, warehouse, end=day(3), force=True, **options)
    assert forced.n_rows == {"prices": 4, "flows": 4}
    assert read_tables(warehouse, PRICES, FLOWS, ARCHIVE) == tables_before


def test_interrupted_ingest_can_be_rerun_and_warehouse_rebuilt_from_archive(
    spark, data, warehouse, tmp_path
):
    ingest.upsert_fetched_rows(ingest.fetch(data, warehouse, day(0), day(3)), warehouse)
    assert warehouse[INGEST_LOG].read().isEmpty()
    ingest.ingest(data, warehouse, start=day(0), end=day(3), validate=False)
    assert warehouse[ARCHIVE].read().count() == 12

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    summary = rebuild(warehouse.root / ARCHIVE.name, rebuilt)
    assert summary.n_loaded == {"prices": 8, "institutional_flows": 4}
    assert read_tables(rebuilt, PRICES, FLOWS) == read_tables(warehouse, PRICES, FLOWS)


def test_ingest_reads_only_new_or_pending_files(spark, warehouse, tmp_path):
    def write_landing_files(name, offset):
        for dataset, make_record in (
            (vendor.PRICES, price_record),
            (vendor.FLOWS, flow_record),
        ):
            folder = tmp_path / f"vendor_{dataset.name}.parquet"
            folder.mkdir(exist_ok=True)
            table = arrow(
                dataset.landed_schema,
                [make_record(offset, 1, date=day(offset).isoformat())],
            )
            pq.write_table(table, folder / f"{name}.parquet")

    def run_ingest(end):
        options = {
            "start": day(0),
            "tickers": lists.create_tickers_df(spark, ["1000"]),
            "validate": False,
        }
        return ingest.ingest(
            MarketData(spark, str(tmp_path)), warehouse, end=day(end), **options
        )

    write_landing_files("first [1]", 0)
    assert run_ingest(0).n_rows == {"prices": 1, "flows": 1}
    corrupt_files(tmp_path, "vendor_*/first*")
    assert run_ingest(0).n_skipped == 2
    write_landing_files("second", 1)
    assert run_ingest(1).n_rows == {"prices": 1, "flows": 1}
    write_landing_files("second", 2)
    assert run_ingest(2).n_rows == {"prices": 1, "flows": 1}


def test_validation_does_not_read_old_partitions(spark, data, warehouse):
    old_bars = [
        {"ticker": ticker, "date": day(-90), "close": 1} for ticker in ("1000", "3000")
    ]
    warehouse[PRICES].replace(make_df(spark, schemas.PRICES, old_bars))
    ingest.latest_bars(warehouse)
    corrupt_files(Path(*warehouse[PRICES].folders()), "*.parquet")
    validation = ingest.ingest(data, warehouse, start=day(0), end=day(3)).validation
    assert values(validation.closes, "ticker", "status") == [
        ("1000", "match"),
        ("2000", "differs"),
        ("3000", "unchecked"),
    ]


def test_validation_reports_close_mismatch_for_stale_ticker(spark, data, warehouse):
    later_bar = {"ticker": "1000", "date": day(90), "close": 1}
    warehouse[PRICES].replace(make_df(spark, schemas.PRICES, [later_bar]))
    validation = ingest.ingest(data, warehouse, start=day(0), end=day(3)).validation
    assert values(validation.mismatches, "ticker", "primary_close") == [("2000", 7)]


def test_latest_bars_reflect_writes_from_other_jobs(spark, warehouse):
    def write_and_get_latest(write_fn, *closes):
        rows = [
            {"ticker": ticker, "date": day(n), "close": close}
            for ticker, n, close in closes
        ]
        write_fn(make_df(spark, schemas.PRICES, rows))
        return values(ingest.latest_bars(warehouse), "ticker", "close")

    prices = warehouse[PRICES]
    assert write_and_get_latest(prices.upsert, ("1000", 0, 1), ("3000", -90, 2)) == [
        ("1000", 1),
        ("3000", 2),
    ]
    assert write_and_get_latest(prices.upsert, ("1000", -90, 3), ("3000", -90, 4)) == [
        ("1000", 1),
        ("3000", 4),
    ]
    assert write_and_get_latest(prices.replace, ("1000", -40, 5)) == [("1000", 5)]


def test_rebuild_keeps_unarchived_rows_and_matches_preview(spark, tmp_path):
    key = {"source": "vendor", "dataset": "prices", "ticker": "1000"}
    folder = write_tables(
        tmp_path / "data",
        prices=series(close=[1, 2, 3]),
        institutional_flows=series(trust_net_shares=[7]),
        raw_archive=[
            {**key, "row_id": n, "date": day(n), "close": 2} for n in (1, 2, 3)
        ],
    )
    preview_columns = ("dataset", "n_confirmed", "n_changed", "n_unarchived", "n_added")
    preview = values(rebuild_preview(spark, folder), *preview_columns)
    assert preview == [("flows", 0, 0, 1, 0), ("prices", 1, 1, 1, 1)]

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), MarketData(spark, folder))
    rebuild(f"{folder}/raw_archive.parquet", warehouse)
    expected_closes = [
        (day(offset), close) for offset, close in enumerate([1, 2, 2, 2])
    ]
    assert values(warehouse[PRICES].read(), "date", "close") == expected_closes
    assert values(warehouse[FLOWS].read(), "trust_net_shares") == [7]


def test_repair_is_idempotent_and_survives_rebuild(spark, tmp_path):
    body = json.dumps({"data": [["113/01/01", *"00000", "3"]]})
    empty_bar = {"ticker": "1000", "date": day(0)}
    folder = write_tables(
        tmp_path / "data",
        prices=[empty_bar],
        raw_archive=[
            {"row_id": 1, "source": "webfeed", "dataset": "prices", **empty_bar}
        ],
        exchange_months=[
            {"payload_id": 1, "ticker": "1000", "month_start": day(0), "body": body}
        ],
    )
    data = MarketData(spark, folder)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), data)
    assert [
        repair_prices(data.exchange_months, warehouse).holes.count() for _ in "12"
    ] == [1, 0]
    rebuild(warehouse.root / ARCHIVE.name, warehouse)
    assert values(warehouse[PRICES].read(), "close") == [3]


def test_ingest_rejects_start_after_end(data, warehouse):
    with pytest.raises(ValueError, match="after the end"):
        ingest.ingest(data, warehouse, start=day(3), end=day(0))


def test_validation_sample_is_deterministic_per_seed(spark, data):
    prices = make_df(
        spark, schemas.PRICES, [make_bars([1], f"{n:04d}")[0] for n in range(40)]
    )
    samples = [
        values(
            ingest.validate_closes(prices, data.exchange_months, seed=seed).closes,
            "ticker",
        )
        for seed in (1, 1, 2)
    ]
    assert len(samples[0]) == 5
    assert samples[0] == samples[1] != samples[2]


def test_rebuild_counts_distinct_keys_per_source(warehouse, tmp_path):
    key = {"dataset": "prices", "ticker": "1000", "date": day(0)}
    sources = ["webfeed", "webfeed", "backup"]
    rows = [
        {**key, "row_id": n, "source": source, "close": n}
        for n, source in enumerate(sources)
    ]
    rows.append({**key, "row_id": 9, "source": "backup", "dataset": "margin"})
    folder = write_tables(tmp_path / "data", raw_archive=rows)
    summary = rebuild(f"{folder}/raw_archive.parquet", warehouse)
    assert summary.n_loaded == {"prices": 2}
    source_dataset_pairs = [
        ("backup", "margin"),
        ("backup", "prices"),
        ("webfeed", "prices"),
    ]
    assert summary.found == dict.fromkeys(source_dataset_pairs, 1)
    assert rebuild(f"{folder}/nothing.parquet", warehouse).n_loaded == {}
    assert values(warehouse[PRICES].read(), "close") == [1]


def test_quarantine_is_idempotent(data, warehouse):
    quarantine_records(data.vendor_records, warehouse)
    quarantine = quarantine_records(data.vendor_records, warehouse)
    assert values(quarantine.records, "record_id") == [99]
    assert values(quarantine.counts, "dataset", "check", "n_records") == [
        ("flows", "bad_date", 1),
        ("flows", "bad_ticker", 0),
    ]


def test_load_positions_overwrites_with_valid_portfolios_and_ignores_empty_input(
    spark, warehouse
):
    def load(*holdings):
        rows = [
            {"portfolio_id": p, "ticker": t, "qty": 1, "avg_cost": 1}
            for p, t in holdings
        ]
        return load_positions(make_df(spark, schemas.HOLDINGS, rows), warehouse)

    load((1, "1000"))
    invalid_holdings = load((2, "2000"), (3, "3000"), (3, "30"))
    assert values(invalid_holdings, "portfolio_id", "ticker", "problem") == [
        (3, "30", "bad_ticker")
    ]
    load()
    assert values(warehouse[POSITIONS].read(), "portfolio_id", "ticker") == [
        (2, "2000")
    ]
