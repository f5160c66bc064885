from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from afterbell import schemas
from afterbell.jobs.news import load_polls
from afterbell.sources import vendor
from afterbell.sources.tables import MarketData
from afterbell.store.table import Table
from afterbell.store.warehouse import (
    ALERTS,
    FLOWS,
    LATEST_INDICATORS,
    PRICES,
    QUARANTINE,
    SIGHTINGS,
    STORIES,
)
from afterbell.streaming.indicators import start_indicators
from afterbell.streaming.news import start_watch, get_story_counts
from afterbell.streaming.runner import Landing
from afterbell.streaming.vendor import start_ingest
from tests.builders import (
    LANDED_AT,
    arrow,
    make_bars,
    day,
    flow_record,
    make_df,
    price_record,
    make_sighting,
    corrupt_files,
    values,
)
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def compact_after_every_batch(monkeypatch):
    monkeypatch.setattr("afterbell.store.table._FOLDERS_PER_PILE", 1)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes rows to a new Parquet file in the landing zone."""
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def write_rows(schema, *rows):
        pq.write_table(
            arrow(schema, rows), landing_dir / f"{next(file_counter)}.parquet"
        )
        return Landing(str(landing_dir))

    return write_rows


def run_with_failing_upsert(monkeypatch, start_query):
    def failing_upsert(*_, **__):
        raise OSError("the disk is gone")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", failing_upsert)
        start_query().awaitTermination()


@pytest.mark.parametrize("dataset", vendor.DATASETS, ids=lambda dataset: dataset.name)
def test_pruning_superseded_records_preserves_canonical_output(
    spark, awkward_dir, dataset
):
    valid_df = vendor.get_valid_records(
        MarketData(spark, awkward_dir).vendor_records[dataset.name]
    )
    earlier_df, later_df = valid_df.randomSplit([2.0, 1.0], seed=1)
    live_df = dataset.live_records(earlier_df)
    assert live_df.count() < earlier_df.distinct().count()
    actual_df, expected_df = (
        dataset.to_canonical(df) for df in (live_df.unionByName(later_df), valid_df)
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_ingest_handles_split_fetches_and_late_stale_records(land, warehouse):
    batches = [
        (
            [price_record(6, 19, fetch_id=2, series="adjusted"), price_record(3, 10)],
            (10, 10),
        ),
        ([price_record(5, 20, fetch_id=2)], (20, 19)),
        ([price_record(1, 8), price_record(9, 7, series="adjusted")], (20, 19)),
    ]
    for records, expected in batches:
        landing = land(schemas.VENDOR_PRICES, *records)
        start_ingest(landing, vendor.PRICES, warehouse).awaitTermination()
        assert values(warehouse[PRICES].read(), "close", "adj_close") == [expected]


def test_ingest_recovers_from_failed_batch_without_loss_or_duplicates(
    land, warehouse, monkeypatch
):
    landing = land(
        schemas.VENDOR_FLOWS, flow_record(1, 100), flow_record(2, 5, stock_id="10")
    )
    run_with_failing_upsert(
        monkeypatch, lambda: start_ingest(landing, vendor.FLOWS, warehouse)
    )
    assert warehouse[FLOWS].read().isEmpty()

    land(schemas.VENDOR_FLOWS, flow_record(1, 100), flow_record(3, 20))
    start_ingest(landing, vendor.FLOWS, warehouse).awaitTermination()
    assert values(warehouse[FLOWS].read(), "foreign_net_shares") == [120]
    assert values(warehouse[QUARANTINE].read(), "record_id") == [2]

    folders_before = warehouse[FLOWS].folders()
    start_ingest(landing, vendor.FLOWS, warehouse).awaitTermination()
    assert warehouse[FLOWS].folders() == folders_before


def test_late_bar_from_previous_year_updates_latest_indicators(land, warehouse):
    late_bar = {"ticker": "1000", "date": day(-1), "close": 30, "adj_close": 40}
    batches = [
        (make_bars([10] * 19), (19, None, None, 0)),
        ([late_bar], (20, 11, 0, -0.75)),
    ]
    for bars, expected in batches:
        start_indicators(land(schemas.PRICES, *bars), warehouse).awaitTermination()
        latest_df = warehouse[LATEST_INDICATORS].read()
        assert values(latest_df, "n_bars", "sma20", "rsi14", "drawdown") == [expected]


def test_story_alerts_once_despite_failed_batch_and_late_sighting(
    land, warehouse, monkeypatch
):
    landing = land(
        schemas.NEWS, make_sighting(2, "a", impact_score=9), make_sighting(3, None)
    )
    run_with_failing_upsert(monkeypatch, lambda: start_watch(landing, warehouse))
    land(
        schemas.NEWS, make_sighting(1, "a", -1, impact_score=8), make_sighting(3, None)
    )
    start_watch(landing, warehouse).awaitTermination()

    assert values(warehouse[ALERTS].read(), "url", "news_id") == [("a", 2)]
    assert values(warehouse[STORIES].read(), "url", "news_id") == [("a", 1)]
    counts_df = get_story_counts(warehouse).orderBy("window_start").drop("window_start")
    assert [tuple(row) for row in counts_df.collect()] == [(1, 1, 1), (2, 0, 0)]


def make_vendor_stream_case():
    def make_records(record_id, trade_date):
        fields = {
            "date": trade_date.isoformat(),
            "fetched_at": LANDED_AT.replace(month=trade_date.month),
        }
        return [
            price_record(record_id, 1, **fields),
            price_record(-record_id, 1, stock_id="", **fields),
        ]

    start_query = partial(start_ingest, dataset=vendor.PRICES)
    return (
        start_query,
        schemas.VENDOR_PRICES,
        make_records(1, day(0)),
        make_records(2, day(31)),
    )


@pytest.mark.parametrize(
    ("start", "schema", "history", "unrelated"),
    [
        make_vendor_stream_case(),
        (
            start_indicators,
            schemas.PRICES,
            make_bars([1]),
            [{"ticker": "3000", "date": day(-1)}],
        ),
        (
            start_watch,
            schemas.NEWS,
            [make_sighting(1, "old", impact_score=9)],
            [make_sighting(2, "new", 60 * 24 * 40, impact_score=9)],
        ),
    ],
    ids=["vendor", "indicators", "news"],
)
def test_batch_does_not_read_unrelated_partitions(
    land, warehouse, monkeypatch, start, schema, history, unrelated
):
    monkeypatch.setattr("afterbell.store.table._FOLDERS_PER_PILE", 32)
    # Match every table except the list of checked files, which a stream reads once at startup.
    root = Path(warehouse.root.path)
    data_file_glob = "[!_]*/**/*.parquet"
    start(land(schema, *history), warehouse=warehouse).awaitTermination()
    initial_file_count = len(list(root.glob(data_file_glob)))
    corrupt_files(root, data_file_glob)
    start(land(schema, *unrelated), warehouse=warehouse).awaitTermination()
    assert len(list(root.glob(data_file_glob))) == 2 * initial_file_count


def test_late_sighting_moves_story_to_earlier_month_partition(land, warehouse):
    for sighting in (
        make_sighting(2, "a"),
        make_sighting(1, "a", -60 * 24 * 90),
        make_sighting(3, "a", 5),
    ):
        start_watch(land(schemas.NEWS, sighting), warehouse).awaitTermination()
    assert values(warehouse[STORIES].read(), "news_id") == [1]


def test_small_news_batch_writes_one_file_per_month_partition(land, warehouse):
    sightings = [
        make_sighting(n, f"story-{n}", n % 2 * 60 * 24 * 40, impact_score=9)
        for n in range(80)
    ]
    start_watch(land(schemas.NEWS, *sightings), warehouse).awaitTermination()
    for spec in (SIGHTINGS, STORIES, ALERTS):
        table = warehouse[spec]
        assert [
            len(list(Path(partition_dir).glob("*.parquet")))
            for partition_dir in table.folders()
        ] == [1, 1]
        assert values(table.read(), "news_id") == list(range(80))


def test_start_watch_rejects_stories_missing_from_stream_state(spark, land, warehouse):
    load_polls(make_df(spark, schemas.NEWS, [make_sighting(1, "a")]), warehouse)
    with pytest.raises(ValueError, match="did not come through"):
        start_watch(land(schemas.NEWS), warehouse)
