"""Tests for publishing adjusted prices and features, and for flagging newly ingested bars."""

from pyspark.sql.functions import lit

from afterbell import schemas
from afterbell.jobs import ingest, research
from afterbell.plans.indicators import feature_store_refresh
from afterbell.schemas import BAR_KEY, BIGINT, DATE, STRING, build_schema
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import Warehouse
from tests.builders import (
    make_bars,
    day,
    make_df,
    make_ticker_list,
    price_record,
    values,
    write_tables,
)
from tests.shuffles import get_query_plan, planned_as_large, shuffle_keys, written_plans

INGEST_UNITS_SCHEMA = build_schema(
    ticker=STRING, dataset=STRING, start_date=DATE, n_rows=BIGINT
)


def make_marking_inputs(spark, existing_bars, new_bars, start_date):
    unit = {
        "ticker": "1000",
        "dataset": "prices",
        "start_date": start_date,
        "n_rows": len(new_bars),
    }
    before_df = make_df(spark, schemas.PRICES, existing_bars).select(
        *BAR_KEY, lit(False).alias("is_new")
    )
    return (
        make_df(spark, schemas.PRICES, existing_bars + new_bars),
        before_df,
        make_df(spark, INGEST_UNITS_SCHEMA, [unit]),
    )


def test_refresh_shuffles_bars_once_per_table(spark, tmp_path):
    data = MarketData(
        spark, write_tables(tmp_path / "data", prices=make_bars(range(1, 401)))
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), data)
    with written_plans() as plans:
        research.refresh_feature_store(data.dividends, warehouse)
    assert shuffle_keys(plans["adjusted_prices"]) == ["ticker", "ticker, ex_date"]
    assert shuffle_keys(plans["adjusted_features"]) == ["ticker"]
    for table_name in plans:
        assert values(warehouse.read(table_name), "adj_close") == list(range(1, 401))


def test_only_inserted_bars_are_marked_new(spark, tmp_path):
    first, _, third = make_bars([1, 2, 3])
    records = [price_record(n, 9, date=day(n).isoformat()) for n in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path / "data",
        prices=[first, third],
        vendor_prices=records,
        ticker_lists=make_ticker_list("universe", "1000"),
    )
    actual = values(
        feature_store_refresh(spark, data_dir, day(9)), "date", "is_new", "close"
    )
    assert actual == [
        (day(0), False, 1),
        (day(1), True, 9),
        (day(2), False, 9),
        (day(3), True, 9),
    ]


def test_bars_before_fetch_window_are_marked_without_shuffle(spark):
    history = make_bars(range(4))
    marked_df = ingest.mark_new_bars(
        *make_marking_inputs(spark, history[:3], history[3:], day(2))
    )
    with planned_as_large(spark):
        _, *shuffle_subplans = get_query_plan(marked_df).split(
            "Exchange hashpartitioning"
        )
    assert [">= since" in subplan for subplan in shuffle_subplans] == [True, True]


def test_mark_new_bars_matches_left_join_for_null_keys_duplicates_and_empty_tables(
    spark,
):
    history = make_bars(range(6))
    unfetched_bars = make_bars([7, 8], "2000")
    null_key_bars = [{"ticker": "1000"}, {"date": day(4)}, {}]
    duplicate_bars = [history[1], history[4], unfetched_bars[1]]
    for existing_bars, new_bars, start_date in [
        (
            history[:5] + unfetched_bars + null_key_bars + duplicate_bars,
            history[5:],
            day(3),
        ),
        ([], history, day(0)),
        ([], [], None),
    ]:
        after_df, before_df, units_df = make_marking_inputs(
            spark, existing_bars, new_bars, start_date
        )
        expected_df = after_df.join(before_df, list(BAR_KEY), "left").fillna(
            True, "is_new"
        )
        marked_df = ingest.mark_new_bars(after_df, before_df, units_df)
        assert values(marked_df, *marked_df.columns) == values(
            expected_df, *expected_df.columns
        )
