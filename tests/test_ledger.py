import math

import pytest
from pyspark.sql.functions import col, greatest, lit

from afterbell import schemas
from afterbell.config import load_costs
from afterbell.jobs.research import score_runs
from afterbell.market import CostModel
from afterbell.operators import equity, landing, ledger
from afterbell.operators.ordered import SUM, OrderedGroups
from afterbell.plans import sql
from afterbell.sources.tables import MarketData
from tests.builders import make_bars, day, make_df, values
from tests.comparing import assert_same_rows, connect_duckdb

ZERO_COST_MODEL = CostModel(0, 0, 0, 0)


def trades(spark, *entries, run_id=1):
    rows = (
        {"trade_id": n, "run_id": run_id, "ticker": "1000", "trade_date": day(offset)}
        | {"side": side, "qty": qty, "price": price}
        for n, (offset, side, qty, price) in enumerate(entries)
    )
    return make_df(spark, schemas.TRADES, rows)


def test_journal_positions_match_hand_computed_values(spark):
    journal = trades(
        spark,
        (0, "buy", 100, 10),
        (1, "sell", 150, 12),
        (2, "buy", 100, 20),
        (3, "sell", 50, 30),
        (4, "buy", 150, 40),
    )
    position = ledger.journal_positions(journal).first()
    assert tuple(position) == (1, "1000", 200, 35, 700, 50, day(2))


def test_round_trip_closes_only_when_position_is_flat(spark):
    entries = [
        (0, "buy", 100, 10),
        (1, "sell", 150, 12),
        (2, "buy", 50, 8),
        (3, "buy", 10, 9),
    ]
    trips = ledger.round_trips(trades(spark, *entries), CostModel(0, 0, 0.125, 0))
    assert values(trips, "trip_no", "n_trades", "closed_at", "costs", "pnl") == [
        (1, 3, day(2), 225, 175),
        (2, 1, None, 0, None),
    ]


def test_equity_curve_forward_fills_last_valid_close(spark):
    prices = make_df(spark, schemas.PRICES, make_bars([None, 10, 0, 12, 13]))
    run_trades = trades(spark, (0, "buy", 10, 9), (3, "sell", 4, 12))
    curve = equity.equity_curves(run_trades, prices, ZERO_COST_MODEL, capital=100.0)
    assert values(curve, "date", "cash", "market_value") == [
        (day(0), 10, 0),
        (day(1), 10, 100),
        (day(2), 10, 100),
        (day(3), 58, 72),
    ]


def test_results_are_upserted_per_run_at_the_given_risk_free_rate(spark, warehouse):
    warehouse.publish(
        "prices", make_df(spark, schemas.PRICES, make_bars([10, 11])), schemas.BAR_KEY
    )
    entries = [(0, "buy", 1_000_000, 10), (1, "sell", 1_000_000, 11)]
    all_trades = trades(spark, *entries).union(trades(spark, *entries, run_id=2))
    score_runs(all_trades, warehouse, ZERO_COST_MODEL, risk_free_rate=0.05 * 252)
    results = score_runs(
        trades(spark, *entries), warehouse, ZERO_COST_MODEL, risk_free_rate=0
    )
    assert dict(values(results, "run_id", "sharpe")) == pytest.approx(
        {1: math.sqrt(126), 2: 0}
    )


@pytest.mark.parametrize(
    ("statement", "operator"),
    [
        ("journal_positions", lambda data: ledger.journal_positions(data.trades, 25)),
        (
            "run_round_trips",
            lambda data: ledger.round_trips(data.trades, load_costs(), 25),
        ),
        (
            "flow_restatements",
            lambda data: landing.flow_restatements(data.vendor_flows, 9),
        ),
    ],
)
def test_splitting_large_groups_into_segments_preserves_results(
    spark, awkward_dir, statement, operator
):
    expected = (
        connect_duckdb(awkward_dir).sql(sql.statement(statement)).to_arrow_table()
    )
    actual = operator(MarketData(spark, awkward_dir)).select(expected.column_names)
    assert_same_rows(actual.toArrow(), expected)


def test_skewed_group_is_split_across_tasks(spark):
    df = spark.range(30_000).withColumn("key", greatest(col("id") - 19_999, lit(0)))
    groups = OrderedGroups.of(df, ["key"], ["id"], max_group_rows=1000)
    counts_df = (
        groups.preceding("before", SUM, lit(1)).following("after", SUM, lit(1)).rows
    )
    hot_key_df = counts_df.filter("key = 0")
    correct_df = hot_key_df.filter(
        "coalesce(before, 0) = id AND coalesce(after, 0) = 19999 - id"
    )
    assert correct_df.count() == 20_000
    assert max(values(hot_key_df.groupBy("_segment").count(), "count")) < 2000
