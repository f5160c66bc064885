"""End-to-end backtest tests, from strategy config to written trades, with hand-computed values."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from afterbell.execution import materialize
from afterbell.jobs.backtest import backtest_factors, backtest_rules
from afterbell.market import CostModel
from afterbell.operators import dividends, trades
from afterbell.sources.strategies import load_factor_strategy, parse_strategy
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import Warehouse
from tests.builders import (
    make_bars,
    day,
    make_ticker_list,
    series,
    make_index_membership,
    values,
    write_tables,
)
from tests.shuffles import get_query_plan, planned_as_large, shuffle_keys, written_plans

FREE = CostModel(0, 0, 0, 0)
TAXED = CostModel(0, 0, 0.01, 0)
FOREIGN_BUYING_RULE = {"flow": "foreign_net", "params": {"days": 1}}
ALWAYS_TRUE_RULE = {"indicator": "sma", "params": {"window": 1}, "above": 0}
TRAILING_STOP_RULE = {"indicator": "trailing_stop", "params": {"pct": 10}}


def max_holding_rule(days):
    return {"holding_days": {"max": days}}


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that writes the given tables and builds MarketData and a Warehouse on them."""

    def create_data_and_warehouse(**tables):
        data = MarketData(spark, write_tables(tmp_path / "data", **tables))
        return data, Warehouse(spark, str(tmp_path / "warehouse"), data)

    return create_data_and_warehouse


@pytest.fixture
def backtest(opened):
    """Return a function that runs a backtest. By default, a single flow signals entry on day 0."""

    def run(prices, *exit_rules, costs=FREE, document=None, **tables):
        defaults = {
            "name": "trial",
            "entry": FOREIGN_BUYING_RULE,
            "exit": {"any": list(exit_rules)},
        }
        tables = {"institutional_flows": series(foreign_net_shares=[1]), **tables}
        strategy = parse_strategy(defaults | (document or {}))
        return backtest_rules([strategy], *opened(prices=prices, **tables), costs)

    return run


def test_trade_lifecycle_from_signal_to_trailing_stop(backtest, warehouse):
    prices = make_bars([100, 100, 150, 136, 135, 125])
    (trade,) = backtest(
        prices, TRAILING_STOP_RULE, max_holding_rule(9), costs=TAXED
    ).collect()
    assert (trade.fill_date, trade.bars_held, trade.exit_date) == (day(1), 4, day(5))
    assert (trade.reason, trade.qty, trade.pnl) == ("trailing_stop", 11_000, 261_250)
    (run_record,) = warehouse.read("research_runs").collect()
    assert (run_record.name, run_record.universe, run_record.last_date) == (
        "trial",
        "all tickers",
        day(5),
    )


def test_stop_only_exit_has_no_holding_limit_and_is_deferred_at_limit_down(backtest):
    (trade,) = backtest(
        make_bars([100] * 300 + [90, 81, 80]), TRAILING_STOP_RULE
    ).collect()
    assert (trade.bars_held, trade.exit_date, trade.exit_price) == (300, day(302), 80)


def test_return_uses_fill_price_when_fill_bar_has_null_close(backtest):
    prices = make_bars([100, None, 108, 120], open=[100, 100, 108, 120])
    (trade,) = backtest(prices, max_holding_rule(2)).collect()
    assert (trade.fill_date, trade.pnl / (trade.qty * 100)) == (day(1), 0.2)


def test_unadjusted_ex_dividend_drop_is_not_a_loss(backtest):
    dividend_rows = [
        {"record_id": 1, "ticker": "1000", "ex_date": day(2), "cash_dividend": 20}
    ]
    prices = make_bars([100, 100, 80, 80, 80])
    (trade,) = backtest(
        prices, TRAILING_STOP_RULE, max_holding_rule(3), dividends=dividend_rows
    ).collect()
    assert (trade.reason, trade.exit_price, trade.pnl) == ("holding_days", 80, 0)


def test_scorecard_counts_delisted_but_not_open_trades_as_closed(backtest):
    prices = [*make_bars([100, 100, 95, 0]), *make_bars([100] * 35, "2000")]
    flows = [*series(foreign_net_shares=[1]), *series("2000", foreign_net_shares=[1])]
    trades_df = backtest(prices, max_holding_rule(60), institutional_flows=flows)
    assert values(trades_df, "reason", "exit_date", "exit_price") == [
        ("delisted", day(3), 95),
        ("open", None, None),
    ]
    metric_columns = (
        "n_trades",
        "n_closed",
        "n_delisted",
        "win_rate",
        "mean_net_return",
    )
    assert values(trades.build_scorecard(trades_df), *metric_columns) == [
        (2, 1, 1, 0, -0.05)
    ]


def test_positions_do_not_overlap_and_limit_up_orders_are_blocked(backtest, warehouse):
    trades_df = backtest(
        make_bars([100] + [110] * 9),
        max_holding_rule(2),
        document={"entry": ALWAYS_TRUE_RULE},
    )
    assert values(trades_df, "signal_date", "exit_date") == [
        (day(1), day(4)),
        (day(4), day(7)),
        (day(7), None),
    ]
    assert values(warehouse.read("blocked_orders"), "signal_date") == [day(0)]


@pytest.mark.parametrize(
    ("document", "first_signals"),
    [
        ({"universe": {"list": "universe"}}, [("1000", day(0))]),
        ({"universe": {"index": "index"}}, [("2000", day(5))]),
        ({"entry": {"regime": "Bull"}, "universe": ["3000"]}, [("3000", day(59))]),
        ({"entry": {"factor": "momentum", "above": 1}}, [("1000", day(20))]),
    ],
)
def test_universe_regime_and_factor_rules_filter_entry_signals(
    backtest, document, first_signals
):
    prices = [
        *make_bars(range(100, 162)),
        *make_bars([50] * 62, "2000"),
        *make_bars([50] * 62, "3000"),
    ]
    ticker_lists = [
        *make_ticker_list("universe", "1000"),
        make_index_membership("2000", day(5)),
    ]
    trades_df = backtest(
        prices,
        TRAILING_STOP_RULE,
        document={"entry": ALWAYS_TRUE_RULE} | document,
        ticker_lists=ticker_lists,
    )
    assert values(trades_df, "ticker", "signal_date") == first_signals


def test_adjusted_bars_are_not_reshuffled(spark, backtest, monkeypatch):
    def capture_plan_and_materialize(orders_df):
        plans["orders"] = get_query_plan(orders_df)
        return materialize(orders_df)

    monkeypatch.setattr(
        "afterbell.jobs.backtest.materialize", capture_plan_and_materialize
    )
    entry_rule = {"all": [FOREIGN_BUYING_RULE, {"not": {"regime": "Bear"}}]}
    document = {"entry": entry_rule, "universe": {"list": "universe"}}
    ticker_lists = make_ticker_list("universe", "1000")
    with planned_as_large(spark), written_plans() as plans:
        trades_df = backtest(
            make_bars([100] * 9),
            max_holding_rule(2),
            document=document,
            ticker_lists=ticker_lists,
        )
    assert values(trades_df, "exit_date") == [day(3)]
    # The regime aggregation shuffles by date; the universe, listings and flows shuffle by ticker.
    assert sorted(shuffle_keys(plans["orders"])) == [
        "date",
        "ticker",
        "ticker",
        "ticker",
    ]
    assert shuffle_keys(plans["strategy_trades"]) == ["ticker"]


def test_regime_uses_stored_closes_and_data_version_uses_adjusted_prices(opened):
    prices = make_bars([100] * 62, adj_close=range(100, 162))
    prices += make_bars(range(100, 162), "2000", adj_close=range(620, 0, -10))
    prices += make_bars(range(100, 162), "3000", adj_close=range(620, 0, -10))
    prices += make_bars(
        [*range(100, 159), 140, 140, 140], "4000", adj_close=range(620, 0, -10)
    )
    prices += make_bars([100] * 62, "5000") + make_bars([100] * 62, "6000")
    tickers = sorted({bar["ticker"] for bar in prices})
    data, warehouse = opened(
        prices=prices, ticker_lists=make_ticker_list("universe", *tickers)
    )
    document = {
        "name": "trial",
        "entry": {"regime": "Bear"},
        "exit": {"any": [TRAILING_STOP_RULE]},
    }
    trades_df = backtest_rules([parse_strategy(document)], data, warehouse, FREE)
    assert values(trades_df.filter("ticker = '1000'"), "signal_date") == [day(59)]

    adjusted_df = dividends.adjusted_prices(data.prices, data.dividends)
    (fingerprint,) = adjusted_df.agg(
        F.hex(bit_xor(xxhash64(*adjusted_df.columns)))
    ).first()
    assert values(warehouse.read("research_runs"), "data_version") == [fingerprint]


def test_null_keys_and_duplicate_flows_and_listings_add_no_trades(backtest):
    prices = make_bars([100] * 5) + make_bars([100] * 5, None)
    flows = series(foreign_net_shares=[1]) * 2 + series(None, foreign_net_shares=[1])
    tables = {
        "institutional_flows": flows,
        "ticker_lists": make_ticker_list("mine", "1000", "1000", None),
    }
    trades_df = backtest(
        prices, max_holding_rule(2), document={"universe": {"list": "mine"}}, **tables
    )
    assert values(trades_df, "ticker", "exit_date") == [("1000", day(3))]


def test_empty_backtest_returns_no_trades_and_leaks_no_cached_rdds(spark, backtest):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    assert backtest([], TRAILING_STOP_RULE).isEmpty()
    assert set(get_persistent_rdds()) <= rdd_ids_before


def test_rejects_strategy_without_exit_rule(opened):
    with pytest.raises(ValueError, match="requires an exit"):
        backtest_rules(
            [parse_strategy({"name": "trial", "entry": ALWAYS_TRUE_RULE})],
            *opened(),
            FREE,
        )


def factor_strategy(tmp_path, **document):
    sizing = {"capital": 100_000, "max_positions": 1, "cash_buffer_pct": 0}
    defaults = {"name": "best", "weights": {"momentum": 1}, "sizing": sizing}
    (tmp_path / "strategy.json").write_text(json.dumps(defaults | document))
    return load_factor_strategy(tmp_path / "strategy.json")


def test_factor_strategy_rebalances_to_top_ticker_and_deducts_costs(opened, tmp_path):
    # January's top ticker is bought at 20 and sold at 22. February's is bought at 30 and ends at 15.
    prices = [
        *make_bars([10] * 30 + [20] * 29 + [22] * 33),
        *make_bars([10] * 59 + [30] * 2 + [15], "2000"),
    ]
    data, warehouse = opened(
        prices=prices,
        ticker_lists=[make_index_membership("1000"), make_index_membership("2000")],
    )
    periods_df = backtest_factors(factor_strategy(tmp_path), data, warehouse, TAXED)
    assert [row[4:] for row in sorted(periods_df.collect())] == [
        pytest.approx((1, 10_000, 0, 110_000, (0.1 + 2) / 2)),
        pytest.approx((1, -45_000, 1100, 63_900, (0 - 0.5) / 2)),
    ]
    assert values(warehouse.read("backtests/best/positions"), "ticker", "stake") == [
        ("1000", 100_000),
        ("2000", 90_000),
    ]
    (metrics,) = warehouse.read("index_results").collect()
    assert (metrics.win_rate, metrics.turnover) == pytest.approx((0.5, 3))
    assert "| index | 2 | 1 | 0.00 | 0.00 | 1,100.00 |" in warehouse.root.read_text(
        "backtests/best/report.md"
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"weights": {"luck": 1}},
        {"weights": {}},
        {"gate": 1},
        {"avoid_regimes": ["Sad"]},
    ],
)
def test_rejects_invalid_factor_strategy_config(tmp_path, mistake):
    with pytest.raises(ValueError, match="unknown|expected"):
        factor_strategy(tmp_path, **mistake)
