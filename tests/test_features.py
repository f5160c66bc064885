import pytest

from afterbell import schemas
from afterbell.jobs.feature_view import build_feature_view
from afterbell.operators import breadth, calendar, features, portfolio, screens
from tests.builders import make_bars, day, make_df, series, values

RISING_CLOSES = [100 + 0.5 * step for step in range(300)]
FALLING_CLOSES = [100 - 0.25 * step for step in range(300)]
DIPPING_CLOSES = [100 + 0.3 * step - 4 * max(step - 291, 0) for step in range(300)]
FLAT_CLOSES = [100] * 300


def make_market_data(spark, *close_series):
    rows = [
        bar
        for i, closes in enumerate(close_series)
        for bar in make_bars(closes, f"100{i}")
    ]
    return make_df(spark, schemas.PRICES, rows), make_df(spark, schemas.FLOWS)


def test_snapshot_has_no_lookahead(spark):
    full_snapshot, truncated_snapshot = (
        features.build_feature_snapshot(
            *make_market_data(spark, closes), day(270)
        ).collect()
        for closes in (DIPPING_CLOSES, DIPPING_CLOSES[:271])
    )
    assert full_snapshot == truncated_snapshot
    assert list(full_snapshot[0].asDict()) == ["ticker", "date", *features.FEATURES]


def test_snapshot_uses_lookback_window_and_panel_uses_full_history(spark):
    prices_df, flows_df = make_market_data(spark, [400, 200] + [100] * 420)
    snapshot_df = features.build_feature_snapshot(
        prices_df, flows_df, day(421), ["drawdown"]
    )
    panel_df = features.filter_traded_on(
        features.feature_panel(prices_df, flows_df, ["drawdown"]), day(421)
    )
    assert values(snapshot_df, "drawdown") == [-0.5]
    assert values(panel_df, "drawdown") == [-0.75]


def test_missing_flow_forward_fills_net_and_resets_streak(spark):
    prices_df = make_df(spark, schemas.PRICES, make_bars([10, 11, None]))
    flows_df = make_df(spark, schemas.FLOWS, series(foreign_net_shares=[5, 7]))
    feature_names = ["close", "foreign_net", "foreign_streak"]
    assert values(
        features.build_feature_snapshot(prices_df, flows_df, day(2), feature_names),
        *feature_names,
    ) == [(11, 7, 0)]


def test_zero_close_is_treated_as_null_in_derived_features(spark):
    feature_names = ["close", "dist_sma20", "mean_reversion_score", "above_sma20"]
    snapshot_df = features.build_feature_snapshot(
        *make_market_data(spark, [10] * 20 + [0]), day(20), feature_names
    )
    assert values(snapshot_df, *feature_names) == [(0, None, None, None)]


def test_rejects_unknown_feature(spark):
    with pytest.raises(ValueError, match="unknown feature 'alpha'"):
        features.feature_panel(*make_market_data(spark), ["close", "alpha"])


@pytest.mark.parametrize(
    ("shapes", "expected"),
    [
        ([RISING_CLOSES, RISING_CLOSES, RISING_CLOSES, FLAT_CLOSES], ("Bull", 3, 0, 4)),
        ([FALLING_CLOSES, FALLING_CLOSES, FALLING_CLOSES], ("Bear", 0, 3, 3)),
        ([RISING_CLOSES, FLAT_CLOSES], ("Neutral", 1, 0, 2)),
        ([RISING_CLOSES[:100]], ("Neutral", 0, 0, 0)),
    ],
)
def test_regime_classification(spark, shapes, expected):
    snapshot_df = features.build_feature_snapshot(
        *make_market_data(spark, *shapes), day(299), breadth.REGIME_FEATURES
    )
    regime_df = breadth.classify_snapshot_regime(snapshot_df, day(299))
    assert values(regime_df, "label", "bull_signals", "bear_signals", "breadth_n") == [
        expected
    ]


def test_screens_break_ties_by_ascending_ticker(spark):
    feature_names = screens.get_required_features(
        screens.momentum_ranking, screens.mean_reversion_candidates
    )
    snapshot_df = features.build_feature_snapshot(
        *make_market_data(spark, DIPPING_CLOSES, RISING_CLOSES, RISING_CLOSES),
        day(299),
        feature_names,
    )
    ranking_df = screens.momentum_ranking(snapshot_df, top=2)
    assert values(ranking_df, "place", "ticker") == [(1, "1001"), (2, "1002")]
    assert values(
        screens.mean_reversion_candidates(snapshot_df, rsi_max=45), "ticker"
    ) == ["1000"]


def test_holdings_are_valued_at_latest_close_or_left_unpriced(spark):
    prices_df, flows_df = make_market_data(spark, [10, 10, 12], [20, 25])
    latest_df = features.compute_latest_features(
        prices_df, flows_df, day(2), portfolio.PRICING_FEATURES
    )
    holdings = [
        {"portfolio_id": 1, "ticker": ticker, "qty": 100, "avg_cost": 8}
        for ticker in ("1000", "1001", "9999")
    ]
    valuation_df = portfolio.valuation(
        make_df(spark, schemas.HOLDINGS, holdings), latest_df, day(2)
    )
    assert values(valuation_df, "ticker", "market_value", "unrealized_pct") == [
        ("1000", 1200, 0.5),
        ("1001", 2500, 2.125),
        ("9999", None, None),
    ]
    assert tuple(portfolio.aggregate_portfolios(valuation_df).first()) == (
        1,
        3,
        1,
        3700,
        2100,
    )


def test_feature_view_reports_untraded_tickers(spark):
    prices_df, flows_df = make_market_data(spark, [1, 2, 3], [1, 2], [5, 6, 7])
    view = build_feature_view(prices_df, flows_df, ["1000", "1001"])
    assert view.not_traded == ["1001"]
    assert values(view.values, "ticker") == ["1000"] * len(features.FEATURES)
    with pytest.raises(ValueError, match="not four digits"):
        build_feature_view(prices_df, flows_df, ["1000.EX"])


def test_calendar_lookups(spark):
    prices_df = make_df(
        spark, schemas.PRICES, [{"ticker": "1000", "date": day(n)} for n in (0, 1, 4)]
    )
    assert values(calendar.get_trading_days(prices_df, day(1), day(4)), "date") == [
        day(1),
        day(4),
    ]
    assert calendar.last_trading_day(prices_df) == day(4)
    assert calendar.last_trading_day(prices_df, day(3)) == day(1)
    assert calendar.previous_trading_day(prices_df, day(1)) == day(0)
    assert calendar.previous_trading_day(prices_df, day(0)) is None
    assert calendar.is_trading_day(prices_df, day(4))
    assert not calendar.is_trading_day(prices_df, day(2))
