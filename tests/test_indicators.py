from random import Random

import pytest
from pyspark.sql.functions import col, struct

from afterbell import schemas
from afterbell.functions import indicators
from afterbell.functions.registry import Registry
from afterbell.operators.features import with_flows
from tests.builders import make_bars, make_df, series

ZIGZAG_CLOSES = [10, 11, 12, 11, 10, 12, 13, 14, 13, 15, 16, 15, 17, 18, 17, 19]


def compute_indicator(spark, column, closes, foreign=(), **columns):
    prices = make_df(spark, schemas.PRICES, reversed(make_bars(closes, **columns)))
    flows = make_df(spark, schemas.FLOWS, series(foreign_net_shares=foreign))
    rows = with_flows(prices, flows).select("date", column.alias("value")).collect()
    return [row.value for row in sorted(rows)]


@pytest.mark.parametrize(
    ("name", "params", "closes", "expected"),
    [
        ("sma", {"window": 3}, [1, 2, 3, 4, 5], [None, None, 2, 3, 4]),
        ("sma", {"window": 2}, [1, None, 3, 0, 5], [None, None, None, 1.5, 2.5]),
        ("ema", {"window": 3}, [1, 2, 3, 4, 5], [None, None, 2.25, 3.125, 4.0625]),
        ("ema", {"window": 2}, [None, 7, None, 14], [None, None, None, 13]),
        ("ema", {"window": 1}, [3, None, 5, 4], [3, None, 5, 4]),
        ("rsi", {"window": 2}, [1, 2, 3], [None, 100, 100]),
        ("rsi", {"window": 2}, [3, 2, 2], [None, 0, 0]),
        ("rsi", {"window": 2}, [5, 5, None, 9], [None] * 4),
        ("rsi", {"window": 1}, [1, 2, 2, 1], [None, 100, None, 0]),
        ("returns", {"window": 1}, [10, 11, 0, 5, None], [None, 0.1, -1, None, None]),
        ("daily_return", {}, [10, 11, 0, 5, 10], [None, 0.1, None, None, 1]),
        ("drawdown_from_peak", {}, [10, 12, 9, 15, 12], [0, 0, -0.25, 0, -0.2]),
        ("drawdown_from_peak", {}, [0, 12, None, 9], [None, 0, None, -0.25]),
        ("high_low_52w", {"window": 5}, [10, 20, 30, 25, 15], [None] * 4 + [0.25]),
        ("high_low_52w", {"window": 2}, [100, 100, 100], [None] * 3),
        ("ytd_return", {}, [0, None, 10, 12], [None, None, 0, 0.2]),
    ],
)
def test_price_indicators_match_hand_computed_values(
    spark, name, params, closes, expected
):
    column = indicators.INDICATORS.column(name, params)
    assert compute_indicator(spark, column, closes) == pytest.approx(expected)


def test_rsi_matches_expected_value_on_zigzag_series(spark):
    actual = compute_indicator(spark, indicators.rsi(), ZIGZAG_CLOSES)
    assert actual[:13] == [None] * 13
    assert actual[-1] == pytest.approx(74.652262, abs=1e-6)


def test_volume_zscore_is_null_while_volume_is_constant(spark):
    actual = compute_indicator(
        spark, indicators.volume_zscore(3), [1] * 5, volume=[100] * 4 + [400]
    )
    assert actual == pytest.approx([None] * 4 + [1.1547005])


@pytest.mark.parametrize(
    ("name", "params", "expected"),
    [
        ("flow_streak", {}, [1, 2, -1, -2, 0, 1, 0, 1]),
        ("flow_sum", {"window": 2}, [None, 300, 150, -60, -10, 300, None, None]),
        ("flow_vs_volume", {}, [0.1, 0.2, -0.05, -0.01, 0, 0.3, None, 0.005]),
    ],
)
def test_flow_indicators_match_hand_computed_values(spark, name, params, expected):
    column = indicators.INDICATORS.column(name, {"investor": "foreign", **params})
    actual = compute_indicator(
        spark, column, [1] * 8, foreign=[100, 200, -50, -10, 0, 300, None, 5]
    )
    assert actual == pytest.approx(expected)


@pytest.fixture(scope="module")
def sixty_years():
    rng, price, closes = Random(1), 500.0, []
    for _ in range(15_000):
        price *= 1 + rng.gauss(0, 0.01)
        closes.append(None if rng.random() < 0.002 else round(price, 2))
    closes[4000:4900] = [None] * 900
    closes[6800:7400] = [777.0] * 600
    return closes


@pytest.mark.parametrize("span", [2, 5, 60])
def test_ema_matches_recursive_formula_on_long_history(spark, sixty_years, span):
    alpha = 2 / (span + 1)
    average = 0.0
    weight = 0.0
    n_observed = 0
    expected = []
    for close in sixty_years:
        weight *= 1 - alpha
        if close is not None:
            average = (weight * average + alpha * close) / (weight + alpha)
            weight = 1.0
            n_observed += 1
        expected.append(average if close is not None and n_observed >= span else None)
    actual = compute_indicator(spark, indicators.ema(span), sixty_years)
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("window", [6, 14])
def test_rsi_matches_recursive_formula_on_long_history(spark, sixty_years, window):
    gain, loss, expected = 0.0, 0.0, [None]
    for prev_close, close in zip(sixty_years, sixty_years[1:], strict=False):
        change = 0 if None in (prev_close, close) else close - prev_close
        gain += (max(change, 0) - gain) / window
        loss += (max(-change, 0) - loss) / window
        expected.append(
            100 * gain / (gain + loss) if len(expected) >= window - 1 else None
        )
    actual = compute_indicator(spark, indicators.rsi(window), sixty_years)
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("window", [7, 8, 49, 50, 252, 400])
def test_range_position_matches_brute_force(spark, sixty_years, window):
    closes, expected = sixty_years[:2500], []
    for end in range(1, len(closes) + 1):
        frame = closes[max(end - window, 0) : end]
        is_complete = len(frame) == window and None not in frame
        expected.append(
            (frame[-1] - min(frame)) / (max(frame) - min(frame))
            if is_complete
            else None
        )
    assert compute_indicator(spark, indicators.high_low_52w(window), closes) == expected


@pytest.mark.parametrize("window", [20, 21, 60, 61, 120, 367])
def test_windows_merged_from_partial_aggregates_match_brute_force(
    spark, sixty_years, window
):
    closes = sixty_years[:2500]
    indicator_struct = struct(indicators.sma(window), indicators.high_low_52w(window))
    for end, (mean, position) in enumerate(
        compute_indicator(spark, indicator_struct, closes), 1
    ):
        frame = closes[max(end - window, 0) : end]
        if len(frame) < window or None in frame:
            assert (mean, position) == (None, None)
        else:
            assert mean == pytest.approx(sum(frame) / window, abs=1e-9)
            assert position == (frame[-1] - min(frame)) / (max(frame) - min(frame))


def test_registry_resolves_functions_by_name_and_rejects_duplicates(spark):
    registry = Registry("indicator")
    registry.register("scaled")(lambda factor: col("close") * factor)
    assert compute_indicator(
        spark, registry.column("scaled", {"factor": 2}), [1, 2]
    ) == [2, 4]
    with pytest.raises(ValueError, match="already taken"):
        registry.register("scaled")(lambda: col("close"))


@pytest.mark.parametrize(
    ("name", "params", "message"),
    [
        ("macd", {}, "known: daily_return, drawdown_from_peak, ema, flow_streak"),
        ("sma", {"length": 3}, "bad parameters"),
        ("returns", {"window": -1}, "at least 1"),
        ("flow_sum", {"investor": "retail"}, "unknown investor"),
    ],
)
def test_rejects_invalid_indicator_requests(spark, name, params, message):
    with pytest.raises(ValueError, match=message):
        indicators.build_indicator_columns({"x": (name, params)})


def test_rsi_is_unchanged_over_long_flat_period(spark):
    rng = Random(1)
    varying_closes = [100 + rng.random() for _ in range(2800)]
    closes = varying_closes + varying_closes[-1:] * 2900
    avg_gain = avg_abs_change = 0
    for prev_close, close in zip(closes, closes[1:], strict=False):
        avg_gain += (max(close - prev_close, 0) - avg_gain) / 6
        avg_abs_change += (abs(close - prev_close) - avg_abs_change) / 6
    assert compute_indicator(spark, indicators.rsi(6), closes)[-1] == pytest.approx(
        100 * avg_gain / avg_abs_change
    )


def test_rsi_with_window_of_one_uses_only_latest_change(spark):
    assert compute_indicator(spark, indicators.rsi(1), [1, 2, 2, 1]) == [
        None,
        100,
        None,
        0,
    ]
