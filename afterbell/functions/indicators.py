"""Price and flow indicators as column expressions evaluated across all tickers.

The input must have one row per ticker and date. Windows are measured in a ticker's bars rather than
calendar days, never look ahead, and yield null instead of NaN or infinity. Indicators computed in
the same select share a single shuffle by ticker.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    lit,
    log,
    signum,
    stddev_samp,
    try_divide,
    when,
    year,
)

from afterbell.functions import series
from afterbell.functions.numeric import pct_change, or_zero
from afterbell.functions.registry import Registry
from afterbell.market import INVESTOR_TYPES

INDICATORS = Registry("indicator")


def build_indicator_columns(
    specs: Mapping[str, tuple[str, Mapping[str, Any]]],
) -> list[Column]:
    """Build columns from specs of the form ``{output name: (indicator name, parameters)}``."""
    return [
        INDICATORS.column(name, params).alias(output_name)
        for output_name, (name, params) in specs.items()
    ]


def require_window_length(length: int) -> int:
    """Return ``length`` if it is a positive integer, otherwise raise ``ValueError``.

    A length below 1 would look ahead.
    """
    if not isinstance(length, int) or length < 1:
        raise ValueError(
            f"a window must be a whole number of bars, at least 1, not {length!r}"
        )
    return length


def net_shares(investor: str) -> Column:
    """Return the signed net shares column for 'foreign', 'trust' or 'dealer' investors."""
    if investor not in INVESTOR_TYPES:
        raise ValueError(
            f"unknown investor {investor!r}; known: {', '.join(INVESTOR_TYPES)}"
        )
    return col(f"{investor}_net_shares")


@INDICATORS.register("sma")
def sma(window: int, column: str = "close") -> Column:
    """Compute the simple moving average."""
    return (
        series.rolling_sum(col(column).cast("double"), require_window_length(window))
        / window
    )


@INDICATORS.register("ema")
def ema(window: int, column: str = "close") -> Column:
    """Compute the exponential moving average with span ``window``, seeded with the first value.

    The previous average keeps decaying across nulls, so the first value after a gap gets a larger
    weight. The result is null where the input is null and before the ``window``-th non-null value.
    """
    alpha = 2 / (require_window_length(window) + 1)
    value = col(column)
    bar_number = series.bar_number()
    preceding_rows = series.by_ticker().rowsBetween(Window.unboundedPreceding, -1)
    non_null_bar = when(value.isNotNull(), bar_number)
    gap = non_null_bar - F.max(non_null_bar).over(preceding_rows)
    # Decayed weight of the previous average plus the new value's weight; 1 unless there was a gap.
    total_weight = F.pow(lit(1 - alpha), gap) + alpha
    weight = when(value.isNotNull(), coalesce(alpha / total_weight, lit(1.0)))
    log_weight = bar_number * series.decay_rate(alpha) + or_zero(
        F.sum(log(total_weight)).over(series.history())
    )
    is_warmed_up = value.isNotNull() & (count(value).over(series.history()) >= window)
    return when(
        is_warmed_up, series.exp_weighted_ratio(weight * value, weight, log_weight)
    )


@INDICATORS.register("rsi")
def rsi(window: int = 14, column: str = "close") -> Column:
    """Compute Wilder's RSI: smoothed gains as a percentage of smoothed absolute changes.

    The result is null before bar ``window`` and until the first price change. An unchanged price
    decays both averages equally, so the RSI is forward-filled across such bars. The exception is
    ``window=1``, which retains no history and yields null on unchanged bars.
    """
    change = or_zero(col(column) - series.earlier(column))
    bar_number = series.bar_number()
    log_weight = bar_number * series.decay_rate(1 / require_window_length(window))
    gain_ratio = series.exp_weighted_ratio(
        greatest(change, lit(0.0)), F.abs(change), log_weight
    )
    rsi_on_change = when(change != 0, 100 * gain_ratio)
    return when(
        bar_number >= window,
        series.forward_fill(rsi_on_change) if window > 1 else rsi_on_change,
    )


@INDICATORS.register("returns")
def returns(window: int = 1, column: str = "adj_close") -> Column:
    """Compute the simple return over ``window`` bars."""
    return pct_change(column, series.earlier(column, require_window_length(window)))


@INDICATORS.register("daily_return")
def daily_return(column: str = "adj_close") -> Column:
    """Compute the one-bar return, or null unless both prices are positive.

    A price of 0 marks a day with no trades and must not be treated as a 100% loss.
    """
    price = when(col(column) > 0, col(column))
    return pct_change(price, series.earlier(price))


@INDICATORS.register("volatility")
def volatility(window: int = 20, column: str = "adj_close") -> Column:
    """Compute the sample standard deviation of the last ``window`` daily returns."""
    return series.rolling(
        stddev_samp, daily_return(column), require_window_length(window)
    )


@INDICATORS.register("volume_zscore")
def volume_zscore(window: int = 60) -> Column:
    """Compute the rolling sample z-score of volume; null if volume is constant in the window."""
    return series.rolling_zscore(col("volume"), require_window_length(window))


def position_in_range(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale ``value`` from ``low`` (0) to ``high`` (1); null if the bounds are equal."""
    return try_divide(value - low, high - low)


@INDICATORS.register("high_low_52w")
def high_low_52w(window: int = 252, column: str = "close") -> Column:
    """Compute the position within the high-low range of the last ``window`` values."""
    value = col(column)
    return position_in_range(
        value, *series.rolling_min_max(value, require_window_length(window))
    )


def running_max(column: str = "adj_close") -> Column:
    """Compute the cumulative maximum per ticker."""
    return F.max(column).over(series.history())


@INDICATORS.register("drawdown_from_peak")
def drawdown_from_peak(column: str = "adj_close") -> Column:
    """Compute the drawdown from the running peak: 0 at a new peak, -0.12 at 12% below it."""
    return pct_change(column, running_max(column))


def first_value_of_year(value_column: str, column: str = "adj_close") -> Column:
    """Return ``value_column`` from the first year-to-date bar where ``column`` is positive."""
    ytd_window = (
        Window.partitionBy("ticker", year("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return first(when(col(column) > 0, col(value_column)), ignorenulls=True).over(
        ytd_window
    )


@INDICATORS.register("ytd_return")
def ytd_return(column: str = "adj_close") -> Column:
    """Compute the return since the first positive price of the calendar year."""
    return pct_change(column, first_value_of_year(column, column))


@INDICATORS.register("flow_sum")
def flow_sum(investor: str, window: int = 5) -> Column:
    """Sum net shares over the last ``window`` bars; a missing flow makes the result null."""
    return series.rolling(F.sum, net_shares(investor), require_window_length(window))


@INDICATORS.register("flow_streak")
def flow_streak(investor: str) -> Column:
    """Count consecutive bars of net buying (positive) or selling (negative); 0 if no flow."""
    sign = signum(or_zero(net_shares(investor))).cast("long")
    bar_number = series.bar_number()
    streak_start = series.forward_fill(
        when(~sign.eqNullSafe(series.earlier(sign)), bar_number)
    )
    return sign * (bar_number - streak_start + 1)


@INDICATORS.register("flow_vs_volume")
def flow_vs_volume(investor: str) -> Column:
    """Compute net shares as a signed fraction of the bar's volume."""
    return try_divide(net_shares(investor), "volume")
