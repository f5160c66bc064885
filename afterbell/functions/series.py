"""Window expressions over each ticker's bars in date order.

A ticker has at most one bar per day, so window partition size is bounded regardless of table size:
about 12,500 rows for fifty years. Every window here is partitioned by ticker, so they all share a
single shuffle.
"""

import math
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sqrt,
    try_divide,
    when,
)

from afterbell.functions.numeric import or_zero, total

Aggregate = Callable[[Column | str], Column]

# exp() of this value is well within double range, and dividing by a power of two is exact.
_RESCALE_INTERVAL = 512.0
_SHORT_WINDOW = 10
_MAX_SUBWINDOWS = 6
_MONTH_BARS, _QUARTER_BARS = 20, 60


@cache
def by_ticker() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


@cache
def history() -> WindowSpec:
    """Return an expanding window from the ticker's first bar through the current bar."""
    return by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)


@cache
def trailing(bars: int) -> WindowSpec:
    """Return a sliding window over the last ``bars`` bars, including the current bar."""
    return by_ticker().rowsBetween(1 - bars, Window.currentRow)


@cache
def bar_number() -> Column:
    """Return the 1-based row number of each bar within its ticker's history."""
    return row_number().over(by_ticker())


def earlier(value: Column | str, bars: int = 1) -> Column:
    """Return ``value`` lagged by ``bars`` bars."""
    return lag(value, bars).over(by_ticker())


def lead_bars(value: Column | str, bars: int = 1) -> Column:
    """Return ``value`` from ``bars`` bars ahead."""
    return lead(value, bars).over(by_ticker())


def shared(value: Column) -> Column:
    """Wrap ``value`` in a zero-offset lag so it is evaluated once, however often it is referenced.

    Spark evaluates every reference to a window expression separately, but deduplicates identical
    window function arguments.
    """
    return earlier(value, 0)


def forward_fill(value: Column | str) -> Column:
    """Return the latest non-null ``value`` up to and including the current bar."""
    return last(value, ignorenulls=True).over(history())


def rolling(aggregate: Aggregate, value: Column | str, bars: int) -> Column:
    """Aggregate the last ``bars`` values; null if the window is incomplete or contains a null.

    Spark re-aggregates a sliding frame for every row, so use this only for short windows. The
    rolling functions below have the same null semantics and remain efficient for long windows.
    """
    window = trailing(bars)
    return when(F.count(value).over(window) == bars, aggregate(value).over(window))


def _merge_subwindows(
    window_agg: Callable[[int], Column], merge: Callable[..., Column], bars: int
) -> Column:
    """Aggregate a long window by merging equal subwindows, e.g. 60 bars as 6 windows of 10."""
    n_subwindows = next(
        (count for count in range(_MAX_SUBWINDOWS, 1, -1) if bars % count == 0), None
    )
    if bars <= _SHORT_WINDOW or n_subwindows is None:
        return window_agg(bars)
    partial_agg = _merge_subwindows(window_agg, merge, bars // n_subwindows)
    return merge(
        *(
            earlier(partial_agg, offset)
            for offset in range(0, bars, bars // n_subwindows)
        )
    )


def rolling_sum(value: Column, bars: int) -> Column:
    """Return the sum of the last ``bars`` values."""
    return _merge_subwindows(partial(rolling, F.sum, value), total, bars)


def _is_window_complete(value: Column, bars: int) -> Column:
    current_bar = bar_number()
    return (
        current_bar - or_zero(forward_fill(when(value.isNull(), current_bar))) >= bars
    )


def _rolling_extremum(
    aggregate: Column, merge: Callable[..., Column], bars: int
) -> Column:
    """Compute a rolling min or max by merging subwindows, the last two of which may overlap.

    Each distinct lag offset adds generated code. Month and quarter subwindows need few offsets,
    and return calculations use the same ones.
    """
    if bars <= _MONTH_BARS:
        return aggregate.over(trailing(bars))
    span = (
        _MONTH_BARS
        if bars <= _QUARTER_BARS
        else max(_QUARTER_BARS, bars // _MAX_SUBWINDOWS)
    )
    partial_agg = _rolling_extremum(aggregate, merge, span)
    return merge(
        *(
            earlier(partial_agg, min(offset, bars - span))
            for offset in range(0, bars, span)
        )
    )


def rolling_min_max(value: Column, bars: int) -> tuple[Column, Column]:
    """Return the minimum and maximum of the last ``bars`` values."""
    low = _rolling_extremum(F.min(value), least, bars)
    high = _rolling_extremum(F.max(value), greatest, bars)
    is_complete = _is_window_complete(value, bars)
    return when(is_complete, low), when(is_complete, high)


def rolling_zscore(int_value: Column, bars: int) -> Column:
    """Compute the sample z-score of an integer column over the last ``bars`` values.

    Window sums are differences of cumulative sums. Integer decimals keep them exact, which avoids
    catastrophic cancellation: a constant window has a standard deviation of exactly 0 and yields
    null.
    """
    value = int_value.cast("decimal(19,0)")

    def window_sum(term: Column) -> Column:
        cumulative_sum = F.sum(term).over(history())
        return shared(cumulative_sum) - or_zero(earlier(cumulative_sum, bars))

    value_sum = window_sum(value)
    scaled_deviation = (value * bars - value_sum).cast("double")
    scaled_variance = (window_sum(value * value) * bars - value_sum * value_sum).cast(
        "double"
    )
    zscore = try_divide(scaled_deviation, sqrt(scaled_variance)) * math.sqrt(
        (bars - 1) / bars
    )
    return when(_is_window_complete(int_value, bars), zscore)


def decay_rate(alpha: float) -> float:
    """Convert smoothing factor ``alpha`` to a per-bar log weight for :func:`exp_weighted_ratio`."""
    return -math.log1p(-alpha) if alpha < 1 else 2 * _RESCALE_INTERVAL


def exp_weighted_ratio(
    numerator: Column, denominator: Column, log_weight: Column
) -> Column:
    """Return the ratio of two cumulative sums with each bar weighted by ``exp(log_weight)``.

    This is exponential smoothing in closed form, so it needs no recursion or Python UDF. To avoid
    overflow on long histories, ``log_weight`` is split into segments that each restart at weight 1,
    and the previous segment's sum is rescaled and added. Older segments have less than 1e-222 of
    the current bar's weight and are dropped, so the ratio is exact on every bar that contributes to
    the denominator. Callers must not use the result on other bars.
    """
    segment = floor(log_weight / _RESCALE_INTERVAL)
    weight = exp(pmod(log_weight, lit(_RESCALE_INTERVAL)))
    current_segment_window = (
        Window.partitionBy("ticker", segment)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    previous_segment_window = (
        Window.partitionBy("ticker").orderBy(segment).rangeBetween(-1, -1)
    )

    def weighted_sum(term: Column) -> Column:
        sum_expr = F.sum(term * weight)
        carryover = or_zero(sum_expr.over(previous_segment_window)) * math.exp(
            -_RESCALE_INTERVAL
        )
        return sum_expr.over(current_segment_window) + carryover

    return try_divide(weighted_sum(numerator), weighted_sum(denominator))
