"""Point-in-time features per ticker and date, used by reports, screens and models.

A base feature is an indicator's latest non-null value; a derived feature is computed from base
features. Only the requested features and their inputs are computed, and the flows are read only
if one of them depends on flows.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, try_divide, when

from afterbell.execution import repartition_for_compute, repartition_full_width
from afterbell.functions import indicators, series
from afterbell.functions.instants import date_literal
from afterbell.functions.numeric import (
    exceeds,
    pct_change,
    mean_of_present,
    or_zero,
    null_if_zero,
)
from afterbell.market import INVESTOR_TYPES
from afterbell.schemas import BAR_KEY, FLOW_VALUE_COLUMNS

# Enough calendar days to cover the longest window, 252 bars.
LOOKBACK_DAYS = 420
# About 400,000 bars: large enough to amortize window codegen warm-up, small enough to sort in memory.
_BYTES_PER_TASK = 2**24

FEATURES = (
    "close",
    "adj_close",
    "volume",
    "ret_1",
    "ret_20",
    "ret_60",
    "ret_120",
    "sma20",
    "sma60",
    "dist_sma20",
    "rsi14",
    "vol_ratio",
    "volume_z",
    "range_pos",
    "drawdown",
    "foreign_net",
    "trust_net",
    "dealer_net",
    "foreign_streak",
    "trust_streak",
    "dealer_streak",
    "foreign_sum_5",
    "trust_sum_5",
    "inst_flow_strength",
    "momentum_score",
    "mean_reversion_score",
    "above_sma20",
    "above_sma60",
)


def _volume_where_flow_present(investor: str) -> Column:
    return when(indicators.net_shares(investor).isNotNull(), or_zero("volume"))


_BASE_PRICE_FEATURES: dict[str, Callable[[], Column]] = {
    **{name: partial(col, name) for name in ("close", "adj_close", "volume")},
    **{f"ret_{bars}": partial(indicators.returns, bars) for bars in (1, 20, 60, 120)},
    **{f"sma{bars}": partial(indicators.sma, bars) for bars in (20, 60)},
    "rsi14": indicators.rsi,
    "volume_z": indicators.volume_zscore,
    "range_pos": indicators.high_low_52w,
    "drawdown": indicators.drawdown_from_peak,
    "volume_mean_20": partial(indicators.sma, 20, "volume"),
    "volume_sum_5": partial(series.rolling, F.sum, "volume", 5),
    "bar_close": partial(col, "close"),
    "previous_close": partial(series.earlier, "close"),
}
_BASE_FLOW_FEATURES: dict[str, Callable[[], Column]] = {
    f"{investor}_{suffix}": partial(indicator, investor)
    for investor in INVESTOR_TYPES
    for suffix, indicator in {
        "net": indicators.net_shares,
        "streak": indicators.flow_streak,
        "sum_5": indicators.flow_sum,
        "day_volume": _volume_where_flow_present,
    }.items()
}
# The two close columns must keep their nulls. The others are never null after their first value.
_NOT_FORWARD_FILLED = {
    "bar_close",
    "previous_close",
    "rsi14",
    *(f"{investor}_streak" for investor in INVESTOR_TYPES),
}
# Smoothing adds three sorts, so it runs before the other window functions widen the rows.
_SMOOTHED_FEATURES = {"rsi14"}


def _relative_distance(value: Column, base: Column) -> Column:
    return pct_change(null_if_zero(value), base)


def _safe_ratio(value: Column, base: Column) -> Column:
    return try_divide(null_if_zero(value), base)


def _is_above(close: Column, mean: Column) -> Column:
    return exceeds(null_if_zero(close), null_if_zero(mean))


def _flow_strength(foreign: Column, trust: Column, volume: Column) -> Column:
    return try_divide(or_zero(foreign) + or_zero(trust), volume)


_DERIVED_FEATURES: dict[str, tuple[Callable[..., Column], Sequence[str]]] = {
    "dist_sma20": (_relative_distance, ("close", "sma20")),
    "mean_reversion_score": (_relative_distance, ("sma20", "close")),
    "above_sma20": (_is_above, ("close", "sma20")),
    "above_sma60": (_is_above, ("close", "sma60")),
    "vol_ratio": (_safe_ratio, ("volume", "volume_mean_20")),
    "momentum_score": (mean_of_present, ("ret_20", "ret_60", "ret_120")),
    "inst_flow_strength": (
        _flow_strength,
        ("foreign_sum_5", "trust_sum_5", "volume_sum_5"),
    ),
}


@cache
def _base_feature_column(name: str) -> Column:
    builders = _BASE_PRICE_FEATURES | _BASE_FLOW_FEATURES
    if name not in builders:
        raise ValueError(
            f"unknown feature {name!r}; known: {', '.join(sorted(builders | _DERIVED_FEATURES))}"
        )
    return (
        builders[name]()
        if name in _NOT_FORWARD_FILLED
        else series.forward_fill(builders[name]())
    )


def _required_base_features(names: Sequence[str]) -> list[str]:
    inputs = (
        _DERIVED_FEATURES[name][1] if name in _DERIVED_FEATURES else [name]
        for name in names
    )
    return list(
        dict.fromkeys(feature for base_features in inputs for feature in base_features)
    )


def from_readings(name: str) -> Column:
    """Return a feature's expression, for a DataFrame that has its base features as columns."""
    if name not in _DERIVED_FEATURES:
        return col(name)
    formula, base_features = _DERIVED_FEATURES[name]
    return formula(*map(col, base_features)).alias(name)


def _union_by_ticker(*dfs: DataFrame, in_place: bool) -> DataFrame:
    """Union the inputs, partitioned by ticker. A union preserves a partitioning its inputs share."""
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    if in_place:
        return reduce(union, (repartition_full_width(df, "ticker") for df in dfs))
    return repartition_for_compute(
        reduce(union, dfs), "ticker", task_bytes=_BYTES_PER_TASK
    )


def with_flows(
    prices: DataFrame, flows: DataFrame, *, in_place: bool = False
) -> DataFrame:
    """Add to each bar the flows for its ticker and date, or nulls if there are none.

    A join would shuffle both tables by ticker and date, and the indicator windows would shuffle
    the result again. Matching rows inside the ticker window needs only that last shuffle.
    Set ``in_place`` if prices are already partitioned by ticker, so only the flows are shuffled.
    """
    same_day_window = series.by_ticker().rangeBetween(0, 0)
    return (
        _union_by_ticker(
            prices.withColumn("is_bar", lit(True)), flows, in_place=in_place
        )
        .withColumns(
            {name: F.max(name).over(same_day_window) for name in FLOW_VALUE_COLUMNS}
        )
        .filter("is_bar")
        .drop("is_bar")
    )


def filter_to_lookback(
    df: DataFrame, as_of: date | None, tickers: DataFrame | None = None
) -> DataFrame:
    """Filter to the lookback period ending on ``as_of``, and optionally to the given tickers."""
    end = date_literal(as_of)
    df = df.filter(col("date").between(date_sub(end, LOOKBACK_DAYS), end))
    return df if tickers is None else df.join(tickers, "ticker", "left_semi")


def feature_panel(
    prices: DataFrame,
    flows: DataFrame | None,
    names: Sequence[str] = FEATURES,
    *,
    in_place: bool = False,
    **extra: Column,
) -> DataFrame:
    """Compute the named features for every bar, using its ticker's history up to that bar.

    ``extra`` columns are evaluated on the same bars and are not forward-filled. ``flows`` may be
    None if no feature depends on them. See :func:`with_flows` for ``in_place``.
    """
    base_features = _required_base_features(names)
    if _BASE_FLOW_FEATURES.keys() & base_features:
        bars = with_flows(prices, flows, in_place=in_place)
    else:
        bars = _union_by_ticker(prices, in_place=in_place)
    bars = bars.withColumns(
        {
            name: _base_feature_column(name)
            for name in _SMOOTHED_FEATURES.intersection(base_features)
        }
    )
    return bars.select(
        *BAR_KEY,
        *(
            (
                name
                if name in _SMOOTHED_FEATURES
                else _base_feature_column(name).alias(name)
            )
            for name in base_features
        ),
        *(column.alias(name) for name, column in extra.items()),
    ).select(*BAR_KEY, *map(from_readings, names), *extra)


def compute_latest_features(
    prices: DataFrame,
    flows: DataFrame,
    as_of: date | None,
    names: Sequence[str] = FEATURES,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Return each ticker's features and ``date`` for its last bar in the lookback period.

    History is filtered first, so peaks, streaks and smoothing start at the beginning of the
    lookback period, and the cost does not grow with the length of the stored history.
    """
    panel = feature_panel(
        filter_to_lookback(prices, as_of, tickers),
        filter_to_lookback(flows, as_of, tickers),
        names,
        is_last=series.lead_bars("date").isNull(),
    )
    return panel.filter("is_last").drop("is_last")


def filter_traded_on(latest_features: DataFrame, as_of: date | None) -> DataFrame:
    """Filter to tickers that have a bar on ``as_of``."""
    return latest_features.filter(col("date") == date_literal(as_of))


def build_feature_snapshot(
    prices: DataFrame,
    flows: DataFrame,
    as_of: date | None,
    names: Sequence[str] = FEATURES,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Return the features of every ticker that traded on ``as_of``, without look-ahead bias."""
    return filter_traded_on(
        compute_latest_features(prices, flows, as_of, names, tickers), as_of
    )


def unpivot_features(snapshot: DataFrame) -> DataFrame:
    """Unpivot a snapshot to one row per ticker and feature, with booleans cast to 1 and 0."""
    names = [name for name in snapshot.columns if name not in BAR_KEY]
    return (
        snapshot.withColumns({name: col(name).cast("double") for name in names})
        .withColumnRenamed("date", "as_of")
        .unpivot(["ticker", "as_of"], names, "feature", "value")
    )
