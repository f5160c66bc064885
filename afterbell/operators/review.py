"""Point-in-time results of the momentum and mean-reversion screens at each month end."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    exp,
    explode,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    sequence,
    trunc,
    try_divide,
    when,
)

from afterbell.execution import materialize, repartition_for_compute
from afterbell.functions import indicators, series
from afterbell.functions.numeric import or_zero
from afterbell.operators import calendar, features, screens

_SCREENS = {
    "momentum": (screens.momentum_ranking, "momentum_score"),
    "mean_reversion": (screens.mean_reversion_candidates, "mean_reversion_score"),
}
_RETURN_BARS = (20, 60, 120)
_SMA_BARS = 20
_RSI_BARS = 14


def _latest_within_lookback(col_name: str, preceding_bars: int) -> Column:
    """Return the latest non-null value, or null if its ``preceding_bars`` extend past the lookback."""
    non_null_bar = when(col(col_name).isNotNull(), col("bar"))
    is_within_lookback = F.max(non_null_bar) - preceding_bars >= F.min("bar")
    return when(is_within_lookback, max_by(col_name, non_null_bar)).alias(col_name)


def _lookback_rsi() -> Column:
    """Compute the RSI at the review bar, with smoothing starting from the lookback's first bar."""
    change = or_zero(when(col("date_before") >= col("since"), col("change")))
    weight = exp((col("bar") - col("review_bar")) * series.decay_rate(1 / _RSI_BARS))
    gains = F.sum(greatest(change, lit(0.0)) * weight)
    abs_changes = F.sum(F.abs(change) * weight)
    return when(count("*") >= _RSI_BARS, 100 * try_divide(gains, abs_changes)).alias(
        "rsi14"
    )


def build_snapshots(prices: DataFrame, days: DataFrame) -> DataFrame:
    """Compute both screens' price features on each of ``days``, using only that day's lookback.

    Each bar falls in about 14 monthly lookbacks, so building snapshots separately would shuffle and
    sort it that many times. Instead, the window functions run once over the full history and their
    results are aggregated per lookback.
    """
    bars = repartition_for_compute(prices, "ticker").select(
        "ticker",
        "date",
        "close",
        trunc("date", "quarter").alias("quarter"),
        series.bar_number().alias("bar"),
        series.earlier("date").alias("date_before"),
        (col("close") - series.earlier("close")).alias("change"),
        indicators.sma(_SMA_BARS).alias("sma20"),
        *(indicators.returns(n_bars).alias(f"ret_{n_bars}") for n_bars in _RETURN_BARS),
    )
    lookback_start = date_sub("date", features.LOOKBACK_DAYS)
    quarters = sequence(
        trunc(lookback_start, "quarter"), "quarter", expr("interval 3 months")
    )
    lookbacks = bars.join(broadcast(days), "date", "left_semi").select(
        "ticker",
        col("date").alias("review_date"),
        col("bar").alias("review_bar"),
        lookback_start.alias("since"),
        explode(quarters).alias("quarter"),
    )
    feature_names = screens.get_required_features(
        *(screen for screen, _ in _SCREENS.values())
    )
    return (
        bars.join(lookbacks, ["ticker", "quarter"])
        .filter(col("date").between(col("since"), col("review_date")))
        .groupBy("ticker", col("review_date").alias("date"))
        .agg(
            _latest_within_lookback("close", 0),
            _latest_within_lookback("sma20", _SMA_BARS - 1),
            *(
                _latest_within_lookback(f"ret_{n_bars}", n_bars)
                for n_bars in _RETURN_BARS
            ),
            _lookback_rsi(),
        )
        .select("ticker", "date", *map(features.from_readings, feature_names))
    )


def select_monthly_picks(prices: DataFrame, universe: DataFrame) -> DataFrame:
    """Return both screens' picks on each month's last trading day, with their prior-month rank."""
    month_ends = calendar.get_month_ends(prices)
    snapshots = materialize(
        build_snapshots(prices.join(universe, "ticker", "left_semi"), month_ends)
    )
    momentum_picks, mean_reversion_picks = (
        screen(snapshots).select(
            "date",
            lit(name).alias("screen"),
            "ticker",
            "place",
            col(score_col).alias("score"),
        )
        for name, (screen, score_col) in _SCREENS.items()
    )
    history_window = Window.partitionBy("screen", "ticker").orderBy("month_no")
    is_consecutive_month = lag("month_no").over(history_window) == col("month_no") - 1
    return (
        momentum_picks.union(mean_reversion_picks)
        .join(broadcast(month_ends), "date")
        .withColumn(
            "previous_place",
            when(is_consecutive_month, lag("place").over(history_window)),
        )
        .drop("month", "month_no")
        .withColumnRenamed("date", "review_date")
    )
