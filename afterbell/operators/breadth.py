"""Market breadth: regime classification, advancers and decliners, and return quantiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    percentile_approx,
    try_divide,
    when,
)

from afterbell.functions.indicators import daily_return
from afterbell.functions.instants import date_literal
from afterbell.functions.numeric import count_true, or_zero
from afterbell.operators import calendar, membership
from afterbell.operators.features import feature_panel
from afterbell.schemas import BAR_KEY

REGIME_FEATURES = ("above_sma20", "above_sma60", "ret_20")
_BULL_THRESHOLD = 0.6
_BEAR_THRESHOLD = 0.4
_MIN_REGIME_VOTES = 2
# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def classify_regime_by_date(features: DataFrame) -> DataFrame:
    """Classify each date as 'Bull', 'Neutral' or 'Bear' by a majority vote of three signals.

    Two are the fractions of tickers above their 20-bar and 60-bar moving averages, among those
    that have both. The third is the sign of the exact median 20-bar return across all tickers.
    """
    has_both_smas = col("above_sma20").isNotNull() & col("above_sma60").isNotNull()
    breadth_n = count_if(has_both_smas)
    daily_metrics = features.groupBy("date").agg(
        *(
            or_zero(try_divide(count_if(has_both_smas & col(flag)), breadth_n)).alias(
                f"pct_{flag}"
            )
            for flag in ("above_sma20", "above_sma60")
        ),
        or_zero(when(breadth_n > 0, F.median("ret_20"))).alias("median_ret_20"),
        breadth_n.alias("breadth_n"),
    )
    ratios = [col("pct_above_sma20"), col("pct_above_sma60")]
    median = col("median_ret_20")
    bull_votes = count_true(*(ratio >= _BULL_THRESHOLD for ratio in ratios), median > 0)
    bear_votes = count_true(*(ratio <= _BEAR_THRESHOLD for ratio in ratios), median < 0)
    bear_votes = when(col("breadth_n") > 0, bear_votes).otherwise(0)
    label = when(bull_votes >= _MIN_REGIME_VOTES, "Bull").when(
        bear_votes >= _MIN_REGIME_VOTES, "Bear"
    )
    return daily_metrics.select(
        "date",
        label.otherwise("Neutral").alias("label"),
        *ratios,
        median,
        bull_votes.alias("bull_signals"),
        bear_votes.alias("bear_signals"),
        "breadth_n",
    )


def compute_regime_history(
    prices: DataFrame, universe: DataFrame, *, in_place: bool = False
) -> DataFrame:
    """Compute the regime of ``universe`` for every date on which any of its tickers has a bar."""
    universe_prices = prices.join(universe, "ticker", "left_semi")
    return classify_regime_by_date(
        feature_panel(universe_prices, None, REGIME_FEATURES, in_place=in_place)
    )


def classify_snapshot_regime(snapshot: DataFrame, as_of: date | None) -> DataFrame:
    """Return exactly one row with a daily snapshot's regime, 'Neutral' if the snapshot is empty."""
    placeholder_df = snapshot.sparkSession.range(0, 1, numPartitions=1)
    padded_df = snapshot.unionByName(
        placeholder_df.select(date_literal(as_of).alias("date")),
        allowMissingColumns=True,
    )
    return classify_regime_by_date(padded_df).withColumnRenamed("date", "as_of")


def _breadth_aggregates(return_col: Column) -> list[Column]:
    return [
        count("*").alias("n_members"),
        count_if(return_col > 0).alias("advancers"),
        count_if(return_col < 0).alias("decliners"),
        count_if(return_col == 0).alias("unchanged"),
        avg(return_col).alias("mean_return"),
    ]


def compute_daily_breadth(prices: DataFrame, as_of: date | None) -> DataFrame:
    """Count the tickers with a bar on ``as_of`` that advanced, declined or were unchanged.

    Each bar is compared with the ticker's previous one. If either lacks a valid price, the ticker
    counts only towards ``n_members``.
    """
    as_of_date = date_literal(as_of)
    returns = prices.filter(col("date") <= as_of_date).withColumn(
        "move", daily_return()
    )
    as_of_returns = returns.filter(col("date") == as_of_date)
    return as_of_returns.groupBy(col("date").alias("as_of")).agg(
        *_breadth_aggregates(col("move"))
    )


def compute_advance_decline(prices: DataFrame, index_lists: DataFrame) -> DataFrame:
    """Compute daily breadth and the advance-decline line for each index's point-in-time members."""
    returns = prices.select(*BAR_KEY, daily_return().alias("move"))
    intervals = membership.get_membership_intervals(
        index_lists, *calendar.get_trading_date_range(prices)
    )
    net_advances = F.sum(col("advancers") - col("decliners"))
    return (
        membership.join_membership(returns, intervals)
        .groupBy("list_name", "date")
        .agg(*_breadth_aggregates(col("move")))
        .withColumn(
            "ad_line",
            net_advances.over(Window.partitionBy("list_name").orderBy("date")),
        )
    )


def compute_return_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate quantiles of daily returns for each date, using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("move", probabilities, _QUANTILE_ACCURACY)
    return (
        prices.select("date", daily_return().alias("move"))
        .dropna()
        .groupBy("date")
        .agg(
            count("*").alias("n_returns"),
            *(
                quantiles[index].alias(f"p{percentile:02d}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
