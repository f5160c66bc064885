"""Cross-sectional factor scores and factor return analysis.

A cross-section is one date, which holds at most one row per ticker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    covar_pop,
    floor,
    lead,
    max_by,
    row_number,
    stddev_samp,
    transform,
    trunc,
    when,
    zip_with,
)

from afterbell.functions import indicators, series
from afterbell.functions.numeric import pct_change, mean_of_present, total
from afterbell.market import DAILY_FACTORS
from afterbell.operators import calendar, features
from afterbell.schemas import BAR_KEY

_FEATURE_TO_FACTOR = {
    "momentum_score": "momentum",
    "mean_reversion_score": "reversion",
    "inst_flow_strength": "flow",
}
# A standard deviation below this is numerical noise, which standardizing would amplify.
_MIN_STDDEV = 1e-12


def zscore(factor: Column) -> Column:
    """Return the z-score of a value within its date, using the sample standard deviation."""
    date_window = Window.partitionBy("date")
    stddev = stddev_samp(factor).over(date_window)
    return when(
        stddev >= _MIN_STDDEV, (factor - avg(factor).over(date_window)) / stddev
    )


def factor_scores(
    prices: DataFrame, flows: DataFrame | None, **extra: Column
) -> DataFrame:
    """Return each bar's daily factors as z-scores within its date, plus any ``extra`` columns.

    The flow factor is omitted if ``flows`` is None.
    """
    factors = [
        factor for factor in DAILY_FACTORS if factor != "flow" or flows is not None
    ]
    feature_names = [
        name for name, factor in _FEATURE_TO_FACTOR.items() if factor in factors
    ]
    panel = features.feature_panel(
        prices, flows, feature_names, volatility=indicators.volatility(), **extra
    )
    scores = (zscore(col(factor)).alias(f"{factor}_z") for factor in factors)
    return panel.withColumnsRenamed(_FEATURE_TO_FACTOR).select(
        *BAR_KEY, *scores, *extra
    )


def _eliminate_pivot(equation: str, pivot: str, position: int) -> Column:
    """Eliminate the pivot variable from an equation, or normalize it if it is the pivot row."""
    pivot_coef = col(pivot)[position]
    row_coef = col(equation)[position]
    if equation == pivot:
        return transform(pivot, lambda term: term / pivot_coef)
    return zip_with(
        equation,
        pivot,
        lambda term, pivot_term: term - pivot_term * row_coef / pivot_coef,
    )


def _solve_linear_systems(systems: DataFrame, unknowns: Sequence[str]) -> DataFrame:
    """Solve one positive definite linear system per row by Gauss-Jordan elimination.

    Each unknown's column holds its equation as an array of the coefficients and the right-hand
    side, and is replaced by its solution.
    """
    # Use temporary names: inside a lambda, a column name would resolve to a new column of that
    # name in the same projection.
    renames = {f"next_{equation}": equation for equation in unknowns}
    for position, pivot in enumerate(unknowns):
        updates = {
            temp: _eliminate_pivot(equation, pivot, position)
            for temp, equation in renames.items()
        }
        systems = (
            systems.withColumns(updates).drop(*unknowns).withColumnsRenamed(renames)
        )
    return systems.withColumns({name: col(name)[len(unknowns)] for name in unknowns})


def compute_factor_returns(
    prices: DataFrame, flows: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Estimate daily factor returns by ridge regression of next-bar returns on factor scores.

    Each date is aggregated to its means and covariances, which determine the coefficients exactly.
    The intercept is not penalized.
    """
    if penalty <= 0:
        raise ValueError(
            "the penalty must be positive, or collinear scores have no solution"
        )
    observations = factor_scores(
        prices, flows, target=series.lead_bars(indicators.daily_return())
    )
    count = F.count("*")

    def build_normal_equation(factor: str) -> Column:
        score_col = f"{factor}_z"
        coefficients = (
            count * covar_pop(score_col, f"{other}_z")
            + (penalty if other == factor else 0.0)
            for other in DAILY_FACTORS
        )
        return array(*coefficients, count * covar_pop(score_col, "target")).alias(
            factor
        )

    moments = (
        observations.dropna()
        .groupBy("date")
        .agg(
            count.alias("n_tickers"),
            avg("target").alias("mean_target"),
            *(avg(f"{factor}_z").alias(f"mean_{factor}") for factor in DAILY_FACTORS),
            *map(build_normal_equation, DAILY_FACTORS),
        )
        .filter(col("n_tickers") > len(DAILY_FACTORS))
    )
    explained = total(
        *(col(factor) * col(f"mean_{factor}") for factor in DAILY_FACTORS)
    )
    intercept = (col("mean_target") - explained).alias("intercept")
    return _solve_linear_systems(moments, DAILY_FACTORS).select(
        "date", "n_tickers", intercept, *DAILY_FACTORS
    )


def compute_momentum_quintiles(prices: DataFrame) -> DataFrame:
    """Compute next-month returns of momentum quintiles, rebalanced at each month end.

    A ticker that stops trading stays in its quintile at its last price.
    """
    score = mean_of_present(*(indicators.returns(bars) for bars in (20, 60, 120)))
    valid_price_date = when(col("adj_close") > 0, col("date"))
    month_ends = (
        calendar.get_month_ends(prices)
        .withColumnRenamed("date", "rebalance_date")
        .withColumn("next_month", lead("month").over(Window.orderBy("month")))
    )
    traded_next_month = series.lead_bars("month") == col("next_month")
    exit_price = coalesce(
        when(traded_next_month, series.lead_bars("last_price")), "price"
    )
    candidates = (
        prices.withColumn("score", score)
        .groupBy("ticker", trunc("date", "month").alias("month"))
        .agg(
            F.max("date").alias("date"),
            max_by("score", "date").alias("score"),
            max_by("adj_close", "date").alias("price"),
            max_by("adj_close", valid_price_date).alias("last_price"),
        )
        .join(broadcast(month_ends), "month")
        .withColumn("outcome", pct_change(exit_price, "price"))
        .filter((col("date") == col("rebalance_date")) & (col("price") > 0))
        .dropna(subset=["score", "next_month"])
    )
    rebalance_window = Window.partitionBy("rebalance_date")
    rank = row_number().over(rebalance_window.orderBy("score", "ticker")) - 1
    quintile = floor(5 * rank / F.count("*").over(rebalance_window)) + 1
    return (
        candidates.withColumn("quintile", quintile.cast("int"))
        .groupBy("rebalance_date", "quintile")
        .agg(
            F.count("*").alias("n_tickers"),
            avg("score").alias("mean_score"),
            avg("outcome").alias("mean_return"),
        )
    )
