"""Stock selection and portfolio exposures based on the five style factors."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, row_number, when

from afterbell.functions.instants import date_literal
from afterbell.functions.numeric import or_zero, total, null_if_zero
from afterbell.market import DAILY_FACTORS, STYLE_FACTORS
from afterbell.operators import calendar, context, dividends, factors, membership
from afterbell.operators.fundamentals import compute_value_quality_scores
from afterbell.operators.skew import lookup_join
from afterbell.schemas import BAR_KEY
from afterbell.sources.strategies import FactorStrategy

_SCORE_COLUMNS = {
    factor: f"{factor}_z" if factor in DAILY_FACTORS else f"{factor}_score"
    for factor in STYLE_FACTORS
}
# Round scores to this many decimals before ranking so that floating-point noise cannot break ties.
_RANKING_DECIMALS = 6


def get_index_member_bars(
    prices: DataFrame, ticker_lists: DataFrame, index: str | None
) -> DataFrame:
    """Return the bars of each day's members of ``index``, or of all indexes if none is given."""
    selected_lists = (
        ticker_lists.filter(col("list_name") == index) if index else ticker_lists
    )
    return membership.get_daily_members(prices, selected_lists).select(
        "list_name", *BAR_KEY, "close"
    )


def select_target_portfolios(
    strategy: FactorStrategy,
    prices: DataFrame,
    dividend_notices: DataFrame,
    filings: DataFrame,
    ticker_lists: DataFrame,
) -> DataFrame:
    """Select each index's target portfolio on each rebalance date outside the avoided regimes.

    Candidates are that day's members with a valid close and a momentum score. Factors use
    dividend-adjusted closes and are standardized across the whole market. A missing factor score
    is imputed as 0, the market average.
    """
    join_keys = list(BAR_KEY)
    eligible_dates = (
        calendar.periods(prices, strategy.rebalance)
        .select(col("rebalance_date").alias("date"))
        .join(context.compute_universe_regimes(prices, ticker_lists), "date", "left")
        .filter(~col("regime").isin(list(strategy.avoided)).eqNullSafe(True))
    )
    score = total(
        *(
            or_zero(_SCORE_COLUMNS[factor]) * weight
            for factor, weight in strategy.weights.items()
        )
    )
    rank_window = Window.partitionBy("list_name", "rebalance_date").orderBy(
        F.round("score", _RANKING_DECIMALS).desc(), "ticker"
    )
    return (
        factors.factor_scores(dividends.adjusted_prices(prices, dividend_notices), None)
        .join(broadcast(eligible_dates), "date", "left_semi")
        .join(
            compute_value_quality_scores(prices, dividend_notices, filings), join_keys
        )
        .join(get_index_member_bars(prices, ticker_lists, strategy.index), join_keys)
        .filter(col("momentum_z").isNotNull())
        .select(
            "list_name",
            col("date").alias("rebalance_date"),
            "ticker",
            score.alias("score"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= strategy.sizing.max_positions)
        .select("list_name", "rebalance_date", "ticker", "place", "score")
    )


def compute_current_scores(
    prices: DataFrame,
    dividend_notices: DataFrame,
    filings: DataFrame,
    as_of: date | None,
) -> DataFrame:
    """Compute each ticker's daily factors on ``as_of`` and its latest month-end value and quality."""
    bar_date = col("date")
    is_on_or_before_as_of = col("date") <= date_literal(as_of)
    (month_end,) = (
        calendar.get_month_ends(prices)
        .filter(is_on_or_before_as_of)
        .agg(F.max(bar_date))
        .first()
    )
    daily_scores = factors.factor_scores(
        prices.filter(is_on_or_before_as_of), None
    ).filter(bar_date == date_literal(as_of))
    monthly_scores = compute_value_quality_scores(
        prices, dividend_notices, filings
    ).filter(bar_date == date_literal(month_end))
    return daily_scores.join(monthly_scores, "ticker", "full").select(
        "ticker", *_SCORE_COLUMNS.values()
    )


def compute_exposures(valued_holdings: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each portfolio's factor exposures as market-value-weighted position scores.

    Short positions have negative weights. ``coverage`` is the fraction of gross market value that
    has a score.
    """
    market_value = null_if_zero("market_value")
    score = col("score")
    scored_gross_value = when(score.isNotNull(), F.abs(market_value))
    return (
        lookup_join(
            valued_holdings, scores, ["ticker"], spread_by=["portfolio_id"], how="left"
        )
        .withColumnsRenamed(
            {column: factor for factor, column in _SCORE_COLUMNS.items()}
        )
        .unpivot(
            ["portfolio_id", "market_value"], list(STYLE_FACTORS), "factor", "score"
        )
        .groupBy("portfolio_id", "factor")
        .agg(
            count(scored_gross_value).alias("n_scored"),
            (F.sum(market_value * score) / F.sum(scored_gross_value)).alias("exposure"),
            (or_zero(F.sum(scored_gross_value)) / F.sum(F.abs(market_value))).alias(
                "coverage"
            ),
        )
    )
