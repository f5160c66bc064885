"""Month-end value and quality scores from point-in-time filings and dividends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    month,
    months_between,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from afterbell.functions.numeric import mean_of_present, or_zero
from afterbell.operators import calendar, dividends
from afterbell.operators.factors import zscore
from afterbell.operators.keyed import latest_per_key
from afterbell.schemas import BAR_KEY

# Filings for a quarter that ended longer ago than this are too stale to use.
_MAX_FILING_AGE_MONTHS = 18
_SCORE_COMPONENTS = {
    "value_score": ("earnings_yield", "book_yield", "dividend_yield"),
    "quality_score": ("return_on_equity", "payout_steadiness"),
}


def compute_value_quality_scores(
    prices: DataFrame, notices: DataFrame, filings: DataFrame
) -> DataFrame:
    """Compute value and quality scores for every ticker with a positive month-end close.

    Each score is the mean z-score of the ticker's non-null metrics. Value uses trailing 12-month
    earnings, book value and trailing 12-month cash dividends, each relative to price. Quality uses
    return on equity and payout steadiness. Filings take effect on their publication date.
    """
    month_ends = broadcast(
        calendar.get_month_ends(prices).selectExpr("month", "date AS end")
    )
    market_value = when(col("shares") > 0, col("shares") * col("close"))
    earnings = col("earnings")
    book_value = col("book_value")
    metrics = {
        "earnings_yield": earnings / market_value,
        "book_yield": book_value / market_value,
        "return_on_equity": when(book_value > 0, earnings / book_value),
    }
    scores = (
        mean_of_present(*(zscore(col(name)) for name in names)).alias(score)
        for score, names in _SCORE_COMPONENTS.items()
    )
    return (
        _compute_dividend_metrics(prices, notices, month_ends)
        .join(_point_in_time_financials(filings, month_ends), list(BAR_KEY), "left")
        .withColumns(metrics)
        .select(
            *BAR_KEY,
            *(name for names in _SCORE_COMPONENTS.values() for name in names),
            *scores
        )
    )


def _point_in_time_financials(filings: DataFrame, month_ends: DataFrame) -> DataFrame:
    """Return the latest ``book_value`` and ``shares``, and trailing four-quarter ``earnings``.

    Each filing is exploded over the few months in which it is valid, which turns the as-of lookup
    into an equi-join. If a quarter has several filings, the latest published one is used.
    """
    quarter = trunc("period_end", "month").alias("quarter")
    valid_months = sequence(
        quarter, add_months(quarter, _MAX_FILING_AGE_MONTHS), expr("interval 1 month")
    )
    published_filings = (
        filings.withColumn("month", explode(valid_months))
        .join(month_ends, "month")
        .filter(col("published_on") <= col("end"))
        .select(*filings.columns, quarter, col("end").alias("date"))
    )
    latest_filings = latest_per_key(
        published_filings, [*BAR_KEY, "quarter"], struct("published_on", "filing_id")
    )
    age_months = months_between(
        F.max("quarter").over(Window.partitionBy(*BAR_KEY)), "quarter"
    )
    trailing_earnings = when(col("age").isin(0, 3, 6, 9), col("earnings"))
    return (
        latest_filings.withColumn("age", age_months)
        .groupBy(*BAR_KEY)
        .agg(
            when(count(trailing_earnings) == 4, F.sum(trailing_earnings)).alias(
                "earnings"
            ),
            max_by("book_value", "quarter").alias("book_value"),
            max_by("shares_outstanding", "quarter").alias("shares"),
        )
    )


def _compute_dividend_metrics(
    prices: DataFrame, notices: DataFrame, month_ends: DataFrame
) -> DataFrame:
    """Return month-end ``close``, ``dividend_yield`` and ``payout_steadiness`` where close > 0.

    Steadiness compares cash dividends in the trailing 12 months with the 12 months before, as the
    smaller total divided by the larger. It is null until the ticker has two years of history.
    """
    month_index = year("month") * 12 + month("month")
    bar_date = when(col("is_bar"), col("date"))
    monthly = (
        dividends.build_dividend_timeline(prices, notices)
        .withColumn("month", trunc("date", "month"))
        .join(month_ends, "month", "left")
        .groupBy("ticker", "month", "end")
        .agg(
            F.max(bar_date).alias("date"),
            max_by("close", bar_date).alias("close"),
            F.sum("cash").alias("cash"),
            F.sum(when(col("date") > col("end"), col("cash"))).alias("cash_ahead"),
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy(month_index)
    ttm_cash = or_zero(
        F.sum("cash").over(ticker_window.rangeBetween(-11, 0))
    ) - or_zero("cash_ahead")
    prior_ttm_cash = or_zero(F.sum("cash").over(ticker_window.rangeBetween(-23, -12)))
    has_enough_history = month_index - F.min(month_index).over(ticker_window) >= 23
    steadiness = or_zero(
        try_divide(least(ttm_cash, prior_ttm_cash), greatest(ttm_cash, prior_ttm_cash))
    )
    metrics = {
        "dividend_yield": try_divide(ttm_cash, "close"),
        "payout_steadiness": when(has_enough_history, steadiness),
    }
    return (
        monthly.withColumns(metrics)
        .filter((col("date") == col("end")) & (col("close") > 0))
        .select(*BAR_KEY, "close", *metrics)
    )
