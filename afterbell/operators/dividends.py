"""Adjusted closes built from dividend notices, independent of the vendor's adjusted series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, last, lit, product, when

from afterbell.functions import series
from afterbell.functions.indicators import daily_return
from afterbell.functions.numeric import or_zero
from afterbell.operators.keyed import latest_per_key


def build_dividend_timeline(prices: DataFrame, notices: DataFrame) -> DataFrame:
    """Union bars (``is_bar``) with valid dividend events (``cash``, ``factor``).

    Notices are deduplicated to the latest per ticker and ex-date. An event's factor is the
    theoretical ex-dividend price divided by the last positive close before it. An event is dropped
    if an amount is negative, the cash is not below that close, or it falls outside the ticker's
    history. Interleaving events with bars lets a window find that close even when the ex-date is
    not a trading day.
    """
    events = latest_per_key(
        notices.dropna(subset="ex_date"), ["ticker", "ex_date"], "record_id"
    )
    timeline = prices.withColumn("is_bar", lit(True)).unionByName(
        events.select(
            "ticker",
            col("ex_date").alias("date"),
            lit(False).alias("is_bar"),
            or_zero("cash_dividend").alias("cash"),
            or_zero("stock_ratio").alias("new_shares"),
        ),
        allowMissingColumns=True,
    )
    is_bar = col("is_bar")
    cash = col("cash")
    new_shares = col("new_shares")
    # An event sorts before the same day's bar, so its window excludes that day's close.
    window = series.history().orderBy("date", "is_bar")
    prev_close = last(when(col("close") > 0, col("close")), ignorenulls=True).over(
        window
    )
    last_bar_date = F.max(when(is_bar, col("date"))).over(Window.partitionBy("ticker"))
    is_valid = (
        (cash >= 0)
        & (new_shares >= 0)
        & (cash < prev_close)
        & (col("date") <= last_bar_date)
    )
    factor = (prev_close - cash) / (prev_close * (1 + new_shares))
    return (
        timeline.withColumn("factor", when(is_valid, factor))
        .filter(is_bar | col("factor").isNotNull())
        .drop("new_shares")
    )


def adjusted_prices(prices: DataFrame, notices: DataFrame) -> DataFrame:
    """Return bars with ``adj_close`` and ``adj_factor``, the product of later events' factors."""
    reverse_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("date"), desc("is_bar"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        build_dividend_timeline(prices, notices)
        .withColumn(
            "adj_factor", coalesce(product("factor").over(reverse_window), lit(1.0))
        )
        .filter("is_bar")
        .withColumn("adj_close", col("close") * col("adj_factor"))
        .select(*prices.columns, "adj_factor")
    )


def find_adjustment_mismatches(
    prices: DataFrame, notices: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Find bars whose stored adjusted return differs from the return implied by dividends.

    Mismatches indicate a missing or incomplete vendor adjusted series, or a missing notice.
    ``cause`` is 'not_adjusted' if the stored series ignores a dividend, 'other_factor' if it applies
    a different factor, and 'no_notice' if it diverges from the raw close with no dividend.
    """
    returns = {
        "stored_return": daily_return("stored"),
        "implied_return": daily_return("adj_close"),
    }
    cause = (
        when(~col("ex_dividend"), "no_notice")
        .when(
            F.abs(col("stored_return") - col("raw_return")) <= tolerance, "not_adjusted"
        )
        .otherwise("other_factor")
    )
    return (
        adjusted_prices(prices.withColumn("stored", col("adj_close")), notices)
        .withColumns({**returns, "raw_return": daily_return("close")})
        .withColumn("ex_dividend", col("adj_factor") != series.earlier("adj_factor"))
        .filter(F.abs(col("stored_return") - col("implied_return")) > tolerance)
        .select("ticker", "date", *returns, "ex_dividend", cause.alias("cause"))
    )
