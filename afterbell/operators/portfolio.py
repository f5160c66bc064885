"""Validation and mark-to-market valuation of holdings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from afterbell.execution import broadcast_if_small
from afterbell.functions.instants import date_literal
from afterbell.functions.numeric import pct_change, or_zero, null_if_zero
from afterbell.functions.text import is_ticker

PRICING_FEATURES = ("close", "bar_close", "previous_close")
TECHNICAL_FEATURES = ("rsi14", "above_sma20", "foreign_streak")


def find_invalid_holdings(holdings: DataFrame) -> DataFrame:
    """Return the rows that prevent their file from loading, each with its first validation error."""
    validation_error = (
        when(~is_ticker(col("ticker")), "bad_ticker")
        .when(col("qty").isNull(), "no_qty")
        .when(col("avg_cost").isNull(), "no_avg_cost")
    )
    return holdings.withColumn("problem", validation_error).filter(
        col("problem").isNotNull()
    )


def valuation(
    holdings: DataFrame, latest_features: DataFrame, as_of: date | None
) -> DataFrame:
    """Value each holding at its unadjusted close, with its daily return and unrealized P&L.

    ``latest_features`` holds each ticker's latest pricing features. A ticker that did not trade on
    ``as_of`` is marked at its last bar. Any technical features in ``latest_features`` are passed
    through for tickers that did trade.
    """
    has_traded = col("date") == date_literal(as_of)
    technical_cols = [
        name for name in TECHNICAL_FEATURES if name in latest_features.columns
    ]
    mark_prices = latest_features.select(
        "ticker",
        when(has_traded, col("close")).otherwise(col("bar_close")).alias("close"),
        "previous_close",
        *(when(has_traded, col(name)).alias(name) for name in technical_cols),
    )
    price, qty = null_if_zero("close"), col("qty")
    return holdings.join(broadcast_if_small(mark_prices), "ticker", "left").select(
        "portfolio_id",
        "ticker",
        "qty",
        "avg_cost",
        "close",
        pct_change(price, "previous_close").alias("day_move"),
        (qty * price).alias("market_value"),
        (qty * price - qty * col("avg_cost")).alias("unrealized_pnl"),
        pct_change(price, "avg_cost").alias("unrealized_pct"),
        *technical_cols,
    )


def aggregate_portfolios(valued_holdings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum market value and P&L per portfolio, treating nulls as 0, and add any ``extra_aggs``."""
    return valued_holdings.groupBy("portfolio_id").agg(
        count("*").alias("n_holdings"),
        count_if(null_if_zero("close").isNull()).alias("n_unpriced"),
        or_zero(F.sum("market_value")).alias("market_value"),
        or_zero(F.sum("unrealized_pnl")).alias("unrealized_pnl"),
        *extra_aggs,
    )
