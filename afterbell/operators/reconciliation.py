"""Reconciliation of stored closes against exchange data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lead,
    lit,
    max_by,
    sequence,
    trunc,
    when,
    xxhash64,
)

from afterbell.execution import broadcast_if_small
from afterbell.operators.keyed import latest_per_key
from afterbell.schemas import BAR_KEY
from afterbell.sources import exchange

TOLERANCE = 1e-6
MISMATCH_STATUSES = ("differs", "no_row")
STATUSES = ("match", *MISMATCH_STATUSES, "unchecked")
_MONTH_KEY = ["ticker", "month_start"]


def _month_start(date_col: str) -> Column:
    return trunc(date_col, "month").alias("month_start")


def sample_tickers(prices: DataFrame, size: int, seed: int) -> list[str]:
    """Return a random sample of ``size`` tickers, deterministic for a given seed."""
    tickers = prices.select("ticker").distinct()
    return [
        row.ticker for row in tickers.orderBy(xxhash64(lit(seed), "ticker")).take(size)
    ]


def reconcile_latest_closes(prices: DataFrame, payloads: DataFrame) -> DataFrame:
    """Compare each ticker's latest stored close with the exchange's close.

    The status is 'match' or 'differs' if the exchange has a close for that date, 'no_row' if its
    response for the month lacks the date, and 'unchecked' if there is no usable response.
    """
    latest_closes = latest_per_key(prices.select(*BAR_KEY, "close"), ["ticker"], "date")
    target_dates = broadcast_if_small(
        latest_closes.select("ticker", col("date").alias("wanted"))
    )
    target_date_recency = when(col("date") == col("wanted"), col("recency"))
    exchange_closes = (
        exchange.extract_quotes(payloads)
        .join(target_dates, "ticker")
        .withColumn(
            "answered", trunc("month_start", "month") == trunc("wanted", "month")
        )
        .filter(col("answered") | target_date_recency.isNotNull())
        .groupBy("ticker")
        .agg(
            max_by("close", target_date_recency).alias("secondary_close"),
            bool_or("answered").alias("answered"),
        )
    )
    primary_close = col("close")
    secondary_close = col("secondary_close")
    status = (
        when(F.abs(primary_close - secondary_close) <= TOLERANCE, "match")
        .when(secondary_close.isNotNull(), "differs")
        .when(col("answered"), "no_row")
        .otherwise("unchecked")
    )
    return latest_closes.join(exchange_closes, "ticker", "left").select(
        *BAR_KEY,
        primary_close.alias("primary_close"),
        secondary_close,
        status.alias("status")
    )


def reconcile_by_month(prices: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count matching, differing and single-source days per ticker and month with exchange closes."""
    stored_close = col("ours")
    exchange_close = col("theirs")
    difference = F.abs(stored_close - exchange_close)
    stored_df = prices.select(*BAR_KEY, col("close").alias("ours")).filter(
        stored_close.isNotNull()
    )
    exchange_df = exchange.closes(payloads).select(
        *BAR_KEY, col("close").alias("theirs")
    )
    return (
        stored_df.join(exchange_df, list(BAR_KEY), "full")
        .groupBy("ticker", _month_start("date"))
        .agg(
            count_if(difference <= TOLERANCE).alias("n_equal"),
            count_if(difference > TOLERANCE).alias("n_differ"),
            count_if(exchange_close.isNull()).alias("n_only_store"),
            count_if(stored_close.isNull()).alias("n_only_exchange"),
            F.max(difference).alias("max_difference"),
        )
        .filter(col("n_equal") + col("n_differ") + col("n_only_exchange") > 0)
    )


def build_month_requests(prices: DataFrame, payloads: DataFrame) -> DataFrame:
    """List every month in each ticker's history, with counts of its bars and landed payloads."""
    next_traded_month = lead("traded").over(
        Window.partitionBy("ticker").orderBy("traded")
    )
    months = (
        prices.groupBy("ticker", trunc("date", "month").alias("traded"))
        .count()
        .withColumn("until", coalesce(add_months(next_traded_month, -1), "traded"))
        .withColumn(
            "month_start",
            explode(sequence("traded", "until", expr("interval 1 month"))),
        )
    )
    n_bars = when(col("month_start") == col("traded"), col("count")).otherwise(0)
    payload_counts = payloads.groupBy("ticker", _month_start("month_start")).agg(
        count_distinct("payload_id").alias("n_payloads")
    )
    return (
        months.select(*_MONTH_KEY, n_bars.alias("n_bars"))
        .join(payload_counts, _MONTH_KEY, "left")
        .fillna(0, "n_payloads")
    )
