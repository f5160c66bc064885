"""The trading calendar: a date is a trading day if any ticker has a bar on it.

The DataFrames built here hold at most one row per calendar day, regardless of the size of the price
table. That bound makes it safe to use unpartitioned windows and to broadcast them in joins.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from afterbell.execution import materialize
from afterbell.functions.instants import date_literal

_TRUNC_UNIT_BY_FREQUENCY = {
    "weekly": "week",
    "monthly": "month",
    "quarterly": "quarter",
}
_RECENT_LOOKBACK = timedelta(days=31)


class NoPricesError(LookupError):
    """Raised when there is no trading day to report on."""

    def __init__(self, on_or_before: date | None) -> None:
        date_suffix = f" up to {on_or_before}" if on_or_before else ""
        super().__init__(f"there are no prices{date_suffix}; run an ingest first")


def _date_window() -> WindowSpec:
    return Window.orderBy("date")


def between(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Filter rows to an inclusive ``date`` range; a bound of None is ignored."""
    if start is not None:
        df = df.filter(col("date") >= start)
    if end is not None:
        df = df.filter(col("date") <= end)
    return df


def get_trading_days(
    prices: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the distinct trading days, optionally within an inclusive range."""
    return between(prices, start, end).select("date").distinct()


def get_trading_date_range(prices: DataFrame) -> tuple[date | None, date | None]:
    """Return the first and last trading days."""
    return tuple(prices.agg(F.min("date"), F.max("date")).first())


def last_trading_day(
    prices: DataFrame, on_or_before: date | None = None
) -> date | None:
    """Return the latest trading day on or before a date.

    The last few weeks are checked first so that the scan can skip older data. The result is a
    Python value so that filters built from it are also pushed down to the Parquet scan.
    """

    def max_date_since(start: date | None) -> date | None:
        return between(prices, start, on_or_before).agg(F.max("date")).first()[0]

    recent_date = (
        max_date_since(on_or_before - _RECENT_LOOKBACK) if on_or_before else None
    )
    return recent_date or max_date_since(None)


def previous_trading_day(prices: DataFrame, day: date) -> date | None:
    """Return the latest trading day strictly before ``day``."""
    return last_trading_day(prices, day - timedelta(days=1))


def is_trading_day(prices: DataFrame, day: date) -> bool:
    """Return whether any ticker has a bar on ``day``."""
    return not between(prices, day, day).isEmpty()


def number_trading_days(prices: DataFrame) -> DataFrame:
    """Return trading days with a 1-based ``day_no`` for trading-day arithmetic."""
    return get_trading_days(prices).withColumn(
        "day_no", row_number().over(_date_window())
    )


def get_month_ends(prices: DataFrame) -> DataFrame:
    """Return the last trading day of each month in the data, with a 1-based ``month_no``."""
    return (
        prices.groupBy(trunc("date", "month").alias("month"))
        .agg(F.max("date").alias("date"))
        .withColumn("month_no", row_number().over(_date_window()))
    )


class TradingDayIndex:
    """A materialized lookup table for converting between dates and trading day numbers."""

    def __init__(self, prices: DataFrame) -> None:
        self._days = materialize(number_trading_days(prices))
        self._last, self.count = self._days.agg(F.max("date"), count("*")).first()

    def number(self, bars: DataFrame) -> DataFrame:
        """Add ``day_no``, dropping rows whose ``date`` is not a trading day."""
        return bars.join(broadcast(self._days), "date")

    def date_of(self, df: DataFrame, day_no_col: str, output_col: str) -> DataFrame:
        """Add the date for ``day_no_col`` as ``output_col``; null past the last trading day."""
        return df.join(
            broadcast(self._days.toDF(output_col, day_no_col)), day_no_col, "left"
        )

    def locate(self, df: DataFrame, date_col: str) -> DataFrame:
        """Add the number of trading days before ``date_col``, and up to and including it."""
        range_end = coalesce(date_sub(lead("date").over(_date_window()), 1), "date")
        is_session = (col(date_col) == col("session")).cast("int")
        lookup = (
            self._days.select(
                "day_no", col("date").alias("session"), range_end.alias("until")
            )
            .withColumn(date_col, explode(sequence("session", "until")))
            .select(
                date_col,
                (col("day_no") - is_session).alias("days_before"),
                col("day_no").alias("days_through"),
            )
        )
        fallback = when(col(date_col) > date_literal(self._last), self.count).otherwise(
            0
        )
        return df.join(broadcast(lookup), date_col, "left").withColumns(
            {name: coalesce(name, fallback) for name in ("days_before", "days_through")}
        )


def build_daily_calendar(prices: DataFrame) -> DataFrame:
    """Build a date dimension spanning all bars, with each day's last and previous trading day."""
    day_before_next_session = date_sub(lead("date").over(_date_window()), 1)
    sessions = prices.groupBy("date").count()
    date_ranges = sessions.select(
        "count",
        col("date").alias("session"),
        lag("date").over(_date_window()).alias("session_before"),
        coalesce(day_before_next_session, "date").alias("until"),
    )
    is_session = col("date") == col("session")
    prev_session = when(is_session, col("session_before")).otherwise(col("session"))
    return date_ranges.withColumn("date", explode(sequence("session", "until"))).select(
        "date",
        is_session.alias("is_trading_day"),
        when(is_session, col("count")).otherwise(0).alias("n_tickers"),
        col("session").alias("last_trading_day"),
        prev_session.alias("previous_trading_day"),
    )


def rebalance_dates(prices: DataFrame) -> DataFrame:
    """Return the last trading day of every week, month and quarter, and its order fill date."""
    period_structs = [
        struct(
            lit(frequency).alias("frequency"), trunc("date", unit).alias("period_start")
        )
        for frequency, unit in _TRUNC_UNIT_BY_FREQUENCY.items()
    ]
    return (
        get_trading_days(prices)
        .withColumn("next_day", lead("date").over(_date_window()))
        .select("date", "next_day", inline(array(*period_structs)))
        .groupBy("frequency", "period_start")
        .agg(
            F.max("date").alias("rebalance_date"),
            max_by("next_day", "date").alias("fill_date"),
            count("*").cast("int").alias("n_trading_days"),
        )
    )


def periods(prices: DataFrame, frequency: str) -> DataFrame:
    """Return the periods of one frequency that have a trading day, with a 1-based ``period_no``.

    Positions selected on a period's ``rebalance_date`` are held from its ``fill_date`` (the next
    period's ``first_day``) until its ``end_date``, when the next rebalance fills.
    """
    period_window = Window.orderBy("period_start")
    return (
        prices.groupBy(period_start(frequency).alias("period_start"))
        .agg(F.min("date").alias("first_day"), F.max("date").alias("rebalance_date"))
        .withColumns(
            {
                "period_no": row_number().over(period_window),
                "fill_date": lead("first_day").over(period_window),
                "end_date": lead("first_day", 2).over(period_window),
            }
        )
    )


def period_start(frequency: str) -> Column:
    """Truncate ``date`` to the first calendar day of its week, month or quarter."""
    return trunc("date", _TRUNC_UNIT_BY_FREQUENCY[frequency])
