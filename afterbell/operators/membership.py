"""Point-in-time index membership, used to avoid survivorship bias."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, year

from afterbell.functions.instants import date_literal
from afterbell.operators import calendar, intervals
from afterbell.sources.lists import INDEX_TYPE

_MEMBERSHIP_KEY = ["list_name", "ticker"]


def get_membership_intervals(
    lists: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return disjoint membership intervals within a period; ``still_member`` is as of ``end``."""
    memberships = lists.filter(col("list_type") == INDEX_TYPE).withColumnsRenamed(
        {"valid_from": "first_day", "valid_to": "last_day"}
    )
    last_member_day = F.max("last_day").over(Window.partitionBy(*_MEMBERSHIP_KEY))
    merged = intervals.merge(intervals.clip(memberships, start, end), _MEMBERSHIP_KEY)
    return merged.withColumn("still_member", last_member_day == date_literal(end))


def join_membership(bars: DataFrame, memberships: DataFrame) -> DataFrame:
    """Join each bar to every index that its ticker belonged to on that date.

    Including the year in the join key limits the range check to one year's intervals per bar.
    """
    years = explode(sequence(year("first_day"), year("last_day")))
    return (
        bars.withColumn("year", year("date"))
        .join(memberships.withColumn("year", years), ["ticker", "year"])
        .filter(col("date").between(col("first_day"), col("last_day")))
        .drop("year", "first_day", "last_day")
    )


def get_daily_members(prices: DataFrame, lists: DataFrame) -> DataFrame:
    """Apply :func:`join_membership` to the full history of ``prices``."""
    return join_membership(
        prices,
        get_membership_intervals(lists, *calendar.get_trading_date_range(prices)),
    )


def get_members_on(lists: DataFrame, index: str, day: date) -> DataFrame:
    """Return the tickers that belonged to ``index`` on ``day``."""
    memberships = get_membership_intervals(
        lists.filter(col("list_name") == index), day, day
    )
    return memberships.select("ticker").dropna()
