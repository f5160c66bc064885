"""Timestamp-to-date conversion and bucketing, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

from afterbell.market import CLOSING_TIME_UTC, UTC_OFFSET

_DAY = timedelta(days=1)


def date_literal(day: date | None) -> Column:
    """Return a literal of type date, even when ``day`` is None."""
    return lit(day).cast("date")


def utc_day(timestamp: Column | str, offset: timedelta = timedelta(0)) -> Column:
    """Return the UTC date of ``timestamp + offset``."""
    seconds = unix_seconds(timestamp) + offset.total_seconds()
    return date_from_unix_date(floor(seconds / _DAY.total_seconds()).cast("int"))


def utc_month_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC month."""
    first_day = unix_date(trunc(utc_day(timestamp), "month"))
    return timestamp_seconds(first_day.cast("long") * int(_DAY.total_seconds()))


def exchange_day(timestamp: Column | str) -> Column:
    """Return the date of ``timestamp`` in the exchange's time zone."""
    return utc_day(timestamp, UTC_OFFSET)


def next_closing_day(timestamp: Column | str) -> Column:
    """Return the first calendar date whose market close is strictly after ``timestamp``."""
    return utc_day(timestamp, _DAY - CLOSING_TIME_UTC)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned bucket of length ``duration``."""
    seconds = int(duration.total_seconds())
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)
