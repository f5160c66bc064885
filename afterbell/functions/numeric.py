"""Arithmetic helpers that yield null instead of an error, infinity or NaN."""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, lit, nullif, try_divide, when

from afterbell.market import BOARD_LOT

# Differences this small between prices or their means are floating-point noise.
FLOAT_TOLERANCE = 1e-9


def total(*terms: Column) -> Column:
    """Return the row-wise sum of ``terms``."""
    return reduce(add, terms)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def null_if_zero(value: Column | str) -> Column:
    """Replace 0 with null, since vendors report a missing price or volume as 0."""
    return nullif(value, lit(0))


def all_positive(*values: Column) -> Column:
    """Return true if every value is positive, and false or null otherwise."""
    return reduce(and_, (value > 0 for value in values))


def pct_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if ``base`` is 0."""
    return try_divide(value, base) - 1


def exceeds(value: Column, threshold: Column) -> Column:
    """Return whether ``value`` exceeds ``threshold`` by more than ``FLOAT_TOLERANCE``."""
    return value - threshold > FLOAT_TOLERANCE


def count_true(*conditions: Column) -> Column:
    """Count the conditions that are true in each row."""
    return total(*(when(condition, 1).otherwise(0) for condition in conditions))


def mean_of_present(*values: Column) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    non_null_count = count_true(*(value.isNotNull() for value in values))
    return try_divide(total(*map(or_zero, values)), non_null_count)


def shares_to_lots(shares: Column) -> Column:
    """Convert shares to a signed, possibly fractional number of board lots."""
    return shares / BOARD_LOT


def thousands_to_shares(thousands: Column) -> Column:
    """Convert a count in thousands to whole shares, rounding half to even."""
    return bround(thousands * 1000).cast("long")
