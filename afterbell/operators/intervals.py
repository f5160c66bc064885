"""Operations on inclusive date ranges from ``first_day`` to ``last_day``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
)

from afterbell.functions.instants import date_literal


def clip(ranges: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Clip ranges to ``start`` and ``end``, dropping empty ones. A null bound means unbounded."""
    return ranges.withColumns(
        {
            "first_day": greatest("first_day", date_literal(start)),
            "last_day": least("last_day", date_literal(end)),
        }
    ).filter(col("first_day") <= col("last_day"))


def _with_prior_max_end(ranges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the longest range per key and first day, adding the max end date of earlier ranges.

    Aggregating first limits each key to one row per calendar day, however many ranges it had.
    """
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_ranges = ranges.groupBy(*key, "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    return longest_ranges.withColumn("reach", F.max("last_day").over(preceding_window))


def merge(ranges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge overlapping, nested and adjacent ranges within each key."""
    is_run_start = coalesce(datediff("first_day", "reach") > 1, lit(True))
    key_window = Window.partitionBy(*key).orderBy("first_day")
    return (
        _with_prior_max_end(ranges, key)
        .withColumn("run", count_if(is_run_start).over(key_window))
        .groupBy(*key, "run")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("run")
    )


def find_uncovered_ranges(
    keys: DataFrame, ranges: DataFrame, start: date, end: date
) -> DataFrame:
    """For each row of ``keys``, find the gaps in its ranges between ``start`` and ``end``."""
    key = keys.columns
    after_end = date_add(date_literal(end), 1)
    # A sentinel range just past the end lets the trailing gap be detected like any other.
    sentinels = keys.withColumns({"first_day": after_end, "last_day": after_end})
    covered = (
        clip(ranges, start, end).join(keys, key, "left_semi").select(sentinels.columns)
    )
    return (
        _with_prior_max_end(covered.unionByName(sentinels), key)
        .select(
            *key,
            coalesce(date_add("reach", 1), date_literal(start)).alias("gap_start"),
            date_sub("first_day", 1).alias("gap_end"),
        )
        .withColumn("n_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("n_days") > 0)
    )
