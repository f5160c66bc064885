"""Deduplication and change detection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when


def latest_per_key(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, preserving its null values.

    Uses an aggregate rather than a window: partial aggregation runs before the shuffle, so even a
    heavily skewed key shuffles only one row per task.
    """
    latest_values = [
        max_by(name, order).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*latest_values).select(df.columns)


def classify_upserts(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Classify the upsert outcome of each incoming key as 'inserted', 'same' or 'restated'."""
    values = struct(*(name for name in incoming.columns if name not in key))
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted").when(old == new, "same").otherwise("restated")
    )
    return (
        incoming.select(*key, values.alias("new"))
        .join(stored.select(*key, values.alias("old")), list(key), "left")
        .select(*key, outcome.alias("outcome"))
    )
