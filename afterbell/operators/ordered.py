"""Running aggregates over ordered groups that may be too large for one task.

A window function processes a whole group in one task. That is fine for bars, which are bounded by
the calendar, but trades per run and ticker, and refetches per day, are unbounded. Oversized groups
are split into consecutive segments. Each segment is scanned independently and then merged with the
totals of the preceding segments, so the result is exact. Small groups only add the cost of a count.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    product,
    spark_partition_id,
)

from afterbell.execution import broadcast_if_small, materialize, get_shuffle_partitions

MAX_GROUP_ROWS = 200_000
_SEGMENT_COL = "_segment"
_UNSPLIT_SEGMENT = -1


@dataclass(frozen=True)
class MergeableAggregate:
    """An associative aggregate and a function that merges two partial results in scan order."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, operator.add)
PRODUCT = MergeableAggregate(product, operator.mul)
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


def _preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in groups with non-null keys and a strict order within each group."""

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    segmented: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        *,
        census: DataFrame | None = None,
        max_group_rows: int = MAX_GROUP_ROWS,
    ) -> Self:
        """Find oversized groups and split them into segments of about ``max_group_rows`` rows.

        ``census`` is a cheaper DataFrame for estimating group sizes, such as the input before
        deduplication. It only affects which groups are split, never the result.
        """
        group_sizes = (df if census is None else census).groupBy(*key).count()
        large_groups = group_sizes.filter(col("count") > max_group_rows)
        (large_row_count,) = large_groups.agg(F.sum("count")).first()
        if large_row_count is None:
            return cls(df, key, order, segmented=False)

        large_keys = broadcast_if_small(large_groups.select(*key))
        num_partitions = get_shuffle_partitions(df.sparkSession)
        range_partitioned = df.join(
            large_keys, list(key), "left_semi"
        ).repartitionByRange(
            min(math.ceil(large_row_count / max_group_rows), 4 * num_partitions),
            *key,
            *order,
        )
        # Range boundaries vary between evaluations, so materialize to keep segment IDs stable.
        split_df = materialize(
            range_partitioned.withColumn(_SEGMENT_COL, spark_partition_id())
        )
        unsplit_df = df.join(large_keys, list(key), "left_anti").withColumn(
            _SEGMENT_COL, lit(_UNSPLIT_SEGMENT)
        )
        return cls(unsplit_df.unionByName(split_df), key, order, segmented=True)

    def with_columns(self, **columns: Column) -> Self:
        """Add columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns))

    def preceding(self, name: str, agg: MergeableAggregate, value: Column) -> Self:
        """Add ``agg`` of ``value`` over the group's preceding rows; null on its first row."""
        return self._scan(name, agg, value, asc)

    def following(self, name: str, agg: MergeableAggregate, value: Column) -> Self:
        """Add ``agg`` of ``value`` over the group's following rows; null on its last row."""
        return self._scan(name, agg, value, desc)

    def _scan(
        self,
        name: str,
        agg: MergeableAggregate,
        value: Column,
        direction: Callable[[str], Column],
    ) -> Self:
        partition_cols = [*self.key, _SEGMENT_COL] if self.segmented else list(self.key)
        local_agg = agg.aggregate(value).over(
            _preceding_rows_window(partition_cols, list(map(direction, self.order)))
        )
        scanned = self.rows.withColumn(name, local_agg)
        if not self.segmented:
            return replace(self, rows=scanned)

        prior_segments_window = _preceding_rows_window(
            self.key, [direction(_SEGMENT_COL)]
        )
        prefix_totals = (
            self.rows.filter(col(_SEGMENT_COL) != _UNSPLIT_SEGMENT)
            .groupBy(*partition_cols)
            .agg(agg.aggregate(value).alias("_total"))
            .select(
                *partition_cols,
                agg.aggregate(col("_total"))
                .over(prior_segments_window)
                .alias("_carry"),
            )
        )
        merged_agg = coalesce(agg.merge(col("_carry"), col(name)), name, "_carry")
        joined = scanned.join(broadcast_if_small(prefix_totals), partition_cols, "left")
        return replace(self, rows=joined.withColumn(name, merged_agg).drop("_carry"))
