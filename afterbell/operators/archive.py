"""The raw archive: every source's canonical rows, from which the store can be rebuilt."""

from collections.abc import Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    max_by,
    size,
    struct,
    when,
    year,
)

from afterbell import schemas
from afterbell.functions.numeric import or_zero
from afterbell.operators.keyed import latest_per_key
from afterbell.schemas import BAR_KEY

ARCHIVE_KEY = ("source", "dataset", *BAR_KEY)
# The datasets that a rebuild loads, and their value columns.
_VALUE_COLUMNS_BY_DATASET = {
    "prices": schemas.PRICE_VALUE_COLUMNS,
    "flows": schemas.FLOW_VALUE_COLUMNS,
}


def to_archive_rows(source: str, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union canonical datasets into the archive schema, filling missing columns with nulls."""
    aligned_dfs = (
        df.withColumns({"source": lit(source), "dataset": lit(name)}).to(
            schemas.ARCHIVE
        )
        for name, df in datasets.items()
    )
    return reduce(DataFrame.unionByName, aligned_dfs)


def deduplicate_export(export: DataFrame) -> DataFrame:
    """Deduplicate a flat archive export, keeping the latest row for each key."""
    return latest_per_key(export, ARCHIVE_KEY, "row_id").drop("row_id")


def resolve_source_precedence(archive: DataFrame) -> DataFrame:
    """Return one row per loadable dataset, ticker and date, from the source that sorts last.

    Values are never mixed across sources. The other dataset's columns are set to null.
    """
    value_columns = (
        when(col("dataset") == dataset, col("winner")[name]).alias(name)
        for dataset, column_names in _VALUE_COLUMNS_BY_DATASET.items()
        for name in column_names
    )
    preferred_row = max_by(
        struct("source", *chain(*_VALUE_COLUMNS_BY_DATASET.values())), "source"
    )
    return (
        archive.filter(col("dataset").isin(*_VALUE_COLUMNS_BY_DATASET))
        .groupBy("dataset", *BAR_KEY)
        .agg(preferred_row.alias("winner"))
        .select("dataset", *BAR_KEY, "winner.source", *value_columns)
    )


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Compute exact counts and the date range for each source and dataset.

    The distinct counts are hierarchical, so they are aggregated in stages, each on fewer rows.
    This avoids the expanded shuffle that multiple distinct aggregates would need.
    """
    ticker_stats = (
        archive.groupBy(*ARCHIVE_KEY)
        .count()
        .groupBy("source", "dataset", "ticker")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_keys"),
            size(collect_set(year("date"))).alias("n_years"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return (
        ticker_stats.groupBy("source", "dataset")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_keys").alias("n_keys"),
            count("*").alias("n_tickers"),
            F.sum("n_years").alias("n_partitions"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn("loadable", col("dataset").isin(*_VALUE_COLUMNS_BY_DATASET))
    )


def drift(
    resolved_archive: DataFrame, stored_datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile the store against the archive, per dataset, ticker and year.

    Counts the rows that a rebuild would leave unchanged, update or insert, and the rows missing
    from the archive, which a rebuild does not touch.
    """
    join_keys = ["dataset", *BAR_KEY]
    values = struct(*chain(*_VALUE_COLUMNS_BY_DATASET.values()))
    stored = col("kept")
    archived = col("archived")
    return (
        to_archive_rows("store", stored_datasets)
        .select(*join_keys, values.alias("kept"))
        .join(
            resolved_archive.select(*join_keys, values.alias("archived")),
            join_keys,
            "full",
        )
        .groupBy("dataset", "ticker", year("date").alias("year"))
        .agg(
            count_if(stored == archived).alias("n_confirmed"),
            count_if(stored != archived).alias("n_changed"),
            count_if(archived.isNull()).alias("n_unarchived"),
            count_if(stored.isNull()).alias("n_added"),
        )
    )


def summarize_merge(
    before: DataFrame, incoming: DataFrame, after: DataFrame
) -> DataFrame:
    """Compute merge statistics per source, dataset, year and ticker.

    Keys are unique in all three DataFrames, so row counts alone distinguish inserts from updates.
    """
    stages = {"before": before, "incoming": incoming, "after": after}
    tagged_dfs = (df.withColumn("stage", lit(stage)) for stage, df in stages.items())
    row_counts = {stage: count_if(col("stage") == stage) for stage in stages}
    n_added = row_counts["after"] - row_counts["before"]
    sum_columns = {"volume_sum": "volume", "foreign_sum": "foreign_net_shares"}
    is_after = col("stage") == "after"
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("source", "dataset", year("date").alias("year"), "ticker")
        .agg(
            row_counts["after"].alias("n_rows"),
            (row_counts["incoming"] - n_added).alias("n_replaced"),
            n_added.alias("n_added"),
            *(
                or_zero(F.sum(when(is_after, col(column)))).alias(name)
                for name, column in sum_columns.items()
            ),
        )
    )
