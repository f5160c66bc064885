"""Rebuild the prices and flows tables from the raw archive."""

import logging
from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from afterbell import schemas
from afterbell.execution import run_in_parallel, materialize
from afterbell.files import Folder
from afterbell.operators import archive
from afterbell.sources.tables import read_raw_records
from afterbell.store.table import Table
from afterbell.store.warehouse import ARCHIVE, CANONICAL_SPECS, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RebuildSummary:
    """The written rows with their sources, and key counts (``found``) per source and dataset."""

    rows: DataFrame
    found: dict[tuple[str, str], int]

    @property
    def n_loaded(self) -> dict[str, int]:
        """Rows loaded per table; a key is counted once for each source that contains it."""
        counts = Counter()
        for (_, dataset), n_keys in self.found.items():
            if dataset in CANONICAL_SPECS:
                counts[CANONICAL_SPECS[dataset].name] += n_keys
        return dict(counts)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read the current rows of a flat ``*.parquet`` export or a warehouse's archive table.

    A location with no data is treated as an empty archive.
    """
    if location.rstrip("/").endswith(".parquet") and Folder(spark, location).has(""):
        return archive.deduplicate_export(
            read_raw_records(spark, location, schemas.ARCHIVE_EXPORT)
        )
    return Table(spark, location, ARCHIVE).read()


def rebuild(archive_location: str, warehouse: Warehouse) -> RebuildSummary:
    """Upsert the archive's rows into the store. Unknown datasets are skipped.

    Stored rows missing from the archive are kept, because the ingest log records them as fetched.
    To get a store containing only the archive's rows, rebuild into a new warehouse.
    """
    archive_df = read_archive(warehouse.spark, archive_location)
    partition_counts = archive_df.groupBy("source", "dataset").count()
    count_rows, resolved_df = run_in_parallel(
        warehouse.spark,
        [
            partition_counts.collect,
            partial(materialize, archive.resolve_source_precedence(archive_df)),
        ],
    )

    def load_dataset(dataset: str) -> None:
        spec = CANONICAL_SPECS[dataset]
        dataset_df = resolved_df.filter(col("dataset") == dataset)
        warehouse[spec].upsert(dataset_df.select(spec.schema.names))

    datasets_to_load = CANONICAL_SPECS.keys() & {row.dataset for row in count_rows}
    run_in_parallel(
        warehouse.spark,
        (partial(load_dataset, dataset) for dataset in datasets_to_load),
    )
    table_names = {dataset: spec.name for dataset, spec in CANONICAL_SPECS.items()}
    loaded_df = resolved_df.replace(table_names, subset="dataset").withColumnRenamed(
        "dataset", "table_name"
    )
    summary = RebuildSummary(
        loaded_df, {(source, dataset): count for source, dataset, count in count_rows}
    )
    log.info("rebuilt from %s: %s", sorted(summary.found), summary.n_loaded)
    return summary
