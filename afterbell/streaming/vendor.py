"""Streaming ingestion of vendor records into the prices or flows table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from afterbell.execution import run_in_parallel, materialize
from afterbell.operators.skew import lookup_join
from afterbell.schemas import BAR_KEY
from afterbell.sources import vendor
from afterbell.store.table import TableSpec
from afterbell.store.warehouse import (
    CANONICAL_SPECS,
    QUARANTINE,
    Warehouse,
    partition_by_month,
)
from afterbell.streaming.runner import Landing


def _upsert_batch(
    landed: DataFrame, dataset: vendor.Dataset, warehouse: Warehouse
) -> None:
    records = vendor.get_valid_records(landed)
    key_cols = list(BAR_KEY)
    spec = TableSpec(
        f"{dataset.name}_journal",
        records.schema,
        (*key_cols, "record_id"),
        partition_by_month(),
    )
    journal = warehouse[spec]
    journal.compact(dataset.live_records)
    appended = journal.append(records)
    changed_keys = appended.rows.select(key_cols).distinct()
    affected = lookup_join(
        appended.partitions,
        changed_keys,
        key_cols,
        spread_by=["record_id"],
        how="left_semi",
    )
    warehouse[CANONICAL_SPECS[dataset.name]].upsert(
        materialize(dataset.to_canonical(affected))
    )


def apply_batch(
    landed: DataFrame, dataset: vendor.Dataset, warehouse: Warehouse
) -> None:
    """Quarantine a batch's invalid records and upsert the rest into the canonical table.

    A fetch may span batches and records may arrive out of order, so one batch cannot determine a
    row's final value. Records are therefore appended to a journal, from which the affected
    (ticker, date) keys are reparsed. Periodic compaction drops superseded journal records.
    """
    rejected = vendor.get_rejected_records({dataset.name: landed})
    run_in_parallel(
        warehouse.spark,
        [
            partial(warehouse[QUARANTINE].append_new, rejected),
            partial(_upsert_batch, landed, dataset, warehouse),
        ],
    )


def start_ingest(
    landing: Landing, dataset: vendor.Dataset, warehouse: Warehouse
) -> StreamingQuery:
    """Start or resume the ingestion stream for one dataset."""
    name = f"vendor_{dataset.name}"
    records = landing.read(dataset.landed_schema, warehouse, name)
    process_batch = partial(apply_batch, dataset=dataset, warehouse=warehouse)
    return landing.start(records, process_batch, warehouse, name)
