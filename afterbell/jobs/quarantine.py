"""Quarantine landed records that cannot be parsed into canonical rows, for manual review."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from afterbell.operators import landing
from afterbell.sources import vendor
from afterbell.store.warehouse import QUARANTINE, Warehouse


@dataclass(frozen=True)
class QuarantineResult:
    """The quarantined records and their published counts per dataset and failed check."""

    records: DataFrame
    counts: DataFrame


def quarantine_records(
    raw_by_dataset: Mapping[str, DataFrame], warehouse: Warehouse
) -> QuarantineResult:
    """Idempotently append records with an invalid ticker or date to the quarantine table."""
    table = warehouse[QUARANTINE]
    table.append_new(vendor.get_rejected_records(raw_by_dataset))
    records = table.read()
    counts = landing.count_failures(records)
    return QuarantineResult(
        records, warehouse.publish("quarantine_counts", counts, ("dataset", "check"))
    )
