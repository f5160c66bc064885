"""Queries that load the raw archive and the warehouse tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from afterbell.execution import run_in_parallel, materialize
from afterbell.jobs import ingest, positions, rebuild, repair
from afterbell.operators import archive, keyed
from afterbell.plans.common import HISTORY_START, INGEST_END, create_warehouse
from afterbell.schemas import BAR_KEY, FLOW_VALUE_COLUMNS, PRICE_VALUE_COLUMNS
from afterbell.sources import vendor
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import (
    ARCHIVE,
    FLOWS,
    INGEST_LOG,
    POSITIONS,
    PRICES,
    Warehouse,
)


def ingest_incremental(
    spark: SparkSession, data_dir: str, end: date = INGEST_END
) -> DataFrame:
    """Incrementally ingest the universe; return the status of each ticker and dataset."""
    data = MarketData(spark, data_dir)
    summary = ingest.ingest(data, create_warehouse(data), end=end)
    return summary.units.select("ticker", "dataset", "status", "start_date", "n_rows")


def ingest_forced_backfill(
    spark: SparkSession, data_dir: str, end: date = INGEST_END
) -> DataFrame:
    """Re-ingest the universe's full history; return stored prices full-outer-joined to flows."""
    data = MarketData(spark, data_dir)
    warehouse = create_warehouse(data)
    ingest.ingest(
        data, warehouse, start=HISTORY_START, end=end, force=True, validate=False
    )
    prices = warehouse[PRICES].read().withColumn("has_price", lit(True))
    flows = warehouse[FLOWS].read().withColumn("has_flow", lit(True))
    return (
        prices.join(flows, list(BAR_KEY), "full")
        .fillna(False, ["has_price", "has_flow"])
        .select(
            *BAR_KEY, "has_price", "has_flow", *PRICE_VALUE_COLUMNS, *FLOW_VALUE_COLUMNS
        )
    )


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, end: date = INGEST_END
) -> DataFrame:
    """Simulate crash recovery: backfill to the prior year end, then to ``end``; return the log.

    The first run is interrupted at the worst-case point, after its rows are upserted but before
    the ingest log is written. Subsequent runs rely only on persisted state.
    """
    data = MarketData(spark, data_dir)
    year_end = date(end.year - 1, 12, 31)
    interrupted_warehouse = create_warehouse(data)
    ingest.upsert_fetched_rows(
        ingest.fetch(data, interrupted_warehouse, HISTORY_START, year_end),
        interrupted_warehouse,
    )

    reopened_warehouse = Warehouse(spark, interrupted_warehouse.root.path, seed=data)
    for run_end in (year_end, end):
        ingest.ingest(
            data, reopened_warehouse, start=HISTORY_START, end=run_end, validate=False
        )
    log = reopened_warehouse[INGEST_LOG].read()
    return log.select(
        *INGEST_LOG.key, col("rows").cast("long").alias("n_rows"), "status"
    )


def rebuild_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild prices and flows from the archive; return each row with its selected source."""
    warehouse = create_warehouse(MarketData(spark, data_dir), seeded=False)
    return rebuild.rebuild(f"{data_dir}/raw_archive.parquet", warehouse).rows


def archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all vendor rows into the archive; summarize by source, dataset, year and ticker."""
    data = MarketData(spark, data_dir)
    table = create_warehouse(data, seeded=False)[ARCHIVE]
    parsed = {
        dataset.name: dataset.parse(data.vendor_records[dataset.name])
        for dataset in vendor.DATASETS
    }
    existing, incoming = run_in_parallel(
        spark,
        [
            partial(table.replace, archive.deduplicate_export(data.raw_archive)),
            partial(materialize, archive.to_archive_rows(vendor.SOURCE_NAME, parsed)),
        ],
    )
    table.upsert(incoming)
    return archive.summarize_merge(existing, incoming, table.read())


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived sources and datasets, their coverage and whether a rebuild loads them."""
    return archive.summarize_archive(MarketData(spark, data_dir).raw_archive)


def rebuild_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a rebuild: count the rows it would confirm, update, leave untouched and insert."""
    data = MarketData(spark, data_dir)
    resolved_rows = archive.resolve_source_precedence(
        archive.deduplicate_export(data.raw_archive)
    )
    return archive.drift(resolved_rows, {"prices": data.prices, "flows": data.flows})


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all vendor bars; return the stored table with each row's upsert outcome."""
    data = MarketData(spark, data_dir)
    table = create_warehouse(data)[PRICES]
    incoming = materialize(vendor.PRICES.parse(data.vendor_prices))
    outcomes = keyed.classify_upserts(table.read(), incoming, BAR_KEY)
    table.upsert(incoming)
    return table.read().join(outcomes, list(BAR_KEY), "left").fillna("kept", "outcome")


def price_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in stored prices from exchange data; return each gap with its outcome."""
    data = MarketData(spark, data_dir)
    return repair.repair_prices(data.exchange_months, create_warehouse(data)).holes


def positions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdings files that have no invalid rows; return the positions table."""
    data = MarketData(spark, data_dir)
    warehouse = create_warehouse(data)
    positions.load_positions(data.holdings, warehouse)
    return warehouse[POSITIONS].read()
