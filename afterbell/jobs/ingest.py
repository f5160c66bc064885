"""Ingest job: load landed vendor records into the raw archive, canonical tables and ingest log.

A fetch unit is one (ticker, dataset) pair. All units are planned, parsed and written in one batch.
The ingest log is written last and is the only checkpoint, so a run that fails before that point
can simply be rerun: the upserts are idempotent.

Valid tickers have four digits, so there are at most 20,000 units, few enough to broadcast.
"""

import logging
import random
import statistics
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    current_timestamp,
    format_string,
    isnull,
    lit,
    trunc,
    when,
)

from afterbell.execution import run_in_parallel, materialize
from afterbell.jobs.landing_index import LandingIndex
from afterbell.operators import archive, coverage, reconciliation
from afterbell.operators.coverage import FETCH_KEY
from afterbell.operators.keyed import latest_per_key
from afterbell.schemas import BAR_KEY, empty_df
from afterbell.sources import lists, vendor
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import (
    ARCHIVE,
    CANONICAL_SPECS,
    INGEST_LOG,
    LATEST_BARS,
    PRICES,
    Warehouse,
)

DEFAULT_HISTORY = timedelta(days=5 * 365)
VALIDATION_SAMPLE = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The result of reconciling the latest closes against exchange data."""

    closes: DataFrame
    n_checked: int
    n_mismatches: int

    @property
    def mismatches(self) -> DataFrame:
        """Return the tickers whose close differs from, or is missing in, the exchange data."""
        return self.closes.filter(col("status").isin(*reconciliation.MISMATCH_STATUSES))


@dataclass(frozen=True)
class FetchResult:
    """Fetched data ready to write: each unit's status and the canonical rows by dataset."""

    units: DataFrame
    rows: dict[str, DataFrame]


@dataclass(frozen=True)
class IngestSummary:
    """Summary of an ingest run. ``units`` has one row per ticker and dataset."""

    units: DataFrame
    n_rows: dict[str, int]
    n_skipped: int
    n_errors: int
    validation: ValidationResult | None

    @property
    def errors(self) -> DataFrame:
        """Return the failed units with their error messages."""
        return self.units.filter(col("status") == "error")

    def __str__(self) -> str:
        parts = [f"{count} {dataset} rows" for dataset, count in self.n_rows.items()]
        parts += [f"{self.n_skipped} units up to date", f"{self.n_errors} failed"]
        if validation := self.validation:
            parts.append(
                f"{validation.n_mismatches} of {validation.n_checked} checked closes mismatch"
            )
        return ", ".join(parts)


def _assign_unit_status(plan: DataFrame, landings: Sequence[LandingIndex]) -> DataFrame:
    """Assign each planned unit a status of skipped, error or ok.

    A single record without a valid date fails the unit, because its data can no longer be trusted.
    """
    first_invalid_records = (
        reduce(DataFrame.union, (landing.faults() for landing in landings))
        .groupBy(*FETCH_KEY)
        .agg(F.min("record_id").alias("fault"))
    )
    is_failed = ~col("skipped") & col("fault").isNotNull()
    error_message = format_string("record %d has no valid date", "fault")
    return plan.join(broadcast(first_invalid_records), FETCH_KEY, "left").select(
        *FETCH_KEY,
        when(col("skipped"), "skipped")
        .when(is_failed, "error")
        .otherwise("ok")
        .alias("status"),
        col("fetch_start").alias("start_date"),
        col("fetch_end").alias("end_date"),
        when(is_failed, error_message).otherwise("").alias("message"),
    )


def _select_incremental_rows(
    landing: LandingIndex, units: DataFrame, end: date
) -> DataFrame:
    """Return the canonical rows for a dataset's ok units, from each unit's start date to ``end``.

    Most tickers share a start date. The scan filters on that date and includes earlier rows only
    for tickers that need a backfill, so one new ticker does not reload every ticker's history.
    ISO dates sort lexicographically, so they can be compared as strings.
    """
    dataset = landing.dataset
    pending_units = units.filter(
        (col("dataset") == dataset.name) & (col("status") == "ok")
    )
    pending_units = pending_units.select("ticker", "start_date")
    if not (start_dates := dict(pending_units.collect())):
        return empty_df(units.sparkSession, CANONICAL_SPECS[dataset.name].schema)
    min_start = min(start_dates.values())
    common_start = statistics.mode(start_dates.values())
    needs_backfill = col("stock_id").isin(
        [ticker for ticker in start_dates if start_dates[ticker] < common_start]
    )
    raw_records = (
        landing.records(min_start, end)
        .filter(col("date").between(min_start.isoformat(), end.isoformat()))
        .filter((col("date") >= common_start.isoformat()) | needs_backfill)
    )
    records = vendor.get_valid_records(raw_records).join(
        broadcast(pending_units), "ticker"
    )
    return materialize(
        dataset.to_canonical(records.filter(col("date") >= col("start_date")))
    )


def fetch(
    data: MarketData,
    warehouse: Warehouse,
    start: date,
    end: date,
    *,
    tickers: DataFrame | None = None,
    force: bool = False,
) -> FetchResult:
    """Plan the units for ``tickers`` (default: the universe) and parse their pending records."""
    if start > end:
        raise ValueError(f"the start {start} lies after the end {end}")
    if tickers is None:
        tickers = lists.get_list_members(data.ticker_lists, lists.UNIVERSE)
    spark = warehouse.spark
    log_rows = warehouse[INGEST_LOG].read()
    plan = materialize(
        coverage.build_fetch_plan(tickers, log_rows, start, end, force=force)
    )

    def load_landing_index(dataset: vendor.Dataset) -> LandingIndex:
        landing = LandingIndex(data, dataset, warehouse)
        if not plan.filter(
            (col("dataset") == dataset.name) & ~col("skipped")
        ).isEmpty():
            landing.refresh()
        return landing

    landings = run_in_parallel(
        spark, (partial(load_landing_index, dataset) for dataset in vendor.DATASETS)
    )
    units = materialize(_assign_unit_status(plan, landings))
    parsed = run_in_parallel(
        spark,
        (
            partial(_select_incremental_rows, landing, units, end)
            for landing in landings
        ),
    )
    rows = {
        dataset.name: df for dataset, df in zip(vendor.DATASETS, parsed, strict=True)
    }
    key_dfs = (
        df.select("ticker", lit(name).alias("dataset")) for name, df in rows.items()
    )
    row_counts = (
        reduce(DataFrame.union, key_dfs)
        .groupBy(*FETCH_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    units_with_counts = units.join(broadcast(row_counts), FETCH_KEY, "left").fillna(
        0, "n_rows"
    )
    return FetchResult(materialize(units_with_counts), rows)


def upsert_fetched_rows(fetched: FetchResult, warehouse: Warehouse) -> dict[str, int]:
    """Upsert the rows into the archive and canonical tables, and return row counts by dataset.

    Parsing ends with an aggregation by ticker and date, so the keys are already unique.
    """
    writes = [(CANONICAL_SPECS[name], rows) for name, rows in fetched.rows.items()]
    writes.append((ARCHIVE, archive.to_archive_rows(vendor.SOURCE_NAME, fetched.rows)))
    upserts = (
        partial(warehouse[spec].upsert, rows, unique=True) for spec, rows in writes
    )
    *row_counts, _ = run_in_parallel(warehouse.spark, upserts)
    return dict(zip(fetched.rows, row_counts, strict=True))


def log_units(fetched: FetchResult, warehouse: Warehouse) -> None:
    """Write non-skipped units to the ingest log, advancing the watermarks of successful ones."""
    entries = fetched.units.filter(col("status") != "skipped").withColumns(
        {
            "source": lit(vendor.SOURCE_NAME),
            "rows": col("n_rows").cast("int"),
            "fetched_at": current_timestamp(),
        }
    )
    warehouse[INGEST_LOG].upsert(entries.select(INGEST_LOG.schema.names))


def validate_closes(
    prices: DataFrame,
    payloads: DataFrame,
    sample: int | None = VALIDATION_SAMPLE,
    seed: int | None = None,
) -> ValidationResult:
    """Reconcile the latest closes of ``sample`` random tickers, or of all tickers if it is None."""
    if sample is not None:
        seed = random.getrandbits(31) if seed is None else seed
        is_sampled = col("ticker").isin(
            reconciliation.sample_tickers(prices, sample, seed)
        )
        prices = prices.filter(is_sampled)
        payloads = payloads.filter(is_sampled)
    closes = materialize(reconciliation.reconcile_latest_closes(prices, payloads))
    status = col("status")
    counts = closes.agg(
        count_if(status != "unchecked"),
        count_if(status.isin(*reconciliation.MISMATCH_STATUSES)),
    )
    return ValidationResult(closes, *counts.first())


def latest_bars(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh and return the table holding each stored ticker's latest close.

    Only month partitions written by any job since the last call are read. The first call reads
    all partitions.
    """
    table = warehouse[LATEST_BARS]
    existing_bars = table.read()
    changes = warehouse[PRICES].changes_since(
        existing_bars.agg(F.max("prices_version")).first()[0] or 0
    )
    in_unchanged_month = (
        trunc("date", "month").cast("string").isin([month for _, month in changes.kept])
    )
    unchanged_bars = existing_bars.filter(in_unchanged_month).drop("prices_version")
    bars = unchanged_bars.union(changes.rows.select(unchanged_bars.columns))
    latest = latest_per_key(bars, ["ticker"], "date")
    return table.replace(
        latest.withColumn("prices_version", lit(changes.version).cast("long"))
    )


def ingest(
    data: MarketData,
    warehouse: Warehouse,
    *,
    end: date,
    start: date | None = None,
    tickers: DataFrame | None = None,
    force: bool = False,
    validate: bool = True,
) -> IngestSummary:
    """Load data into the warehouse up to ``end``. A failed unit is logged and does not block others.

    ``start`` defaults to five years before ``end``. ``force`` ignores the ingest log's watermarks.
    ``validate`` reconciles a sample of all stored tickers, including stale and delisted ones.
    """
    start = start or end - DEFAULT_HISTORY
    fetched = fetch(data, warehouse, start, end, tickers=tickers, force=force)
    n_rows = upsert_fetched_rows(fetched, warehouse)
    status_counts = (
        count_if(col("status") == status) for status in ("skipped", "error")
    )

    def run_validation() -> ValidationResult | None:
        return (
            validate_closes(latest_bars(warehouse), data.exchange_months)
            if validate
            else None
        )

    final_tasks = [
        partial(log_units, fetched, warehouse),
        fetched.units.agg(*status_counts).first,
        run_validation,
    ]
    _, (n_skipped, n_errors), validation = run_in_parallel(warehouse.spark, final_tasks)
    summary = IngestSummary(fetched.units, n_rows, n_skipped, n_errors, validation)
    log.info("ingest to %s: %s", end, summary)
    return summary


def mark_new_bars(
    bars: DataFrame, existing_keys: DataFrame, units: DataFrame
) -> DataFrame:
    """Add an ``is_new`` flag to ``bars`` that is true for keys not in ``existing_keys``.

    ``bars`` holds the stored rows after ingesting ``units``. ``existing_keys`` holds the keys from
    before that ingest, with ``is_new`` set to false. A ticker's bars match one-to-one before its
    earliest fetched or duplicated date, so only rows from that date onward are shuffled for the
    join. Keys containing a null never match and are flagged as new.
    """
    fetched_units = units.filter(
        (col("dataset") == vendor.PRICES.name) & (col("n_rows") > 0)
    )
    duplicate_keys = (
        existing_keys.groupBy(*BAR_KEY).count().filter(col("count") > 1).drop("count")
    )
    candidate_dates = duplicate_keys.union(fetched_units.select("ticker", "start_date"))
    cutoffs = broadcast(
        materialize(candidate_dates.groupBy("ticker").agg(F.min("date").alias("since")))
    )
    needs_lookup = coalesce(col("date") >= col("since"), lit(False))

    bars_with_cutoff = bars.join(cutoffs, "ticker", "left")
    lookup_keys = (
        existing_keys.join(cutoffs, "ticker").filter(needs_lookup).drop("since")
    )
    later_bars = (
        bars_with_cutoff.filter(needs_lookup)
        .join(lookup_keys, list(BAR_KEY), "left")
        .fillna(True, "is_new")
    )
    earlier_bars = bars_with_cutoff.filter(~needs_lookup).withColumn(
        "is_new", isnull("ticker") | isnull("date")
    )
    return earlier_bars.unionByName(later_bars).drop("since")
