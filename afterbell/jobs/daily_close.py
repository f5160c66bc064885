"""End-of-day job: run an incremental ingest, then build the report from the updated store."""

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from afterbell.execution import run_in_parallel
from afterbell.jobs.ingest import IngestSummary, ingest
from afterbell.jobs.report import Report, report_folder, write_report
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import REPORT_REGISTRY, Warehouse


@dataclass(frozen=True)
class DailyClose:
    """The day's ingest summary and report, plus the published summary rows for notifications."""

    ingested: IngestSummary
    report: Report
    summary: DataFrame


def _build_summary(report: Report, ingest_summary: IngestSummary) -> DataFrame:
    sections = report.sections
    section_dfs = [
        sections["top_movers"].select("side", "ticker", "ret_1"),
        sections["market_regime"].select(lit("regime"), "label", "median_ret_20"),
        sections["portfolio_totals"].select(
            lit("portfolio"), col("portfolio_id").cast("string"), "unrealized_pnl"
        ),
        ingest_summary.errors.select(
            lit("ingest_error"), concat_ws("/", "ticker", "dataset"), lit(None)
        ),
    ]
    summary = reduce(DataFrame.union, section_dfs).toDF("kind", "item", "value")
    return summary.select(lit(report.as_of).alias("report_date"), "*")


def run_daily_close(
    data: MarketData,
    warehouse: Warehouse,
    run_date: date,
    portfolio_id: int | None = None,
) -> DailyClose:
    """Run the job for ``run_date``. A failed ingest unit adds a summary alert instead of raising.

    Reports are keyed by trading day, so a run on a non-trading day only refreshes the latest one.
    """
    ingest_summary = ingest(data, warehouse, end=run_date)
    report = write_report(data, warehouse, run_date, portfolio_id)
    registry_entry = report.sections["market_regime"].select(
        col("as_of").alias("report_date"),
        col("label").alias("regime"),
        lit(report.markdown_path).alias("markdown_path"),
    )
    summary_name = f"{report_folder(report.as_of)}/summary"
    summary, _ = run_in_parallel(
        warehouse.spark,
        [
            partial(
                warehouse.publish,
                summary_name,
                _build_summary(report, ingest_summary),
                ("kind", "item"),
            ),
            partial(warehouse[REPORT_REGISTRY].upsert, registry_entry),
        ],
    )
    return DailyClose(ingest_summary, report, summary)
