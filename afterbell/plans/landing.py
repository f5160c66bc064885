"""Queries that parse and validate raw source data in the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.jobs.quarantine import quarantine_records
from afterbell.operators import landing
from afterbell.plans.common import create_warehouse
from afterbell.sources import exchange, lists, vendor
from afterbell.sources.tables import MarketData


def parse_vendor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vendor's raw and adjusted price records into canonical daily bars."""
    return vendor.PRICES.parse(MarketData(spark, data_dir).vendor_prices)


def parse_vendor_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse per-investor vendor records into three signed net-share columns per ticker and day."""
    return vendor.FLOWS.parse(MarketData(spark, data_dir).vendor_flows)


def parse_exchange_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse daily closes and volumes from the exchange's monthly responses."""
    return exchange.closes(MarketData(spark, data_dir).exchange_months)


def vendor_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine vendor records with an invalid ticker or date; return the quarantine table."""
    data = MarketData(spark, data_dir)
    return quarantine_records(data.vendor_records, create_warehouse(data)).records.drop(
        "fetched_at"
    )


def exchange_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each exchange response as valid, empty, rejected, malformed or schema-drifted."""
    return exchange.audit_payloads(MarketData(spark, data_dir).exchange_months)


def ticker_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker list's validation status and counts of valid and malformed tickers."""
    return lists.validate(MarketData(spark, data_dir).ticker_lists)


def flow_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor fetches that restated flows delivered by an earlier fetch."""
    return landing.flow_restatements(MarketData(spark, data_dir).vendor_flows)


def approx_landing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duplication per landing day: record count vs. approximate distinct ticker-days."""
    return landing.estimate_coverage(MarketData(spark, data_dir).vendor_records)
