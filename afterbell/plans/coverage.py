"""Queries for the trading calendar and for the completeness and accuracy of stored data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.jobs import ingest
from afterbell.operators import calendar, coverage, dividends, reconciliation
from afterbell.plans.common import HISTORY_START, INGEST_END, REPORT_DATE
from afterbell.sources import lists
from afterbell.sources.tables import MarketData


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar day in the price history with its latest and previous trading day."""
    return calendar.build_daily_calendar(MarketData(spark, data_dir).prices)


def rebalance_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly, monthly and quarterly signal dates with their order fill dates."""
    return calendar.rebalance_dates(MarketData(spark, data_dir).prices)


def fetch_plan(
    spark: SparkSession, data_dir: str, end: date = INGEST_END, force: bool = False
) -> DataFrame:
    """Return the date range the next ingest would fetch for each universe ticker and dataset."""
    data = MarketData(spark, data_dir)
    universe = lists.get_list_members(data.ticker_lists, lists.UNIVERSE)
    start = end - ingest.DEFAULT_HISTORY
    return coverage.build_fetch_plan(universe, data.ingest_log, start, end, force=force)


def missing_fetch_ranges(
    spark: SparkSession, data_dir: str, end: date = INGEST_END
) -> DataFrame:
    """Return the universe's unfetched date ranges, including gaps before the high-water marks."""
    data = MarketData(spark, data_dir)
    universe = lists.get_list_members(data.ticker_lists, lists.UNIVERSE)
    return coverage.find_missing_ranges(universe, data.ingest_log, HISTORY_START, end)


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark of successful ingests per source, dataset and ticker."""
    return coverage.ingest_status(MarketData(spark, data_dir).ingest_log)


def data_health(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Report each dataset's freshness as of the last trading day on or before ``on``."""
    data = MarketData(spark, data_dir)
    return coverage.data_health(
        data.ingest_log, calendar.last_trading_day(data.prices, on)
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive trading days on which a listed ticker is missing prices or flows."""
    data = MarketData(spark, data_dir)
    return coverage.find_calendar_gaps(data.prices, data.flows)


def latest_close_validation(
    spark: SparkSession, data_dir: str, sample: int | None = None
) -> DataFrame:
    """Validate the latest stored close against the exchange, for all tickers or a random sample."""
    data = MarketData(spark, data_dir)
    return ingest.validate_closes(data.prices, data.exchange_months, sample).closes


def close_reconciliation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored closes with the exchange's for every ticker and month it covers."""
    data = MarketData(spark, data_dir)
    return reconciliation.reconcile_by_month(data.prices, data.exchange_months)


def adjusted_close_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which the change in stored adjusted close is inconsistent with dividends."""
    data = MarketData(spark, data_dir)
    return dividends.find_adjustment_mismatches(data.prices, data.dividends)


def exchange_month_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly requests needed to reconcile all stored prices, and which have landed."""
    data = MarketData(spark, data_dir)
    return reconciliation.build_month_requests(data.prices, data.exchange_months)
