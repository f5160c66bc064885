"""Plans that replay a full table through each streaming job, with restarts in between."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from afterbell.plans.common import create_warehouse
from afterbell.sources import vendor
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import FLOWS, LATEST_INDICATORS, PRICES
from afterbell.streaming.indicators import start_indicators
from afterbell.streaming.news import start_watch, get_story_counts
from afterbell.streaming.runner import replay
from afterbell.streaming.vendor import start_ingest


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream vendor price records into the prices table and return the final table."""
    data = MarketData(spark, data_dir)
    warehouse = create_warehouse(data)
    replay(
        data.vendor_prices,
        partial(start_ingest, dataset=vendor.PRICES, warehouse=warehouse),
    )
    return warehouse[PRICES].read()


def stream_flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream vendor investor records into the flows table and return the final table."""
    data = MarketData(spark, data_dir)
    warehouse = create_warehouse(data)
    replay(
        data.vendor_flows,
        partial(start_ingest, dataset=vendor.FLOWS, warehouse=warehouse),
    )
    return warehouse[FLOWS].read()


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bars out of order and return each ticker's latest indicators."""
    data = MarketData(spark, data_dir)
    warehouse = create_warehouse(data)
    replay(data.prices, partial(start_indicators, warehouse=warehouse))
    return warehouse[LATEST_INDICATORS].read()


def stream_news_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream headlines and return the polled, new and escalated counts per 30-minute window."""
    data = MarketData(spark, data_dir)
    warehouse = create_warehouse(data)
    replay(data.news, partial(start_watch, warehouse=warehouse))
    return get_story_counts(warehouse)
