"""Market-wide and index-level queries over the full history."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.jobs import research
from afterbell.operators import breadth, membership
from afterbell.plans.common import create_warehouse
from afterbell.sources import lists
from afterbell.sources.tables import MarketData


def regime_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the universe's market regime on each trading day, for use as a strategy filter."""
    data = MarketData(spark, data_dir)
    return breadth.compute_regime_history(
        data.prices, lists.get_list_members(data.ticker_lists, lists.UNIVERSE)
    )


def index_members_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars for each index's point-in-time members, flagging current members."""
    data = MarketData(spark, data_dir)
    members = membership.get_daily_members(data.prices, data.ticker_lists)
    return members.select("list_name", "ticker", "date", "close", "still_member")


def index_advance_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's daily advancers, decliners and advance-decline line."""
    data = MarketData(spark, data_dir)
    return breadth.compute_advance_decline(data.prices, data.ticker_lists)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate cross-sectional quantiles of daily returns for each date."""
    return breadth.compute_return_quantiles(MarketData(spark, data_dir).prices)


def monthly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the momentum and oversold picks for each month end."""
    data = MarketData(spark, data_dir)
    universe = lists.get_list_members(data.ticker_lists, lists.UNIVERSE)
    return research.publish_monthly_review(universe, create_warehouse(data))
