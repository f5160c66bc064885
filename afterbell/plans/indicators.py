"""Queries for indicators and features per ticker and day over the full history."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from afterbell.execution import repartition_for_compute
from afterbell.functions import indicators, series
from afterbell.jobs import ingest, research
from afterbell.market import INVESTOR_TYPES
from afterbell.operators import features
from afterbell.plans.common import INGEST_END, create_warehouse
from afterbell.schemas import BAR_KEY
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import Warehouse

_MAIN_FEATURES = (
    "close",
    "adj_close",
    "ret_1",
    "ret_20",
    "momentum_score",
    "drawdown",
    "sma60",
    "rsi14",
    "trust_streak",
    "inst_flow_strength",
)

STANDARD_REQUESTS = {
    "sma_10": ("sma", {"window": 10, "column": "adj_close"}),
    "ema_5": ("ema", {"window": 5, "column": "high"}),
    "rsi_6": ("rsi", {"window": 6}),
    "ret_10": ("returns", {"window": 10, "column": "close"}),
    "volume_z": ("volume_zscore", {"window": 20}),
    "range_pos": ("high_low_52w", {"window": 60}),
    "drawdown": ("drawdown_from_peak", {"column": "close"}),
    "trust_sum_20": ("flow_sum", {"investor": "trust", "window": 20}),
    "dealer_streak": ("flow_streak", {"investor": "dealer"}),
    "trust_vs_vol": ("flow_vs_volume", {"investor": "trust"}),
}


def _select_per_bar(bars: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return bars.select(
        *BAR_KEY, *(column.alias(name) for name, column in columns.items())
    )


def _load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_compute(MarketData(spark, data_dir).prices, "ticker")


def _load_bars_with_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    data = MarketData(spark, data_dir)
    return features.with_flows(data.prices, data.flows)


def simple_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar and 60-bar simple moving averages of the raw close."""
    columns = {f"sma{window}": indicators.sma(window) for window in (20, 60)}
    return _select_per_bar(_load_bars(spark, data_dir), columns)


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the raw close with spans 20 and 60."""
    columns = {f"ema{span}": indicators.ema(span) for span in (20, 60)}
    return _select_per_bar(_load_bars(spark, data_dir), columns)


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's 14-bar relative strength index of the raw close."""
    return _select_per_bar(_load_bars(spark, data_dir), {"rsi14": indicators.rsi(14)})


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns on the adjusted close over 1, 5, 20, 60 and 120 bars."""
    columns = {
        f"ret_{window}": indicators.returns(window) for window in (1, 5, 20, 60, 120)
    }
    return _select_per_bar(_load_bars(spark, data_dir), columns)


def volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each bar's volume over a rolling 60-bar window."""
    return _select_per_bar(
        _load_bars(spark, data_dir), {"volume_z": indicators.volume_zscore(60)}
    )


def range_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 252-bar high and low close, and the close's position in that range."""
    close = col("close")
    low, high = series.rolling_min_max(close, 252)
    bars_with_range = _load_bars(spark, data_dir).withColumns(
        {"high_252": high, "low_252": low}
    )
    position = indicators.position_in_range(close, col("low_252"), col("high_252"))
    return bars_with_range.select(
        *BAR_KEY, "high_252", "low_252", position.alias("range_pos")
    )


def drawdown_from_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running peak of the adjusted close and the drawdown from it."""
    columns = {
        "peak": indicators.running_max(),
        "drawdown": indicators.drawdown_from_peak(),
    }
    return _select_per_bar(_load_bars(spark, data_dir), columns)


def ytd_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted-close return since the year's first priced bar, with its base date."""
    columns = {
        "base_date": indicators.first_value_of_year("date"),
        "ret_ytd": indicators.ytd_return(),
    }
    return _select_per_bar(_load_bars(spark, data_dir), columns)


def flow_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling five-bar sum of net shares for each investor type."""
    columns = {
        f"{investor}_sum_5": indicators.flow_sum(investor, 5)
        for investor in INVESTOR_TYPES
    }
    return _select_per_bar(_load_bars_with_flows(spark, data_dir), columns)


def flow_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed length of each investor type's current buying or selling streak."""
    columns = {
        f"{investor}_streak": indicators.flow_streak(investor)
        for investor in INVESTOR_TYPES
    }
    return _select_per_bar(_load_bars_with_flows(spark, data_dir), columns)


def flow_vs_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investor type's net shares as a fraction of daily volume."""
    columns = {
        f"{investor}_vs_vol": indicators.flow_vs_volume(investor)
        for investor in INVESTOR_TYPES
    }
    return _select_per_bar(_load_bars_with_flows(spark, data_dir), columns)


def indicators_by_name(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[str, tuple[str, Mapping[str, Any]]] = STANDARD_REQUESTS,
) -> DataFrame:
    """Compute registered indicators, each requested by name and parameters."""
    return _load_bars_with_flows(spark, data_dir).select(
        *BAR_KEY, *indicators.build_indicator_columns(requests)
    )


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-bar feature table and return it."""
    return research.publish_feature_panel(create_warehouse(MarketData(spark, data_dir)))


def dividend_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write prices adjusted for cash and stock dividends; return each bar's factor and closes."""
    data = MarketData(spark, data_dir)
    adjusted = research.publish_adjusted_prices(data.dividends, create_warehouse(data))
    return adjusted.select(*BAR_KEY, "close", "adj_factor", "adj_close")


def feature_store_refresh(
    spark: SparkSession, data_dir: str, end: date = INGEST_END
) -> DataFrame:
    """Publish dividend-adjusted features, ingest new bars, refresh and return the main features.

    The table is read back through a new ``Warehouse`` instance, as a downstream job would read it.
    ``is_new`` flags the bars added by the ingest.
    """
    data = MarketData(spark, data_dir)
    warehouse = create_warehouse(data)
    research.refresh_feature_store(data.dividends, warehouse)
    summary = ingest.ingest(data, warehouse, end=end, validate=False)
    research.refresh_feature_store(data.dividends, warehouse)

    published = Warehouse(spark, warehouse.root.path).read("adjusted_features")
    existing_keys = data.prices.select(*BAR_KEY, lit(False).alias("is_new"))
    flagged = ingest.mark_new_bars(published, existing_keys, summary.units)
    return flagged.select(*BAR_KEY, "is_new", *_MAIN_FEATURES)
