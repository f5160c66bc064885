"""Queries over the trade ledgers of strategy runs, using the bundled transaction cost rates."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.config import load_costs
from afterbell.jobs import research
from afterbell.market import RISK_FREE_RATE
from afterbell.operators import equity, ledger
from afterbell.operators.calendar import TradingDayIndex
from afterbell.plans.common import create_warehouse
from afterbell.sources.tables import MarketData


def trade_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's brokerage, tax, slippage, cash flow and settlement date."""
    data = MarketData(spark, data_dir)
    return ledger.trade_costs(data.trades, TradingDayIndex(data.prices), load_costs())


def run_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cash, market value and equity for every trading day it spans."""
    data = MarketData(spark, data_dir)
    return equity.equity_curves(data.trades, data.prices, load_costs())


def run_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's trades into flat-to-flat round trips, with P&L net of costs."""
    return ledger.round_trips(MarketData(spark, data_dir).trades, load_costs()).drop(
        "traded"
    )


def run_performance_metrics(
    spark: SparkSession, data_dir: str, risk_free_rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Write and return each run's CAGR, Sharpe ratio, drawdown, win rate, turnover and costs."""
    data = MarketData(spark, data_dir)
    return research.score_runs(
        data.trades, create_warehouse(data), load_costs(), risk_free_rate
    )


def journal_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's positions after its last trade, with average cost and realized P&L."""
    return ledger.journal_positions(MarketData(spark, data_dir).trades)
