"""Plans for generating trading signals and backtesting strategies."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from afterbell.config import DEFAULTS, load_costs
from afterbell.jobs.backtest import backtest_factors, backtest_rules
from afterbell.operators import orders, signals, styles, trades
from afterbell.plans.common import create_warehouse
from afterbell.sources.strategies import Exit, load_factor_strategy, load_strategies
from afterbell.sources.tables import MarketData


def price_limit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return limit-up and limit-down days, on which orders may not fill."""
    return signals.find_price_limit_days(MarketData(spark, data_dir).prices)


def sma_cross_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a ticker's 20-bar SMA crosses its 60-bar SMA."""
    return signals.find_sma_crossovers(MarketData(spark, data_dir).prices)


def strategy_entry_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that satisfy each bundled strategy's entry rules."""
    strategies = load_strategies()
    data = MarketData(spark, data_dir)
    return signals.generate_entry_signals(data.prices, data.flows, strategies)


def next_open_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate board-lot orders at the next open for the bundled strategies' signals."""
    strategies = load_strategies()
    data = MarketData(spark, data_dir)
    return orders.simulate_next_open_fills(data.prices, data.flows, strategies)


def trailing_stop_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exit for each bullish crossover, using a 12% trailing stop and a 60-bar limit."""
    return orders.compute_crossover_exits(
        MarketData(spark, data_dir).prices, Exit(max_bars=60, stop_pct=12)
    )


def signal_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns after bullish crossovers over a grid of windows and holding periods."""
    return signals.sweep_crossover_params(MarketData(spark, data_dir).prices)


def strategy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every filled signal of the bundled strategies and return results by year."""
    strategies = load_strategies()
    data = MarketData(spark, data_dir)
    return trades.build_scorecard(
        backtest_rules(
            strategies, data, create_warehouse(data), load_costs(), overlapping=True
        )
    )


def strategy_file_backtest(
    spark: SparkSession,
    data_dir: str,
    strategy_path: str | Path = DEFAULTS / "backtests",
) -> DataFrame:
    """Backtest strategy files with one open position per ticker and return the written trades."""
    strategies = load_strategies(strategy_path)
    data = MarketData(spark, data_dir)
    trades_df = backtest_rules(strategies, data, create_warehouse(data), load_costs())
    return trades_df.drop("costs", "bars_held")


def factor_strategy_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's monthly target portfolio under the bundled five-factor strategy."""
    strategy = load_factor_strategy()
    data = MarketData(spark, data_dir)
    return styles.select_target_portfolios(
        strategy, data.prices, data.dividends, data.company_accounts, data.ticker_lists
    )


def factor_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the five-factor strategy; return each index's profit, costs and equity by month."""
    strategy = load_factor_strategy()
    data = MarketData(spark, data_dir)
    return backtest_factors(strategy, data, create_warehouse(data), load_costs())
