"""Equity curves and performance metrics for strategy runs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from afterbell.execution import broadcast_if_small, materialize
from afterbell.functions import series
from afterbell.functions.numeric import pct_change, or_zero
from afterbell.market import (
    RISK_FREE_RATE,
    STARTING_CAPITAL,
    TRADING_DAYS_PER_YEAR,
    CostModel,
)
from afterbell.operators import ledger
from afterbell.operators.calendar import TradingDayIndex

# Positions are valued in blocks of trading days. This reduces skew from hot tickers and large runs,
# and lets closes be shuffled as short arrays rather than as one row per day.
_BLOCK_DAYS = 64


def _block_id(day_no_col: str) -> Column:
    return floor(col(day_no_col) / _BLOCK_DAYS)


def _closes_by_block(prices: DataFrame, days: TradingDayIndex) -> DataFrame:
    """Forward-fill positive closes into one array per ticker and block, from ``priced_from`` on."""
    valid_until = coalesce(series.lead_bars("day_no") - 1, lit(days.count))
    return (
        days.number(prices.filter(col("close") > 0))
        .withColumn("until", valid_until)
        .select("ticker", "close", explode(sequence("day_no", "until")).alias("day_no"))
        .groupBy("ticker", _block_id("day_no").alias("block"))
        .agg(
            F.min("day_no").alias("priced_from"),
            sort_array(collect_list(struct("day_no", "close")))["close"].alias(
                "closes"
            ),
        )
    )


def _balance_intervals(
    changes: DataFrame, account_key: Sequence[str], runs: DataFrame
) -> DataFrame:
    """Return each account's running ``balance`` of ``change`` as day intervals, split by block."""
    account_window = Window.partitionBy(*account_key).orderBy("day_no")
    block_start = (col("block") * _BLOCK_DAYS).cast("int")
    return (
        changes.select(
            *account_key,
            col("day_no").alias("since"),
            (lead("day_no").over(account_window) - 1).alias("until"),
            F.sum("change").over(account_window).alias("balance"),
        )
        .join(runs, "run_id")
        .withColumn("until", least("until", "last_no"))
        .filter(col("since") <= col("until"))
        .withColumn("block", explode(sequence(_block_id("since"), _block_id("until"))))
        .withColumns(
            {
                "since": greatest("since", block_start),
                "until": least("until", block_start + _BLOCK_DAYS - 1),
            }
        )
    )


def equity_curves(
    trades: DataFrame,
    prices: DataFrame,
    costs: CostModel,
    capital: float = STARTING_CAPITAL,
) -> DataFrame:
    """Compute each run's cash and market value per trading day, from its first trade to its last.

    Trades are first netted per position and day, so every later window is bounded by the number of
    trading days. A trade on a non-trading day takes effect on the next trading day.
    """
    days = TradingDayIndex(prices)
    changes = materialize(
        days.locate(ledger.normalize_trades(trades), "trade_date")
        .groupBy(*ledger.POSITION_KEY, (col("days_before") + 1).alias("day_no"))
        .agg(
            F.sum("shares").alias("shares"),
            F.sum(ledger.cash_flow(costs)).alias("cash_flow"),
            F.max("days_through").alias("days_through"),
        )
    )
    runs = broadcast_if_small(
        changes.groupBy("run_id").agg(F.max("days_through").alias("last_no"))
    )
    cash_flows = changes.groupBy("run_id", "day_no").agg(
        F.sum("cash_flow").alias("change")
    )
    cash = _balance_intervals(cash_flows, ["run_id"], runs).withColumnRenamed(
        "balance", "cash_gained"
    )
    positions = (
        _balance_intervals(
            changes.withColumnRenamed("shares", "change"), ledger.POSITION_KEY, runs
        )
        .filter(col("balance") != 0)
        .join(_closes_by_block(prices, days), ["ticker", "block"])
    )
    close = get("closes", col("day_no") - col("priced_from"))
    # Repartition before exploding intervals into days, so the aggregation needs no further shuffle.
    curves = (
        cash.unionByName(positions, allowMissingColumns=True)
        .repartition("run_id", "block")
        .withColumn("day_no", explode(sequence("since", "until")))
        .groupBy("run_id", "block", "day_no")
        .agg(
            (capital + F.sum("cash_gained")).alias("cash"),
            or_zero(F.sum(col("balance") * close)).alias("market_value"),
        )
        .withColumn("equity", col("cash") + col("market_value"))
    )
    dated_curves = days.date_of(curves, "day_no", "date")
    return dated_curves.select("run_id", "date", "cash", "market_value", "equity")


def compute_performance_metrics(
    curves: DataFrame,
    round_trips: DataFrame,
    capital: float = STARTING_CAPITAL,
    risk_free_rate: float = RISK_FREE_RATE,
    rows_per_year: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute return, risk and trading metrics per run.

    CAGR and Sharpe ratio are null for a run whose equity ever falls to zero or below.
    """
    run_window = Window.partitionBy("run_id").orderBy("date")
    running_peak = greatest(F.max("equity").over(run_window), lit(capital))
    is_solvent = F.min("equity") > 0
    cagr = F.pow(max_by("equity", "date") / capital, rows_per_year / count("*")) - 1
    excess_return = avg("gain") - risk_free_rate / rows_per_year
    sharpe = try_divide(excess_return, stddev_samp("gain")) * math.sqrt(rows_per_year)
    return_metrics = (
        curves.withColumns(
            {
                "gain": pct_change(
                    "equity", lag("equity", default=capital).over(run_window)
                ),
                "drawdown": pct_change("equity", running_peak),
            }
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("n_days"),
            when(is_solvent, cagr).alias("cagr"),
            when(is_solvent, sharpe).alias("sharpe"),
            F.min("drawdown").alias("max_drawdown"),
        )
    )
    trade_metrics = round_trips.groupBy("run_id").agg(
        avg((col("pnl") > 0).cast("double")).alias("win_rate"),
        (F.sum("traded") / capital).alias("turnover"),
        F.sum("costs").alias("total_costs"),
    )
    return return_metrics.join(trade_metrics, "run_id", "left")
