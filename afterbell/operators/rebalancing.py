"""Backtesting of periodically rebalanced portfolios.

Every pick gets the same budget in every period, so periods are independent and are computed in
parallel. Only equity accumulates across periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    sequence,
    when,
)

from afterbell.functions.numeric import pct_change, or_zero
from afterbell.market import BOARD_LOT, PRICE_LIMIT_THRESHOLD, CostModel, PositionSizing
from afterbell.operators import calendar

PERIOD_KEY = ("list_name", "rebalance_date")


def compute_holding_returns(
    adjusted_prices: DataFrame, periods: DataFrame, frequency: str
) -> DataFrame:
    """Compute ``fill_price`` and ``holding_return`` for each valid ``close`` on a rebalance date.

    Returns are open-to-open and include dividends. If a ticker has no valid open on either day, its
    last valid close is used instead, so a ticker that stops trading keeps its last price.
    """
    period_window = Window.partitionBy("ticker").orderBy("period_no")

    def lead_periods(col_name: str, offset: int) -> Column:
        return F.max(col_name).over(period_window.rangeBetween(offset, offset))

    period_open = when(
        (col("date") == col("first_day")) & (col("open") > 0), col("open")
    )
    entry_price = coalesce(lead_periods("adj_open", 1), "last_price")
    exit_price = coalesce(
        lead_periods("adj_open", 2), lead_periods("last_price", 1), "last_price"
    )
    return (
        adjusted_prices.withColumn("period_start", calendar.period_start(frequency))
        .join(broadcast(periods), "period_start")
        .groupBy("ticker", "period_no", "rebalance_date", "end_date")
        .agg(
            F.max(period_open).alias("open"),
            F.max(period_open * col("adj_factor")).alias("adj_open"),
            F.max(when(col("date") == col("rebalance_date"), col("close"))).alias(
                "close"
            ),
            max_by("adj_close", when(col("close") > 0, col("date"))).alias(
                "last_price"
            ),
        )
        .withColumns(
            {
                "fill_price": lead_periods("open", 1),
                "holding_return": pct_change(exit_price, entry_price),
            }
        )
        .filter((col("close") > 0) & col("end_date").isNotNull())
        .select(
            "ticker",
            "period_no",
            "rebalance_date",
            "close",
            "fill_price",
            "holding_return",
        )
    )


def positions(
    picks: DataFrame, returns: DataFrame, sizing: PositionSizing
) -> DataFrame:
    """Size each pick's ``stake`` in whole board lots; 0 if the open is missing or at the price limit."""
    price = col("fill_price")
    shares = BOARD_LOT * floor(sizing.budget / BOARD_LOT / price)
    stake = or_zero(
        when(F.abs(pct_change(price, "close")) < PRICE_LIMIT_THRESHOLD, shares * price)
    )
    return picks.join(returns, ["rebalance_date", "ticker"]).select(
        *PERIOD_KEY,
        "ticker",
        "period_no",
        "fill_price",
        stake.alias("stake"),
        "holding_return",
    )


def trades(positions_df: DataFrame, periods: DataFrame, costs: CostModel) -> DataFrame:
    """Compute each trade's costs and signed ``amount``: the new stake minus the prior ending value."""
    stake, amount = col("stake"), col("amount")
    ending_value = stake * (1 + col("holding_return"))
    trade_legs = positions_df.select("list_name", "ticker", "period_no", stake).union(
        positions_df.select("list_name", "ticker", col("period_no") + 1, -ending_value)
    )
    return (
        trade_legs.groupBy("list_name", "ticker", "period_no")
        .agg(F.sum(stake).alias("amount"))
        .join(broadcast(periods.dropna()), "period_no")
        .filter(amount != 0)
        .select(
            *PERIOD_KEY,
            "ticker",
            amount,
            (F.abs(amount) * costs.brokerage_rate).alias("brokerage"),
            (F.abs(amount) * costs.slippage_rate).alias("slippage"),
            (greatest(-amount, lit(0)) * costs.sell_tax_rate).alias("tax"),
        )
    )


def compute_period_results(
    positions_df: DataFrame,
    trades_df: DataFrame,
    benchmarks: DataFrame,
    periods: DataFrame,
    sizing: PositionSizing,
) -> DataFrame:
    """Compute P&L, costs and equity for each index and period in ``benchmarks``."""
    key, stake = list(PERIOD_KEY), col("stake")
    period_pnl = positions_df.groupBy(key).agg(
        count_if(stake > 0).cast("int").alias("n_held"),
        F.sum(stake * col("holding_return")).alias("gross_pnl"),
    )
    period_costs = trades_df.groupBy(key).agg(
        expr("sum(brokerage + slippage + tax)").alias("costs")
    )
    cumulative_window = Window.partitionBy("list_name").orderBy("rebalance_date")
    equity = sizing.capital + F.sum(col("gross_pnl") - col("costs")).over(
        cumulative_window
    )
    metric_cols = ["n_held", "gross_pnl", "costs"]
    return (
        benchmarks.join(broadcast(periods), "rebalance_date")
        .join(period_pnl, key, "left")
        .join(period_costs, key, "left")
        .fillna(0, metric_cols)
        .select(
            *key,
            "fill_date",
            "end_date",
            *metric_cols,
            equity.alias("equity"),
            "benchmark_return",
        )
    )


def compute_benchmark_returns(
    members: DataFrame, returns: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute the mean member return per index and completed period, or null if there are none."""
    completed_periods = periods.dropna()
    period_numbers = explode(sequence(lit(0), lit(completed_periods.count()))).alias(
        "period_no"
    )
    index_periods = (
        members.select("list_name").distinct().select("list_name", period_numbers)
    )
    member_returns = members.withColumnRenamed("date", "rebalance_date").join(
        returns, ["rebalance_date", "ticker"]
    )
    return (
        index_periods.join(broadcast(completed_periods), "period_no")
        .select(*PERIOD_KEY)
        .unionByName(
            member_returns.select(*PERIOD_KEY, "holding_return"),
            allowMissingColumns=True,
        )
        .groupBy(*PERIOD_KEY)
        .agg(avg("holding_return").alias("benchmark_return"))
    )
