"""Simulate trade exits for filled orders, accounting for dividends and transaction costs.

Each ticker's bars are collected into one array, bounded in size by the trading calendar, and each
trade scans that array from its fill. This supports any holding period without a fan-out join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    inline,
    last,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    year,
)

from afterbell.config import ConfigError
from afterbell.execution import repartition_full_width
from afterbell.functions import series
from afterbell.functions.instants import date_literal
from afterbell.functions.numeric import FLOAT_TOLERANCE, pct_change, or_zero
from afterbell.market import PRICE_LIMIT_THRESHOLD, CostModel
from afterbell.operators import calendar, orders
from afterbell.sources.strategies import Strategy

TRADE_KEY = ("strategy", "ticker", "signal_date")
# A ticker whose last bar is older than this is treated as delisted.
_DELISTED_AFTER_DAYS = 30
_BARS_PER_CHUNK = 32
_ENTRY_COLUMNS = ("signal_date", "fill_date", "fill_price", "qty")


def place_orders(
    bars: DataFrame, flows: DataFrame, strategies: Sequence[Strategy]
) -> DataFrame:
    """Return the strategies' orders, with ``fill_bar`` as an index into the ticker's history."""
    if missing_exit := [
        strategy.name for strategy in strategies if strategy.exit is None
    ]:
        raise ConfigError(
            f"{', '.join(missing_exit)}: following trades requires an exit"
        )
    return orders.simulate_next_open_fills(
        bars, flows, strategies, in_place=True, fill_bar=series.bar_number()
    )


def follow(
    placed_orders: DataFrame,
    bars: DataFrame,
    strategies: Sequence[Strategy],
    costs: CostModel,
) -> DataFrame:
    """Return each filled order with its exit and P&L; ``bars`` are dividend-adjusted prices.

    The holding period includes the fill bar. The trailing stop or the holding limit triggers an
    exit at the next valid open that is not locked limit-down. If the ticker is 'delisted' first,
    the trade exits at the last valid close. Otherwise it stays 'open', with entry costs only and a
    null P&L.
    """
    max_bars = orders.lookup_strategy_setting(
        strategies, lambda s: s.exit.max_bars
    ).cast("int")
    stop_pct = orders.lookup_strategy_setting(
        strategies, lambda s: s.exit.stop_pct
    ).cast("double")
    entries = (
        repartition_full_width(
            placed_orders.filter(col("status") == "filled"), "ticker"
        )
        .groupBy("strategy", "ticker")
        .agg(collect_list(struct(*_ENTRY_COLUMNS, "fill_bar")).alias("entries"))
        .withColumns(
            {
                "max_bars": max_bars,
                "stop_level": (100 - stop_pct) / 100 + FLOAT_TOLERANCE,
            }
        )
    )
    simulated = entries.join(_collect_price_paths(bars), "ticker").select(
        "strategy", "ticker", "last_sale", inline(transform("entries", _simulate_exit))
    )

    inactive_days = datediff(
        date_literal(calendar.last_trading_day(bars)), "last_sale.date"
    )
    is_delisted = inactive_days > _DELISTED_AFTER_DAYS
    reason = (
        when(col("sale").isNull(), when(is_delisted, "delisted").otherwise("open"))
        .when(col("stopped"), "trailing_stop")
        .otherwise("holding_days")
    )
    sale = coalesce("sale", when(is_delisted, col("last_sale")))
    invested = col("qty") * col("fill_price")
    proceeds = col("qty") * sale["price"] * (sale["adj_factor"] / col("fill_factor"))
    total_costs = invested * costs.buy_rate + or_zero(proceeds * costs.sell_rate)
    return simulated.select(
        "strategy",
        "ticker",
        *_ENTRY_COLUMNS,
        sale["date"].alias("exit_date"),
        sale["price"].alias("exit_price"),
        reason.alias("reason"),
        (proceeds - invested - total_costs).alias("pnl"),
        total_costs.alias("costs"),
        when(sale.isNotNull(), col("held")).alias("bars_held"),
    )


def drop_overlapping_trades(trades: DataFrame) -> DataFrame:
    """Drop trades signalled while the strategy already has an open position in the ticker."""
    trade = struct(
        "signal_date", *(name for name in trades.columns if name not in TRADE_KEY)
    )

    def append_if_flat(acc: Column, candidate: Column) -> Column:
        last_exit_date = try_element_at(acc, lit(-1))["exit_date"]
        is_flat = (size(acc) == 0) | (candidate["signal_date"] >= last_exit_date)
        return when(is_flat, array_append(acc, candidate)).otherwise(acc)

    sorted_trades = trades.groupBy("strategy", "ticker").agg(
        sort_array(collect_list(trade)).alias("trades")
    )
    non_overlapping = aggregate("trades", F.slice("trades", 1, 0), append_if_flat)
    return sorted_trades.select("strategy", "ticker", inline(non_overlapping))


def build_scorecard(trades: DataFrame) -> DataFrame:
    """Aggregate trade performance metrics by strategy and signal year."""
    pnl, reason = col("pnl"), col("reason")
    return trades.groupBy("strategy", year("signal_date").alias("year")).agg(
        count("*").alias("n_trades"),
        count(pnl).alias("n_closed"),
        count_if(reason == "trailing_stop").alias("n_stopped"),
        count_if(reason == "delisted").alias("n_delisted"),
        avg((pnl > 0).cast("double")).alias("win_rate"),
        avg(pnl / (col("qty") * col("fill_price"))).alias("mean_net_return"),
        avg("bars_held").alias("mean_bars_held"),
        F.sum("costs").alias("total_costs"),
    )


def _collect_price_paths(bars: DataFrame) -> DataFrame:
    """Collect each ticker's bars into a sorted ``path``, each bar with its next executable sale."""
    valid_close = when(col("close") > 0, col("close"))
    preceding_window = series.by_ticker().rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("date"))
    price_change = pct_change(
        valid_close, last(valid_close, ignorenulls=True).over(preceding_window)
    )
    is_limit_down = (
        (price_change <= -PRICE_LIMIT_THRESHOLD) & (col("high") == col("low"))
    ).eqNullSafe(True)
    sale_at_open = struct("date", col("open").alias("price"), "adj_factor")
    last_sale = struct(
        F.max("date").alias("date"),
        max_by("close", when(col("close") > 0, col("date"))).alias("price"),
        max_by("adj_factor", "date").alias("adj_factor"),
    )
    bar = struct("date", "adj_close", "adj_factor", "next_sale")
    return (
        repartition_full_width(bars, "ticker")
        .withColumn("sale", when((col("open") > 0) & ~is_limit_down, sale_at_open))
        .withColumn("next_sale", last("sale", ignorenulls=True).over(following_window))
        .groupBy("ticker")
        .agg(sort_array(collect_list(bar)).alias("path"), last_sale.alias("last_sale"))
    )


def _simulate_exit(entry: Column) -> Column:
    """Return the entry with its ``held`` bar count, ``stopped`` flag and ``sale``, if any.

    ``F.aggregate`` cannot short-circuit, so bars are processed in chunks and the remaining chunks
    are skipped once the stop is hit.
    """
    path = col("path")
    first_index = entry["fill_bar"]
    max_bars = col("max_bars")
    last_index = least(size(path), first_index + max_bars) - 1

    def make_state(peak: Column, held: Column, stopped: Column) -> Column:
        return struct(peak.alias("peak"), held.alias("held"), stopped.alias("stopped"))

    def process_bar(acc: Column, bar_index: Column) -> Column:
        close = path[bar_index]["adj_close"]
        stop_hit = (close > 0) & (close <= col("stop_level") * acc["peak"])
        next_state = make_state(
            greatest(acc["peak"], close), acc["held"] + 1, stop_hit.eqNullSafe(True)
        )
        return when(acc["stopped"], acc).otherwise(next_state)

    def process_chunk(acc: Column, start: Column) -> Column:
        bar_indices = sequence(start, least(start + _BARS_PER_CHUNK - 1, last_index))
        return when(acc["stopped"], acc).otherwise(
            aggregate(bar_indices, acc, process_bar)
        )

    def build_result(final_state: Column) -> Column:
        triggered = final_state["stopped"] | (final_state["held"] == max_bars)
        return struct(
            *(entry[name].alias(name) for name in _ENTRY_COLUMNS),
            *(final_state[name].alias(name) for name in ("held", "stopped")),
            path[first_index]["adj_factor"].alias("fill_factor"),
            when(
                triggered, path[first_index + final_state["held"] - 1]["next_sale"]
            ).alias("sale"),
        )

    chunk_starts = sequence(first_index, last_index, lit(_BARS_PER_CHUNK))
    return aggregate(
        chunk_starts,
        make_state(lit(0.0), lit(0), lit(False)),
        process_chunk,
        build_result,
    )
