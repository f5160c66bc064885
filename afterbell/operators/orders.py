"""Order simulation for entry signals: fills at the next open, and exits.

Signals are independent and share no cash balance, so they are all processed in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    try_divide,
    when,
)

from afterbell.execution import repartition_for_compute
from afterbell.functions import rules, series
from afterbell.functions.numeric import all_positive, pct_change
from afterbell.market import BOARD_LOT, PRICE_LIMIT_THRESHOLD
from afterbell.operators import signals
from afterbell.sources.strategies import Exit, Strategy


def lookup_strategy_setting(
    strategies: Sequence[Strategy], get_setting: Callable[[Strategy], float | None]
) -> Column:
    """Look up a setting for the strategy named in each row's ``strategy`` column."""
    map_args = (
        lit(item)
        for strategy in strategies
        for item in (strategy.name, get_setting(strategy))
    )
    return create_map(*map_args)[col("strategy")]


def _stop_level(exit_rule: Exit) -> float:
    """Return the stop price as a fraction of the peak, or 0 (never triggers) if there is no stop."""
    return 0.0 if exit_rule.stop_pct is None else (100 - exit_rule.stop_pct) / 100


def _tradable_bar_count() -> Column:
    return count(signals.adjusted_open()).over(series.history())


def simulate_next_open_fills(
    prices: DataFrame,
    flows: DataFrame,
    strategies: Sequence[Strategy],
    *,
    in_place: bool = False,
    **extra_columns: Column,
) -> DataFrame:
    """Simulate an order in whole board lots at the ticker's next open for each entry signal.

    The status is 'pending' if there is no next bar yet, 'no_price' if a price is missing or invalid,
    'limit' if the bar opens at the price limit, 'too_small' if the budget does not cover one lot,
    and 'filled' otherwise.
    """
    orders = signals.generate_entry_signals(
        prices,
        flows,
        strategies,
        in_place=in_place,
        fill_date=series.lead_bars("date"),
        fill_price=series.lead_bars("open"),
        **extra_columns,
    )
    fill_price = col("fill_price")
    close = col("close")
    budget_per_share = lookup_strategy_setting(
        strategies, lambda strategy: strategy.sizing.budget / BOARD_LOT
    )
    lots = floor(try_divide(budget_per_share, fill_price))
    status = (
        when(col("fill_date").isNull(), "pending")
        .when(~all_positive(fill_price, close).eqNullSafe(True), "no_price")
        .when(F.abs(pct_change(fill_price, close)) >= PRICE_LIMIT_THRESHOLD, "limit")
        .when(lots == 0, "too_small")
        .otherwise("filled")
    )
    return orders.withColumn("status", status).select(
        "strategy",
        "ticker",
        col("date").alias("signal_date"),
        "fill_date",
        "fill_price",
        "status",
        when(col("status") == "filled", lots * BOARD_LOT).otherwise(0).alias("qty"),
        *extra_columns,
    )


def _with_exits(entries: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each entry's exit, triggered by the first tradable bar to hit the stop or holding limit.

    ``entries`` must have ``bars_before``, ``max_bars`` and ``stop_level``. An equi-join on bar number
    matches each entry only to bars in its holding period, rather than its ticker's full history.
    """
    tradable_bars = (
        prices.withColumn("opening", signals.adjusted_open())
        .filter(col("opening").isNotNull())
        .select(
            "ticker",
            series.bar_number().alias("bar"),
            "date",
            "adj_close",
            "opening",
            series.lead_bars("date").alias("next_date"),
            series.lead_bars("opening").alias("next_opening"),
        )
    )
    step = col("step")
    entry_key = [
        name for name in entries.columns if name not in ("bars_before", "stop_level")
    ]
    running_peak = F.max("adj_close").over(
        Window.partitionBy(*entry_key).orderBy("step")
    )
    step_bounds = lit(1), col("max_bars")
    steps_to_check = when(col("stop_level") > 0, sequence(*step_bounds)).otherwise(
        array(*step_bounds)
    )
    price_paths = (
        entries.withColumn("step", explode(steps_to_check))
        .withColumn("bar", col("bars_before") + step)
        .join(tradable_bars, ["ticker", "bar"], "left")
        .withColumn("stopped", col("adj_close") <= col("stop_level") * running_peak)
    )
    is_expired = (step == col("max_bars")) & col("date").isNotNull()
    trigger_step = when(col("stopped") | is_expired, step)
    is_stopped = min_by("stopped", trigger_step)
    exit_reason = (
        when(is_stopped, "trailing_stop")
        .when(~is_stopped, "holding_days")
        .otherwise("open")
    )
    trade_return = pct_change(
        min_by("next_opening", trigger_step), min_by("opening", step)
    )
    return (
        price_paths.groupBy(*entry_key)
        .agg(
            F.min("date").alias("entry_date"),
            min_by("date", trigger_step).alias("trigger_date"),
            min_by("next_date", trigger_step).alias("exit_date"),
            exit_reason.alias("reason"),
            F.min(trigger_step).alias("bars_held"),
            trade_return.alias("trade_return"),
        )
        .drop("max_bars")
    )


def compute_crossover_exits(
    prices: DataFrame, exit_rule: Exit, fast: int = 20, slow: int = 60
) -> DataFrame:
    """Compute the exit for each upward moving-average crossover."""
    entries = repartition_for_compute(prices, "ticker").select(
        "ticker",
        col("date").alias("signal_date"),
        rules.sma_cross(fast, slow).alias("entering"),
        _tradable_bar_count().alias("bars_before"),
        lit(exit_rule.max_bars).alias("max_bars"),
        lit(_stop_level(exit_rule)).alias("stop_level"),
    )
    return _with_exits(entries.filter("entering").drop("entering"), prices)
