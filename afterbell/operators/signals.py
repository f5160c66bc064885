"""Signal detection: moving-average crossovers, price-limit days and strategy entries."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from afterbell.execution import repartition_for_compute
from afterbell.functions import indicators, rules, series
from afterbell.functions.numeric import FLOAT_TOLERANCE, all_positive, pct_change
from afterbell.market import PRICE_LIMIT_THRESHOLD
from afterbell.operators import calendar, features
from afterbell.schemas import BAR_KEY
from afterbell.sources.strategies import DAILY_FREQUENCY, Strategy, Universe


def adjusted_open() -> Column:
    """Return the open scaled by ``adj_close / close``, or null unless all three prices are positive."""
    open_price = col("open")
    close = col("close")
    adj_close = col("adj_close")
    return when(
        all_positive(open_price, close, adj_close), open_price * adj_close / close
    )


def find_sma_crossovers(prices: DataFrame, fast: int = 20, slow: int = 60) -> DataFrame:
    """Return the bars where the fast moving average crosses the slow one, in either direction."""
    sma_columns = {f"sma{window}": indicators.sma(window) for window in (fast, slow)}
    direction = rules.crossover_direction(col(f"sma{fast}"), col(f"sma{slow}"))
    return (
        repartition_for_compute(prices, "ticker")
        .withColumns(sma_columns)
        .select(*BAR_KEY, direction.alias("direction"), "close", *sma_columns)
        .filter(col("direction").isNotNull())
    )


def find_price_limit_days(prices: DataFrame) -> DataFrame:
    """Return the bars that closed at the daily price limit; ``locked`` means high equals low."""
    daily_return = pct_change("close", "previous_close")
    return (
        prices.filter(col("close") > 0)
        .withColumn("previous_close", series.earlier("close"))
        .filter(F.abs(daily_return) >= PRICE_LIMIT_THRESHOLD)
        .select(
            *BAR_KEY,
            when(daily_return > 0, "up").otherwise("down").alias("direction"),
            "previous_close",
            "close",
            daily_return.alias("move"),
            coalesce(col("high") == col("low"), lit(False)).alias("locked"),
        )
    )


def _filter_to_rebalance_dates(
    signals: DataFrame, prices: DataFrame, strategies: Sequence[Strategy]
) -> DataFrame:
    periodic_strategies = [
        strategy for strategy in strategies if strategy.rebalance != DAILY_FREQUENCY
    ]
    if not periodic_strategies:
        return signals
    frequencies_by_date = (
        calendar.rebalance_dates(prices)
        .groupBy(col("rebalance_date").alias("date"))
        .agg(collect_set("frequency").alias("periods_ending"))
    )
    result = signals.join(broadcast(frequencies_by_date), "date", "left")
    for strategy in periodic_strategies:
        is_rebalance_date = array_contains("periods_ending", strategy.rebalance)
        result = result.filter((col("strategy") != strategy.name) | is_rebalance_date)
    return result.select(signals.columns)


def _is_in_universe(universe: Universe) -> Column:
    if universe.list_name:
        return array_contains("lists", universe.list_name)
    if universe.index:
        return array_contains("indexes", universe.index)
    return col("ticker").isin(*universe.tickers) if universe.tickers else lit(True)


def generate_entry_signals(
    prices: DataFrame,
    flows: DataFrame,
    strategies: Sequence[Strategy],
    *,
    in_place: bool = False,
    **extra_columns: Column,
) -> DataFrame:
    """Return one row per strategy and bar where its entry condition is met, with ``extra_columns``.

    All conditions are evaluated in a single pass over the bars. Strategies that reference a list,
    index, regime or factor need bars from :func:`afterbell.operators.context.add_strategy_context`.
    See :func:`afterbell.operators.features.with_flows` for ``in_place``.
    """

    def name_if_triggered(strategy: Strategy) -> Column:
        is_triggered = _is_in_universe(strategy.universe) & rules.condition(
            strategy.entry
        )
        return when(is_triggered, strategy.name)

    triggered_strategies = array(*map(name_if_triggered, strategies))
    signals = (
        features.with_flows(prices, flows, in_place=in_place)
        .withColumns({"entering": triggered_strategies, **extra_columns})
        .select(
            explode("entering").alias("strategy"), *BAR_KEY, "close", *extra_columns
        )
        .filter(col("strategy").isNotNull())
    )
    return _filter_to_rebalance_dates(signals, prices, strategies)


def sweep_crossover_params(
    prices: DataFrame,
    fast_windows: Sequence[int] = (5, 10, 20),
    slow_windows: Sequence[int] = (40, 60, 120),
    horizons: Sequence[int] = (5, 20, 60),
) -> DataFrame:
    """Summarize forward returns after upward crossovers for each window pair and holding period.

    A return is measured from the next open to the open ``horizon`` bars later. Each moving average
    and return is computed once per bar, and only the few bars with a crossover are exploded over
    the parameter grid.
    """
    entry_price = series.lead_bars(adjusted_open())
    forward_returns = [
        struct(
            lit(horizon).alias("horizon"),
            pct_change(
                series.lead_bars(adjusted_open(), horizon + 1), entry_price
            ).alias("outcome"),
        )
        for horizon in horizons
    ]
    crossovers = [
        when(
            rules.crossover_direction(col(f"sma{fast}"), col(f"sma{slow}")) == "above",
            struct(lit(fast).alias("fast"), lit(slow).alias("slow")),
        )
        for fast, slow in product(fast_windows, slow_windows)
    ]
    trades = (
        repartition_for_compute(prices, "ticker")
        .withColumns(
            {
                f"sma{window}": indicators.sma(window)
                for window in (*fast_windows, *slow_windows)
            }
        )
        .select(
            array(*crossovers).alias("crossed"),
            array(*forward_returns).alias("outcomes"),
        )
        .select(inline(array_compact("crossed")), "outcomes")
        .select("fast", "slow", inline("outcomes"))
    )
    param_grid = prices.sparkSession.range(0, 1, numPartitions=1).drop("id")
    for name, values in {
        "fast": fast_windows,
        "slow": slow_windows,
        "horizon": horizons,
    }.items():
        param_grid = param_grid.withColumn(name, explode(lit(list(values))))
    return (
        trades.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(*param_grid.columns)
        .agg(
            count("outcome").alias("n_signals"),
            avg("outcome").alias("mean_return"),
            avg((col("outcome") > FLOAT_TOLERANCE).cast("double")).alias("win_rate"),
        )
    )
