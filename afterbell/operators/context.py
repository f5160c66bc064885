"""Enrich bars for strategy rules with list and index membership, the regime and factor scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set

from afterbell.functions import rules
from afterbell.operators import breadth, factors, membership
from afterbell.schemas import BAR_KEY
from afterbell.sources import lists
from afterbell.sources.strategies import Strategy


def compute_universe_regimes(
    prices: DataFrame, ticker_lists: DataFrame, *, in_place: bool = False
) -> DataFrame:
    """Compute the universe's ``regime`` per ``date``; one row per day is safe to broadcast."""
    universe = lists.get_list_members(ticker_lists, lists.UNIVERSE)
    history = breadth.compute_regime_history(prices, universe, in_place=in_place)
    return broadcast(history.select("date", col("label").alias("regime")))


def add_strategy_context(
    bars: DataFrame,
    strategies: Sequence[Strategy],
    *,
    prices: DataFrame,
    flows: DataFrame,
    ticker_lists: DataFrame,
) -> DataFrame:
    """Enrich ``bars`` with only the columns that the strategies' universes and rules need.

    The regime is computed from the stored ``prices`` to match the daily report. Factors are scored
    on ``bars``, across the whole market. Both DataFrames should ideally be partitioned by ticker.
    """
    join_keys = list(BAR_KEY)
    list_name = col("list_name")
    enriched = bars
    if names := {strategy.universe.list_name for strategy in strategies} - {None}:
        list_entries = ticker_lists.filter(list_name.isin(names))
        lists_by_ticker = list_entries.groupBy("ticker").agg(
            collect_set(list_name).alias("lists")
        )
        enriched = enriched.join(lists_by_ticker, "ticker", "left")
    if names := {strategy.universe.index for strategy in strategies} - {None}:
        members = membership.get_daily_members(
            prices, ticker_lists.filter(list_name.isin(names))
        )
        indexes_by_bar = members.groupBy(join_keys).agg(
            collect_set(list_name).alias("indexes")
        )
        enriched = enriched.join(indexes_by_bar, join_keys, "left")
    if any(rules.has_leaf_kind(strategy.entry, "regime") for strategy in strategies):
        enriched = enriched.join(
            compute_universe_regimes(prices, ticker_lists, in_place=True),
            "date",
            "left",
        )
    if any(rules.has_leaf_kind(strategy.entry, "factor") for strategy in strategies):
        enriched = enriched.join(factors.factor_scores(bars, flows), join_keys)
    return enriched
