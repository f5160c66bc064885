"""Periodic jobs that publish tables for research."""

from functools import partial

from pyspark.sql import DataFrame

from afterbell.execution import run_in_parallel, materialize
from afterbell.market import RISK_FREE_RATE, CostModel
from afterbell.operators import dividends, equity, features, ledger, review
from afterbell.schemas import BAR_KEY
from afterbell.store.warehouse import (
    FLOWS,
    MONTHLY_REVIEW,
    PRICES,
    RUN_RESULTS,
    Warehouse,
    partition_by_year,
)


def publish_feature_panel(warehouse: Warehouse) -> DataFrame:
    """Write every bar's features to ``feature_panel``, for strategies and models to share."""
    panel = features.feature_panel(warehouse[PRICES].read(), warehouse[FLOWS].read())
    return warehouse.publish("feature_panel", panel, BAR_KEY, partition_by_year())


def publish_adjusted_prices(
    dividend_notices: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the stored bars with a dividend-adjusted close to ``adjusted_prices``."""
    adjusted = dividends.adjusted_prices(warehouse[PRICES].read(), dividend_notices)
    return warehouse.publish("adjusted_prices", adjusted, BAR_KEY)


def refresh_feature_store(dividend_notices: DataFrame, warehouse: Warehouse) -> None:
    """Publish ``adjusted_prices`` and the ``adjusted_features`` computed from them.

    Both tables are fully rebuilt on each run: a restated bar changes all later rows of its ticker,
    and a newly effective dividend changes all earlier ones. Partitioning by year would not save any
    rewrites, so the output keeps the window partitioning, with each ticker in a single file.
    """
    adjusted_bars = publish_adjusted_prices(dividend_notices, warehouse)
    panel = features.feature_panel(adjusted_bars, warehouse[FLOWS].read())
    warehouse.publish("adjusted_features", panel, BAR_KEY)


def publish_monthly_review(universe: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write all month-end picks to ``monthly_review``, partitioned by review date."""
    picks = review.select_monthly_picks(warehouse[PRICES].read(), universe)
    return warehouse[MONTHLY_REVIEW].replace(picks)


def score_runs(
    trades: DataFrame,
    warehouse: Warehouse,
    cost_model: CostModel,
    risk_free_rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Upsert each run's performance metrics into the results table and return the full table."""
    equity_curves, round_trips = run_in_parallel(
        warehouse.spark,
        [
            partial(equity.equity_curves, trades, warehouse[PRICES].read(), cost_model),
            partial(ledger.round_trips, trades, cost_model),
        ],
    )
    results_table = warehouse[RUN_RESULTS]
    results_table.upsert(
        materialize(
            equity.compute_performance_metrics(
                equity_curves, round_trips, risk_free_rate=risk_free_rate
            )
        )
    )
    return results_table.read()
