"""Backtest jobs for strategy files. Each writes its trades and the run's lineage metadata."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count_if,
    current_timestamp,
    inline,
    lit,
    struct,
    xxhash64,
)

from afterbell.execution import run_in_parallel, kept_in_place, materialize
from afterbell.jobs import markdown
from afterbell.market import CostModel
from afterbell.operators import (
    calendar,
    context,
    dividends,
    equity,
    rebalancing,
    styles,
    trades,
)
from afterbell.operators.rebalancing import PERIOD_KEY
from afterbell.sources.strategies import PERIODS_PER_YEAR, FactorStrategy, Strategy
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import (
    FLOWS,
    INDEX_RESULTS,
    PRICES,
    RESEARCH_RUNS,
    Warehouse,
)


def backtest_rules(
    strategies: Sequence[Strategy],
    data: MarketData,
    warehouse: Warehouse,
    costs: CostModel,
    *,
    overlapping: bool = False,
) -> DataFrame:
    """Overwrite ``strategy_trades`` and ``blocked_orders``, and return the written trades.

    Rules and P&L use closes adjusted from the dividend notices. A strategy holds one position
    per ticker at a time, unless ``overlapping`` is set, in which case every signal is traded.
    """
    prices = warehouse[PRICES].read()
    flows = warehouse[FLOWS].read()
    # The regime needs the stored adjusted close; carry it through so bars are shuffled only once.
    with_stored_close = prices.withColumn("stored", col("adj_close"))
    with kept_in_place(
        dividends.adjusted_prices(with_stored_close, data.dividends)
    ) as by_ticker:
        bars = by_ticker.drop("stored")
        stored_prices = by_ticker.withColumn("adj_close", col("stored")).select(
            prices.columns
        )
        enriched_bars = context.add_strategy_context(
            bars,
            strategies,
            prices=stored_prices,
            flows=flows,
            ticker_lists=data.ticker_lists,
        )
        orders = materialize(trades.place_orders(enriched_bars, flows, strategies))
        blocked_orders = orders.filter(col("status") == "limit").drop(
            "status", "qty", "fill_bar"
        )

        def publish_trades() -> DataFrame:
            all_trades = trades.follow(orders, bars, strategies, costs)
            trades_df = (
                all_trades
                if overlapping
                else trades.drop_overlapping_trades(all_trades)
            )
            return warehouse.publish("strategy_trades", trades_df, trades.TRADE_KEY)

        published_trades, *_ = run_in_parallel(
            warehouse.spark,
            [
                publish_trades,
                partial(
                    warehouse.publish,
                    "blocked_orders",
                    blocked_orders,
                    trades.TRADE_KEY,
                ),
                partial(_append_research_records, strategies, bars, warehouse),
            ],
        )
    return published_trades


def backtest_factors(
    strategy: FactorStrategy, data: MarketData, warehouse: Warehouse, costs: CostModel
) -> DataFrame:
    """Run a factor strategy and return each index's P&L, costs and equity by period.

    Overwrites the positions, trades, periods and Markdown report under ``backtests/<name>``, and
    upserts each index's summary metrics into ``index_results``.
    """
    spark = warehouse.spark
    prices = warehouse[PRICES].read()
    folder = f"backtests/{strategy.name}"
    periods = materialize(calendar.periods(prices, strategy.rebalance))
    bars = dividends.adjusted_prices(prices, data.dividends)
    dfs = (
        styles.select_target_portfolios(
            strategy, prices, data.dividends, data.company_accounts, data.ticker_lists
        ),
        rebalancing.compute_holding_returns(bars, periods, strategy.rebalance),
    )
    targets, returns = run_in_parallel(spark, (partial(materialize, df) for df in dfs))

    def publish(name: str, df: DataFrame, *key_cols: str) -> DataFrame:
        return warehouse.publish(f"{folder}/{name}", df, (*PERIOD_KEY, *key_cols))

    positions_df = publish(
        "positions", rebalancing.positions(targets, returns, strategy.sizing), "ticker"
    )
    trades_df = publish(
        "trades", rebalancing.trades(positions_df, periods, costs), "ticker"
    )
    member_bars = styles.get_index_member_bars(
        prices, data.ticker_lists, strategy.index
    )
    benchmarks = rebalancing.compute_benchmark_returns(member_bars, returns, periods)
    equity_curves = publish(
        "periods",
        rebalancing.compute_period_results(
            positions_df, trades_df, benchmarks, periods, strategy.sizing
        ),
    )
    metrics = materialize(
        _compute_summary_metrics(strategy, equity_curves, positions_df, trades_df)
    )
    warehouse[INDEX_RESULTS].upsert(metrics)
    _append_research_records([strategy], bars, warehouse)
    warehouse.root.write_text(
        f"{folder}/report.md", _render_report(strategy, costs, metrics, trades_df)
    )
    return equity_curves


def _compute_summary_metrics(
    strategy: FactorStrategy,
    equity_curves: DataFrame,
    positions_df: DataFrame,
    trades_df: DataFrame,
) -> DataFrame:
    """Compute summary metrics per index. A win is a position with a positive period return."""
    position_pnl = positions_df.filter(col("stake") > 0).selectExpr(
        "list_name", "holding_return AS pnl"
    )
    trade_costs = trades_df.selectExpr(
        "list_name", "abs(amount) AS traded", "brokerage + slippage + tax AS costs"
    )
    round_trips = position_pnl.unionByName(trade_costs, allowMissingColumns=True)
    column_mapping = {"list_name": "run_id", "end_date": "date"}
    metrics = equity.compute_performance_metrics(
        *(df.withColumnsRenamed(column_mapping) for df in (equity_curves, round_trips)),
        capital=strategy.sizing.capital,
        rows_per_year=PERIODS_PER_YEAR[strategy.rebalance],
    ).withColumnsRenamed({"run_id": "list_name", "n_days": "n_periods"})
    return metrics.withColumn("strategy", lit(strategy.name)).select(
        INDEX_RESULTS.schema.names
    )


def _render_report(
    strategy: FactorStrategy, costs: CostModel, metrics: DataFrame, trades_df: DataFrame
) -> str:
    """Render the backtest report as Markdown, with one row per index in each results table."""
    settings = [
        Row(setting=k, value=str(v))
        for k, v in (asdict(strategy) | asdict(costs)).items()
    ]
    trade_summary = trades_df.groupBy("list_name").agg(
        count_if(col("amount") > 0).alias("buys"),
        count_if(col("amount") < 0).alias("sells"),
        *(
            F.sum(cost_col).alias(cost_col)
            for cost_col in ("brokerage", "slippage", "tax")
        ),
    )
    sections = {
        "Configuration": settings,
        "Equity": metrics.drop("strategy").collect(),
        "Trades and costs": trade_summary.collect(),
    }
    blocks = (
        f"## {title}\n\n{markdown.table(rows)}" for title, rows in sections.items()
    )
    return "\n\n".join([f"# Backtest of {strategy.name}", *blocks]) + "\n"


def _append_research_records(
    strategies: Sequence[Strategy | FactorStrategy],
    bars: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Append one research record per strategy, using a hash of all bars as the data version."""
    metadata_fields = ("name", "version", "hypothesis", "universe")
    run_structs = (
        struct(
            *(
                lit(str(getattr(strategy, field))).alias(field)
                for field in metadata_fields
            )
        )
        for strategy in strategies
    )
    records = bars.agg(
        F.hex(bit_xor(xxhash64(*bars.columns))).alias("data_version"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select(inline(array(*run_structs)), "*", current_timestamp().alias("run_at"))
    warehouse[RESEARCH_RUNS].append(records)
