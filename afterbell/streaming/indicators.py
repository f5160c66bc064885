"""Incrementally update each ticker's latest indicators from bars that may arrive out of order.

The indicators depend on a ticker's full history. To avoid reading it in every batch, bars are
pre-aggregated into monthly summaries, which are rolled up into yearly ones. A batch recomputes only
the affected months and years, then derives the latest values from a few dozen yearly summaries per
ticker.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    exp,
    flatten,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from afterbell import schemas
from afterbell.execution import materialize
from afterbell.functions import series
from afterbell.functions.numeric import pct_change, or_zero
from afterbell.operators.keyed import latest_per_key
from afterbell.schemas import BAR_KEY
from afterbell.store.table import TableSpec
from afterbell.store.warehouse import (
    BAR_JOURNAL,
    LATEST_INDICATORS,
    Warehouse,
    by_ticker_group,
    partition_by_year,
)
from afterbell.streaming.runner import Landing

_STREAM_NAME = "indicators"
_SMA_WINDOW = 20
_RSI_WINDOW = 14


def _wilder_decay(n_bars: Column) -> Column:
    """Return the decay factor of Wilder's smoothing after ``n_bars`` bars."""
    return exp(-n_bars * series.decay_rate(1 / _RSI_WINDOW))


def _gain(change: Column) -> Column:
    return greatest(change, lit(0.0))


def _to_bar_summaries(bars: DataFrame) -> DataFrame:
    """Convert each bar into a single-bar summary."""
    return bars.withColumns(
        {
            "n_bars": lit(1),
            "first_close": col("close"),
            "peak": col("adj_close"),
            "gains": lit(0.0),
            "moves": lit(0.0),
            "recent": array(struct("date", "close")),
        }
    )


def _merged(summaries: DataFrame, key_cols: list[str]) -> DataFrame:
    """Merge consecutive summaries into one per key, keeping the state needed for later merges."""
    window = Window.partitionBy(*key_cols).orderBy("date")
    n_bars = col("n_bars")
    boundary_change = or_zero(
        col("first_close") - lag("close").over(window)
    ) * _wilder_decay(n_bars - 1)
    weight = _wilder_decay(
        or_zero(F.sum(n_bars).over(window.rowsBetween(1, Window.unboundedFollowing)))
    )
    weighted = summaries.withColumns(
        {
            "gains": (col("gains") + _gain(boundary_change)) * weight,
            "moves": (col("moves") + F.abs(boundary_change)) * weight,
        }
    )
    newest_first = sort_array(flatten(collect_list("recent")), asc=False)
    return weighted.groupBy(*key_cols).agg(
        F.max("date").alias("date"),
        F.sum(n_bars).alias("n_bars"),
        min_by("first_close", "date").alias("first_close"),
        max_by("close", "date").alias("close"),
        max_by("adj_close", "date").alias("adj_close"),
        F.max("peak").alias("peak"),
        F.sum("gains").alias("gains"),
        F.sum("moves").alias("moves"),
        F.slice(newest_first, 1, _SMA_WINDOW).alias("recent"),
    )


def _compute_indicators(ticker_summaries: DataFrame) -> DataFrame:
    """Compute each ticker's close, 20-bar SMA, RSI and drawdown from its full-history summary."""
    close_sum = aggregate(col("recent.close"), lit(0.0), lambda acc, close: acc + close)
    n_bars = col("n_bars")
    return ticker_summaries.select(
        *BAR_KEY,
        n_bars,
        "close",
        when(n_bars >= _SMA_WINDOW, close_sum / _SMA_WINDOW).alias("sma20"),
        when(n_bars >= _RSI_WINDOW, 100 * try_divide("gains", "moves")).alias("rsi14"),
        pct_change("adj_close", "peak").alias("drawdown"),
    )


def _deduplicate_bars(journal: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the one from the latest file."""
    return latest_per_key(journal, BAR_KEY, struct("landed_at", "close", "adj_close"))


def apply_batch(arrived: DataFrame, warehouse: Warehouse) -> None:
    """Append a batch of bars to the journal and recompute the affected summaries and indicators."""
    journal = warehouse[BAR_JOURNAL]
    journal.compact(_deduplicate_bars)
    appended = journal.append(arrived.select(BAR_JOURNAL.schema.names))

    summaries = _to_bar_summaries(_deduplicate_bars(appended.partitions))
    key_cols = ["ticker", "period"]
    for unit, partitioner in {
        "month": partition_by_year("period"),
        "year": by_ticker_group,
    }.items():
        period = trunc("date", unit)
        changed_keys = appended.rows.select("ticker", period.alias("period"))
        affected = summaries.withColumn("period", period).join(
            changed_keys, key_cols, "left_semi"
        )
        recomputed = _merged(affected, key_cols)
        spec = TableSpec(
            f"{unit}_summaries", recomputed.schema, tuple(key_cols), partitioner
        )
        summaries = warehouse[spec].revise(materialize(recomputed))
    warehouse[LATEST_INDICATORS].upsert(
        materialize(_compute_indicators(_merged(summaries, ["ticker"])))
    )


def start_indicators(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Start or resume the stream of canonical bars."""
    bars = landing.read(schemas.PRICES, warehouse, _STREAM_NAME).withColumn(
        "landed_at", col("_metadata.file_modification_time")
    )
    return landing.start(
        bars, partial(apply_batch, warehouse=warehouse), warehouse, _STREAM_NAME
    )
