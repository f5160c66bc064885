"""Streaming job that builds stories and alerts from polled headlines.

The stories table grows without bound, so a batch must avoid a full scan. Instead, the stream keeps
each story's first sighting in Spark's state store, along with the months in which it was seen. A
batch uses this state to identify new stories and to prune partitions when updating existing ones.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, current_timestamp, explode, struct
from pyspark.sql.streaming import StreamingQuery

from afterbell import schemas
from afterbell.execution import run_in_parallel, materialize
from afterbell.functions.instants import utc_month_start
from afterbell.jobs.news import record_sightings
from afterbell.operators import news
from afterbell.store.warehouse import ALERTS, SIGHTINGS, STORIES, Warehouse
from afterbell.streaming.runner import Landing, checkpoint_name

_STREAM_NAME = "news"


def _with_story_changes(polls: DataFrame) -> DataFrame:
    """Union the polls with a row, with ``months`` set, per change to a story's first sighting."""
    sightings = news.select_sightings(polls)
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across retries.
    timestamped = sightings.withColumn("batch", current_timestamp())
    order_cols = ["fetched_at", "news_id", "batch"]
    value_cols = [
        name for name in sightings.columns if name not in ("url", *order_cols)
    ]
    states = timestamped.groupBy("url").agg(
        F.min(struct(*order_cols, *value_cols)).alias("first"),
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
        collect_set(utc_month_start("fetched_at")).alias("months"),
    )
    changes = states.filter(col("first.batch") == col("last_batch")).select(
        "url",
        "first.*",
        "months",
        (col("first_batch") == col("last_batch")).alias("is_new"),
    )
    polled = polls.select("url", "news_id", "fetched_at")
    return changes.unionByName(polled, allowMissingColumns=True)


def _materialize_in_session(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebalance and materialize the batch in the ``spark`` session.

    A stateful stream runs in its own session with adaptive query execution disabled. Spark ignores
    a table's rebalance hint there, so each state partition would write a file for every month.
    A union uses the session of its left side, which moves the batch into ``spark``.
    """
    return materialize(
        schemas.empty_df(spark, batch.schema).union(batch).hint("rebalance")
    )


def apply_batch(batch: DataFrame, warehouse: Warehouse, threshold: int) -> None:
    """Merge a batch into the news tables and alert on its high-impact stories.

    An alert is never retracted or duplicated, even if an earlier sighting arrives late.
    """
    batch = _materialize_in_session(
        batch.withColumn("story_id", news.story_id()), warehouse.spark
    )
    changes = batch.filter(col("months").isNotNull())
    seen_months = changes.select(explode("months").alias("fetched_at"))

    def update_stories() -> None:
        stories = warehouse[STORIES]
        is_new = col("is_new")
        stories.append_new(
            changes.filter(is_new).select(STORIES.schema.names), near=seen_months
        )
        stories.upsert(
            changes.filter(~is_new).select(STORIES.schema.names), near=seen_months
        )

    alerts = news.filter_escalated(changes, threshold).select(ALERTS.schema.names)
    run_in_parallel(
        warehouse.spark,
        [
            partial(record_sightings, batch.filter(col("months").isNull()), warehouse),
            partial(warehouse[ALERTS].append_new, alerts, near=seen_months),
            update_stories,
        ],
    )


def start_watch(
    landing: Landing, warehouse: Warehouse, threshold: int = news.ESCALATION_THRESHOLD
) -> StreamingQuery:
    """Start or resume the stream of polled headlines.

    The state covers only stories ingested by this stream, so a warehouse with stories but no
    checkpoint is rejected. To backfill, put historical polls in a new warehouse's landing zone.
    """
    if warehouse[STORIES].folders() and not warehouse.root.has(
        checkpoint_name(_STREAM_NAME)
    ):
        raise ValueError(
            "the warehouse has stories that did not come through the news watch"
        )
    stream_df = _with_story_changes(landing.read(schemas.NEWS, warehouse, _STREAM_NAME))
    process_batch = partial(apply_batch, warehouse=warehouse, threshold=threshold)
    return landing.start(stream_df, process_batch, warehouse, _STREAM_NAME)


def get_story_counts(
    warehouse: Warehouse, threshold: int = news.ESCALATION_THRESHOLD
) -> DataFrame:
    """Return the counts of polled, new and escalated stories per 30-minute window."""
    return news.compute_poll_counts(
        warehouse[SIGHTINGS].read(), warehouse[STORIES].read(), threshold
    )
