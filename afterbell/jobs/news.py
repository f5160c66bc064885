"""Maintain the news tables and write alerts and briefings from them."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from afterbell.execution import run_in_parallel, materialize
from afterbell.jobs.report import read_recent_history, report_folder
from afterbell.operators import features, news, portfolio
from afterbell.sources import lists
from afterbell.sources.tables import MarketData
from afterbell.store.table import TableSpec
from afterbell.store.warehouse import ESCALATIONS, SIGHTINGS, STORIES, Warehouse


def get_changed_stories(polls: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the polled stories that are new or have an earlier sighting than the stored one."""
    sighting_key = struct("fetched_at", "news_id")
    stored_stories = warehouse[STORIES].look_up(
        polls.select(news.story_id().alias("story_id"))
    )
    stored_sightings = stored_stories.select("story_id", sighting_key.alias("known"))
    return materialize(
        news.deduplicate_stories(polls)
        .join(stored_sightings, "story_id", "left")
        .filter(col("known").isNull() | (sighting_key < col("known")))
        .select(STORIES.schema.names)
    )


def record_sightings(polls: DataFrame, warehouse: Warehouse) -> None:
    """Append new, deduplicated sightings so that overlapping polls are not double-counted."""
    sightings = polls.select("news_id", "fetched_at", news.story_id().alias("story_id"))
    warehouse[SIGHTINGS].append_new(sightings.distinct())


def load_polls(polls: DataFrame, warehouse: Warehouse) -> None:
    """Load polled headlines into the news tables. Polls may overlap or arrive out of order."""
    run_in_parallel(
        warehouse.spark,
        [
            partial(record_sightings, polls, warehouse),
            lambda: warehouse[STORIES].upsert(get_changed_stories(polls, warehouse)),
        ],
    )


def get_stories_with_counts(warehouse: Warehouse) -> DataFrame:
    """Return the stored stories with their sighting counts."""
    counts = (
        warehouse[SIGHTINGS]
        .read()
        .groupBy("story_id")
        .agg(count("*").alias("n_sightings"))
    )
    stories = warehouse[STORIES].read()
    return stories.join(counts, "story_id").select(*stories.columns, "n_sightings")


def escalate(
    stories: DataFrame,
    data: MarketData,
    warehouse: Warehouse,
    threshold: int = news.ESCALATION_THRESHOLD,
) -> DataFrame:
    """Append an escalation for each high-impact story without one, and return the full table."""
    table = warehouse[ESCALATIONS]
    new_stories = news.filter_escalated(stories, threshold).join(
        table.read(), "url", "left_anti"
    )
    tracked_tickers = lists.get_tracked_tickers(data.ticker_lists, data.holdings)
    table.append_new(
        news.exposure(new_stories, tracked_tickers, data.holdings).select(
            ESCALATIONS.schema.names
        )
    )
    return table.read()


def write_briefings(
    stories: DataFrame, data: MarketData, warehouse: Warehouse, as_of: date | None
) -> DataFrame:
    """Write one briefing per portfolio as JSON Lines in the report date's directory.

    If ``as_of`` is None there is no such directory, so the briefings are returned but not written.
    """
    feature_names = [*portfolio.PRICING_FEATURES, "foreign_streak"]
    latest_features = features.compute_latest_features(
        *read_recent_history(warehouse, as_of), as_of, feature_names
    )
    briefings = news.build_briefings(
        portfolio.valuation(data.holdings, latest_features, as_of), stories, as_of
    )
    if as_of is None:
        return briefings
    table_name = f"{report_folder(as_of)}/briefings"
    spec = TableSpec(
        table_name, briefings.schema, ("portfolio_id",), file_format="json"
    )
    return warehouse[spec].replace(briefings)
