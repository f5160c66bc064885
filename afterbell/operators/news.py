"""Transform polled headlines into stories, alerts, portfolio briefings and price reactions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    lit,
    min_by,
    nullif,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from afterbell.execution import broadcast_if_small, materialize
from afterbell.functions import instants, series
from afterbell.functions.indicators import daily_return
from afterbell.functions.numeric import or_zero
from afterbell.operators import portfolio
from afterbell.operators.overlap import count_distinct_partners
from afterbell.operators.skew import lookup_join

LOWEST_SCORE, HIGHEST_SCORE = 1, 10
ESCALATION_THRESHOLD = 7
POLL_INTERVAL = timedelta(minutes=30)
_MIN_NOTABLE_STREAK = 3
_REACTION_WINDOW_DAYS = 7


def story_id() -> Column:
    """Return a stable hash of the URL, or null if it is missing, since a story requires a URL."""
    return sha2(nullif("url", lit("")), 256)


def fill_missing_urls(polls: DataFrame) -> DataFrame:
    """Fill missing URLs with a synthetic one hashed from the source and non-empty headline."""
    digest = sha2(to_json(struct("source", "headline")), 256)
    synthetic_url = when(col("headline") != "", concat(lit("urn:headline:"), digest))
    return polls.withColumn("url", coalesce(nullif("url", lit("")), synthetic_url))


def select_sightings(polls: DataFrame) -> DataFrame:
    """Select the story columns from polled records that have a URL."""
    return polls.filter(col("url") != "").select(
        "url",
        "news_id",
        "published_at",
        "fetched_at",
        "source",
        "headline",
        "tickers",
        "category",
        col("impact_score").cast("int").alias("impact_score"),
    )


def deduplicate_stories(polls: DataFrame) -> DataFrame:
    """Deduplicate by URL, keeping the earliest fetched record and ignoring later edits and scores.

    Using an aggregate handles skew from live pages that appear in every poll.
    """
    sightings = select_sightings(polls)
    first_record = min_by(
        struct(*sightings.columns[1:]), struct("fetched_at", "news_id")
    )
    return (
        sightings.groupBy("url")
        .agg(first_record.alias("first"))
        .select("url", story_id().alias("story_id"), "first.*")
    )


def filter_escalated(
    stories: DataFrame, threshold: int = ESCALATION_THRESHOLD
) -> DataFrame:
    """Filter to stories whose impact score is at or above the alert threshold."""
    return stories.filter(col("impact_score") >= threshold)


def _explode_tickers(stories: DataFrame, *columns: Column | str) -> DataFrame:
    return stories.select(*columns, explode(array_distinct("tickers")).alias("ticker"))


def exposure(alerts: DataFrame, tracked: DataFrame, holdings: DataFrame) -> DataFrame:
    """Add each alert's tracked tickers and the number of portfolios holding any ticker it mentions.

    Both are computed once per distinct set of tickers.
    """
    tickers = array_sort(array_distinct(array_compact(coalesce("tickers", array()))))
    ticker_set_hash = sha2(to_json(tickers), 256)
    alerts = materialize(alerts.withColumn("topic", ticker_set_hash))
    ticker_sets = materialize(
        alerts.groupBy("topic").agg(
            F.min("news_id").alias("topic_no"),
            min_by("tickers", "news_id").alias("tickers"),
        )
    )
    tracked_mentions = _explode_tickers(ticker_sets, "topic", "topic_no").join(
        tracked, "ticker", "left_semi"
    )
    portfolio_counts = count_distinct_partners(
        _explode_tickers(ticker_sets, "topic_no"),
        holdings.select("portfolio_id", "ticker"),
        "n_portfolios",
    )
    exposure_lookup = (
        tracked_mentions.groupBy("topic", "topic_no")
        .agg(
            array_join(sort_array(collect_list("ticker")), ",").alias("tracked_tickers")
        )
        .join(portfolio_counts, "topic_no", "left")
    )
    return (
        lookup_join(alerts, exposure_lookup, ["topic"], spread_by=["url"], how="left")
        .fillna({"tracked_tickers": "", "n_portfolios": 0})
        .drop("topic", "topic_no")
    )


def build_briefings(
    valued_holdings: DataFrame, stories: DataFrame, as_of: date | None
) -> DataFrame:
    """Build each portfolio's daily summary: P&L, top mover, flow streaks and escalated stories."""
    published_on_as_of = instants.exchange_day("published_at") == instants.date_literal(
        as_of
    )
    urgency = struct((-col("impact_score")).alias("rank"), "news_id").alias("urgency")
    mentions = materialize(
        _explode_tickers(
            filter_escalated(stories).filter(published_on_as_of), "news_id", urgency
        )
    )
    top_stories = mentions.groupBy("ticker").agg(F.min("urgency").alias("urgency"))
    story_counts = count_distinct_partners(
        valued_holdings.select("portfolio_id", "ticker"),
        mentions.drop("urgency"),
        "n_stories",
    )
    move = col("day_move")
    top_mover = F.min(when(move.isNotNull(), struct(-F.abs(move), "ticker", move)))
    summaries = portfolio.aggregate_portfolios(
        valued_holdings.join(broadcast_if_small(top_stories), "ticker", "left"),
        top_mover["ticker"].alias("top_mover"),
        top_mover["day_move"].alias("top_move"),
        count_if(F.abs("foreign_streak") >= _MIN_NOTABLE_STREAK).alias("n_streaks"),
        F.min("urgency")["news_id"].alias("top_news_id"),
    )
    return summaries.join(story_counts, "portfolio_id", "left").select(
        "portfolio_id",
        instants.date_literal(as_of).alias("as_of"),
        "market_value",
        "unrealized_pnl",
        "top_mover",
        "top_move",
        "n_streaks",
        or_zero("n_stories").alias("n_stories"),
        "top_news_id",
    )


def compute_price_reaction(stories: DataFrame, prices: DataFrame) -> DataFrame:
    """Average the return of the first bar to close after each ticker mention, by category and score.

    That bar must close within a week. Each bar is exploded over the story dates that map to it,
    which turns the as-of lookup into an equi-join. Mentions are counted per day before the join.
    """
    group_cols = ["category", "impact_score"]
    scored_stories = stories.dropna(subset=["published_at", *group_cols])
    day = instants.next_closing_day("published_at").alias("day")
    mention_counts = (
        _explode_tickers(scored_stories, day, *group_cols)
        .groupBy("ticker", "day", *group_cols)
        .count()
    )
    after_previous_bar = date_add(series.earlier("date"), 1)
    window_start = greatest(
        after_previous_bar, date_sub("date", _REACTION_WINDOW_DAYS - 1)
    )
    returns_by_day = (
        prices.withColumns({"move": daily_return(), "since": window_start})
        .filter(col("move").isNotNull())
        .select("ticker", "move", explode(sequence("since", "date")).alias("day"))
    )
    count, move = col("count"), col("move")
    return (
        mention_counts.join(returns_by_day, ["ticker", "day"])
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("n_pairs"),
            (F.sum(count * move) / F.sum(count)).alias("mean_return"),
            (F.sum(count * F.abs(move)) / F.sum(count)).alias("mean_abs_return"),
        )
    )


def compute_poll_counts(
    sightings: DataFrame, stories: DataFrame, threshold: int = ESCALATION_THRESHOLD
) -> DataFrame:
    """Count distinct polled records, new stories and escalated stories per polling interval."""
    events = sightings.select("fetched_at", lit(False).alias("is_story")).unionByName(
        stories.select("fetched_at", lit(True).alias("is_story"), "impact_score"),
        allowMissingColumns=True,
    )
    window_start = instants.period_start("fetched_at", POLL_INTERVAL)
    return events.groupBy(window_start.alias("window_start")).agg(
        count_if(~col("is_story")).alias("n_polled"),
        count_if("is_story").alias("n_new"),
        count_if(col("impact_score") >= threshold).alias("n_escalated"),
    )
