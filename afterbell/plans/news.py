"""Queries for news stories, alerts, briefings, price reactions and model scores."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from afterbell.execution import new_scratch_path
from afterbell.jobs import news as news_jobs
from afterbell.jobs.scoring import score_new_stories
from afterbell.models import headlines
from afterbell.operators import calendar, news
from afterbell.operators.rubric import LanguageModel, RecordedModel, Rubric
from afterbell.plans.common import NEWS_TRAINING_CUTOFF, REPORT_DATE, create_warehouse
from afterbell.sources.tables import MarketData


def news_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load polled headlines into a stories table, deduplicated by URL, and return it."""
    data = MarketData(spark, data_dir)
    warehouse = create_warehouse(data)
    news_jobs.load_polls(data.news, warehouse)
    return news_jobs.get_stories_with_counts(warehouse).drop("tickers")


def news_escalations(
    spark: SparkSession, data_dir: str, threshold: int = news.ESCALATION_THRESHOLD
) -> DataFrame:
    """Write and return high-impact stories with the tickers and portfolios they affect."""
    data = MarketData(spark, data_dir)
    return news_jobs.escalate(
        news.deduplicate_stories(data.news), data, create_warehouse(data), threshold
    )


def analyst_context_bundle(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Write each portfolio's P&L, largest move, streaks and top story as JSON; return them."""
    data = MarketData(spark, data_dir)
    as_of = calendar.last_trading_day(data.prices, on)
    return news_jobs.write_briefings(
        news.deduplicate_stories(data.news), data, create_warehouse(data), as_of
    )


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price reaction to stories, grouped by category and impact score."""
    data = MarketData(spark, data_dir)
    return news.compute_price_reaction(news.deduplicate_stories(data.news), data.prices)


def news_rubric_scoring(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Score every story for category, impact and tickers, subject to a daily spending cap.

    If no model is passed, the responses recorded in the data directory are replayed. Stories that
    exceed the cap or get no usable response fall back to a trained model's prediction.
    """
    data = MarketData(spark, data_dir)
    model = model or RecordedModel(data.model_replies)
    scores = score_new_stories(
        data.news, create_warehouse(data), Rubric.load(), model, rescore_labelled=True
    )
    return scores.withColumn("tickers", array_join("tickers", ","))


def news_category_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEWS_TRAINING_CUTOFF
) -> DataFrame:
    """Train on headlines fetched before ``cutoff``; predict the category of each later one."""
    polls = MarketData(spark, data_dir).news
    model_path = new_scratch_path(spark, "category-model")
    return headlines.train_category_model(polls, cutoff, model_path).predictions


def news_impact_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEWS_TRAINING_CUTOFF
) -> DataFrame:
    """Train on headlines fetched before ``cutoff``; predict the impact of each later one."""
    polls = MarketData(spark, data_dir).news
    model_path = new_scratch_path(spark, "impact-model")
    return headlines.train_impact_model(polls, cutoff, model_path).predictions
