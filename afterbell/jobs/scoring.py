"""Score new headlines for category, impact and tickers, under a daily spending cap."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    rint,
    sort_array,
    struct,
    when,
)

from afterbell.execution import run_in_parallel, materialize
from afterbell.functions.instants import exchange_day
from afterbell.models import headlines, mentions
from afterbell.operators import news
from afterbell.operators.rubric import LanguageModel, Rubric, apply_spending_cap
from afterbell.store.warehouse import HEADLINE_SCORES, MODEL_CALLS, Warehouse


def _add_estimates(stories: DataFrame, history: DataFrame) -> DataFrame:
    """Train models on the labelled ``history`` and add their predictions as ``estimate``."""
    fit_tasks = (
        partial(fit, history)
        for fit in (headlines.fit_categories, headlines.fit_impact)
    )
    category_model, impact_model = run_in_parallel(stories.sparkSession, fit_tasks)
    predictions = headlines.predict_impact(
        impact_model, headlines.predict_categories(category_model, stories)
    )
    estimate = struct(
        col("predicted_category").alias("category"),
        rint("predicted_score").cast("int").alias("impact_score"),
        col("predicted_tickers").alias("tickers"),
        lit("estimated from the words of earlier headlines").alias("rationale"),
    )
    ticker_aliases = mentions.learn_ticker_aliases(history)
    return mentions.predict_tickers(ticker_aliases, predictions).withColumn(
        "estimate", estimate
    )


def _reserve_and_call_model(
    stories: DataFrame, warehouse: Warehouse, rubric: Rubric, model: LanguageModel
) -> DataFrame:
    """Record the calls that fit the budget, then call the model and return its responses.

    Calls are at-most-once: a recorded story is never sent again, so an interrupted run may lose
    responses but a rerun cannot overspend.
    """
    calls_table = warehouse[MODEL_CALLS]
    calls_table.compact()
    previous_calls = calls_table.read()
    priced_requests = model.priced(
        stories.join(previous_calls, "url", "left_anti"), rubric
    )
    within_budget = materialize(
        apply_spending_cap(priced_requests, previous_calls, rubric)
    )
    calls_table.append(within_budget.to(MODEL_CALLS.schema))
    return materialize(model.answers(within_budget, rubric))


def score_new_stories(
    polled_headlines: DataFrame,
    warehouse: Warehouse,
    rubric: Rubric,
    model: LanguageModel | None = None,
    *,
    rescore_labelled: bool = False,
) -> DataFrame:
    """Score each new story once and return the full scores table, including costs.

    Headlines without a URL are included. Stories that already have a category and an impact score
    are skipped unless ``rescore_labelled`` is set. ``model`` is called until the daily budget is
    exhausted. The remaining stories, and those with an invalid response, fall back to an estimate
    from models trained on the labelled stories. ``scored_by`` records which method was used.
    """
    scores_table = warehouse[HEADLINE_SCORES]
    stories = materialize(
        news.deduplicate_stories(news.fill_missing_urls(polled_headlines))
    )
    needs_scoring = (
        col("category").isNull() | col("impact_score").isNull() | lit(rescore_labelled)
    )
    new_stories = stories.filter(needs_scoring).join(
        scores_table.read(), "url", "left_anti"
    )
    new_stories = materialize(new_stories.withColumn("day", exchange_day("fetched_at")))
    scored = _add_estimates(new_stories, stories)
    if model is None:
        scored = scored.withColumn("answer", lit(None))
    else:
        scored = scored.join(
            _reserve_and_call_model(new_stories, warehouse, rubric, model),
            "url",
            "left",
        )
    llm_score = col("verdict")
    scores_table.append_new(
        scored.join(warehouse[MODEL_CALLS].read().drop("day"), "url", "left")
        .withColumn("verdict", rubric.verdict(col("answer")))
        .withColumn("score", coalesce(llm_score, "estimate"))
        .withColumn(
            "scored_by",
            when(llm_score.isNull(), "estimate").otherwise("language_model"),
        )
        .select("url", "news_id", "day", "cost", "scored_by", "score.*")
        .withColumn("tickers", sort_array(array_distinct("tickers")))
        .fillna(0, "cost")
    )
    return scores_table.read()
