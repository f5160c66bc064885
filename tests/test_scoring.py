import pytest
from pyspark.sql import functions as F

from afterbell import schemas
from afterbell.jobs.scoring import score_new_stories
from afterbell.models import mentions
from afterbell.operators import news
from afterbell.operators.rubric import LiveModel, RecordedModel, Rubric
from afterbell.plans.common import NEWS_TRAINING_CUTOFF
from afterbell.plans.news import news_rubric_scoring
from afterbell.sources.tables import MarketData
from afterbell.store.table import Table
from tests.builders import make_df, make_sighting, values

# The headlines and model responses are synthetic test data.
THREE_CALL_BUDGET_RUBRIC = Rubric(
    ["macro"], "", 0.3, 0, output_token_price=0.001, max_output_tokens=100
)
VALID_RESPONSE = (
    '{"category": "macro", "impact_score": 9, "tickers": ["2000"], "rationale": "why"}'
)


def test_model_is_called_until_daily_budget_is_exhausted(spark, warehouse):
    def fake_model(prompts):
        return [
            VALID_RESPONSE.replace("9", "11") if "garbled" in prompt else VALID_RESPONSE
            for prompt in prompts
        ]

    labeled_story = {
        "headline": "Acme up",
        "category": "earnings",
        "impact_score": 3,
        "tickers": ["1000"],
    }
    news_records = [make_sighting(-n, f"old{n}", **labeled_story) for n in (1, 2, 3)]
    batches = [
        [(1, 0, "Acme"), (2, 1, "garbled")],
        [(4, 3, "Acme"), (3, 2, None), (5, 1440, "")],
    ]
    for batch in batches:
        news_records += [
            make_sighting(n, f"new{n}", minutes, headline=text)
            for n, minutes, text in batch
        ]
        news_df = make_df(spark, schemas.NEWS, news_records)
        scores_df = score_new_stories(
            news_df, warehouse, THREE_CALL_BUDGET_RUBRIC, LiveModel(fake_model)
        )
    columns = ("news_id", "cost", "scored_by", "category", "impact_score", "tickers")
    assert values(scores_df, *columns) == [
        (1, 0.1, "language_model", "macro", 9, ["2000"]),
        (2, 0.1, "estimate", "earnings", 3, []),
        (3, 0.1, "language_model", "macro", 9, ["2000"]),
        (4, 0, "estimate", "earnings", 3, ["1000"]),
        (5, 0.1, "language_model", "macro", 9, ["2000"]),
    ]


def test_rerun_after_interruption_stays_within_daily_cap(spark, warehouse, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    def fake_model(prompts):
        call_count.add(len(prompts))
        return [VALID_RESPONSE] * len(prompts)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    news_df = make_df(
        spark, schemas.NEWS, [make_sighting(n, f"new{n}") for n in range(6)]
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append_new", raise_interrupt)
        score_new_stories(
            news_df, warehouse, THREE_CALL_BUDGET_RUBRIC, LiveModel(fake_model)
        )
    scores_df = score_new_stories(
        news_df, warehouse, THREE_CALL_BUDGET_RUBRIC, LiveModel(fake_model)
    )
    assert call_count.value == 3
    assert values(scores_df, "cost") == [0] * 3 + [0.1] * 3


def test_recorded_calls_are_billed_by_token_count_even_with_null_urls(spark, warehouse):
    news_records = [
        make_sighting(n, None, n, headline=f"story {min(n, 5)}") for n in range(7)
    ]
    fenced = f"```json\n{VALID_RESPONSE}\n```"
    truncated = VALID_RESPONSE[:20]
    calls = [
        (10**9, VALID_RESPONSE),
        (50, fenced),
        (-1, truncated),
        (150, VALID_RESPONSE),
        (1, VALID_RESPONSE),
    ]
    replies = [
        {"reply_id": n, "news_id": n, "output_tokens": tokens, "body": body}
        for n, (tokens, body) in enumerate(calls)
    ]
    model = RecordedModel(make_df(spark, schemas.MODEL_REPLIES, replies * 2))
    news_df = make_df(spark, schemas.NEWS, news_records)
    scores_df = score_new_stories(news_df, warehouse, THREE_CALL_BUDGET_RUBRIC, model)
    assert values(scores_df, "news_id", "cost") == list(
        enumerate([0, 0.05, 0.1, 0.15, 0, 0])
    )
    assert values(scores_df.filter("rationale = 'why'"), "news_id") == [1, 3]


def test_unscored_stories_fall_back_to_zero_cost_estimates_without_model(
    spark, awkward_dir, warehouse
):
    news_df = MarketData(spark, awkward_dir).news
    scores_df = score_new_stories(news_df, warehouse, Rubric.load())
    scores_df = scores_df.filter("impact_score BETWEEN 1 AND 10").dropna()
    stories_df = news.deduplicate_stories(news.fill_missing_urls(news_df))
    unscored_urls = values(
        stories_df.filter("category IS NULL OR impact_score IS NULL"), "url"
    )
    assert values(scores_df, "url", "scored_by", "cost") == [
        (url, "estimate", 0) for url in unscored_urls
    ]


def test_scoring_query_replays_recorded_responses_within_daily_cap(spark, sample_dir):
    scores_df = news_rubric_scoring(spark, sample_dir)
    daily_costs = values(
        scores_df.groupBy("day").agg(F.sum("cost").alias("spent")), "spent"
    )
    assert 0.9 * Rubric.load().daily_cap < daily_costs[-1] <= Rubric.load().daily_cap
    assert (
        scores_df.filter("scored_by = 'language_model'").count() > scores_df.count() / 2
    )


def test_learned_aliases_predict_tickers_of_held_out_stories(spark, sample_dir):
    stories_df = news.deduplicate_stories(MarketData(spark, sample_dir).news).filter(
        "size(tickers) > 0"
    )
    is_train = stories_df.fetched_at < NEWS_TRAINING_CUTOFF
    predictions_df = mentions.predict_tickers(
        mentions.learn_ticker_aliases(stories_df[is_train]), stories_df[~is_train]
    )
    rows = predictions_df.collect()
    is_correct = [
        ticker in row.tickers for row in rows for ticker in row.predicted_tickers
    ]
    assert len(is_correct) >= 0.7 * len(rows)
    assert sum(is_correct) >= 0.9 * len(is_correct)
