import json
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, concat, lit, try_divide, upper

from afterbell import schemas
from afterbell.files import Folder
from afterbell.models import direction, headlines
from afterbell.plans.common import BAR_TRAINING_CUTOFF, NEWS_TRAINING_CUTOFF
from afterbell.sources.tables import MarketData
from tests.builders import LANDED_AT, make_bars, day, make_df, make_sighting, values


def word_counts(sample_dir, label_filter):
    """Return labelled train and test rows, each with word counts over the training vocabulary."""
    rows = pd.read_parquet(f"{sample_dir}/news.parquet").drop_duplicates("news_id")
    rows = rows[label_filter(rows)].set_index("news_id")
    words = rows.headline.fillna("").str.lower().str.split().explode().dropna()
    counts = pd.crosstab(words.index, words).reindex(rows.index, fill_value=0)
    is_train = rows.fetched_at < NEWS_TRAINING_CUTOFF
    counts = counts.loc[:, counts[is_train].any()]
    return (rows[is_train], counts[is_train]), (rows[~is_train], counts[~is_train])


def test_category_model_matches_naive_bayes_baseline_accuracy(
    spark, sample_dir, tmp_path
):
    (train, x_train), (test, x_test) = word_counts(
        sample_dir, lambda df: df.category.notna()
    )
    smoothed_counts = x_train.groupby(train.category).sum() + 1
    scores = x_test @ np.log(smoothed_counts.div(smoothed_counts.sum(axis=1), axis=0)).T
    baseline = (scores + np.log(train.category.value_counts())).idxmax(axis=1)

    news_df = MarketData(spark, sample_dir).news
    trained = headlines.train_category_model(
        news_df, NEWS_TRAINING_CUTOFF, str(tmp_path)
    )
    predicted = trained.predictions.toPandas().set_index("news_id").predicted_category
    accuracy = (predicted[test.index] == test.category).mean()
    assert accuracy >= (baseline == test.category).mean() - 0.02
    assert predicted.isin(train.category).all()
    assert json.loads((tmp_path / "metrics.json").read_text()) == pytest.approx(
        {"n_labelled": len(test), "accuracy": accuracy}
    )

    uppercase_df = news_df.withColumn("headline", concat(lit("  "), upper("headline")))
    rescored = headlines.predict_categories(
        PipelineModel.load(str(tmp_path / "model")), uppercase_df
    )
    assert (
        dict(predicted).items()
        <= dict(values(rescored, "news_id", "predicted_category")).items()
    )


def test_impact_model_matches_ridge_baseline_and_is_deterministic(
    spark, sample_dir, tmp_path
):
    (train, x_train), (test, x_test) = word_counts(
        sample_dir, lambda df: df.impact_score.between(1, 10)
    )
    centered = x_train - x_train.mean()
    regularized_gram = centered.T @ centered + np.eye(x_train.shape[1])
    weights = np.linalg.solve(regularized_gram, centered.T @ train.impact_score)
    baseline = train.impact_score.mean() + (x_test - x_train.mean()) @ weights

    news_df = MarketData(spark, sample_dir).news
    first, second = (
        headlines.train_impact_model(df, NEWS_TRAINING_CUTOFF, str(tmp_path / name))
        .predictions.toPandas()
        .set_index("news_id")
        .sort_index()
        for name, df in {"first": news_df, "second": news_df.repartition(5)}.items()
    )
    mae = (first.predicted_score[test.index] - test.impact_score).abs().mean()
    assert mae <= 1.05 * (baseline - test.impact_score).abs().mean()
    assert first.predicted_score.between(1, 10).all()
    assert first.escalate.equals(first.predicted_score >= 7)
    assert first.equals(second)


@pytest.mark.parametrize(
    ("history", "category", "score"),
    [
        ([], None, 5.5),
        ([make_sighting(1, None, -5, category="macro", impact_score=8)], "macro", 8),
    ],
)
def test_headline_models_handle_empty_or_single_row_training_set(
    spark, tmp_path, history, category, score
):
    news_df = make_df(
        spark,
        schemas.NEWS,
        [*history, make_sighting(2, None, category="x", impact_score=1)],
    )
    category_result = headlines.train_category_model(
        news_df, LANDED_AT, str(tmp_path / "category")
    )
    impact_result = headlines.train_impact_model(
        news_df, LANDED_AT, str(tmp_path / "impact")
    )
    assert values(category_result.predictions, "predicted_category") == [category]
    assert values(impact_result.predictions, "predicted_score") == [score]


def test_headline_models_fit_large_vocabulary_deterministically(spark):
    word_id = col("id") % 6000
    news_df = spark.range(18_000).select(
        concat(lit("word"), word_id.cast("string")).alias("headline"),
        lit("wire").alias("source"),
        (word_id % 3).cast("string").alias("category"),
        (word_id % 3 * 4 + 1).alias("impact_score"),
    )
    classified_df = headlines.predict_categories(
        headlines.fit_categories(news_df), news_df
    )
    assert classified_df.where("category = predicted_category").count() >= 0.99 * 18_000

    first, second = (
        values(
            headlines.predict_impact(model, news_df), "impact_score", "predicted_score"
        )
        for model in map(headlines.fit_impact, (news_df, news_df.repartition(3)))
    )
    # With three examples per word, an L2 penalty of 1 shrinks deviations from the mean to 75%.
    matches = [
        predicted == 5 + 0.75 * (score - 5) for score, predicted in np.round(first, 1)
    ]
    assert np.mean(matches) >= 0.99
    assert first == second


def area_under_roc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_direction_model_matches_foreign_flow_auc_without_lookahead(
    spark, sample_dir, tmp_path
):
    data = MarketData(spark, sample_dir)

    def train_model(name, end_date):
        prices, flows = (
            df.where(col("date") <= end_date) for df in (data.prices, data.flows)
        )
        path = str(tmp_path / name)
        return direction.train_direction_model(prices, flows, BAR_TRAINING_CUTOFF, path)

    full = train_model("whole", date(2027, 1, 1))
    truncated = train_model("cut", date(2026, 2, 1))
    join_keys = list(schemas.BAR_KEY)
    eval_df = (
        full.predictions.dropna()
        .join(data.prices, join_keys)
        .join(data.flows, join_keys, "left")
    )
    eval_df = eval_df.withColumn(
        "flow", try_divide("foreign_net_shares", "volume")
    ).toPandas()
    auc = area_under_roc(eval_df.p_up, eval_df.went_up)
    assert auc >= area_under_roc(eval_df.flow.fillna(0), eval_df.went_up) - 0.02
    assert full.metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)

    full_scores = set(values(full.predictions, *join_keys, "p_up"))
    assert set(values(truncated.predictions, *join_keys, "p_up")) < full_scores
    loaded_model = direction.DirectionModel.load(Folder(spark, str(tmp_path / "whole")))
    rescored = direction.build_examples(data.prices, data.flows).withColumn(
        "p_up", loaded_model.p_up()
    )
    assert full_scores < set(values(rescored, *join_keys, "p_up"))


def test_labels_known_only_after_cutoff_are_excluded_from_training(spark, tmp_path):
    prices = make_df(spark, schemas.PRICES, make_bars([1, 2, 3, 0]))
    flows = make_df(spark, schemas.FLOWS)
    trained = direction.train_direction_model(prices, flows, day(1), str(tmp_path))
    assert values(trained.predictions, "date", "went_up", "p_up") == [
        (day(1), True, 0.5),
        (day(2), None, 0.5),
        (day(3), None, 0.5),
    ]
