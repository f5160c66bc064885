"""Models that predict a headline's category and impact, trained on scored headlines.

Both use a time-based split: train on rows fetched before a cutoff and evaluate on the rest.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    pmod,
    stddev_pop,
    transform,
    when,
    xxhash64,
)

from afterbell.execution import run_in_parallel, materialize
from afterbell.files import Folder
from afterbell.functions.text import words
from afterbell.models.artifacts import MODEL_SUBDIR, Evaluation, report_evaluation
from afterbell.operators.news import ESCALATION_THRESHOLD, HIGHEST_SCORE, LOWEST_SCORE

_RIDGE_PENALTY = 1.0
# Feature hashing bounds the model size without dropping any word.
_NUM_HASH_BUCKETS = 2**20
_MAX_STEPS, _TOLERANCE = 5000, 1e-14


def _words(marker: Column) -> Column:
    """Hash the headline's words into buckets, adding a marker token so that no row is empty."""
    return transform(
        array_append(words(col("headline")), marker),
        lambda word: pmod(xxhash64(word), lit(_NUM_HASH_BUCKETS)).cast("string"),
    )


def _category_tokens() -> Column:
    return _words(lit("<headline>"))


def _impact_tokens() -> Column:
    return _words(concat_ws("=", lit("<source>"), "source"))


def _has_valid_score() -> Column:
    return col("impact_score").between(LOWEST_SCORE, HIGHEST_SCORE)


def _split(
    polls: DataFrame, cutoff: datetime, *columns: str
) -> tuple[DataFrame, DataFrame]:
    is_train = col("fetched_at") < cutoff
    train_df, test_df = (
        polls.filter(condition).select("news_id", *columns)
        for condition in (is_train, ~is_train)
    )
    return train_df.distinct(), test_df.distinct()


def _build_count_vectorizer() -> CountVectorizer:
    """Build a vectorizer over observed hash buckets; empty ones would only dilute the smoothing."""
    return CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=_NUM_HASH_BUCKETS
    )


def _build_constant_model(expression: str) -> PipelineModel:
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {expression} FROM __THIS__")]
    )


def fit_categories(labelled: DataFrame) -> PipelineModel:
    """Fit multinomial naive Bayes on word counts. With no examples, the model predicts null."""
    examples = materialize(
        labelled.dropna(subset="category").select(
            "category", _category_tokens().alias("words")
        )
    )
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(examples)
    if not indexer.labels:
        return _build_constant_model("CAST(NULL AS STRING) AS predicted_category")
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    classifier = NaiveBayes(rawPredictionCol="", probabilityCol="")
    return Pipeline(stages=[_build_count_vectorizer(), classifier, label_decoder]).fit(
        indexer.transform(examples)
    )


def predict_categories(model: PipelineModel, headlines: DataFrame) -> DataFrame:
    """Add ``predicted_category``, which depends on ``headline`` alone."""
    predictions = model.transform(headlines.withColumn("words", _category_tokens()))
    return predictions.select(*headlines.columns, "predicted_category")


def fit_impact(labelled: DataFrame) -> PipelineModel:
    """Fit ridge regression on word counts and source.

    With no examples, the model predicts the midpoint of the score range.
    """
    examples = materialize(
        labelled.filter(_has_valid_score()).select(
            "impact_score", _impact_tokens().alias("words")
        )
    )
    n_examples, label_stddev = examples.agg(
        count("*"), stddev_pop("impact_score")
    ).first()
    if n_examples == 0:
        return _build_constant_model(
            f"{(LOWEST_SCORE + HIGHEST_SCORE) / 2}D AS prediction"
        )
    ridge = LinearRegression(
        labelCol="impact_score",
        # The solver averages the loss and divides the penalty by the label standard deviation.
        regParam=_RIDGE_PENALTY * label_stddev / n_examples,
        standardization=False,
        solver="l-bfgs",
        maxIter=_MAX_STEPS,
        tol=_TOLERANCE,
    )
    model = Pipeline(stages=[_build_count_vectorizer(), ridge]).fit(examples)
    if model.stages[-1].summary.totalIterations >= _MAX_STEPS:
        raise RuntimeError(
            f"the impact model has not converged after {_MAX_STEPS} steps"
        )
    return model


def predict_impact(model: PipelineModel, headlines: DataFrame) -> DataFrame:
    """Add ``predicted_score`` and ``escalate``, using only ``headline`` and ``source``."""
    clipped_score = greatest(least("prediction", lit(HIGHEST_SCORE)), lit(LOWEST_SCORE))
    return (
        model.transform(headlines.withColumn("words", _impact_tokens()))
        .select(*headlines.columns, F.round(clipped_score, 4).alias("predicted_score"))
        .withColumn("escalate", col("predicted_score") >= ESCALATION_THRESHOLD)
    )


def _save_and_evaluate(
    model: PipelineModel, predictions: DataFrame, path: str, *metric_exprs: Column
) -> Evaluation:
    spark = predictions.sparkSession
    folder = Folder(spark, path)
    _, materialized_df = run_in_parallel(
        spark,
        [lambda: model.save(folder / MODEL_SUBDIR), lambda: materialize(predictions)],
    )
    return report_evaluation(
        materialized_df, materialized_df.agg(*metric_exprs).first().asDict(), folder
    )


def train_category_model(polls: DataFrame, cutoff: datetime, path: str) -> Evaluation:
    """Fit the category model, save it under the new folder ``path`` and report its accuracy."""
    train_df, test_df = _split(polls, cutoff, "headline", "category")
    model = fit_categories(train_df)
    is_correct = (col("category") == col("predicted_category")).cast("double")
    return _save_and_evaluate(
        model,
        predict_categories(model, test_df).drop("headline"),
        path,
        count("category").alias("n_labelled"),
        avg(is_correct).alias("accuracy"),
    )


def train_impact_model(polls: DataFrame, cutoff: datetime, path: str) -> Evaluation:
    """Fit the impact model, save it under the new folder ``path`` and report its MAE."""
    polls = polls.withColumn("impact_score", col("impact_score").cast("int"))
    train_df, test_df = _split(polls, cutoff, "headline", "source", "impact_score")
    model = fit_impact(train_df)
    abs_error = when(
        _has_valid_score(), F.abs(col("impact_score") - col("predicted_score"))
    )
    return _save_and_evaluate(
        model,
        predict_impact(model, test_df).drop("headline", "source"),
        path,
        count(abs_error).alias("n_labelled"),
        avg(abs_error).alias("mean_absolute_error"),
    )
