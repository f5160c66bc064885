"""Logistic regression for the probability that a ticker's next bar closes higher."""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    struct,
    tanh,
    when,
)

from afterbell.execution import materialize
from afterbell.files import Folder
from afterbell.functions import indicators, series
from afterbell.functions.numeric import or_zero, total
from afterbell.market import INVESTOR_TYPES
from afterbell.models.artifacts import MODEL_SUBDIR, Evaluation, report_evaluation
from afterbell.operators import features
from afterbell.schemas import BAR_KEY

# An L1 penalty of this many standard errors zeroes out features that only fit noise.
_PENALTY_STD_ERRORS = 1.5
# Distributed floating-point sums vary slightly between runs; round to keep weights reproducible.
_WEIGHT_DECIMALS = 5


def _feature_columns() -> dict[str, Column]:
    """Return the per-bar feature expressions, each scaled to a typical magnitude of 1 or less."""
    return {
        **{
            f"{investor}_vs_volume": indicators.flow_vs_volume(investor)
            for investor in INVESTOR_TYPES
        },
        "foreign_streak": indicators.flow_streak("foreign") / 10,
        "day_return": indicators.daily_return() * 10,
        "week_return": indicators.returns(5) * 5,
        "month_return": indicators.returns(20) * 2,
    }


def build_examples(prices: DataFrame, flows: DataFrame) -> DataFrame:
    """Build each bar's point-in-time ``inputs``, its label and the date the label is known."""
    # tanh keeps a bad tick from dominating the fit.
    inputs = (
        tanh(or_zero(value)).alias(name) for name, value in _feature_columns().items()
    )
    price = when(col("adj_close") > 0, col("adj_close"))
    return features.with_flows(prices, flows).select(
        *BAR_KEY,
        struct(*inputs).alias("inputs"),
        (series.lead_bars(price) > price).alias("went_up"),
        series.lead_bars("date").alias("known_on"),
    )


@dataclass(frozen=True)
class DirectionModel:
    """Logistic regression coefficients, applied as a column expression and saved as plain JSON."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, labelled: DataFrame) -> Self:
        """Fit on labelled examples. Fall back to the smoothed base rate if a class is missing."""
        n_examples, n_positive = labelled.agg(count("*"), count_if("went_up")).first()
        if n_positive in (0, n_examples):
            return cls(math.log((n_positive + 1) / (n_examples - n_positive + 1)), {})
        feature_names = labelled.schema["inputs"].dataType.names
        penalty = _PENALTY_STD_ERRORS * 0.5 / math.sqrt(n_examples)
        model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, tol=1e-5).fit(
            labelled.select(
                array_to_vector(
                    array(*(f"inputs.{name}" for name in feature_names))
                ).alias("features"),
                col("went_up").cast("double").alias("label"),
            )
        )
        weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        return cls(
            round(model.intercept, _WEIGHT_DECIMALS),
            dict(zip(feature_names, weights, strict=True)),
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load the model saved in ``folder``."""
        return cls(**json.loads(folder.read_text(f"{MODEL_SUBDIR}.json")))

    def save(self, folder: Folder) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        folder.publish_text(f"{MODEL_SUBDIR}.json", json.dumps(asdict(self)))

    def p_up(self) -> Column:
        """Return the probability of a higher next close, for rows from :func:`build_examples`."""
        terms = (weight * col("inputs")[name] for name, weight in self.weights.items())
        return 1 / (1 + exp(-total(lit(self.intercept), *terms)))


def _compute_metrics(predictions: DataFrame) -> dict[str, float | None]:
    labelled = predictions.dropna().withColumn("label", col("went_up").cast("double"))
    error = col("p_up") - col("label")
    n_labelled, n_positive, brier = labelled.agg(
        count("*"), count_if("went_up"), avg(error**2)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_up", numBins=0)
    auc = evaluator.evaluate(labelled) if 0 < n_positive < n_labelled else None
    return {"n_labelled": n_labelled, "area_under_roc": auc, "brier_score": brier}


def train_direction_model(
    prices: DataFrame, flows: DataFrame, cutoff: date, path: str
) -> Evaluation:
    """Train on labels known before ``cutoff``, save to ``path`` and evaluate from ``cutoff`` on."""
    examples = materialize(build_examples(prices, flows))
    model = DirectionModel.fit(
        examples.filter(col("known_on") < cutoff).dropna(subset="went_up")
    )
    folder = Folder(prices.sparkSession, path)
    model.save(folder)
    predictions = examples.filter(col("date") >= cutoff).select(
        *BAR_KEY, "went_up", model.p_up().alias("p_up")
    )
    return report_evaluation(predictions, _compute_metrics(predictions), folder)
