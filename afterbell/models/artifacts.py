"""Artifacts and evaluation results of a training run."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from afterbell.files import Folder

MODEL_SUBDIR = "model"
_METRICS_FILE = "metrics.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions and evaluation metrics on held-out data."""

    predictions: DataFrame
    metrics: Mapping[str, float | None]


def report_evaluation(
    predictions: DataFrame, metrics: Mapping[str, float | None], folder: Folder
) -> Evaluation:
    """Write the metrics alongside the saved model and log them."""
    folder.write_text(_METRICS_FILE, json.dumps(metrics))
    log.info("%s: %s", folder.path, metrics)
    return Evaluation(predictions, metrics)
