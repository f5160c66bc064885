"""A label model and a PII span classifier, trained without ground-truth labels.

Labelers that agree with the others are likely to be accurate. Expectation-maximisation uses this to
estimate a reliability per kind and labeler (Dawid and Skene, 1979), and then a probability for each
span. A logistic classifier is trained on these soft labels. It uses a span's shape and neighbouring
words, so it also learns cues that no labeler covers (Ratner et al., "Data Programming", 2016).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import aggregate, exp, lit, split, xxhash64

from afterbell.llm.pii.candidates import NUM_HASHED_FEATURES, LABELERS
from afterbell.llm.pii.kinds import PII_KINDS

MAX_TRAINING_SPANS = 50_000

# Assume labelers are better than chance, and bound the priors so that votes always matter.
_RELIABILITY_RANGE = (0.55, 0.99)
_FIRST_RELIABILITY = 0.85
_PRIOR_RANGE, _FIRST_PRIOR = (0.2, 0.8), 0.5
# A span on which all labelers abstain is unlikely to be PII.
_NO_VOTE_PRIOR = 0.2
# Pseudo-count: the initial estimates carry the weight of this many spans.
_PRIOR_WEIGHT = 10
_MAX_EM_STEPS, _EM_TOLERANCE = 1000, 1e-9
_GRADIENT_STEPS, _PENALTY = 200, 1.0


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _to_column_arrays(rows: list[Row]) -> list[np.ndarray]:
    return [np.array(column) for column in zip(*sorted(rows), strict=True)]


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal, passing it as a string to avoid one JVM call per element."""
    serialized = ",".join(f"{value:.5g}" for value in values.ravel())
    return split(lit(serialized), ",").cast("array<double>")


@dataclass(frozen=True)
class LabelModel:
    """Per-kind class priors (among spans with at least one vote) and labeler accuracies."""

    priors: np.ndarray
    reliabilities: np.ndarray

    @classmethod
    def fit(cls, spans: DataFrame) -> Self:
        """Fit on all spans with EM. Only vote pattern counts are collected, at most 27 per kind."""
        shape = len(PII_KINDS), len(LABELERS)
        model = cls(np.full(shape[0], _FIRST_PRIOR), np.full(shape, _FIRST_RELIABILITY))
        if pattern_counts := spans.groupBy("kind", "votes").count().collect():
            kinds, votes, counts = _to_column_arrays(pattern_counts)
            for _ in range(_MAX_EM_STEPS):
                prev_model = model
                model = model._improved(kinds, votes, counts)
                delta = model.log_odds(kinds, votes) - prev_model.log_odds(kinds, votes)
                if np.abs(delta).max() < _EM_TOLERANCE:
                    break
        return model

    def _improved(
        self, kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
    ) -> Self:
        posterior = _sigmoid(self.log_odds(kinds, votes))[:, None]
        counts_by_kind = (np.arange(len(PII_KINDS))[:, None] == kinds) * counts

        def smoothed_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (counts_by_kind @ successes + prior * _PRIOR_WEIGHT) / (
                counts_by_kind @ trials + _PRIOR_WEIGHT
            )

        has_vote = votes != 0
        has_any_vote = has_vote.any(axis=1, keepdims=True)
        prob_correct = (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        return type(self)(
            smoothed_rate(posterior * has_any_vote, has_any_vote, _FIRST_PRIOR)
            .ravel()
            .clip(*_PRIOR_RANGE),
            smoothed_rate(prob_correct, has_vote, _FIRST_RELIABILITY).clip(
                *_RELIABILITY_RANGE
            ),
        )

    def log_odds(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the log odds that spans with the given kinds and votes are PII."""
        priors = np.where(votes.any(axis=1), self.priors[kinds], _NO_VOTE_PRIOR)
        return _logit(priors) + (votes * _logit(self.reliabilities)[kinds]).sum(axis=1)

    def evidence(self, span: Column) -> Column:
        """Return the contribution of a span's votes to its log odds."""
        vote_weights = _array_literal(_logit(self.reliabilities))
        offset = span["kind"] * len(LABELERS)
        return sum(
            span["votes"][i] * vote_weights[offset + i] for i in range(len(LABELERS))
        )


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model that adds a span's feature weights to its weighted labeler votes."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls, spans: DataFrame, max_training_spans: int = MAX_TRAINING_SPANS
    ) -> Self:
        """Train on at most ``max_training_spans`` distinct spans, sampled by hash.

        The votes are not used as training inputs, so the features learn to substitute for them.
        """
        label_model = LabelModel.fit(spans)
        weights = np.zeros(NUM_HASHED_FEATURES)
        distinct_spans = spans.select("kind", "votes", "features").distinct()
        hash_ordered = distinct_spans.orderBy(xxhash64(*distinct_spans.columns))
        if sample := hash_ordered.limit(max_training_spans).collect():
            kinds, votes, features = _to_column_arrays(sample)
            soft_labels = _sigmoid(label_model.log_odds(kinds, votes))
            weights = _fit_logistic(features, soft_labels)
        return cls(label_model, weights)

    def probability(self, span: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        weights = _array_literal(self.weights)
        log_odds = aggregate(
            span["features"],
            self.labels.evidence(span),
            lambda acc, i: acc + weights[i],
        )
        return 1 / (1 + exp(-log_odds))


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Nesterov accelerated gradient descent.

    Each weight's step size is scaled by a bound on its curvature.
    """
    feature_indices = features.ravel()
    features_per_span = features.shape[1]
    curvature = (
        np.bincount(feature_indices, minlength=NUM_HASHED_FEATURES)
        * features_per_span
        / 4
        + _PENALTY
    )
    weights = lookahead = np.zeros(NUM_HASHED_FEATURES)
    for step in range(_GRADIENT_STEPS):
        errors = _sigmoid(lookahead[features].sum(axis=1)) - targets
        gradient = (
            np.bincount(
                feature_indices, errors.repeat(features_per_span), NUM_HASHED_FEATURES
            )
            + _PENALTY * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
