"""Train a classifier from the votes of noisy labelers, as in data programming.

The label model assumes each vote is correct with its labeler's accuracy, independently of the other
votes (Ratner et al., 2016). Spark counts the vote patterns across all examples, and expectation-
maximisation estimates the accuracies from those counts. The resulting labels train a logistic
classifier that also uses features, so it can predict when all labelers abstain or the votes tie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.literals import literal_array
from issuemill.llm.columns import array_sum
from issuemill.llm.positive_unlabelled import sigmoid

FEATURE_BUCKETS = 1 << 14
MAX_TRAINING_ROWS = 100_000
# Prior labeler accuracy and its weight as a pseudo-count. Estimates are clipped to ACCURACY_BOUNDS.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 20
ACCURACY_BOUNDS = (0.55, 0.99)
EM_STEPS = 200
TRAINING_STEPS = 100
LEARNING_RATE = 0.5


def hash_features(*features: Column) -> Column:
    """Hash features to bucket indices, including each feature's position to distinguish them."""
    return F.array(
        *(
            F.pmod(F.xxhash64(F.lit(position), feature), FEATURE_BUCKETS).cast("int")
            for position, feature in enumerate(features)
        )
    )


@dataclass(frozen=True)
class WeakClassifier:
    """Estimated labeler accuracies, and the classifier's vote and feature weights."""

    accuracies: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_labelers: int,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> WeakClassifier:
        """Fit on materialized ``votes``, ``features`` and ``lot``, a random 64-bit sampling key.

        ``features`` comes from :func:`hash_features`. Accuracies are estimated from all examples,
        which have at most ``3 ** n_labelers`` vote patterns. The classifier is trained on at most
        ``max_training_rows`` labelled examples, sampled by ``lot``.
        """
        labelled = examples.where(F.exists("votes", lambda vote: vote != 0))
        pattern_counts = sorted(labelled.groupBy("votes").count().collect())
        patterns = np.array([votes for votes, _ in pattern_counts]).reshape(
            -1, n_labelers
        )
        counts = np.array([count for _, count in pattern_counts])
        accuracies = estimate_accuracies(patterns, counts)
        log_odds = np.log(accuracies / (1 - accuracies))
        if not pattern_counts:
            return cls(accuracies, log_odds, np.zeros(FEATURE_BUCKETS))

        is_sampled = F.col("lot") / 2.0**64 + 0.5 <= max_training_rows / float(
            counts.sum()
        )
        sample = (
            labelled.where(is_sampled).orderBy("lot").limit(max_training_rows).toArrow()
        )
        votes = np.array(sample["votes"].to_pylist(), float).reshape(-1, n_labelers)
        return cls(
            accuracies,
            *_fit_logistic_regression(votes, sample["features"].to_pylist(), log_odds),
        )

    def margin(self, votes: Column, features: Column) -> Column:
        """Return the classifier's log-odds for each example."""
        vote_weights = literal_array(self.vote_weights.round(6).tolist(), "double")
        feature_weights = literal_array(
            self.feature_weights.round(6).tolist(), "double"
        )
        terms = F.concat(
            F.zip_with(votes, vote_weights, lambda vote, weight: vote * weight),
            F.transform(features, lambda bucket: feature_weights[bucket]),
        )
        return array_sum(terms, "double")


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy from vote pattern counts by EM, ignoring abstentions."""
    is_positive = patterns > 0
    is_negative = patterns < 0
    n_votes = counts @ (is_positive | is_negative)
    accuracies = np.full(patterns.shape[1], PRIOR_ACCURACY)
    for _ in range(EM_STEPS):
        positive_counts = counts * sigmoid(
            patterns @ np.log(accuracies / (1 - accuracies))
        )
        n_correct = (
            positive_counts @ is_positive + (counts - positive_counts) @ is_negative
        )
        smoothed = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (n_votes + PRIOR_VOTES)
        accuracies = smoothed.clip(*ACCURACY_BOUNDS)
    return accuracies


def _fit_logistic_regression(
    votes: np.ndarray, features: list[list[int]], log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression with AdaGrad on the most likely labels, weighted by confidence.

    L2 regularization shrinks the weights towards the label model, so predictions fall back to that
    model for cases not covered by the training sample.
    """
    posterior = sigmoid(votes @ log_odds)
    labels = posterior > 0.5
    confidence = np.abs(2 * posterior - 1)
    row_ids = np.repeat(np.arange(len(features)), [len(row) for row in features])
    buckets = np.array([bucket for row in features for bucket in row], np.int64)
    prior_weights = np.r_[log_odds, np.zeros(FEATURE_BUCKETS)]
    weights = prior_weights.copy()
    squared_grad_sum = np.ones(len(prior_weights))
    vote_weights, feature_weights = np.split(weights, [len(log_odds)])
    for _ in range(TRAINING_STEPS):
        margins = votes @ vote_weights + np.bincount(
            row_ids, feature_weights[buckets], len(votes)
        )
        errors = confidence * (sigmoid(margins) - labels)
        gradient = np.r_[
            errors @ votes, np.bincount(buckets, errors[row_ids], FEATURE_BUCKETS)
        ]
        gradient += weights - prior_weights
        squared_grad_sum += gradient**2
        weights -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return vote_weights, feature_weights
