"""Positive-unlabelled (PU) learning of an additive model on the full dataset.

Examples have a ``profile`` of one byte per feature and a ``trusted`` flag. All of them count as
unlabelled; the trusted ones are also the positives. Fitting takes three steps:

1. Train a logistic model to separate trusted from unlabelled examples, which ranks positives first.
2. Estimate the class prior from its score histograms by best-bin estimation (Garg et al., 2021).
3. Minimise the non-negative unbiased risk with the sigmoid loss (Kiryo et al., 2017).

Each optimiser step is one Spark pass that sums a loss, its gradient and its curvature. Second-order
steps keep the number of passes low, and all examples are used without sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.llm.columns import array_sum

RAMPS_PER_FEATURE = 2
SCORE_BINS = 1024
MAX_PASSES = 16
ROWS_PER_TASK = 2_000_000
TOLERANCE = 2e-4
# Ridge penalties for the ranking and final models. They decay with the number of trusted examples.
RANKING_RIDGE = 30.0
RISK_RIDGE = 0.1
MIN_RIDGE = 2e-5
# Failure probability of the confidence bound on the class prior.
PRIOR_RISK = 0.1

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class LossStats(NamedTuple):
    """A mean loss with its gradient, and a positive bound on its curvature."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


@dataclass(frozen=True)
class AdditiveModel:
    """A logistic model that is piecewise linear in each feature, and the estimated class prior."""

    weights: np.ndarray
    prior: float

    def probability(self, profile: Column) -> Column:
        """Return a profile's positive-class probability, using only built-in functions."""

        def compute_term(slopes: Column, feature_index: Column) -> Column:
            byte = F.conv(
                F.hex(F.substring(profile, feature_index + 1, 1)), 16, 10
            ).cast("int")
            scaled = byte * (RAMPS_PER_FEATURE / 255)
            ramps = (
                F.greatest(F.least(scaled - i, F.lit(1)), F.lit(0))
                for i in range(RAMPS_PER_FEATURE)
            )
            return sum(slopes[i] * ramp for i, ramp in enumerate(ramps))

        terms = F.transform(
            F.lit(self.weights[1:].reshape(-1, RAMPS_PER_FEATURE).tolist()),
            compute_term,
        )
        return 0.5 + 0.5 * F.tanh(
            0.5 * (array_sum(terms, "double") + float(self.weights[0]))
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def design_matrix(profiles: pa.Array) -> np.ndarray:
    """Build a matrix with an intercept and ``RAMPS_PER_FEATURE`` consecutive ramps per feature."""
    features = np.frombuffer(b"".join(profiles.to_pylist()), np.uint8).reshape(
        len(profiles), -1, 1
    )
    ramps = np.clip(
        features * (RAMPS_PER_FEATURE / 255) - np.arange(RAMPS_PER_FEATURE), 0, 1
    )
    return np.hstack([np.ones((len(profiles), 1)), ramps.reshape(len(profiles), -1)])


def fit(
    examples: DataFrame, n_features: int, n_rows: int, n_trusted: int
) -> AdditiveModel:
    """Fit a model on materialized examples. If none is trusted, it always predicts positive."""
    n_weights = 1 + n_features * RAMPS_PER_FEATURE
    if not n_trusted:
        return AdditiveModel(np.r_[np.inf, np.zeros(n_weights - 1)], prior=1.0)
    n_partitions = max(
        examples.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK
    )
    data = _TrainingSet(
        examples.select("profile", "trusted").coalesce(n_partitions), n_trusted, n_rows
    )
    weights = _minimise(data.ranking_step, np.zeros(n_weights))
    prior, margin_threshold = data.best_bin(weights)
    weights[0] -= margin_threshold
    return AdditiveModel(_minimise(lambda w: data.risk_step(w, prior), weights), prior)


@dataclass(frozen=True)
class _TrainingSet:
    rows: DataFrame
    n_trusted: int
    n_rows: int

    def ranking_step(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the trusted-versus-unlabelled logistic loss and its Newton step."""
        trusted, unlabelled = self._moments(weights, _logistic_loss)
        loss, gradient, curvature = map(
            sum,
            zip(
                trusted, unlabelled, self._penalty(weights, RANKING_RIDGE), strict=True
            ),
        )
        return loss, -np.linalg.solve(curvature, gradient)

    def best_bin(self, weights: np.ndarray) -> tuple[float, float]:
        """Estimate the class prior and the margin above which all examples are positive."""

        def compute_histograms(
            design: np.ndarray, is_trusted: np.ndarray
        ) -> list[np.ndarray]:
            scores = sigmoid(design @ weights)
            return [
                np.histogram(subset, SCORE_BINS, (0, 1))[0]
                for subset in (scores[is_trusted], scores)
            ]

        trusted_tail, unlabelled_tail = np.cumsum(
            self._means(compute_histograms)[:, ::-1], axis=1
        )[:, ::-1]
        slack = np.sqrt(np.log(4 / PRIOR_RISK) / 2) * (
            self.n_trusted**-0.5 + self.n_rows**-0.5
        )
        best_index = np.argmin(
            (unlabelled_tail + slack) / np.maximum(trusted_tail, 1e-12)
        )
        prior = min(1.0, float(unlabelled_tail[best_index] / trusted_tail[best_index]))
        return prior, np.log((best_index + 0.5) / (SCORE_BINS - best_index - 0.5))

    def risk_step(self, weights: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
        """Return the non-negative risk and the step that minimises its quadratic approximation."""
        trusted, unlabelled = self._moments(weights, _sigmoid_loss)
        penalty = self._penalty(weights, RISK_RIDGE)
        negative_risk = unlabelled.value - prior * (1 - trusted.value)
        negative_risk_gradient = unlabelled.gradient + prior * trusted.gradient
        curvature = (
            2 * prior * trusted.curvature + unlabelled.curvature + penalty.curvature
        )
        positive_step = -np.linalg.solve(
            curvature, prior * trusted.gradient + penalty.gradient
        )
        negative_step = -np.linalg.solve(curvature, negative_risk_gradient)
        # Clip the negative-class step at the point where its estimated risk would drop below zero.
        remaining_risk = negative_risk + negative_risk_gradient @ positive_step
        step_size = np.clip(
            remaining_risk / max(-negative_risk_gradient @ negative_step, 1e-12), 0, 1
        )
        risk = prior * trusted.value + max(0.0, negative_risk) + penalty.value
        return risk, positive_step + step_size * negative_step

    def _penalty(self, weights: np.ndarray, strength: float) -> LossStats:
        ridge = MIN_RIDGE + strength / self.n_trusted
        return LossStats(
            ridge * weights @ weights / 2, ridge * weights, ridge * np.eye(len(weights))
        )

    def _moments(self, weights: np.ndarray, loss_fn: Loss) -> list[LossStats]:
        """Return loss stats for trusted examples as positives and unlabelled ones as negatives."""

        def sum_stats(design: np.ndarray) -> np.ndarray:
            losses, derivatives, curvatures = loss_fn(design @ weights)
            return np.r_[
                losses.sum(),
                derivatives @ design,
                ((design.T * curvatures) @ design).ravel(),
            ]

        n_weights = len(weights)
        means = self._means(
            lambda design, is_trusted: [
                sum_stats(-design[is_trusted]),
                sum_stats(design),
            ]
        )
        return [
            LossStats(
                row[0],
                row[1 : 1 + n_weights],
                row[1 + n_weights :].reshape(n_weights, n_weights),
            )
            for row in means
        ]

    def _means(
        self, sum_fn: Callable[[np.ndarray, np.ndarray], list[np.ndarray]]
    ) -> np.ndarray:
        """Aggregate per-batch sums into means over the trusted and all examples, in one pass."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
                batch_sums = np.concatenate(
                    sum_fn(design_matrix(batch["profile"]), is_trusted), dtype=float
                )
                total = batch_sums if total is None else total + batch_sums
            if total is not None:
                yield pa.record_batch({"sums": [total]})

        partial_sums = self.rows.mapInArrow(sum_partition, "sums array<double>")
        total = (
            partial_sums.agg(Summarizer.sum(array_to_vector("sums")))
            .first()[0]
            .toArray()
        )
        return total.reshape(2, -1) / [[self.n_trusted], [self.n_rows]]


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = sigmoid(margins)
    return np.logaddexp(0, margins), scores, scores * (1 - scores)


def _sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = sigmoid(margins)
    derivatives = scores * (1 - scores)
    return scores, derivatives, derivatives


def _minimise(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    """Minimise the loss with backtracking: accept steps that reduce it and halve the others."""
    loss, step = evaluate(weights)
    for _ in range(MAX_PASSES):
        next_loss, next_step = evaluate(weights + step)
        improvement = loss - next_loss
        if improvement > 0:
            weights = weights + step
            loss = next_loss
            step = next_step
        else:
            step = step / 2
        if abs(improvement) < TOLERANCE:
            break
    return weights
