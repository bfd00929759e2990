"""Locality-sensitive hash (LSH) prefixes, used to partition vectors and route queries.

Each bit records which side of a random hyperplane a vector is on. If a query lies at distance m
from that hyperplane, a vector at angle t to the query is on the other side with probability
P(Z > m / tan(t)), where Z is standard normal. Each prefix range therefore has a known probability
of containing a neighbour.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 1


def hash_prefix(vector: Column, n_bits: int) -> Column:
    """Return the first ``n_bits`` bits of a vector's hash."""

    def hash_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(
            (_hyperplane_margins(vectors, n_bits) > 0) @ (1 << np.arange(n_bits)[::-1])
        )

    return (
        F.arrow_udf(hash_batch, "bigint")(vector) if n_bits else F.lit(0).cast("bigint")
    )


def probe_prefixes(
    vector: Column,
    cosine: Column,
    n_bits: int,
    miss_rate: float = 0.0,
    limit: int | None = None,
) -> Column:
    """Return the prefixes to probe for neighbours within the ``cosine`` similarity threshold.

    ``miss_rate`` is the fraction of neighbours that may be missed. A ``limit`` keeps only that many
    of the most likely prefixes. A null or non-positive cosine returns all prefixes.
    """

    def select_prefixes(margins: np.ndarray, min_cosine: float | None) -> np.ndarray:
        if min_cosine is None or not min_cosine > 0:
            return np.arange(1 << n_bits)
        return _most_likely_prefixes(
            margins, math.acos(min(min_cosine, 1)), miss_rate, limit
        )

    def probe_batch(vectors: pa.Array, cosines: pa.Array) -> pa.Array:
        prefixes = map(
            select_prefixes, _hyperplane_margins(vectors, n_bits), cosines.to_pylist()
        )
        return pa.array(prefixes, pa.list_(pa.int64()))

    return F.arrow_udf(probe_batch, "array<bigint>")(vector, cosine.cast("double"))


def _hyperplane_margins(vectors: pa.ListArray, n_bits: int) -> np.ndarray:
    """Return each normalized vector's signed distances to the hyperplanes for its dimension."""
    dims = vectors.value_lengths().to_numpy()
    margins = np.empty((len(vectors), n_bits))
    for dim in np.unique(dims).tolist():
        matrix = vectors.filter(dims == dim).flatten().to_numpy().reshape(-1, dim)
        scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        hyperplanes = np.random.default_rng(SEED).standard_normal((n_bits, dim))
        margins[dims == dim] = (
            scaled @ hyperplanes.T / np.linalg.norm(scaled, axis=1)[:, None]
        )
    return margins


def _most_likely_prefixes(
    margins: np.ndarray, angle: float, miss_rate: float, limit: int | None
) -> np.ndarray:
    """Beam-search prefixes bit by bit, splitting the ``miss_rate`` pruning budget evenly."""
    prefixes = np.zeros(1, np.int64)
    probs = np.ones(1)
    for margin in margins.tolist():
        flip_prob = (
            math.erfc(abs(margin) / math.tan(angle) / math.sqrt(2)) / 2 if angle else 0
        )
        prefixes = np.concatenate(
            [2 * prefixes + (margin > 0), 2 * prefixes + (margin <= 0)]
        )
        probs = np.concatenate([probs * (1 - flip_prob), probs * flip_prob])
        order = np.argsort(probs, kind="stable")
        top_indices = order[np.cumsum(probs[order]) > miss_rate / len(margins)][::-1][
            :limit
        ]
        prefixes = prefixes[top_indices]
        probs = probs[top_indices]
    return prefixes
