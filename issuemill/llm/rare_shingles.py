"""Prefix filtering: similar sets share a shingle among the rarest of each (Xiao et al., 2008).

Pages generated from one template collide in many LSH bands and have similar sketches, but their
rarest shingles differ. The filter avoids comparing such pages pairwise, with no false negatives.
In any matching pair, the smaller set has a shared shingle among its few rarest, its *anchors*.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuemill.llm.hyperminhash import shingle_hashes, split_words
from issuemill.llm.tasks import map_texts
from issuemill.operators.groups import with_group_totals
from issuemill.sources.scratch import materialize

Rank = TypeVar("Rank", Column, np.ndarray)


class RareShingleIndex:
    """Index for finding candidate matches among sets within one task. Shingle ids start at 0."""

    def __init__(self, shingle_sets: Sequence[np.ndarray], threshold_pct: int) -> None:
        doc_freq = np.bincount(np.concatenate(shingle_sets))
        self._rare, self._anchors = [], []
        for shingles in shingle_sets:
            ranked = shingles[np.lexsort((shingles, doc_freq[shingles]))]
            ranks = np.arange(len(shingles))
            self._rare.append(ranked[_is_rare(ranks, len(shingles), threshold_pct)])
            self._anchors.append(
                ranked[_is_anchor(ranks, len(shingles), threshold_pct)]
            )
        self._rare_in, self._anchor_in = _Postings(self._rare), _Postings(self._anchors)

    def may_link(self, set_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return, for each candidate, whether an anchor of either set is rare in the other."""
        has_overlap = np.zeros(len(self._rare), bool)
        has_overlap[self._rare_in.holders_of(self._anchors[set_id])] = True
        has_overlap[self._anchor_in.holders_of(self._rare[set_id])] = True
        return has_overlap[candidate_ids]


def rare_shingle_blocking_keys(texts: DataFrame, threshold_pct: int) -> DataFrame:
    """Build prefix-filter blocking keys for any number of rows of ``node`` and binary ``text``.
    Returns ``node``, ``circle`` (the hash of a rare but shared shingle) and ``is_anchor``.
    """

    def hash_shingles(text: bytes) -> np.ndarray:
        return shingle_hashes(split_words(text)).view(np.int64)

    hashed = texts.select(
        "node", map_texts(F.col("text"), hash_shingles, "array<bigint>").alias("set")
    )
    shingles = materialize(hashed).selectExpr(
        "node", "size(set) AS size", "explode(set) AS circle"
    )
    rarity_window = Window.partitionBy("node").orderBy("holders", "circle")
    rank = F.col("rank")
    size = F.col("size").cast("bigint")
    return (
        with_group_totals(shingles, ["circle"], "node", holders=(F.sum, F.lit(1)))
        .withColumn("rank", F.row_number().over(rarity_window) - 1)
        .where(_is_rare(rank, size, threshold_pct) & (F.col("holders") > 1))
        .select(
            "circle", "node", _is_anchor(rank, size, threshold_pct).alias("is_anchor")
        )
    )


def _is_rare(rank: Rank, size: Column | int, threshold_pct: int) -> Rank:
    """Check whether the suffix from this rank is long enough to match some other set."""
    return 100 * (size - rank) >= threshold_pct * size


def _is_anchor(rank: Rank, size: Column | int, threshold_pct: int) -> Rank:
    """Check whether the suffix from this rank is long enough to match a set at least as large."""
    return (100 + threshold_pct) * (size - rank) >= 2 * threshold_pct * size


class _Postings:
    def __init__(self, lists: Sequence[np.ndarray]) -> None:
        shingles = np.concatenate(lists)
        order = np.argsort(shingles)
        self._shingles = shingles[order]
        self._holders = np.repeat(np.arange(len(lists)), list(map(len, lists)))[order]

    def holders_of(self, shingles: np.ndarray) -> np.ndarray:
        starts, ends = np.searchsorted(self._shingles, [shingles, shingles + 1])
        counts = ends - starts
        return self._holders[
            np.repeat(ends - counts.cumsum(), counts) + np.arange(counts.sum())
        ]
