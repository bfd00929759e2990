"""Maximum inner-product search with an LSH forest (Bawa, Condie and Ganesan, 2005).

All trees share their leading hash bits, which partition the vectors into ranges of bounded size
(:mod:`~issuemill.llm.prefix_ranges`). Each task builds the rest of the trees for one range and
answers the queries routed to it; Spark then selects the top results across all ranges.

A first pass searches a few trees in each query's most likely ranges to estimate how similar its
neighbours are. The query is then routed only to ranges that could contain such neighbours. The
bottom-up search there has no candidate limit. It stops when the hash collision probability shows
that the target recall is reached, regardless of the data distribution (Aumüller et al., 2019).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from issuemill.llm.prefix_ranges import probe_prefixes, hash_prefix
from issuemill.llm.selection import materialize_join_keys
from issuemill.session import task_count
from issuemill.sources.scratch import materialize, materialize_and_measure

TREES = 128
HASH_BITS = 48
RECALL = 0.92
SHARD_ROWS = 16_384
BLOCK_QUERIES = 65_536
RANGE = ["length", "range"]
# Fraction of the allowed miss rate allocated to ranges that a query does not probe.
ROUTING_SHARE = 0.25
# First-pass settings: ranges to probe, cosine assumed when ranking them, tree count and recall.
SCOUTED_RANGES, SCOUT_COSINE = 4, 0.9
SCOUT_TREES, SCOUT_RECALL = 16, 0.3


class PrefixForest:
    """An LSH forest that stores each tree as the sorted random-hyperplane hashes of the vectors.

    An extra coordinate pads all vectors to the same norm, so that angles rank inner products.
    The trees are concatenated in a single array, with the tree index stored above the hash bits.
    """

    def __init__(self, vectors: np.ndarray, n_trees: int = TREES) -> None:
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        padding = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        self._vectors = scaled.astype(np.float32)
        # Twice the maximum float32 rounding error of a cosine.
        self._margin = (vectors.shape[1] + 3) * np.finfo(np.float32).eps
        shape = (n_trees, vectors.shape[1] + 1, HASH_BITS)
        self._planes = np.random.default_rng(0).standard_normal(shape, np.float32)
        hashes = self._hashes(self._vectors, padding)
        order = hashes.argsort(axis=1)
        self._keys = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def search(
        self, queries: np.ndarray, k: int, recall: float
    ) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` candidates, plus any within rounding error of the cutoff.

        Each of the true ``k`` nearest neighbours is included with probability at least ``recall``.
        """
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        normalized = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(
            np.float32
        )
        for query, keys in zip(
            normalized,
            self._hashes(normalized, np.zeros(len(normalized))).T,
            strict=True,
        ):
            rows, cosines = self._ascend(query, keys, k, recall)
            cutoff = np.partition(cosines, -k)[-k] if len(rows) > k else -np.inf
            yield rows[cosines >= cutoff - self._margin]

    def _hashes(self, vectors: np.ndarray, padding: np.ndarray) -> np.ndarray:
        points = np.column_stack([vectors, padding]).astype(np.float32)
        bit_weights = 2.0 ** np.arange(HASH_BITS)
        hashes = [(points @ planes > 0) @ bit_weights for planes in self._planes]
        return np.array(hashes, np.int64) + (
            np.arange(len(hashes))[:, None] << HASH_BITS
        )

    def _descend(self, keys: np.ndarray, k: int) -> int:
        """Find each tree's longest-prefix matches and return the depth that ``k`` of them reach."""
        positions = np.searchsorted(self._keys, keys)
        differences = np.sort(
            self._keys.take([positions - 1, positions], mode="clip") ^ keys, axis=None
        )
        return HASH_BITS - int(differences[min(k, len(keys)) - 1]).bit_length()

    def _ascend(
        self, query: np.ndarray, keys: np.ndarray, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Shorten the prefix in all trees at once, scoring each newly matched row."""
        is_seen = np.zeros(len(self._vectors), bool)
        rows, cosines = np.empty(0, np.int64), np.empty(0)
        depth = self._descend(keys, k)
        while True:
            span = 1 << (HASH_BITS - depth)
            starts, ends = np.searchsorted(
                self._keys, (keys & -span)[:, None] + [0, span]
            ).T
            sizes = ends - starts
            positions = np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())
            was_seen = is_seen.copy()
            is_seen[self._rows[positions]] = True
            new_rows = np.flatnonzero(is_seen != was_seen)
            rows = np.concatenate([rows, new_rows])
            cosines = np.concatenate(
                [cosines, self._vectors.take(new_rows, axis=0) @ query]
            )
            target_depth = _depth_for_recall(cosines, k, recall, len(keys))
            if depth <= target_depth:
                return rows, cosines
            # Step only halfway, since finding closer neighbours will increase the target depth.
            depth -= max(1, (depth - target_depth) // 2)


def _depth_for_recall(cosines: np.ndarray, k: int, recall: float, n_trees: int) -> int:
    """Return the longest prefix length that achieves ``recall`` at the current k-th best cosine."""
    if len(cosines) < k:
        return 0
    angle = math.acos(min(1.0, max(-1.0, np.partition(cosines, -k)[-k])))
    per_tree_recall = 1 - (1 - recall) ** (1 / n_trees)
    return int(
        np.count_nonzero(
            (1 - angle / math.pi) ** np.arange(1, HASH_BITS + 1) > per_tree_recall
        )
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = RECALL,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are not read. The score is the
    exact inner product in double precision, and ties go to the smaller id. Each query searches the
    vectors of the same dimension, excluding the one with its own id. Rows with a null id are
    ignored, as are vectors that are null, empty, all zero or contain non-finite values. Duplicate
    ids are deduplicated by keeping the lexicographically smallest vector.
    """
    vectors, metrics = _prepare_vectors(vectors)
    queries, _ = _prepare_vectors(queries)
    prefix_bits = (math.ceil(max(metrics["count"], 1) / shard_rows) - 1).bit_length()
    routing_miss_rate = (1 - recall) * ROUTING_SHARE
    embedding = F.col("embedding")
    columns = ("vec_id", "embedding", "length")
    stored = materialize(
        vectors.select(*columns, hash_prefix(embedding, prefix_bits).alias("range"))
    )

    def search_ranges(
        rows: DataFrame, ranges: Column, n_trees: int, shard_recall: float
    ) -> DataFrame:
        def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, k, shard_recall, n_trees)

        routed = materialize(rows.select(*columns, ranges.alias("ranges")))
        probes = routed.select(*columns, F.explode("ranges").alias("range"))
        cogrouped = _cells(probes, stored, block_queries, shard_rows)
        return cogrouped.applyInArrow(
            search_cogroup, "query_id bigint, vec_id bigint, score double"
        )

    if 1 << prefix_bits <= SCOUTED_RANGES:
        all_ranges = F.lit(list(range(1 << prefix_bits))).cast("array<bigint>")
        return _select_top_k(search_ranges(queries, all_ranges, TREES, recall), k)
    initial_ranges = probe_prefixes(
        embedding, F.lit(SCOUT_COSINE), prefix_bits, limit=SCOUTED_RANGES
    )
    initial_top_k = materialize(
        _select_top_k(
            search_ranges(queries, initial_ranges, SCOUT_TREES, SCOUT_RECALL), k
        )
    )
    kth_scores = initial_top_k.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    min_cosine = F.try_divide("score", F.col("norm") * F.lit(metrics["max_norm"]))
    candidate_ranges = probe_prefixes(
        embedding, min_cosine, prefix_bits, routing_miss_rate
    )
    candidates = search_ranges(
        queries.join(kth_scores, "vec_id", "left"),
        candidate_ranges,
        TREES,
        recall + routing_miss_rate,
    )
    return _select_top_k(
        candidates.unionByName(initial_top_k.drop("rank")).distinct(), k
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _cells(
    visits: DataFrame, stored: DataFrame, block_queries: int, shard_rows: int
) -> PandasCogroupedOps:
    """Cogroup queries and vectors by range, splitting oversized ranges into blocks or shards."""

    def count_splits(rows: DataFrame, split_size: int, output_col: str) -> DataFrame:
        return rows.groupBy(RANGE).agg(
            F.ceil(F.count("*") / split_size).cast("int").alias(output_col)
        )

    def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        keys = [*RANGE, "shard", "block"]
        return (
            rows.join(split_counts, RANGE)
            .withColumn(
                salt_col,
                F.pmod(F.xxhash64("vec_id"), F.col(f"{salt_col}s")).cast("int"),
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            .drop("shards", "blocks")
            .repartition(task_count(rows.sparkSession), *keys)
            .groupBy(*keys)
        )

    block_counts = count_splits(visits, block_queries, "blocks")
    split_counts = materialize_join_keys(
        block_counts.join(count_splits(stored, shard_rows, "shards"), RANGE)
    )
    return salt_and_group(visits, "block", "shard").cogroup(
        salt_and_group(stored, "shard", "block")
    )


def _prepare_vectors(rows: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists(embedding, lambda value: value != 0)
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, value: acc + value * value)
    )
    return materialize_and_measure(
        rows.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(embedding).alias("embedding"))
        .withColumns({"length": F.size("embedding"), "norm": norm}),
        count="count(*)",
        max_norm="max(norm)",
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, recall: float, n_trees: int
) -> pa.Table:
    """Return the top ``k`` vectors in ``shard`` for each query in ``block``."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block) and len(shard):
        ids, vectors = _as_matrix(shard)
        query_ids, queries = _as_matrix(block)
        # Request k + 1 neighbours because the shard may contain the query itself.
        candidates = PrefixForest(vectors, n_trees).search(queries, k + 1, recall)
        for query_id, query, rows in zip(query_ids, queries, candidates, strict=True):
            rows = rows[ids[rows] != query_id]
            # Sum left to right so that equal vectors get the same score on any machine.
            scores = np.cumsum(vectors[rows] * query, axis=1)[:, -1]
            top_k = np.lexsort((ids[rows], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    columns = [np.concatenate(chunks) for chunks in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _as_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.reshape(len(rows), -1)
