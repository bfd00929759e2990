"""Tests for nearest-neighbour search with the hash-prefix forest, validated against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from issuemill.llm import jobs, neighbours
from issuemill.llm.neighbours import PrefixForest, nearest_neighbours
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_tuples


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def compute_recall(results, vectors, query_ids, k):
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    true_neighbours = dict(
        zip(query_ids, np.argsort(-scores, axis=1)[:, :k].tolist(), strict=True)
    )
    assert len(results) == len(query_ids) * k
    for query_id, _, vec_id, score in results:
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
    return sum(
        vec_id in true_neighbours[query_id] for query_id, _, vec_id, _ in results
    ) / len(results)


@pytest.mark.parametrize(
    ("spread", "shard_rows"), [(0, 10_000), (1, 10_000), (1, 1500)]
)
def test_recall_with_similar_and_widely_varying_norms(spark, spread, shard_rows):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 24)) * rng.lognormal(0, spread, (6000, 1))
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 50 = 0"),
        10,
        shard_rows=shard_rows,
        block_queries=50,
    )
    assert (
        compute_recall(
            collect_sorted_tuples(result_df), vectors, list(range(0, 6000, 50)), 10
        )
        >= 0.9
    )


def test_job_meets_recall_target(spark, data_dir):
    source = str(data_dir / "sf0.1")
    rows = jobs.read_table(spark, source, "embeddings").orderBy("vec_id").collect()
    assert [row.vec_id for row in rows] == list(range(len(rows)))
    vectors = np.array([row.embedding for row in rows])
    results = collect_sorted_tuples(jobs.embedding_neighbours(spark, source))
    assert compute_recall(results, vectors, list(range(0, len(rows), 20)), 20) >= 0.9


def test_clustered_queries_probe_few_ranges_regardless_of_range_count(
    spark, monkeypatch
):
    probe_counts, original_fn = [], neighbours._cells
    monkeypatch.setattr(
        neighbours,
        "_cells",
        lambda df, *args: probe_counts.append(df.count()) or original_fn(df, *args),
    )
    for size in (2000, 8000, 32_000):
        rng = np.random.default_rng(size)
        centres = np.repeat(rng.normal(size=(size // 40, 32)), 40, axis=0)
        vectors = centres + rng.normal(0, 0.05, centres.shape)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors_df = spark.createDataFrame(
            pa.table({"vec_id": range(size), "embedding": list(vectors)})
        )
        result_df = nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 20 = 0"), 10, shard_rows=250
        )
        assert (
            compute_recall(
                collect_sorted_tuples(result_df), vectors, list(range(0, size, 20)), 10
            )
            >= 0.9
        )
        # The three input sizes produce 8, 32 and 128 ranges.
        assert probe_counts[-1] < 3 * size / 20


def test_search_stops_early_when_neighbours_are_close(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    forest = PrefixForest(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    original_fn, candidate_counts = forest._ascend, []

    def record_candidate_count(*args):
        indices, cosines = original_fn(*args)
        candidate_counts.append(len(indices))
        return indices, cosines

    monkeypatch.setattr(forest, "_ascend", record_candidate_count)
    for cluster, indices in enumerate(forest.search(vectors[::40], 10, 0.9)):
        assert set(indices // 40) == {cluster}
    assert max(candidate_counts) < 100


def test_handles_invalid_vectors_ties_duplicates_and_mismatched_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (4, [-1.0, 0.0]),
        (5, [9.0, 9.0, 9.0]),
        (None, [7.0, 7.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, rows), "score rank shard block query_id"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 5")
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_identical_vectors_are_ranked_by_id(spark):
    vectors_df = embeddings(spark, ((n, [0.1, 0.7, 0.3]) for n in range(900)))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1"), 3, shard_rows=200
    )
    assert [row[2] for row in collect_sorted_tuples(result_df)] == [0, 2, 3]


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_row_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    for vectors_df, queries_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df).collect() == []
