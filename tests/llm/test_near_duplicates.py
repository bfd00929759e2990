"""Tests for near-duplicate clustering and its helpers, validated against brute force."""

import itertools
import random

import numpy as np
import pytest

from issuemill.llm import linking, selection
from issuemill.llm.components import connected_components
from issuemill.llm.hyperminhash import (
    REGISTER,
    estimate_jaccard,
    extract_shingles,
    sketch,
)
from issuemill.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from issuemill.llm.rare_shingles import RareShingleIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, settings, collect_sorted_tuples


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def compute_reference_clusters(texts):
    word_lists = [text.split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_borderline_corpus():
    """Generate near-threshold variants, overlapping windows, shared-prefix texts and short texts."""
    rng = random.Random(0)
    words = generate_text(2, 900).split()
    texts = [
        *(
            apply_random_edits(generate_text(1, 150), rng.randint(0, 7), rng)
            for _ in range(150)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 800, 12)),
        *(
            f"{generate_text(3, 80)} {generate_text(100 + n, rng.randint(5, 60))}"
            for n in range(80)
        ),
        *(" ".join(words[:n]) for n in range(1, 14)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(linking, "BLOCK_ROWS", block_rows)
    texts = make_borderline_corpus()
    assert collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, enumerate(texts)))
    ) == compute_reference_clusters(texts)


def test_clusters_match_brute_force_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", 0)
    texts = make_borderline_corpus()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_tuples(
            cluster_near_duplicates(documents(spark, enumerate(texts)))
        )
    assert actual == compute_reference_clusters(texts)


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for seed in range(150):
        n_shingles = 4 * (1 + seed % 50)
        words = generate_text(seed, n_shingles + 5).split()
        texts.append(" ".join(words[: n_shingles * 3 // 4 + 4]))
        texts.append(" ".join(words[: n_shingles + 4 + (seed % 3 == 0)]))
    actual = collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, enumerate(texts)))
    )
    assert actual == compute_reference_clusters(texts)
    assert sum(not is_kept for *_, is_kept in actual) == 100


def test_large_near_duplicate_clusters_skip_second_comparison_pass(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 32)
    monkeypatch.delattr(linking, "_stray_visits")
    texts = [f"{generate_text(0, 200)} ending{n}" for n in range(600)] + [
        generate_text(1, 50)
    ] * 600
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(clusters_df.groupBy("component_id").count()) == [
        (0, 600),
        (600, 600),
    ]


def make_templated_pages(n_pages, n_unique_words):
    """Generate pages from one template. Every tenth page has a near-duplicate and no other match."""
    pages = [
        f"{generate_text(0, 160)} {generate_text(n + 1, n_unique_words)}"
        for n in range(n_pages)
    ]
    return pages + [f"{page} again" for page in pages[::10]]


@pytest.mark.parametrize(
    "own_words", [40, 70], ids=["alike to a sketch", "alike in bands"]
)
def test_block_probes_scale_linearly_for_templated_pages(spark, monkeypatch, own_words):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 64)
    probe_dfs, original_fn = [], linking._stray_visits
    monkeypatch.setattr(
        linking,
        "_stray_visits",
        lambda df: probe_dfs.append(original_fn(df)) or probe_dfs[-1],
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(make_templated_pages(4000, own_words)))
    )
    dropped_df = clusters_df.where("NOT kept").select("doc_id", "component_id")
    assert collect_sorted_tuples(dropped_df) == [(4000 + n, 10 * n) for n in range(400)]
    # Comparing against every block would take 69 probes per page.
    assert 0 < sum(df.count() for df in probe_dfs) < 3 * 4400


def test_rare_shingle_index_selects_only_true_near_duplicates_as_candidates():
    shingle_ids = {}
    shingles_per_page = (
        extract_shingles(page.encode()) for page in make_templated_pages(1000, 40)
    )
    shingle_sets = [
        np.array(
            [shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles]
        )
        for shingles in shingles_per_page
    ]
    index = RareShingleIndex(shingle_sets, 75)
    assert (
        sum(index.may_link(i, np.arange(i)).sum() for i in range(len(shingle_sets)))
        == 100
    )


def test_template_only_document_links_all_templated_pages(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    texts = [*make_templated_pages(200, 40), generate_text(0, 160)]
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(clusters_df.groupBy("component_id").count()) == [
        (0, len(texts))
    ]


def test_handles_edge_case_and_long_rows(spark):
    long_text = generate_text(0, 100_000)
    extra_rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, "THE  same\trow TWICE"),
        (4, "É"),
        (5, "é"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + extra_rows), "node root kept digest bytes"
    )
    assert collect_sorted_tuples(cluster_near_duplicates(docs_df)) == [
        (None, 1, None, True),
        (1, 99_996, 1, True),
        (2, 99_997, 1, False),
        (3, 1, 3, True),
        (4, 1, 4, True),
        (5, 1, 5, True),
        (9001, 0, 9001, True),
        (9002, 0, 9002, True),
        (9003, 0, 9003, True),
        (9004, 1, 3, False),
        (9004, 1, 3, False),
        (9004, 1, 9004, True),
        (9005, 3, 9005, True),
    ]


def test_deduplication_keeps_one_row_per_cluster_even_with_identical_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, generate_text(0, 50)),
        (6, generate_text(0, 51)),
        (None, generate_text(0, 52)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "text_hash root")
    expected = {*EDGE_CASE_ROWS, (6, generate_text(0, 51))}
    assert collect_sorted_tuples(drop_near_duplicates(docs_df)) == sort_rows(
        (*row, "text_hash", "root") for row in expected
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("size", "shared"), [(40, 30), (3000, 2500), (3000, 0)])
def test_jaccard_estimates_are_unbiased(size, shared):
    def estimate(seed):
        words = generate_text(seed, 2 * size - shared + 4).encode().split()
        left, right = (
            np.frombuffer(sketch(b" ".join(part))["registers"], REGISTER)
            for part in (words[: size + 4], words[size - shared :])
        )
        return estimate_jaccard(left, size, right[None], np.array([size]))[0]

    exact_jaccard = shared / (2 * size - shared)
    mean_estimate = np.mean([estimate(seed) for seed in range(100)])
    assert mean_estimate == pytest.approx(exact_jaccard, abs=0.01 if shared else 0.0003)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(path),
        *((999, leaf) for leaf in range(500, 900)),
        *(tuple(rng.sample(range(1000, 1400), 2)) for _ in range(250)),
    ]
    edges_df = create_df(
        spark, "node bigint, root bigint", [(max(edge), min(edge)) for edge in edges]
    )
    roots = find_connected_components(itertools.chain(*edges), edges)
    assert collect_sorted_tuples(connected_components(edges_df)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
