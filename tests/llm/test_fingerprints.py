"""Tests for scaled fingerprints, validated against full shingle sets."""

import statistics

import pytest
import xxhash
from pyspark.sql import functions as F

from issuemill.llm.fingerprints import (
    Sketcher,
    add_fingerprints,
    containment_in_corpus,
    from_hex,
    estimate_similarity,
    to_hex,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_tuples

SPARK_SEED = 42


def extract_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def compute_reference_fingerprint(shingles, scale=8):
    hashes = set()
    for shingle in shingles:
        value = SPARK_SEED
        for word in shingle:
            value = xxhash.xxh64_intdigest(
                xxhash.xxh64_digest(word, SPARK_SEED)[::-1], value
            )
        hashes.add(value >> 1)
    return (
        sorted(value for value in hashes if value < 2**63 // scale)
        or sorted(hashes)[:1]
    )


def fingerprint_pairs(spark, pairs, sketcher):
    pairs_df = create_df(spark, "one string, other string", pairs)
    return pairs_df.select(
        *(sketcher.fingerprint(F.col(name)).alias(name) for name in pairs_df.columns)
    )


def test_fingerprints_match_reference_for_edge_case_short_and_long_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n).title()) for n in range(40)),
        (40, generate_text(0, 100_000)),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "fingerprint hash"
    )
    result_df = add_fingerprints(docs_df)
    expected = [
        (*row, compute_reference_fingerprint(extract_shingles(row[1])), "hash")
        for row in rows
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert result_df.where(
        from_hex(to_hex(result_df.fingerprint)) != result_df.fingerprint
    ).isEmpty()


def test_scale_one_gives_exact_jaccard_and_containment(spark):
    pairs = [
        (f"{generate_text(1, n)} {generate_text(2, 30)}", generate_text(1, 60))
        for n in range(0, 90, 7)
    ]
    sketcher = Sketcher(scale=1)
    left = F.col("one")
    right = F.col("other")
    result_df = fingerprint_pairs(spark, pairs, sketcher).select(
        estimate_similarity(left, right), sketcher.containment(left, right)
    )
    shingle_pairs = [(extract_shingles(a), extract_shingles(b)) for a, b in pairs]
    assert collect_sorted_tuples(result_df) == sorted(
        (len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_pairs
    )


def test_containment_in_much_longer_text_is_unbiased(spark):
    book = generate_text(0, 20_000)
    words = book.split()
    pages = [
        f"{' '.join(words[n * 200 : n * 200 + 200])} {generate_text(n + 1, 196)}"
        for n in range(100)
    ]
    sketcher = Sketcher()
    fingerprints_df = fingerprint_pairs(
        spark, [(page, book) for page in pages], sketcher
    )
    estimates = [
        row[0]
        for row in fingerprints_df.select(
            sketcher.containment(*fingerprints_df)
        ).collect()
    ]
    assert {
        len(extract_shingles(page) & extract_shingles(book))
        / len(extract_shingles(page))
        for page in pages
    } == {0.5}
    assert statistics.mean(estimates) == pytest.approx(0.5, abs=0.025)
    assert statistics.stdev(estimates) < 0.09


def test_merging_and_downsampling_match_recomputed_fingerprints(spark):
    pairs = [
        (generate_text(n, n % 9 * n), generate_text(-n - 1, n % 7)) for n in range(40)
    ]
    fine_sketcher = Sketcher(scale=4)
    coarse_sketcher = Sketcher(scale=50)
    merged = fine_sketcher.merged(F.col("one"), F.col("other"))
    result_df = fingerprint_pairs(spark, pairs, fine_sketcher).select(
        merged, coarse_sketcher.thinned(merged)
    )
    shingle_unions = [extract_shingles(a) | extract_shingles(b) for a, b in pairs]
    expected = [
        (
            compute_reference_fingerprint(shingles, 4),
            compute_reference_fingerprint(shingles, 50),
        )
        for shingles in shingle_unions
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_texts_too_short_to_sample_are_similar_only_if_equal(spark):
    pairs = [("Hi there", "hi  there"), ("hi", "ho"), (None, " "), ("", "hi")]
    sketcher = Sketcher(scale=10**9)
    left = F.col("one")
    right = F.col("other")
    result_df = fingerprint_pairs(spark, pairs, sketcher).select(
        estimate_similarity(left, right), sketcher.containment(left, right)
    )
    assert list(map(tuple, result_df.collect())) == [
        (1, None),
        (0, None),
        (1, None),
        (0, None),
    ]


def test_corpus_containment_uses_union_of_all_documents(spark):
    corpus = [(n, generate_text(n, 200)) for n in range(5)] + EDGE_CASE_ROWS
    rows = [
        (1, f"{generate_text(1, 200)} {generate_text(3, 200)} {generate_text(9, 100)}"),
        (2, generate_text(8, 300)),
        *EDGE_CASE_ROWS,
    ]
    corpus_hashes = set(
        compute_reference_fingerprint(
            set().union(*(extract_shingles(text) for _, text in corpus))
        )
    )
    expected = []
    for doc_id, text in set(rows):
        sampled_hashes = {
            value
            for value in compute_reference_fingerprint(extract_shingles(text))
            if value < 2**60
        }
        containment = (
            len(sampled_hashes & corpus_hashes) / len(sampled_hashes)
            if sampled_hashes
            else None
        )
        expected.append((doc_id, len(sampled_hashes), containment))
    docs_df = with_conflicting_columns(
        documents(spark, rows), "hash salt found containment"
    )
    assert collect_sorted_tuples(
        containment_in_corpus(docs_df, documents(spark, corpus))
    ) == sort_rows(expected)


def test_empty_tables_and_invalid_scale(spark):
    empty_df = documents(spark, [])
    assert add_fingerprints(empty_df).collect() == []
    assert containment_in_corpus(empty_df, empty_df).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        Sketcher(scale=0)
