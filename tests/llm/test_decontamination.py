"""Tests for benchmark decontamination, using hand-computed cases and a brute-force search."""

import random
import re

import pytest

from issuemill.llm import decontamination
from issuemill.llm.decontamination import (
    cut_contaminated,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_tuples

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, TWELVE_WORDS),
    (9, "Ten, eleven!"),
    (9, "ten eleven"),
    (3, "Été"),
    (None, "no id"),
]
ROWS_WITHOUT_WORDS = [(4, None), (5, ""), (6, "?!")]
CLEAN_DOCUMENTS = [
    (1, "one two three four five six seven eight nine"),
    (2, "été is not lower-cased"),
    (5, "another text under the id of a contaminated one"),
    *EDGE_CASE_ROWS,
]
CONTAMINATED_DOCUMENTS = [
    (3, f"(Intro) {TWELVE_WORDS.upper().replace(' ', '_')}. Outro."),
    (4, f"{generate_text(0, 100_000)} ten eleven"),
    (5, "no id, Été"),
    (5, "no id, Été"),
]


def benchmark(spark, items=(*BENCHMARK_ITEMS, *ROWS_WITHOUT_WORDS)):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", items), "words hash"
    )


@pytest.fixture
def docs(spark):
    return with_conflicting_columns(
        documents(spark, CLEAN_DOCUMENTS + CONTAMINATED_DOCUMENTS),
        "hits text_hash words start",
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_counts_contaminated_words_per_document(
    spark, docs, monkeypatch, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", max_broadcast)
    result_df = find_contamination(docs, benchmark(spark))
    rows = collect_sorted_tuples(result_df.drop("hits"))
    assert len(rows) == len(CLEAN_DOCUMENTS + CONTAMINATED_DOCUMENTS)
    assert [row for row in rows if row[2]] == [
        (3, 14, 12, [9, 10]),
        (4, 100_002, 2, [9]),
        (5, 3, 3, [3]),
        (5, 3, 3, [3]),
    ]
    assert (9001, 0, 0, []) in rows
    assert "Python" not in get_physical_plan(result_df)


def test_counts_match_brute_force_ngram_search(spark):
    rng = random.Random(0)

    def make_random_texts(count, max_fragments):
        fragments = ["a ", "A,", "b ", "é-", "7\n", "c"]
        return [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(count)
        ]

    def tokenize(text):
        return re.findall("[a-z0-9é]+", text.lower())

    texts = make_random_texts(150, 40)
    items = make_random_texts(25, 12)
    expected = []
    for doc_id, words in enumerate(map(tokenize, texts)):
        hit_positions, matched_item_ids = set(), set()
        for item_id, item_words in enumerate(map(tokenize, items)):
            size = min(len(item_words), 4)
            ngrams = [
                item_words[i : i + size]
                for i in range(len(item_words) - size + 1)
                if item_words
            ]
            for start in (
                i for i in range(len(words)) if words[i : i + size] in ngrams
            ):
                hit_positions |= set(range(start, start + size))
                matched_item_ids.add(item_id)
        expected.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_item_ids))
        )
    benchmark_df = benchmark(spark, list(enumerate(items)))
    matched_item_ids = find_contamination(
        documents(spark, enumerate(texts)), benchmark_df, window=4
    )
    assert collect_sorted_tuples(matched_item_ids.drop("hits")) == expected


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark, docs):
    clean_df = drop_contaminated(docs, benchmark(spark))
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df.select("doc_id", "text")) == sort_rows(
        CLEAN_DOCUMENTS
    )


def test_cut_contaminated_removes_only_matched_words(spark, docs):
    result_df = cut_contaminated(docs, benchmark(spark))
    assert result_df.columns == docs.columns
    decontaminated_rows = [
        (3, "(Intro) Outro."),
        (4, f"{generate_text(0, 100_000)} "),
        (5, ""),
        (5, ""),
    ]
    assert collect_sorted_tuples(result_df.select("doc_id", "text")) == sort_rows(
        CLEAN_DOCUMENTS + decontaminated_rows
    )


def test_empty_tables(spark, docs):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    result_df = find_contamination(docs, benchmark(spark, []))
    assert [row.n_hit for row in result_df.collect()] == [0] * len(
        CLEAN_DOCUMENTS + CONTAMINATED_DOCUMENTS
    )
