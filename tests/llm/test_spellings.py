"""Tests for spelling variants against a brute-force reference. All misspellings are synthetic."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from issuemill.llm import near_words
from issuemill.llm.spellings import (
    SpellingRules,
    group_variants,
    find_spelling_variants,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import create_df, settings, collect_sorted_tuples


def are_spelling_variants(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def compute_reference_groups(counts, dominance):
    neighbours = {
        word: [other for other in counts if are_spelling_variants(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        parents[word] = (
            best if best and counts[best] >= dominance * counts[word] else None
        )

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return sort_rows(
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    )


def occurrences(spark, counts):
    words_df = create_df(
        spark, "word string, uses int", list(counts.items())
    ).repartition(3)
    return words_df.select("word", F.explode(F.sequence(F.lit(1), "uses")))


@pytest.mark.parametrize("max_block_words", [1, 40, 10_000])
def test_each_pair_is_counted_exactly_once_for_any_block_size(spark, max_block_words):
    rng = random.Random(0)
    words = ("".join(rng.choices("aab:é😀", k=rng.randint(1, 7))) for _ in range(1200))
    counts = {word: rng.choice([1, 1, 2, 3, 3, 9, 27, 90]) for word in words}
    rules = SpellingRules(min_length=1, min_count=1, dominance=3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = collect_sorted_tuples(
            group_variants(occurrences(spark, counts), rules, max_block_words)
        )
    assert actual == compute_reference_groups(counts, 3)
    assert any(root not in (word, parent) for word, parent, root, *_ in actual)


def test_handles_anagrams_and_alphabet_larger_than_column_count(spark):
    letters = [chr(0x4E00 + offset) for offset in range(150)]
    counts = Counter({f"ab{letter}cde": 5 for letter in letters}) + Counter(
        abcde=25, bacde=125
    )
    variants_df = group_variants(
        occurrences(spark, counts), SpellingRules(min_length=5)
    )
    assert collect_sorted_tuples(variants_df) == compute_reference_groups(
        dict(counts), 5
    )


def test_words_with_long_common_prefix_are_split_into_small_blocks(spark):
    words = [
        (f"{'stem' * 5}{''.join(suffix)}", 5)
        for suffix in itertools.product("abcdefgh", repeat=4)
    ]
    blocks_df = near_words._blocks(
        create_df(spark, "word string, n bigint", words), 100
    )
    sizes = [count for _, count in blocks_df.groupBy("block").count().collect()]
    assert max(sizes) <= 100
    assert sum(size**2 for size in sizes) < len(words) ** 2 / 10


def test_handles_edge_case_rows_ties_and_very_long_words(spark):
    long_word = "z" * 40_000
    texts = [
        "Colour, COLOUR-colour9colour colour " * 5,
        "colors " * 25 + "colorr " * 5 + "colar " * 9 + "colourr " * 4,
        "Écoles écoles " * 5,
        *[f"{long_word} {long_word}y"] * 5,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), "word n root"
    )
    assert collect_sorted_tuples(find_spelling_variants(docs)) == [
        ("colorr", "colors", "colors", 5, 2, 25),
        ("colors", None, "colors", 25, 1, None),
        ("colour", None, "colour", 25, 1, None),
        (long_word, None, long_word, 5, 1, None),
        (f"{long_word}y", None, f"{long_word}y", 5, 1, None),
        ("Écoles", None, "Écoles", 5, 1, None),
        ("écoles", None, "écoles", 5, 1, None),
    ]


def test_handles_empty_input_and_rejects_rules_that_allow_cycles(spark):
    assert find_spelling_variants(documents(spark, [])).collect() == []
    assert group_variants(occurrences(spark, {None: 9, "": 9})).collect() == []
    with pytest.raises(ValueError, match="twice as common"):
        SpellingRules(dominance=1)
