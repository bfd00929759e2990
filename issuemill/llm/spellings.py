"""Group the spelling variants in a corpus under their most frequent forms.

The corpus is scanned once to count words, and all later steps run on the vocabulary:
:mod:`~issuemill.llm.near_words` finds words at edit distance 1, and a word with a much more
frequent neighbour is treated as a variant of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.llm.columns import ascii_lower, text_or_empty
from issuemill.llm.near_words import MAX_BLOCK_WORDS, find_similar_words
from issuemill.sources.scratch import materialize, materialize_and_measure

LETTER = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class SpellingRules:
    """Thresholds for word length, word count and the form-to-variant frequency ratio."""

    min_length: int = 6
    min_count: int = 5
    dominance: int = 5

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance < 2:
            raise ValueError(
                "words need a letter, and a form must be at least twice as common"
            )


DEFAULT_RULES = SpellingRules()


def find_spelling_variants(
    docs: DataFrame, rules: SpellingRules = DEFAULT_RULES
) -> DataFrame:
    """Apply :func:`group_variants` to all words in the documents.

    Null and empty texts have no words, long texts and words are not truncated, and duplicate rows
    are all counted. Ids and other columns are ignored. Empty input produces an empty result.
    """
    return group_variants(extract_words(docs, rules.min_length), rules)


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id, word`` per run of at least ``min_length`` Latin letters, lowercasing A-Z."""
    words = F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(f"{LETTER}{{{min_length},}}"), 0
    )
    return docs.select("doc_id", F.explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame,
    rules: SpellingRules = DEFAULT_RULES,
    max_block_words: int = MAX_BLOCK_WORDS,
) -> DataFrame:
    """Return one row per non-null ``word``, in any script, meeting the length and count minimums.

    ``n`` is the word's count, and ``n_near`` is the number of words that differ by one inserted,
    deleted or substituted code point. The most frequent of those (ties broken by code-point order)
    is its ``form``, with count ``form_n``, if it meets the dominance ratio; otherwise both are
    null. ``root`` is the end of the chain of forms and identifies the word's group.
    """
    vocabulary = materialize(
        occurrences.where(F.length("word") >= rules.min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= rules.min_count)
    )
    is_variant = F.col("rival_n") >= rules.dominance * F.col("n")
    words = materialize(
        vocabulary.join(
            find_similar_words(vocabulary, max_block_words), "word", "left"
        ).select(
            "word",
            F.when(is_variant, F.col("rival")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("rival_n")).alias("form_n"),
        )
    )
    roots = _resolve_chains(
        words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    )
    return words.join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_chains(edges: DataFrame) -> DataFrame:
    """Find each word's root by pointer jumping. Chains are short, as counts multiply per hop."""
    while True:
        updated = edges.join(edges.toDF("root", "further"), "root", "left").selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        materialized, metrics = materialize_and_measure(
            updated, moves="count_if(moved)"
        )
        edges = materialized.drop("moved")
        if not metrics["moves"]:
            return edges
