"""Find and remove benchmark passages in training texts, with built-in functions only.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A test
window is a run of ``window`` words of a benchmark item, or a whole item that has fewer. The hashes
of these are broadcast, and every window of every document probes them as it is scanned. Only the
hits go on, to be verified word by word. Items without words match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.llm.columns import (
    ascii_lower,
    document_join_condition,
    text_hash,
    text_or_empty,
)
from issuemill.llm.selection import materialize_join_keys, without_listed
from issuemill.llm.spans import covered_length, replace_spans
from issuemill.sources.scratch import materialize, materialize_and_measure

WINDOW = 10
WORD_CHARACTERS = r"a-zA-Z0-9\x{80}-\x{10FFFF}"
# A benchmark with more distinct windows than this is joined by a shuffle instead.
MAX_BROADCAST_HASHES = 10_000_000

_DOCUMENT = ("doc_id", "text_hash", "n_words")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """One row per document, repeated ones included, saying what it shares with the benchmark.

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurring window), ``hits``
    (those windows, as spans of word positions) and the sorted ``item_ids`` they come from. An item
    with a null id still causes hits, but is not listed. Other columns of the inputs are not read.
    """
    found, tests = _find_benchmark_hits(docs, benchmark, window)
    items = (
        _build_benchmark_windows(benchmark, window)
        .join(tests, "window")
        .select("test", "item_id")
    )
    # Each distinct window of a document fetches its items; the first takes the other columns along.
    own = F.when(F.coalesce("place", F.lit(0)) == 0, F.struct("copies", "hits"))
    # Clean documents have no window, and must not all meet under the null key.
    no_test = -1 - F.shiftrightunsigned("text_hash", 1)
    return (
        found.select("*", F.posexplode_outer("tests").alias("place", "test"))
        .select(*_DOCUMENT, F.coalesce("test", no_test).alias("test"), own.alias("own"))
        .join(materialize_join_keys(items.distinct()), "test", "left")
        .groupBy(*_DOCUMENT)
        .agg(
            F.any_value("own", True).alias("own"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .select("*", "own.hits", F.explode(F.sequence(F.lit(1), F.col("own.copies"))))
        .select(
            "doc_id",
            "n_words",
            covered_length(F.col("hits")).alias("n_hit"),
            "hits",
            "item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """The rows of ``docs`` in which no test window occurs, with all their columns."""
    return without_listed(docs, _find_contaminated_docs(docs, benchmark, window))


def cut_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """All rows of ``docs``, without the hit words and the separators that follow them.

    Texts without a hit, null ones included, stay exactly as they are.
    """
    found = materialize(_find_contaminated_docs(docs, benchmark, window))
    text, hits = docs["text"], found["hits"]
    opening = F.regexp_extract(text, f"^[^{WORD_CHARACTERS}]*", 0)
    units = F.regexp_extract_all(
        text, F.lit(f"[{WORD_CHARACTERS}]+[^{WORD_CHARACTERS}]*"), 0
    )
    rest = F.concat(opening, replace_spans(units, hits, lambda _: F.lit("")))
    return (
        docs.join(found, document_join_condition(docs, found), "left")
        .withColumn("text", F.when(hits.isNull(), text).otherwise(rest))
        .drop(found["doc_id"], found["text_hash"], hits)
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    found, _ = _find_benchmark_hits(docs, benchmark, window)
    return found.where(F.size("hits") > 0).select("doc_id", "text_hash", "hits")


def _extract_words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(f"[{WORD_CHARACTERS}]+"), 0
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        benchmark.select("item_id", _extract_words().alias("words"))
        .where(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", F.col("start"), window).alias("window"))
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """The hits of each distinct document, in one scan, and the windows by their ``test`` number.

    Each document also sends one row with the start -1, so that those without hits are counted too.
    """
    hashed = F.xxhash64("window").alias("hash")
    windows = (
        _build_benchmark_windows(benchmark, window).select("window", hashed).distinct()
    )
    tests, measured = materialize_and_measure(
        windows.withColumn("test", F.monotonically_increasing_id()),
        count="count(*)",
        lengths="collect_set(size(window))",
    )
    hashes = tests.select("hash", F.lit(True).alias("is_listed")).distinct()
    if measured["count"] <= MAX_BROADCAST_HASHES:
        hashes = F.broadcast(hashes)

    start = F.col("start")
    is_window = F.col("start") >= 0
    lengths = F.when(is_window, F.lit(sorted(measured["lengths"]))).otherwise(
        F.lit([0])
    )
    suspects = (
        docs.select("doc_id", text_hash(), _extract_words().alias("words"))
        .withColumn("start", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)))
        .withColumn("length", F.explode(lengths))
        .withColumn(
            "window", F.when(is_window, F.slice("words", start + 1, F.col("length")))
        )
        .withColumn(
            "hash",
            F.when(is_window, F.xxhash64("window")).otherwise(F.xxhash64("doc_id")),
        )
        .withColumn("n_words", F.size("words").cast("bigint"))
        .join(hashes, "hash", "left")
        .where(F.col("is_listed") | ~is_window)
    )
    hit = F.struct(start, (start + F.size("window")).alias("end"))
    found = (
        suspects.join(tests, ["hash", "window"], "left")
        .groupBy(*_DOCUMENT)
        .agg(
            F.count_if(~is_window).alias("copies"),
            F.sort_array(F.collect_set(F.when(F.col("test").isNotNull(), hit))).alias(
                "hits"
            ),
            F.collect_set("test").alias("tests"),
        )
    )
    return found, tests
