"""Tests for shared array expressions against plain Python equivalents."""

import itertools
import random

from pyspark.sql import functions as F

from issuemill.llm.columns import running_sums
from issuemill.llm.spans import covered_length, redact_text, replace_spans


def test_running_sums_match_accumulate_for_short_arrays(spark):
    df = spark.createDataFrame(
        [(list(range(n)),) for n in range(35)], "numbers array<int>"
    )
    for numbers, sums in df.withColumn(
        "sums", running_sums(F.col("numbers"))
    ).collect():
        assert sums == list(itertools.accumulate(numbers))


def test_nested_adjacent_and_overlapping_spans(spark):
    rng = random.Random(0)
    text = "abcdefghij😀lmnopqrst"
    cases = [
        (
            sorted(
                tuple(sorted(rng.sample(range(21), 2))) for _ in range(rng.randrange(5))
            ),
        )
        for _ in range(200)
    ]
    spans = F.col("spans")
    without_spans = replace_spans(F.split(F.lit(text), ""), spans, lambda _: F.lit(""))
    df = spark.createDataFrame(cases, "spans array<struct<start: int, end: int>>")
    for row_spans, length, remaining in df.select(
        spans, covered_length(spans), without_spans
    ).collect():
        covered = {i for start, end in row_spans for i in range(start, end)}
        assert length == len(covered)
        assert remaining == "".join(
            char for i, char in enumerate(text) if i not in covered
        )


def test_redaction_merges_overlapping_but_not_adjacent_spans(spark):
    df = spark.createDataFrame(
        [("0123456789", [("a", 1, 5), ("b", 2, 3), ("c", 4, 6), ("d", 6, 8)])],
        "text string, found array<struct<kind: string, start: int, end: int>>",
    )
    assert (
        df.select(redact_text(F.col("text"), F.col("found"))).first()[0] == "0[A][D]89"
    )
