"""Detect credentials with regex patterns and randomness tests, using only built-in functions.

The first pass computes a p-value for each distinct long token (:mod:`~issuemill.llm.randomness`)
and builds a small histogram per encoding and length, because the tests gain power with length. Each
histogram yields a cutoff that controls false discoveries. The second pass reports tokens above it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuemill.functions.literals import literal_array
from issuemill.llm.columns import let, running_sums, text_or_empty
from issuemill.llm.randomness import detect_encoding, randomness_p_value
from issuemill.llm.spans import make_finding, sort_findings, redact_text

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

FALSE_DISCOVERY_RATE = 0.01
# Grade g bins p-values from 2 ** (-(g + 1) / 4) to 2 ** (-g / 4); the last grade extends to zero.
GRADES_PER_HALVING = 4
LAST_GRADE = 160
FIRST_NARROW_GRADE = 3 * GRADES_PER_HALVING


def find_secrets(docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Add a ``secrets`` column of findings, sorted by position, with code-point offsets.

    The kinds ``assign``, ``access`` and ``hex`` come from the patterns, and ``random`` from the
    tests at false discovery rate ``fdr``. Kinds may overlap. Null and empty texts have no findings.
    Every occurrence of a token is reported, but duplicates do not affect classification.
    """
    return docs.withColumn("secrets", _detect_secret_spans(docs, fdr))


def redact_secrets(docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Replace each finding with a tag such as ``[HEX]``. Clean and null texts are unchanged."""
    findings = _detect_secret_spans(docs, fdr)
    return docs.withColumn(
        "text", let(findings, lambda spans: redact_text(F.col("text"), spans))
    )


def randomness_cutoffs(docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Return the highest ``grade`` classified as random in each encoding and length ``stratum``.

    The Benjamini-Hochberg procedure first identifies structured tokens, of which at most ``fdr``
    are truly random. The structured tokens it misses may still outnumber the secrets. Random tokens
    have uniform p-values, so their number is estimated from those above 1/2 (Storey, 2002). The
    p-value cutoff is raised until at most ``fdr`` of the tokens above it exceed that estimate. It
    also stays above any grade with clearly more than twice its expected count, because a few dozen
    structured tokens are within the sampling error of the total, but not that of one narrow grade.

    Tokens are deduplicated first, since duplicates share a p-value and would look like an excess.
    """
    tokens = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(TOKEN), 0)).alias("token")
    )
    graded = tokens.distinct().select(F.inline(F.array(_grade_token(F.col("token")))))
    grade, count = F.col("grade"), F.col("count")
    window = Window.partitionBy("stratum")
    total = F.sum(count).over(window)
    cum_count = F.sum(count).over(window.orderBy("grade"))
    n_above_half = F.sum(F.when(grade < GRADES_PER_HALVING, count).otherwise(0)).over(
        window
    )
    # Use an upper confidence bound so that sampling noise does not hide secrets in small strata.
    n_random = 2 * (n_above_half + 3 * F.sqrt(n_above_half) + 3)
    expected = n_random * (_grade_upper_bound(grade) - _grade_upper_bound(grade + 1))
    has_excess = (grade >= FIRST_NARROW_GRADE) & (count > 2 * expected + 3)
    is_structured = has_excess | (
        _grade_upper_bound(grade) <= fdr * (total - cum_count + count) / total
    )
    is_pure = (1 - fdr) * cum_count <= n_random * (1 - _grade_upper_bound(grade + 1))
    return (
        graded.groupBy("stratum", "grade")
        .count()
        .withColumns({"is_structured": is_structured, "is_pure": is_pure})
        .withColumn(
            "is_structured", F.max("is_structured").over(window.orderBy("grade"))
        )
        .where("is_pure AND NOT is_structured")
        .groupBy("stratum")
        .agg(F.max("grade").alias("grade"))
    )


def _grade_upper_bound(grade: Column) -> Column:
    return F.pow(2, -grade / GRADES_PER_HALVING)


def _grade_token(token: Column) -> Column:
    """Return a token's ``stratum`` (two length buckets per doubling) and p-value ``grade``."""

    def compute_grade(encoding: Column) -> Column:
        stratum = F.concat_ws(
            ":", encoding["name"], F.floor(2 * F.log2(F.octet_length(token)))
        )
        min_p_value = math.pow(2, -LAST_GRADE / GRADES_PER_HALVING)
        p_value = F.greatest(randomness_p_value(token, encoding), F.lit(min_p_value))
        grade = F.floor(-GRADES_PER_HALVING * F.log2(p_value))
        return F.struct(stratum.alias("stratum"), grade.alias("grade"))

    return let(detect_encoding(token), compute_grade)


def _detect_secret_spans(docs: DataFrame, fdr: float) -> Column:
    # Safe to collect: at most one row per encoding and length bucket, a few hundred in total.
    rows = [row.asDict() for row in randomness_cutoffs(docs, fdr).collect()]
    cutoffs = F.map_from_entries(
        literal_array(rows, "struct<stratum string, grade bigint>")
    )

    def is_random(token: Column) -> Column:
        return let(
            _grade_token(token),
            lambda score: score["grade"] <= cutoffs[score["stratum"]],
        )

    def has_long_value(match: Column) -> Column:
        return F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= MIN_ASSIGNED_LENGTH

    findings = F.concat(
        _find_pattern_spans("assign", ASSIGNMENT, has_long_value),
        _find_pattern_spans("access", ACCESS_KEY),
        _find_pattern_spans("hex", HEX_STRING),
        _find_pattern_spans("random", TOKEN, is_random),
    )
    return sort_findings(findings, KINDS)


def _find_pattern_spans(
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = lambda _: F.lit(True),
) -> Column:
    """Return a finding for each leftmost non-overlapping match that satisfies ``predicate``.

    Offsets are running sums of the match and gap lengths, and are computed only when needed.
    """
    text = text_or_empty()

    def build_spans(matches: Column, mask: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_sums(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )

        def build_span(end: Column, i: Column) -> Column:
            start = end - F.length(matches[i])
            return F.when(
                mask[i], make_finding(F.lit(kind), start, end, F.lit(kind != "random"))
            )

        spans = F.array_compact(F.transform(ends, build_span))
        return F.when(F.array_contains(mask, True), spans).otherwise(F.array())

    def evaluate_matches(matches: Column) -> Column:
        return let(
            F.transform(matches, predicate), lambda mask: build_spans(matches, mask)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), evaluate_matches)
