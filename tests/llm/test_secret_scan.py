"""Tests for secret scanning. All credentials are synthetic."""

import math
import random
import re
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from issuemill.llm.columns import let
from issuemill.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    detect_encoding,
    randomness_p_value,
)
from issuemill.llm.secret_scan import find_secrets, randomness_cutoffs, redact_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples

ASSIGNED = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNED, lambda match: len(match[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
NOUNS = "Abstract Buffer Factory Handler Index Manager Request Server Stream Table User Value".split()


def ruled_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_tokens(alphabet, length, count):
    rng = random.Random(f"{alphabet} {length}")
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def collect_flagged_tokens(spark, tokens):
    scanned_df = find_secrets(
        documents(spark, enumerate(f"see {token} here" for token in tokens))
    )
    return {
        row.text[span.start : span.end]
        for row in scanned_df.collect()
        for span in row.secrets
        if span.kind == "random"
    }


def test_rule_findings_match_python_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"=: \"'\n😀é",
        "ToKen=",
        "api_key",
        "ſecret=",
        "AKIA",
        "ABCD1234",
        "0123abcdef01",
        "x",
    ]
    rows = [(n, "".join(rng.choices(parts, k=80))) for n in range(500)] + EDGE_CASE_ROWS
    scanned_df = find_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets token grade")
    )
    kinds = set()
    for row in scanned_df.collect():
        assert [span[:3] for span in row.secrets if span.by_rule] == ruled_spans(
            row.text or ""
        )
        assert row.token == "token"
        kinds |= {span.kind for span in row.secrets}
    assert kinds >= set(RULES)
    assert scanned_df.count() == len(rows)
    assert "Python" not in get_physical_plan(scanned_df)


def test_flags_random_tokens_in_every_encoding_but_not_words(spark):
    rng = random.Random(0)
    secrets = {
        (name, length): generate_random_tokens(alphabet, length, 60)
        for name, (_, alphabet) in ENCODINGS.items()
        for length in (24, 80)
    }
    words = [
        *("".join(rng.sample(NOUNS, 5)) for _ in range(300)),
        *("_".join(rng.sample(NOUNS, 4)).upper() for _ in range(100)),
        *("/".join(rng.sample(NOUNS, 5)).lower() for _ in range(100)),
        *(
            "Donaudampfschifffahrtsgesellschaft",
            "0123456789abcdef" * 2,
            "0" * 30,
            "ab12" * 9,
        ),
    ]
    flagged = collect_flagged_tokens(
        spark, words + [token for tokens in secrets.values() for token in tokens]
    )
    assert flagged.isdisjoint(words)
    assert all(len(flagged.intersection(tokens)) >= 54 for tokens in secrets.values())
    assert len(flagged) >= 0.98 * 60 * len(secrets)


@pytest.mark.parametrize(
    ("token", "encoding", "failing_test"),
    [
        ("7a77aa7a7aaa77a777aa7a7a77aaa7a7", "hex", 0),
        ("qzajxbmwcodsyfhkuvenrtiglpzqbxja", "base62", 1),
        ("0c3f1a6e2b7d4958" * 3, "hex", 2),
        (
            string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
            "base64",
            3,
        ),
        ("qzjxkwvbnmKXQZWJPV90817263", "base62", 4),
        ("DemoPageUserNameHasAVideoTag", "base62", 5),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(
    spark, token, encoding, failing_test
):
    token_df = spark.range(1).select(
        F.lit(token).alias("token"), detect_encoding(F.lit(token)).alias("e")
    )
    name, p_values = token_df.select(
        "e.name", run_randomness_tests(F.col("token"), F.col("e"))
    ).first()
    assert name == encoding
    assert p_values[failing_test] < 1e-4


def test_p_values_of_random_tokens_are_calibrated_at_every_length(spark):
    tokens = [
        token
        for name, length in (("hex", 20), ("hex", 128), ("base64", 21), ("base64", 100))
        for token in generate_random_tokens(ENCODINGS[name][1], length, 4000)
    ]
    text = F.col("text")
    p_value = let(
        detect_encoding(text), lambda encoding: randomness_p_value(text, encoding)
    )
    rejection_rate = F.avg((p_value < 0.01).cast("int"))
    rates = (
        documents(spark, enumerate(tokens))
        .groupBy(F.length(text))
        .agg(rejection_rate)
        .collect()
    )
    assert all(0.002 < rate < 0.014 for _, rate in rates), rates


def test_cutoffs_are_stricter_at_lengths_with_many_structured_tokens(spark):
    alphabet = string.ascii_letters + string.digits
    structured = generate_random_tokens(
        string.ascii_letters + string.ascii_lowercase * 2, 20, 3000
    )
    tokens = (
        generate_random_tokens(alphabet, 20, 100)
        + generate_random_tokens(alphabet, 64, 100)
        + structured
    )
    cutoffs = dict(randomness_cutoffs(documents(spark, enumerate(tokens))).collect())
    assert cutoffs["base62:8"] < cutoffs["base62:12"]


def compute_reference_cutoff(p_values, target_fdr):
    """Return a stratum's last grade (p-value bin) within the target false discovery rate.

    Scan from high to low p-values, stopping at the first grade that appears non-random.
    """
    grades = [min(math.floor(-4 * math.log2(p or 1e-99)), 160) for p in p_values]
    n_above_half = sum(p > 0.5 for p in p_values)
    n_random = 2 * (n_above_half + 3 * math.sqrt(n_above_half) + 3)
    cutoff = None
    for grade in sorted(set(grades)):
        p_upper = 0.5 ** (grade / 4)
        p_lower = 0.5 ** ((grade + 1) / 4)
        is_significant = p_upper <= target_fdr * sum(g >= grade for g in grades) / len(
            grades
        )
        is_overrepresented = (
            p_upper <= 1 / 8
            and grades.count(grade) > 2 * n_random * (p_upper - p_lower) + 3
        )
        if is_significant or is_overrepresented:
            break
        n_flagged = sum(g <= grade for g in grades)
        if n_flagged - n_random * (1 - p_lower) <= target_fdr * n_flagged:
            cutoff = grade
    return cutoff


@pytest.mark.parametrize("rate", [0.01, 0.2])
def test_cutoffs_match_reference(spark, rate):
    tokens = [
        *generate_random_tokens(
            string.ascii_letters + string.ascii_lowercase, 20, 1500
        ),
        *generate_random_tokens(ENCODINGS["base62"][1], 20, 200),
        *generate_random_tokens(ENCODINGS["base64"][1], 50, 300),
        *generate_random_tokens("0123456789abcdef0123", 40, 600),
        *generate_random_tokens("ab1", 90, 30),
    ]
    text = F.col("text")
    tokens_df = documents(spark, enumerate(set(tokens))).withColumn(
        "own", detect_encoding(text)
    )
    p_values_df = tokens_df.select(
        F.length(text), "own.name", randomness_p_value(text, F.col("own"))
    )
    strata = defaultdict(list)
    for length, encoding, p_value in p_values_df.collect():
        strata[f"{encoding}:{(length**2).bit_length() - 1}"].append(p_value)
    expected = {
        stratum: compute_reference_cutoff(p_values, rate)
        for stratum, p_values in strata.items()
    }
    actual = dict(
        randomness_cutoffs(documents(spark, enumerate(tokens * 2)), rate).collect()
    )
    assert dict.fromkeys(strata) | actual == expected
    assert None in expected.values() and len(set(expected.values())) > 3


def invented_word(rng):
    syllables = (rng.choice("bcdfghklmnprstvz") + rng.choice("aeiou") for _ in range(4))
    return "".join(syllables)[: rng.randint(4, 8)].title()


def jumbled_word(rng):
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 8))).title()


@pytest.mark.parametrize(
    ("word", "count"),
    [
        (lambda rng: rng.choice(NOUNS), 2000),
        (invented_word, 40_000),
        (jumbled_word, 40_000),
    ],
    ids=["nouns", "invented words", "jumbled letters"],
)
@pytest.mark.parametrize("encoding", ["base62", "base64url"])
def test_false_discovery_rate_stays_near_target_with_many_identifiers(
    spark, word, count, encoding
):
    rng = random.Random(0)
    separator = "_" * (encoding == "base64url")
    keys = generate_random_tokens(ENCODINGS[encoding][1], 22, 200)
    identifiers = [
        f"{word(rng)}{word(rng)}{separator}{word(rng).upper()}{rng.randrange(1000)}"
        for _ in range(count)
    ]
    flagged = collect_flagged_tokens(spark, keys + identifiers)
    assert len(flagged.intersection(keys)) >= 0.95 * len(keys)
    assert len(flagged.difference(keys)) <= 0.02 * len(flagged)


def test_duplicate_keys_do_not_suppress_detection(spark):
    # Synthetic keys. The duplicated key has a p-value below 1/2, where an excess looks non-random.
    keys = generate_random_tokens(ENCODINGS["base62"][1], 40, 200)
    text = F.col("text")
    p_value = let(
        detect_encoding(text), lambda encoding: randomness_p_value(text, encoding)
    )
    duplicated_key = (
        documents(spark, enumerate(keys)).where(p_value.between(0.3, 0.45)).first().text
    )
    assert collect_flagged_tokens(spark, keys) == set(keys)
    assert collect_flagged_tokens(spark, keys + [duplicated_key] * 3000) == set(keys)


def test_redaction_handles_edge_case_long_and_clean_rows(spark):
    clean_rows = [*EDGE_CASE_ROWS, (1, generate_text(0, 100_000)), (2, "z" * 300_000)]
    docs = documents(spark, [*clean_rows, (3, "é😀 password: hunter22; " * 10_000)])
    assert collect_sorted_tuples(redact_secrets(docs)) == sort_rows(
        [*clean_rows, (3, "é😀 [ASSIGN]; " * 10_000)]
    )


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).collect() == []
