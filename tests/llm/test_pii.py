"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from issuemill.llm.pii import (
    find_personal_data,
    fit_span_classifier,
    redact_personal_data,
)
from issuemill.llm.pii_candidates import candidates_in
from issuemill.llm.weak_supervision import _fit_logistic_regression, estimate_accuracies
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(
            doubled[digit] if i % 2 else digit
            for i, digit in enumerate(reversed_digits)
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@@..+ -()é😀\n07",
    "b.c",
    "1.2.",
    "255",
    "256",
    "00",
    "4111111111111111",
    "+1 555 01",
]


def ruled_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_by_id(pii_df):
    return {
        row.doc_id: [
            (span.kind, row.text[span.start : span.end]) for span in row.personal_data
        ]
        for row in pii_df.collect()
    }


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_rule_based_spans_match_reference_patterns(text):
    rule_based_spans = [
        (s["kind"], s["start"], s["end"]) for s in candidates_in(text) if s["by_rule"]
    ]
    assert rule_based_spans == ruled_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "1.", "+1 ", "Ab ", "@a", "A1", "x[at]"]
)
def test_scans_long_adversarial_texts_in_linear_time(unit):
    start = time.process_time()
    candidates_in(unit * 200_000 + "@.1.1.1")
    assert time.process_time() - start < 5


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_accuracies(patterns, counts) == pytest.approx(accuracies, abs=0.02)


def test_classifier_minimises_reference_loss():
    rng, log_odds = random.Random(0), [1.5, 0.4, 0.9]
    votes = [rng.choices([-1, 0, 1], k=3) for _ in range(200)]
    features = [[rng.randrange(2) + (row_votes[0] > 0), 3] for row_votes in votes]

    def compute_loss(weights):
        total = sum(
            (w - prior) ** 2
            for w, prior in zip(weights, log_odds + [0] * 4, strict=True)
        )
        for row_votes, buckets in zip(votes, features, strict=True):
            soft_label = math.tanh(np.dot(row_votes, log_odds) / 2)
            margin = np.dot(row_votes, weights[:3]) + sum(
                weights[3 + bucket] for bucket in buckets
            )
            total += (
                2
                * abs(soft_label)
                * math.log1p(math.exp(-margin if soft_label > 0 else margin))
            )
        return total

    vote_weights, feature_weights = _fit_logistic_regression(
        np.array(votes, float), features, np.array(log_odds)
    )
    weights = np.r_[vote_weights, feature_weights[:4]]
    perturbations = [*(0.02 * np.eye(7)), *(-0.02 * np.eye(7))]
    assert all(
        compute_loss(weights) < compute_loss(weights + delta) for delta in perturbations
    )


def test_classifier_detects_additional_spans_without_false_positives(spark):
    cases = {
        "😀 mail ann@example.org from 10.0.0.7": [
            ("email", "ann@example.org"),
            ("ip", "10.0.0.7"),
        ],
        "please call me at (555) 010-2345 today": [("phone", "(555) 010-2345")],
        "signed by Dr. Maria Schmidt today": [("name", "Maria Schmidt")],
        "my ssn is 219-09-9999.": [("ssn", "219-09-9999")],
        "iban DE89 3704 0044 0532 0130 00 please": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "was born on 1980-02-03 there": [("birthdate", "1980-02-03")],
        "write to bob [at] example [dot] org": [
            ("email", "bob [at] example [dot] org")
        ],
        "who lives at 12 Made Up Street now": [("address", "12 Made Up Street")],
        "released on 2020-01-01 under the Apache License": [],
        "order 1234 5678 9012 3456 of version 300.1.2.3": [],
        generate_text(0, 300): [],
    }
    pii_by_id = collect_pii_by_id(
        find_personal_data(documents(spark, enumerate(cases)))
    )
    assert [pii_by_id[doc_id] for doc_id in range(len(cases))] == list(cases.values())


def test_classifier_learns_contexts_not_covered_by_labeling_functions(spark):
    rng = random.Random(0)
    names = [
        f"{rng.choice(['Anna', 'Luis', 'Paul'])} {generate_text(n, 1).title()}"
        for n in range(300)
    ]
    train_df = documents(
        spark, enumerate(f"our patient {name} recovered" for name in names)
    )
    holdout_df = documents(
        spark, [(1, "our patient Zxq Wvy recovered"), (2, "near Zxq Wvy today")]
    )
    assert collect_pii_by_id(find_personal_data(holdout_df)) == {1: [], 2: []}
    predictions_df = find_personal_data(
        holdout_df, fit_span_classifier(train_df, max_training_rows=200)
    )
    assert collect_pii_by_id(predictions_df) == {1: [("name", "Zxq Wvy")], 2: []}


def test_redaction_handles_edge_case_long_and_clean_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "é😀 a@b.co, +1 (555) 010-2345!"),
        (2, "to a@b.co " * 20_000),
    ]
    rows += [(3, f"{char * 300_000}@b.co") for char in "a1"]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "candidate personal_data"
    )
    expected = [
        *EDGE_CASE_ROWS,
        (1, "é😀 [EMAIL], [PHONE]!"),
        (2, "to [EMAIL] " * 20_000),
    ]
    expected += [(3, "[EMAIL]")] * 2
    assert collect_sorted_tuples(redact_personal_data(docs_df)) == sort_rows(
        (*row, "candidate", "personal_data") for row in expected
    )
    pii_by_id = collect_pii_by_id(find_personal_data(docs_df))
    assert (pii_by_id[9001], len(pii_by_id[2])) == ([], 20_000)


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
