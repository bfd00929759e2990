"""Detect and redact personal data (PII) using weak supervision.

The first scan extracts candidate spans from all texts (:mod:`~issuemill.llm.pii_candidates`),
applies the labelers (:mod:`~issuemill.llm.pii_labelers`), and trains a span classifier on their
votes (:mod:`~issuemill.llm.weak_supervision`). A second scan applies it. No text is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.llm.columns import let, text_hash, text_or_empty
from issuemill.llm.pii_candidates import CANDIDATE_TYPE, KINDS, candidates_in
from issuemill.llm.pii_labelers import LABELERS
from issuemill.llm.spans import make_finding, sort_findings, redact_text
from issuemill.llm.tasks import map_texts
from issuemill.llm.weak_supervision import (
    MAX_TRAINING_ROWS,
    WeakClassifier,
    hash_features,
)
from issuemill.sources.scratch import materialize

MIN_PROBABILITY = 0.7


def fit_span_classifier(
    docs: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> WeakClassifier:
    """Train a span classifier on an unlabelled corpus.

    Labeler accuracies are estimated from all candidates; if there are none, the labelers are
    weighted equally. The classifier is fitted on a sample of at most ``max_training_rows``
    weakly labelled spans.
    """
    candidate = F.col("candidate")
    candidates = docs.select(
        "doc_id", text_hash(), F.explode(_extract_candidates()).alias("candidate")
    )
    examples = candidates.select(
        _apply_labelers(candidate).alias("votes"),
        _extract_features(candidate).alias("features"),
        F.xxhash64("doc_id", "text_hash", "candidate").alias("lot"),
    )
    return WeakClassifier.fit(materialize(examples), len(LABELERS), max_training_rows)


def find_personal_data(
    docs: DataFrame, classifier: WeakClassifier | None = None
) -> DataFrame:
    """Add ``personal_data``: each text's findings, sorted by position, with code-point offsets.

    Emails, IPs, cards and phone numbers that match their rule are always reported, with
    ``by_rule`` set. The classifier, trained on ``docs`` by default, adds other spans. Spans of
    different kinds may overlap. Null and empty texts have no findings, and identical texts have
    identical findings.
    """
    return docs.withColumn(
        "personal_data", _detect_pii_spans(classifier or fit_span_classifier(docs))
    )


def redact_personal_data(
    docs: DataFrame, classifier: WeakClassifier | None = None
) -> DataFrame:
    """Replace each finding with a tag such as ``[EMAIL]``. Clean and null texts are unchanged."""
    findings = _detect_pii_spans(classifier or fit_span_classifier(docs))
    return docs.withColumn(
        "text", let(findings, lambda spans: redact_text(F.col("text"), spans))
    )


def _extract_candidates() -> Column:
    return map_texts(text_or_empty(), candidates_in, f"array<{CANDIDATE_TYPE}>")


def _apply_labelers(candidate: Column) -> Column:
    return F.array(*(labeler(candidate) for labeler in LABELERS))


def _extract_features(candidate: Column) -> Column:
    """Hash the value's prefix, suffix, adjacent words and shape into features.

    Birthdates and values without digits use the raw value instead of the shape. The kind is not a
    feature on its own, as it would propagate the weak labels to all other spans of that kind.
    """
    kind = candidate["kind"]
    value = candidate["value"]
    value_shape = F.regexp_replace(
        F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9"
    )
    features = (
        F.when(value.rlike("[0-9]") & (kind != "birthdate"), value_shape).otherwise(
            value
        ),
        F.regexp_extract(value, r"^\p{L}+|^.{4}", 0),
        F.regexp_extract(value, r"(?<!\p{L})\p{L}+$|.{4}$", 0),
        F.lower(F.regexp_extract(candidate["before"], r"(\p{L}+)\P{L}*$", 1)),
        F.lower(F.regexp_extract(candidate["after"], r"\p{L}+", 0)),
    )
    return hash_features(*(F.concat_ws(":", kind, feature) for feature in features))


def _detect_pii_spans(classifier: WeakClassifier) -> Column:
    min_margin = math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))

    def is_pii(candidate: Column) -> Column:
        margin = classifier.margin(
            _apply_labelers(candidate), _extract_features(candidate)
        )
        return candidate["by_rule"] | (margin >= min_margin)

    findings = F.transform(
        F.filter(_extract_candidates(), is_pii),
        lambda span: make_finding(
            span["kind"], span["start"], span["end"], span["by_rule"]
        ),
    )
    return sort_findings(findings, KINDS)
