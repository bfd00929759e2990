"""A document quality classifier that needs only positive labels.

Each text is reduced to a profile: a few bytes of language-agnostic character, word and repetition
features. The model is then trained on the profiles of the whole corpus using
:mod:`~issuemill.llm.positive_unlabelled`. A document's score depends only on its text.
"""

from __future__ import annotations

import operator
import string
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.llm import positive_unlabelled
from issuemill.llm.columns import text_or_empty
from issuemill.llm.positive_unlabelled import AdditiveModel
from issuemill.llm.tasks import map_texts
from issuemill.sources.scratch import materialize, materialize_and_measure

THRESHOLD = 0.7

# UTF-8 byte classes. The fraction of a text's bytes in each class is a feature.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_MEMBERS = np.array(
    [np.isin(np.arange(256), list(byte_class)) for byte_class in BYTE_CLASSES], float
)


def text_profile(text: bytes) -> bytes:
    """Encode a UTF-8 text as one byte per feature, square-root scaled to resolve small ratios."""
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    trigrams = set(zip(words, words[1:], words[2:], strict=False))
    n_words = max(len(words), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    features = [
        *(_CLASS_MEMBERS @ byte_counts / max(len(text), 1)),
        1 / n_words,
        word_lengths.sum() / n_words / 32,
        np.count_nonzero(word_lengths == 1) / n_words,
        np.count_nonzero((word_lengths == 2) | (word_lengths == 3)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(words) - len(word_counts)) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (max(len(words) - 2, 0) - len(trigrams)) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    return (255 * np.sqrt(np.minimum(features, 1))).astype(np.uint8).tobytes()


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, a ``score`` from 0 to 1 and the estimated ``class_prior``.

    ``trusted`` lists the ``doc_id`` of good documents; duplicate, null and unknown ids are ignored.
    If it matches no document, the model cannot be trained and every score is 1. Null and empty
    texts are scored like any other, identical texts score the same, and other columns are not read.
    """
    profiles, model = _fit_quality_model(
        docs.select("doc_id", _profile_column()), trusted
    )
    return profiles.select(
        "doc_id",
        model.probability(F.col("profile")).alias("score"),
        F.lit(model.prior).alias("class_prior"),
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose :func:`score_quality` score is at least ``threshold``, with all columns.

    Each row is materialized with its profile, so a text is neither profiled twice nor shuffled.
    """
    profiled = materialize(
        docs.select(F.struct("*").alias("document"), _profile_column())
    )
    _, model = _fit_quality_model(
        profiled.select("document.doc_id", "profile"), trusted
    )
    return profiled.where(model.probability(F.col("profile")) >= threshold).select(
        "document.*"
    )


def _fit_quality_model(
    profiles: DataFrame, trusted: DataFrame
) -> tuple[DataFrame, AdditiveModel]:
    trusted_ids = materialize(
        trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    examples, counts = materialize_and_measure(
        profiles.join(trusted_ids, "doc_id", "left").fillna(False, "trusted"),
        n_rows="count(*)",
        n_trusted="count_if(trusted)",
    )
    return examples, positive_unlabelled.fit(examples, len(text_profile(b"")), **counts)


def _profile_column() -> Column:
    return map_texts(text_or_empty().cast("binary"), text_profile, "binary").alias(
        "profile"
    )
