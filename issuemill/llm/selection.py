"""Filter documents by key, broadcasting the keys where possible to avoid shuffling the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.llm.columns import document_join_condition
from issuemill.sources.scratch import materialize_and_measure

# Each key is a few 64-bit values, so this limit gives a hash table of roughly 200 MB.
MAX_BROADCAST_KEYS = 2_000_000


def only_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with ``listed`` on ``doc_id`` and ``text_hash``. Null ids also match."""
    keys = _keys(listed)
    return docs.join(keys, document_join_condition(docs, keys), "left_semi")


def without_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`only_listed` excludes, preserving duplicates."""
    keys = _keys(listed)
    return docs.join(keys, document_join_condition(docs, keys), "left_anti")


def materialize_join_keys(keys: DataFrame) -> DataFrame:
    """Materialize narrow numeric join keys, and broadcast them if the row count is small enough.

    Otherwise the join shuffles both sides. Spark's auto-broadcast threshold ignores the size of the
    other side, which for texts and sketches is far larger than the keys.
    """
    return materialize_and_count_keys(keys)[0]


def materialize_and_count_keys(keys: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize_join_keys`, but also return the row count."""
    materialized, metrics = materialize_and_measure(keys, count="count(*)")
    count = metrics["count"]
    return (
        F.broadcast(materialized) if count <= MAX_BROADCAST_KEYS else materialized
    ), count


def _keys(listed: DataFrame) -> DataFrame:
    return materialize_join_keys(listed.select("doc_id", "text_hash").distinct())
