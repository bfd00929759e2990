"""Tests for selecting documents by key, within and above the broadcast threshold."""

import pytest

from issuemill.llm import selection
from issuemill.llm.columns import text_hash
from issuemill.llm.selection import only_listed, without_listed
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (None, "a text without an id"),
    *[(9004, "the same row twice")] * 2,
]
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def docs(spark):
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    yield with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "text_hash count")
    spark.conf.set(BROADCAST_THRESHOLD_KEY, original_threshold)


@pytest.mark.parametrize(
    ("rows", "bound", "is_broadcast"),
    [(EDGE_CASE_DOCUMENTS, 3, True), (EDGE_CASE_DOCUMENTS, 2, False), ([], 0, True)],
)
def test_broadcast_threshold_changes_plan_but_not_results(
    spark, docs, monkeypatch, rows, bound, is_broadcast
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", bound)
    keys_df = documents(spark, rows).select("doc_id", text_hash())
    unmatched_rows = [row for row in EDGE_CASE_ROWS if row not in rows]
    for select, expected in ((only_listed, rows), (without_listed, unmatched_rows)):
        selected_df = select(docs, keys_df)
        assert ("BroadcastHashJoin" in get_physical_plan(selected_df)) == is_broadcast
        assert selected_df.columns == docs.columns
        assert collect_sorted_tuples(selected_df.select("doc_id", "text")) == sort_rows(
            expected
        )
