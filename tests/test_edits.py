"""Tests for merging the edit feed and quarantining invalid records."""

from datetime import datetime

from issuemill.plans import attributes, edits
from issuemill.plans.edits_sql import MERGE_VALUE_EDITS, MERGED_ISSUES
from issuemill.sources.store import TableStore
from tests.odd_tracker import make_edge_case_tables
from tests.support import assert_matches_sql, collect_sorted_tuples, write_tables


def edit(edit_id, issue_id, field, value, hour):
    event_time = datetime(2025, 1, 2, hour)
    return (edit_id, issue_id, 1, None, field, value, event_time, event_time)


def test_merge_applies_latest_valid_edit_and_quarantines_invalid_edits(spark, tmp_path):
    source = write_tables(
        tmp_path,
        issues=[
            {
                "id": 1,
                "status_id": 1,
                "assigned_to_id": 4,
                "subject": "Old",
                "done_ratio": 0,
            }
        ],
        issue_edits=[
            edit(2, 1, "status_id", "7", hour=9),
            edit(1, 1, "status_id", "6", hour=9),
            edit(3, 1, "status_id", "5", hour=8),
            edit(4, 1, "Status_ID ", "soon", hour=11),
            edit(4, 1, "Status_ID ", "soon", hour=11),
            edit(5, 1, "assigned_to_id", "", hour=10),
            edit(6, 1, "subject", None, hour=12),
            edit(7, 2, "subject", "Lost", hour=12),
        ],
    )
    merged_df = edits.merge_issue_edits(spark, source, source)
    assert collect_sorted_tuples(
        merged_df.select("status_id", "assigned_to_id", "subject", "updated_on")
    ) == [(7, None, "Old", datetime(2025, 1, 2, 10))]
    quarantine_df = (
        TableStore(spark, source).read("issue_edits_quarantine").select("id", "reason")
    )
    assert collect_sorted_tuples(quarantine_df) == [
        (4, "malformed"),
        (6, "malformed"),
        (7, "unknown_issue"),
    ]


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    live_dir = write_tables(tmp_path, **make_edge_case_tables())
    for _ in range(2):
        edits.merge_issue_edits(spark, live_dir, live_dir)
        edits.merge_value_edits(spark, live_dir, live_dir)
    store = TableStore(spark, live_dir)
    assert_matches_sql(store.read("issues"), odd_dir, MERGED_ISSUES)
    assert_matches_sql(store.read("custom_values"), odd_dir, MERGE_VALUE_EDITS)


def test_union_of_clean_and_quarantined_values_equals_input(spark, odd_dir, tmp_path):
    quarantine_df = attributes.validate_custom_values(spark, odd_dir, str(tmp_path))
    clean_df = TableStore(spark, str(tmp_path)).read("custom_values_clean")
    assert quarantine_df.select("reason").distinct().count() == 6
    assert_matches_sql(
        clean_df.union(quarantine_df.drop("reason")), odd_dir, "FROM custom_values"
    )
