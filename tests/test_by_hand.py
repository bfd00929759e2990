"""Tests comparing job output on the small tracker dataset with hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from issuemill.cli import discover_jobs
from tests.small_tracker import END, LATER, START, make_small_tables
from tests.support import collect_sorted_tuples, write_tables

SECONDS_PER_HOUR = 3600
MARCH = date(2024, 3, 1)
STARTED = date(2025, 1, 1)
DUE = date(2025, 1, 20)

EXPECTED = {
    "forbidden_edits": [
        (5, 1, 1, 1, 13, "standard", 3, "readonly"),
        (8, 2, 1, 3, 12, "custom", 2, "hidden"),
    ],
    "forbidden_transitions": [
        (6, 3, 1, 1, 1, 13, 11, 2, "no_transition"),
        (7, 4, 1, 2, 1, 11, 12, None, "wrong_person"),
    ],
    "stream_permission_summary": [
        (1, 1, "custom", 2, 4, 4, 4),
        (1, 1, "custom", 3, 0, 0, 0),
        (1, 1, "standard", 2, 3, 3, 3),
        (1, 1, "standard", 3, 3, 3, 2),
    ],
    "reopened_issues": [
        (1, 1, 1, 1, 0, 0, 0, 0.0),
        (2, 1, 2, 1, 0, 1, 1, 1.0),
        (9, 1, 1, 0, 0, 0, 0, None),
    ],
    "blocked_issues_by_role": [(1, 1, 4, 3), (2, 1, 4, 3)],
    "missing_required_values": [
        (2, 1, 2, "blank"),
        (3, 1, 2, "absent"),
        (4, 1, 9, "absent"),
    ],
    "values_in_disabled_fields": [(1, "standard", 12, 1, 1), (2, "custom", 3, 1, 3)],
    "dangling_references": [
        ("author_id", 8, 1, 4, True),
        ("parent_id", 77, 1, 4, False),
        ("project_id", 9, 1, 4, True),
    ],
    "field_history": [
        (1, 1, "assigned_to_id", None, START, None),
        (2, 1, "status_id", "12", START, LATER),
        (3, 1, "status_id", "13", LATER, None),
        (4, 1, "subject", "a", LATER, None),
        (6, 3, "status_id", "11", END, None),
        (7, 4, "status_id", "12", START, None),
        (8, 2, "2", "many", START, None),
        (9, 99, "x", "1", START, None),
    ],
    "daily_status_counts": [
        (date(2025, 1, day), project, status, 1)
        for day, project_statuses in {
            1: [(1, 12), (2, 12), (2, 13), (9, 12)],
            2: [(1, 12), (2, 12), (2, 13), (9, 12)],
            3: [(1, 13), (2, 11), (2, 12), (9, 12)],
        }.items()
        for project, status in project_statuses
    ],
    "time_in_status": [
        (1, 1, 11, 1, 1, 1, 0, 0, 0),
        (
            1,
            1,
            12,
            1,
            1,
            1,
            48 * SECONDS_PER_HOUR,
            48 * SECONDS_PER_HOUR,
            48 * SECONDS_PER_HOUR,
        ),
        (1, 1, 13, 1, 1, 0, SECONDS_PER_HOUR, None, None),
        (2, 1, 11, 1, 1, 0, 0, None, None),
        (2, 1, 12, 1, 1, 0, 49 * SECONDS_PER_HOUR, None, None),
        (
            2,
            1,
            13,
            1,
            1,
            1,
            49 * SECONDS_PER_HOUR,
            49 * SECONDS_PER_HOUR,
            49 * SECONDS_PER_HOUR,
        ),
        (9, 1, 11, 1, 1, 1, 0, 0, 0),
        (9, 1, 12, 1, 1, 0, 49 * SECONDS_PER_HOUR, None, None),
    ],
    "attribute_profile": [
        (1, 4, 1, 1, 2, 2),
        (2, 3, 0, 3, 3, 1),
        (3, 3, 0, 1, 3, 2),
        (4, 1, 0, 1, 1, 300),
        (5, 1, 0, 1, 1, 1),
    ],
    "validate_custom_values": [
        ("Issue", 2, 2, "x", "malformed"),
        ("Issue", 2, 3, "9", "dangling_reference"),
    ],
    "dedupe_names": [
        (1, "v_1", "v_1", False),
        (2, "V_1", "V_12", True),
        (3, "V_12", "V_12", True),
        (4, "Name", "Name4", False),
        (5, "_2_05", "_2_05", False),
    ],
    "subtree_rollup": [
        (1, 3, 1, 2, 12, STARTED, DUE),
        (2, 2, 1, 1, 2, STARTED, None),
        (3, 1, 1, 0, None, None, None),
    ],
    "subtree_attribute_totals": [(1, 2, 5, 12, 2), (2, 2, None, 7, 1), (3, 2, 7, 7, 1)],
    "inherited_attributes": [(2, 1, "db", 1, 1), (3, 1, "db", 1, 2)],
    "project_tree_rollup": [(1, 1, 1, 4, 1, 3, 2), (2, 1, 2, 3, 2, 2, 1)],
    "top_attribute_values": [(1, 1, 1, "db", 1), (1, 1, 2, "ui", 1)],
    "numeric_attribute_totals": [(1, MARCH, 2, 1, 5, 5, 5), (2, MARCH, 2, 1, 7, 7, 7)],
    "version_progress": [
        (1, 2, 2, 1, 1, 7),
        *((version_id, 0, 0, 0, 0, 0) for version_id in (2, 3, 4, 5)),
    ],
    "issue_counts_cube": [
        (None, None, None, 3, 2, 2, 12),
        (1, None, None, 1, 1, 1, 10),
        (2, None, None, 2, 1, 1, 2),
    ],
    "status_reachability": [
        (1, 1, 11, 2, 2),
        (1, 1, 12, 1, 1),
        (2, 1, 11, 1, None),
        (2, 1, 12, 0, None),
        (3, 1, 11, 0, None),
        (3, 1, 12, 0, None),
    ],
    "equivalent_roles": [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    "workflow_rule_conflicts": [(1, 1, 13, "subject", 2, 2, "readonly")],
    "permission_open_closed_diff": [
        (role, 1, "standard", 3, 3, 2, "tighter") for role in (1, 2)
    ],
    "permission_rule_sources": [
        (1, "custom", 2, "default", 4, 6, 2),
        (1, "custom", 2, "visibility", 1, 3, 1),
        (1, "custom", 3, "tracker", 0, 9, 3),
        (1, "standard", 2, "field", 3, 9, 3),
        (1, "standard", 3, "field", 3, 7, 3),
        (1, "standard", 3, "workflow", 2, 2, 2),
    ],
    "users_report": [(2, "", "Team", ["Room=" + "r" * 255])],
    "versions_report": [(1, 1, "v 1", ["Owner=Team", "Owner_id=2"])],
    "report_dropped_issues": [(4, ["no_values", "project", "author"])],
    "truncated_report_cells": [(4, 2, 1, 300, 45)],
    "resolve_multi_references": [(3, 2, 2, 2, True, "Team"), (3, 2, 9, 1, False, None)],
    "multi_value_arrays": [(3, 2, ["+2", "2", "9"], [1, 1, 1], 0)],
    "single_value_conflicts": [(1, 1, 3, ["db", "ui"], "conflict")],
    "single_value_conflict_counts": [
        (1, 1, "db", 1, 3, "conflict"),
        (1, 1, "ui", 2, 3, "conflict"),
    ],
    "stream_edit_counts": [
        (1, START, 2, 1, 0),
        (1, LATER, 2, 1, 0),
        (1, END, 1, 1, 1),
        (2, START, 1, 1, 0),
        (2, END, 1, 1, 0),
        (9, START, 1, 1, 0),
    ],
    "stream_latest_edits": [
        (1, "assigned_to_id", 1, 3, "", START),
        (1, "status_id", 3, 1, "13", LATER),
        (1, "subject", 5, 1, "a", END),
        (2, "2", 8, 1, "many", START),
        (3, "status_id", 6, 1, "11", END),
        (4, "status_id", 7, 1, "12", START),
        (99, "x", 9, 1, "1", START),
    ],
    "stream_validate_edits": [
        *(
            (edit_id, issue_id, "accepted")
            for edit_id, issue_id in enumerate([1, 1, 1, 1, 1, 3, 4], start=1)
        ),
        (8, 2, "malformed"),
        (9, 99, "unknown_issue"),
    ],
    "stream_issue_names": [
        (1, "Bug", "Site", None, "New", "bob", "Low", "v 1", "ann"),
        (2, "Bug", "Shop", None, "Doing", None, "Low", "v 1", "ann"),
        (3, "Bug", "Shop", None, "Done", "Team", "Low", None, "ann"),
    ],
    "stream_attribute_cells": [
        ("issue", 1, 1, 3, "db,ui,ui"),
        ("issue", 1, 2, 1, "5"),
        ("issue", 2, 1, 1, " "),
        ("issue", 2, 2, 1, "x"),
        ("issue", 2, 3, 3, "+2,2,9"),
        ("issue", 3, 2, 1, "7"),
        ("principal", 2, 4, 1, "r" * 255),
        ("version", 1, 5, 1, "2"),
    ],
}

# These jobs return many rows, so only the filtered subset was computed by hand.
RESULT_FILTERS = {
    "issue_counts_cube": "tracker_id IS NULL AND status_id IS NULL",
    "permission_rule_sources": "f_id IN (2, 3)",
    "stream_permission_summary": "r_id IN (1, 3) AND f_id IN (2, 3)",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield futures by job name. Jobs run concurrently because one job leaves most cores idle."""
    source = write_tables(tmp_path_factory.mktemp("small"), **make_small_tables())
    jobs = discover_jobs()

    def run_job(job):
        return collect_sorted_tuples(
            jobs[job](spark, source).where(RESULT_FILTERS.get(job, "true"))
        )

    pool = ThreadPoolExecutor(5)
    yield {job: pool.submit(run_job, job) for job in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_computed_rows(results, job):
    assert results[job].result() == EXPECTED[job]
