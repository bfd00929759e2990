"""Tests for permission rule precedence, summaries and audits."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from issuemill.operators.permissions import filter_matrix
from issuemill.plans import permissions, workflows
from issuemill.sources.tables import DataFrameTables, open_tables
from tests.odd_tracker import make_edge_case_tables
from tests.support import collect_sorted_tuples, write_tables

GRANTED, DENIED = 1, 2
PLAIN, STRICT = 1, 2
NEW, ACTIVE, DONE = 11, 12, 13


def rule(role_id, tracker_id, status_id, field_name, rule_name):
    return (
        "WorkflowPermission",
        role_id,
        tracker_id,
        status_id,
        None,
        0,
        0,
        field_name,
        rule_name,
    )


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tracker"),
        access_roles=[
            (GRANTED, 'Dev "A"', 3),
            (DENIED, "Guest", None),
            (3, "admin ", 1),
        ],
        enumerations=[
            (PLAIN, "Tracker", "Task", 1, None, 16),
            (STRICT, "Tracker", "Note", 2, None, 255),
            (NEW, "IssueStatus", "New", 1, 0, None),
            (ACTIVE, "IssueStatus", "Active", 2, 0, None),
            (DONE, "IssueStatus", "Done", 3, 1, None),
        ],
        custom_fields=[(3, "IssueCustomField", "Fee", "int", 0, 0, 0, 1, [PLAIN])],
        custom_fields_roles=[(3, GRANTED), (3, GRANTED)],
        workflows=[
            rule(GRANTED, PLAIN, NEW, "subject", "readonly"),
            rule(GRANTED, PLAIN, DONE, "subject", "required"),
            rule(GRANTED, PLAIN, DONE, "Subject ", "READONLY"),
            rule(DENIED, PLAIN, NEW, "subject", None),
            rule(DENIED, PLAIN, DONE, "subject", None),
            rule(DENIED, PLAIN, DONE, "subject", "locked"),
            rule(GRANTED, PLAIN, NEW, "due_date", "required"),
            rule(GRANTED, STRICT, NEW, "due_date", "required"),
            rule(GRANTED, PLAIN, ACTIVE, "3", "readonly"),
            rule(GRANTED, PLAIN, DONE, "03", "readonly"),
            rule(DENIED, PLAIN, ACTIVE, "3", "readonly"),
        ],
    )


def test_permission_matrix_matches_hand_computed_rules(spark, source):
    cells = {
        row[:5]: row[5:]
        for row in collect_sorted_tuples(permissions.permission_matrix(spark, source))
    }
    expected = {
        (GRANTED, STRICT, NEW, "standard", 4): ("optional", 4),
        (GRANTED, PLAIN, ACTIVE, "standard", 3): ("required", 3),
        (GRANTED, PLAIN, NEW, "standard", 3): ("readonly", 2),
        (GRANTED, PLAIN, DONE, "standard", 3): ("readonly", 2),
        (DENIED, PLAIN, NEW, "standard", 3): (None, 4),
        (DENIED, PLAIN, DONE, "standard", 3): ("locked", 4),
        (GRANTED, PLAIN, NEW, "standard", 12): ("required", 3),
        (GRANTED, STRICT, NEW, "standard", 12): ("disabled", 0),
        (GRANTED, PLAIN, NEW, "custom", 3): ("optional", 4),
        (GRANTED, PLAIN, DONE, "custom", 3): ("optional", 4),
        (GRANTED, PLAIN, ACTIVE, "custom", 3): ("readonly", 2),
        (DENIED, PLAIN, ACTIVE, "custom", 3): ("hidden", 1),
        (DENIED, STRICT, ACTIVE, "custom", 3): ("disabled", 0),
    }
    assert len(cells) == 3 * 2 * 3 * 15
    assert {cell: cells[cell] for cell in expected} == expected


@pytest.mark.parametrize(
    ("job", "scope", "outcome"),
    [
        (permissions.permission_summary_all, "all", '"3","required"'),
        (permissions.permission_summary_open, "open", '"3","required"'),
        (permissions.permission_summary_closed, "closed", '"2","readonly"'),
    ],
)
def test_summary_export_contains_most_permissive_rule(
    spark, source, tmp_path, job, scope, outcome
):
    job(spark, source, str(tmp_path))
    folder = tmp_path / permissions.SUMMARY_EXPORTS[scope]
    contents = [file.read_bytes().decode() for file in folder.glob("*.csv")]
    header = '"tracker","field","role","rule_precedence","rule"\n'
    assert all(text.startswith(header) for text in contents)
    assert f'"01:01:Task","03:03:subject","03:01:Dev \\"A\\"",{outcome}\n' in "".join(
        contents
    )
    assert "admin" not in "".join(contents)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        job(spark, source, str(tmp_path))
    assert [file.read_bytes().decode() for file in folder.glob("*.csv")] == contents


def test_large_matrix_export_is_gzipped_with_identical_content(spark, source, tmp_path):
    def export(name, **options):
        df = permissions.export_permission_matrix(
            spark, source, str(tmp_path / name), **options
        )
        return collect_sorted_tuples(df), sorted(
            (tmp_path / name / permissions.MATRIX_EXPORT).glob("part-*")
        )

    csv_rows, csv_files = export("plain")
    gzip_rows, gzip_files = export("packed", max_plain_rows=len(csv_rows) - 1)
    assert gzip_rows == csv_rows
    assert all(file.name.endswith(".csv") for file in csv_files)
    assert all(file.name.endswith(".csv.gz") for file in gzip_files)
    csv_bytes, gzip_bytes = (
        b"".join(file.read_bytes() for file in files)
        for files in (csv_files, gzip_files)
    )
    assert gzip.decompress(gzip_bytes) == csv_bytes
    assert len(gzip_bytes) < len(csv_bytes) / 5
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export("packed", max_plain_rows=0)
    assert b"".join(file.read_bytes() for file in gzip_files) == gzip_bytes


def test_summary_is_empty_for_scope_without_statuses(spark, source):
    tables = open_tables(spark, source)
    overrides = {"enumerations": tables["enumerations"].where(f"id != {DONE}")}
    config = permissions.load_permissions(DataFrameTables(spark, overrides, tables))
    assert config.summarize("closed").isEmpty()
    assert config.summarize("open").count() == 2 * 2 * 15
    assert config.summarize("open", excluded_roles=()).count() == 3 * 2 * 15
    assert collect_sorted_tuples(
        config.summarize_scopes().select("closed_precedence").distinct()
    ) == [(None,)]


def test_unknown_scope_is_rejected(spark):
    with pytest.raises(ValueError, match="unknown scope"):
        filter_matrix(spark.range(1), "ajar")


def test_removing_ineffective_rules_leaves_the_matrix_unchanged(
    spark, odd_dir, tmp_path
):
    ineffective_rules = set(
        collect_sorted_tuples(
            workflows.ineffective_workflow_rules(spark, odd_dir).drop("reason")
        )
    )

    def is_ineffective(row):
        normalized = (
            row[name] and row[name].rstrip(" ").lower()
            for name in ("field_name", "rule")
        )
        return (
            row["role_id"],
            row["tracker_id"],
            row["old_status_id"],
            *normalized,
        ) in ineffective_rules

    table_rows = make_edge_case_tables()
    effective_rules = [
        row for row in table_rows["workflows"] if not is_ineffective(row)
    ]
    cleaned_dir = write_tables(tmp_path, **table_rows | {"workflows": effective_rules})
    assert 0 < len(effective_rules) < len(table_rows["workflows"])
    assert collect_sorted_tuples(
        permissions.permission_matrix(spark, cleaned_dir)
    ) == collect_sorted_tuples(permissions.permission_matrix(spark, odd_dir))
