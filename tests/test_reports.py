"""Tests for stored reports: columns, options, and full and incremental refreshes."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from issuemill.plans import compliance, edits, reports
from issuemill.plans.edits_sql import REFRESH_ISSUES_REPORT_INCREMENTAL
from issuemill.sources.schemas import column_types
from issuemill.sources.store import TableStore
from issuemill.sources.tables import DataFrameTables, open_tables
from tests.odd_tracker import make_edge_case_tables
from tests.support import (
    Interrupted,
    assert_matches_sql,
    stop_before,
    collect_sorted_tuples,
    write_tables,
)

FIELDS = [
    (1, "Billable", "bool", 0, ["1"]),
    (2, "Due by", "date", 0, ["2015-02-03"]),
    (3, "Cost ($)", "float", 0, ["12.5"]),
    (4, "2nd pass", "int", 0, ["-5"]),
    (5, "Checker", "user", 0, ["7"]),
    (6, "Found in", "version", 0, ["3"]),
    (7, "Watchers", "user", 1, ["8", "7"]),
    (8, "Billable", "string", 0, []),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    foreign_keys = {
        "tracker_id": 1,
        "project_id": 1,
        "status_id": 2,
        "priority_id": 3,
        "author_id": 8,
    }
    return write_tables(
        tmp_path_factory.mktemp("tracker"),
        issues=[
            {"id": n, "assigned_to_id": 7, "fixed_version_id": 3, **foreign_keys}
            for n in (1, 2, 3)
        ],
        custom_fields=[
            (
                field_id,
                "IssueCustomField",
                name,
                field_format,
                multiple,
                0,
                int(field_id != 5),
                field_id,
                [1],
            )
            for field_id, name, field_format, multiple, _ in FIELDS
        ],
        custom_values=[
            *(
                ("Issue", 1, field_id, value)
                for field_id, *_, values in FIELDS
                for value in values
            ),
            ("Issue", 3, 99, "of a deleted field"),
            ("Project", 1, 99, None),
        ],
        enumerations=[
            (1, "Tracker", "Fault", 1, None, 1),
            (2, "IssueStatus", "New", 1, 0, None),
            (3, "IssuePriority", "Low", 1, None, None),
        ],
        projects=[{"id": 1, "name": "Site", "status": 5}],
        users=[{"id": 7, "login": "", "lastname": "QA"}, {"id": 8, "login": "ann"}],
        project_versions=[{"id": 3, "name": "v1"}],
        access_roles=[(1, "Admin", 1), (2, "Guest", 2)],
    )


def test_wide_issue_row_matches_hand_computed_values(spark, source, tmp_path):
    reports.issues_report(spark, source, str(tmp_path))
    report_df = TableStore(spark, str(tmp_path)).read("_issues")
    expected = {
        "Billable": 1,
        "Due_by": date(2015, 2, 3),
        "Cost____3": Decimal("12.5"),
        "_2nd_pass": -5,
        "Checker_id": 7,
        "Found_in_id": 3,
        "Watchers": "7,8",
        "Billable8": None,
        "tracker": "Fault",
        "project": "Site",
        "category": None,
        "status": "New",
        "visible_to": "QA",
        "priority": "Low",
        "target_version": "v1",
        "author": "ann",
        "Checker": "QA",
        "Found_in": "v1",
    }
    assert report_df.columns == [*column_types("issues"), *expected]
    assert report_df.where("id = 1").select(*expected).first().asDict() == expected
    assert collect_sorted_tuples(report_df.select("id", "Billable")) == [
        (1, 1),
        (3, None),
    ]
    data_dictionary_df = reports.report_columns(spark, source).select(
        "column_name", "column_type"
    )
    assert set(collect_sorted_tuples(data_dictionary_df)) < set(report_df.dtypes)


def test_options_include_issues_without_attributes_and_rename_keys_in_place(
    spark, source, tmp_path
):
    reports.issues_report_with_unattributed(spark, source, str(tmp_path))
    report_df = TableStore(spark, str(tmp_path)).read("_issues")
    renamed_columns = [
        reports.RENAMED_KEYS.get(name, name) for name in column_types("issues")
    ]
    assert report_df.columns[: len(renamed_columns)] == renamed_columns
    assert collect_sorted_tuples(report_df.select("id", "visible_to_id")) == [
        (1, 7),
        (2, 7),
        (3, 7),
    ]


def test_unknown_columns_pass_through_and_keep_their_name(spark, source, tmp_path):
    tables = open_tables(spark, source)
    overrides = {"issues": tables["issues"].selectExpr("*", "9 AS due_BY")}
    reports.issues_report(
        spark, DataFrameTables(spark, overrides, tables), str(tmp_path)
    )
    row = TableStore(spark, str(tmp_path)).read("_issues").where("id = 1").first()
    assert (row["due_BY"], row["Due_by2"]) == (9, date(2015, 2, 3))


def test_hundreds_of_duplicate_field_names_get_unique_columns(spark, tmp_path):
    field_ids = range(1, 301)
    source = write_tables(
        tmp_path,
        projects=[{"id": 1, "name": "Site", "status": 1}],
        custom_fields=[
            (n, "ProjectCustomField", "cells", "int", 0, 0, 1, n, []) for n in field_ids
        ],
        custom_values=[("Project", 1, n, str(-n)) for n in field_ids],
    )
    expected = ["cells=-1", *(f"cells{n}={-n}" for n in field_ids[1:])]
    assert reports.projects_report(spark, source).first().attributes == sorted(expected)


def test_role_report_masks_id_and_name_of_restricted_fields(spark, source, tmp_path):
    compliance.issues_report_for_role(spark, source, str(tmp_path))
    row = (
        TableStore(spark, str(tmp_path)).read("_issues_role_2").where("id = 1").first()
    )
    masked_columns = ("assigned_to_id", "visible_to", "Checker_id", "Checker")
    assert {row[name] for name in masked_columns} == {None}
    assert (row["fixed_version_id"], row["target_version"], row["Found_in"]) == (
        3,
        "v1",
        "v1",
    )


def test_refresh_validates_arguments_before_writing(spark, source, tmp_path):
    tables = open_tables(spark, source)
    with pytest.raises(ValueError, match="unknown report 'tickets'"):
        reports.refresh_reports(spark, tables, str(tmp_path), only="tickets")
    incomplete_tables = DataFrameTables(
        spark, {"users": tables["users"].drop("login")}, tables
    )
    with pytest.raises(ValueError, match="users lacks the columns login"):
        reports.refresh_reports(spark, incomplete_tables, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_catalog_view_is_updated_on_each_refresh(spark, source, odd_dir, tmp_path):
    for source_dir in (source, odd_dir):
        reports.refresh_reports(
            spark, source_dir, str(tmp_path), only="projects", views_in="default"
        )
        report_df = TableStore(spark, str(tmp_path)).read("_projects")
        assert collect_sorted_tuples(
            spark.sql("SELECT * FROM default._projects")
        ) == collect_sorted_tuples(report_df)
    spark.sql("DROP VIEW default._projects")


def test_failed_refresh_preserves_previous_report_and_leaves_no_orphan_folders(
    spark, source, tmp_path
):
    tables = open_tables(spark, source)
    store = TableStore(spark, str(tmp_path))
    manifest_df = reports.refresh_reports(spark, tables, str(tmp_path), only="projects")
    assert collect_sorted_tuples(manifest_df) == [("_projects", 1, 8, 0)]

    failing_df = tables["projects"].withColumn(
        "name", F.raise_error("bad disk").cast("string")
    )
    with pytest.raises(PySparkException, match="bad disk"):
        failing_tables = DataFrameTables(spark, {"projects": failing_df}, tables)
        reports.refresh_reports(spark, failing_tables, str(tmp_path))
    assert collect_sorted_tuples(
        store.read("_projects").select("name", "status_name")
    ) == [("Site", "closed")]
    assert not store.exists("_issues")

    reports.refresh_reports(spark, tables, str(tmp_path))
    assert store.unused_folders("_issues") == []


def test_incremental_refresh_resumes_and_processes_new_edits(spark, tmp_path):
    table_rows = make_edge_case_tables()
    partial_source = write_tables(
        tmp_path / "early",
        **table_rows | {"issue_edits": table_rows["issue_edits"][:400]},
    )
    full_source = write_tables(tmp_path / "whole", **table_rows)
    target = str(tmp_path / "target")
    store = TableStore(spark, target)

    with stop_before(TableStore, "upsert", call=2), pytest.raises(Interrupted):
        edits.refresh_issues_report_incremental(spark, partial_source, target)
    interrupted_version = store.version("_issues")
    assert len(interrupted_version.changes) == 1

    report_df = edits.refresh_issues_report_incremental(
        spark, full_source, target, batches=1
    )
    assert_matches_sql(report_df, full_source, REFRESH_ISSUES_REPORT_INCREMENTAL)
    final_version = store.version("_issues")
    assert final_version.rows == interrupted_version.rows
    assert final_version.mark > interrupted_version.mark

    edits.refresh_issues_report_incremental(spark, full_source, target)
    assert store.version("_issues") == final_version
