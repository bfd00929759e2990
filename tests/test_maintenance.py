"""Tests for jobs that update, migrate or compare a whole database, using the small dataset."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from issuemill.plans import edits, maintenance, reports
from issuemill.sources.backups import BackupFolder
from issuemill.sources.files import Location
from issuemill.sources.plain import PlainTables
from issuemill.sources.store import TableStore
from issuemill.streaming.reports import stream_issue_names
from tests.small_tracker import START, edit, issue, rule, make_small_tables
from tests.support import Interrupted, stop_before, collect_sorted_tuples, write_tables


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "source", **make_small_tables())


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def read_with_duckdb(tables_dir, table_name, columns="*"):
    file_glob = f"{tables_dir}/{table_name}.parquet/*.parquet"
    return duckdb.sql(f"SELECT {columns} FROM '{file_glob}' ORDER BY ALL").fetchall()


def test_interrupted_maintenance_resumes_and_is_visible_to_external_readers(
    spark, source, target
):
    with stop_before(PlainTables, "_set_aside", call=2), pytest.raises(Interrupted):
        maintenance.maintain_in_place(spark, source, target)
    assert collect_sorted_tuples(
        maintenance.maintain_in_place(spark, source, target)
    ) == [
        (1, 13, None, 1, 1, 6, 4, True, "Done", None, 1),
        (2, 12, 1, 1, 2, 5, 5, True, "Doing", None, 2),
        (3, 11, 2, 1, 3, 4, 1, True, "New", "Team", 3),
        (4, 12, 77, None, None, None, 0, False, None, None, None),
    ]
    assert read_with_duckdb(source, "issues", "id, status_id")[0] == (1, 13)
    assert read_with_duckdb(source, "_versions", "id, Owner") == [(1, "Team")]
    backups = BackupFolder(spark, target)
    backup_df = backups.open(backups.earlier_names("db_tracker_production")[0]).read(
        "issues"
    )
    assert collect_sorted_tuples(backup_df.select("id", "status_id"))[0] == (1, 11)


def test_plain_table_recovers_from_interruption_between_renames(spark, target):
    plain_tables = PlainTables(spark, target)
    plain_tables.replace_tables({"t": spark.range(1)})
    with stop_before(Location, "rename_to", call=3), pytest.raises(Interrupted):
        plain_tables.replace_tables({"t": spark.range(2)})
    assert not (plain_tables.root / "t.parquet").exists()
    plain_tables.finish_interrupted()
    assert read_with_duckdb(target, "t") == [(0,), (1,)]


def test_native_import_resolves_overlapping_ids_per_lookup_table(
    spark, tmp_path, target
):
    overrides = {
        "issues": [
            issue(1, 1, 1, None, priority_id=1),
            issue(2, 1, 2, None, priority_id=1),
        ],
        "enumerations": [
            (priority_id, "IssuePriority", "Low", priority_id, None, None)
            for priority_id in (1, 2)
        ],
        "workflows": [rule(1, 1, "subject", "readonly")],
    }
    source = write_tables(tmp_path, **make_small_tables() | overrides)
    native_tables = {
        "trackers": {"id": [1], "name": ["Bug"], "position": [1], "fields_bits": [32]},
        "issue_statuses": {
            "id": [1],
            "name": ["New"],
            "position": [1],
            "is_closed": [False],
        },
        "custom_fields_trackers": {"custom_field_id": [1], "tracker_id": [1]},
        "roles": {"id": [1], "name": ["Dev"], "position": [1]},
    }
    for name, columns in native_tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    (tmp_path / "project_versions.parquet").rename(tmp_path / "versions.parquet")
    fields_path = tmp_path / "custom_fields.parquet"
    pq.write_table(pq.read_table(fields_path).drop_columns("tracker_ids"), fields_path)
    # Of 17 fields, the subject is read-only, and the due date, Cost and Watchers are disabled.
    assert collect_sorted_tuples(
        maintenance.import_native_tables(spark, source, target)
    ) == [(1, 1, 1, 1, "Bug", "New", "Low", None, ["Area=db,ui,ui", "Cost=5"], 13)]


def test_incremental_refresh_applies_edit_logged_in_same_second_as_watermark(
    spark, tmp_path, target
):
    closing_edits = [edit(key, key, 1, 1, "status_id", "13", START) for key in (1, 2)]
    for edit_count, expected_statuses in (
        (1, ["Done", "Doing", "Done"]),
        (2, ["Done"] * 3),
    ):
        tables = make_small_tables() | {"issue_edits": closing_edits[:edit_count]}
        source = write_tables(tmp_path / f"source{edit_count}", **tables)
        report_df = edits.refresh_issues_report_incremental(spark, source, target)
        assert [
            status
            for _, status in collect_sorted_tuples(report_df.select("id", "status"))
        ] == expected_statuses
        assert (
            len(TableStore(spark, target).version("_issues").changes) == 2 * edit_count
        )


def test_interrupted_publish_leaves_no_orphaned_report_files(
    spark, source, target, tmp_path
):
    with stop_before(TableStore, "_publish", call=2), pytest.raises(Interrupted):
        reports.refresh_reports(spark, source, target)
    assert [
        data_path.parent.name for data_path in tmp_path.glob("target/*/rows-*")
    ] == ["_issues"]
    assert TableStore(spark, target).read("_issues").count() == 3


def test_renamed_column_fails_before_anything_is_written(
    spark, source, target, tmp_path
):
    renamed_table = pq.read_table(f"{source}/custom_values.parquet").rename_columns(
        {"value": "text"}
    )
    pq.write_table(renamed_table, f"{source}/custom_values.parquet")
    with pytest.raises(ValueError, match="custom_values lacks the columns value"):
        reports.issues_report(spark, source, target)
    assert not (tmp_path / "target").exists()


def test_field_colliding_with_renamed_key_keeps_its_name_in_attributes(spark, tmp_path):
    field = (2, "IssueCustomField", "Target version id", "string", 0, 0, 1, 1, [1])
    source = write_tables(tmp_path, **make_small_tables() | {"custom_fields": [field]})
    row = reports.issues_report_with_unattributed(spark, source).where("id = 2").first()
    assert (row.target_version_id, row.attributes) == (1, ["Target_version_id=x"])


def test_new_stream_reads_merged_table_and_resumed_stream_fails(spark, source, target):
    stream_issue_names(spark, source, target)
    edits.merge_issue_edits(spark, source, source)
    streamed_df = stream_issue_names(spark, source).select("id", "status")
    assert collect_sorted_tuples(streamed_df) == [(1, "Done"), (2, "Doing"), (3, "New")]
    with pytest.raises(ValueError, match="issues was replaced"):
        stream_issue_names(spark, source, target)
