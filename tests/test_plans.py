"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from issuemill.operators.edits import apply_value_edits
from issuemill.operators.fields import load_fields
from issuemill.operators.lookups import Lookup, join_optional_lookups
from issuemill.plans import (
    analytics,
    attributes,
    compliance,
    names,
    permissions,
    reports,
)
from issuemill.sources.tables import DataFrameTables, open_tables
from tests.support import get_physical_plan, settings, collect_sorted_tuples

# Simulate large tables: disable automatic broadcast joins and treat a few kilobytes as skew.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def count_shuffles_above(plan, pattern):
    """Count the Exchange nodes from the first node matching `pattern` up to the plan root."""
    lines = plan.splitlines()
    start = next(i for i, line in enumerate(lines) if re.search(pattern, line))
    depth, count = len(lines[start]), 0
    for line in reversed(lines[: start + 1]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            depth = indent
            count = count + line[indent:].startswith("Exchange")
    return count


def test_report_limits_cell_values_before_shuffle_and_shuffles_wide_rows_once(
    spark, data_dir
):
    tables = open_tables(spark, str(data_dir / "sf0.1"))
    columns = reports.ISSUES.columns(tables, load_fields(tables["custom_fields"]))
    plan = get_physical_plan(reports.ISSUES.build(tables, columns))
    assert re.search(
        r"Exchange hashpartitioning\(owner_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert count_shuffles_above(plan, "FileScan.*description") == 1
    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize("report", [*reports.REPORTS, None])
def test_custom_values_are_scanned_once(spark, data_dir, report):
    tables = open_tables(spark, str(data_dir / "sf0.001"))
    if report:
        fields = load_fields(tables["custom_fields"])
        report = reports.REPORTS[report]
        df = report.build(tables, report.columns(tables, fields))
    else:
        df = attributes.typed_attributes(spark, tables)
    df.toArrow()
    assert len(re.findall("FileScan.*custom_values", get_physical_plan(df))) == 1


@pytest.mark.parametrize(
    "job", [permissions.permission_matrix, permissions.permission_open_closed_diff]
)
def test_cells_are_generated_after_the_last_shuffle(spark, odd_dir, job):
    plan = get_physical_plan(job(spark, odd_dir))
    assert count_shuffles_above(plan, "Generate inline.*field_key") == 0
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    totals_plan = get_physical_plan(analytics.numeric_attribute_totals(spark, odd_dir))
    assert re.search(r"PushedFilters: .*In\(custom_field_id, \[13,4,5\]\)", totals_plan)
    assert (
        "ReadSchema: struct<id:bigint,project_id:bigint,created_on:timestamp_ntz>"
        in totals_plan
    )
    assert "struct<id:bigint,subject:string>" in get_physical_plan(
        names.sanitize_names(spark, odd_dir)
    )


def test_cell_spanning_many_files_uses_salted_aggregation(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = open_tables(spark, odd_dir)
    fields = load_fields(tables["custom_fields"])
    multi_value_field = next(
        field for field in fields if field.multiple and field.owner_type == "issue"
    )
    hot_key_df = spark.range(20_000, numPartitions=12).selectExpr(
        "'Issue'", "1L", f"{multi_value_field.id}L", "string(id % 5000)"
    )
    folder = str(tmp_path / "scattered")
    tables["custom_values"].union(hot_key_df).write.parquet(folder)
    source = DataFrameTables(
        spark, {"custom_values": spark.read.parquet(folder)}, tables
    )
    unsalted_rows = collect_sorted_tuples(attributes.typed_attributes(spark, source))

    monkeypatch.setattr("issuemill.operators.attributes.MAX_UNSALTED_FILES", 11)
    salted_df = attributes.typed_attributes(spark, source)
    assert collect_sorted_tuples(salted_df) == unsalted_rows
    plan = get_physical_plan(salted_df)
    assert re.search(
        r"Exchange hashpartitioning\(.*_salt.*\n.*WindowGroupLimit.*Partial", plan
    )
    # One scan reads only the hot owner key; the other reads all remaining owners.
    filter_prefixes = re.findall(
        r"FileScan.*scattered.*?(Not\()?EqualTo\(customized_id,1\)", plan
    )
    assert (
        sorted(filter_prefixes) == ["", "Not("]
        and len(re.findall("FileScan.*scattered", plan)) == 2
    )


def test_value_edits_use_hash_anti_join_without_sorting_values(spark, odd_dir):
    tables = open_tables(spark, odd_dir)
    fields = load_fields(tables["custom_fields"], "issue")
    inputs = (tables[name] for name in ("custom_values", "issue_edits", "issues"))
    plan = get_physical_plan(apply_value_edits(*inputs, fields))
    assert re.search(r"ShuffledHashJoin \[customized_id.*LeftAnti, BuildRight", plan)
    assert "Sort [customized_id" not in plan


def test_hot_lookup_key_triggers_skew_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 1, id) AS user_id"
    )
    users_df = spark.range(60_000).selectExpr("id", "string(id) AS name")
    joined_df = join_optional_lookups(
        skewed_df, [Lookup("author", "user_id", users_df)]
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_edits_skewed_by_role_trigger_skew_handling_in_every_role_join(spark, odd_dir):
    tables = open_tables(spark, odd_dir)
    ids_df = spark.range(1000, 60_000, numPartitions=8)
    extra_dfs = {
        "issues": ids_df.selectExpr("id", "1L AS tracker_id", "11L AS status_id"),
        "issue_edits": ids_df.selectExpr(
            "id", "id AS issue_id", "1L AS role_id", "'1' AS field_name"
        ),
    }
    skewed_tables = {
        name: tables[name].unionByName(df, allowMissingColumns=True)
        for name, df in extra_dfs.items()
    }
    forbidden_df = compliance.forbidden_edits(
        spark, DataFrameTables(spark, skewed_tables, tables)
    )
    forbidden_df.toArrow()
    role_join_flags = re.findall(
        r"SortMergeJoin(\S*) \[r_id", get_physical_plan(forbidden_df)
    )
    assert role_join_flags == ["(skew=true)"] * 2
