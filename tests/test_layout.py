"""Tests for custom value shuffles, data skipping and storage layouts that speed up later jobs."""

import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from issuemill.functions.text import normalize_text, matches_normalized
from issuemill.operators import owners
from issuemill.operators.attributes import filter_values
from issuemill.operators.denormalize import attach_attributes, pivot_attributes
from issuemill.operators.fields import load_fields
from issuemill.plans import attributes, edits, reports, reports_sql, steps
from issuemill.sources.plain import PlainTables
from issuemill.sources.store import TableStore
from issuemill.sources.tables import open_tables
from issuemill.streaming.reports import stream_attribute_cells
from tests.small_tracker import make_small_tables
from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_plans import LARGE_DATA_CONF, count_shuffles_above

SMALL_REPORTS = [reports.PROJECTS, reports.USERS, reports.VERSIONS]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "8"}):
        yield


def pivot_report(tables, report=reports.ISSUES):
    columns = report.columns(tables, load_fields(tables["custom_fields"]))
    return pivot_attributes(report.values(tables, columns), columns)


def collect_plan_metrics(df, node_pattern, metric_name):
    """Execute ``df`` and return the named metric for each plan node matching ``node_pattern``."""

    def walk_plan(node):
        if re.match(node_pattern, node.simpleString(100)):
            yield node.metrics().apply(metric_name).value()
        children = node.children()
        for i in range(children.size()):
            yield from walk_plan(children.apply(i))

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        non_adaptive_df = df.select("*")
        non_adaptive_df.toArrow()
        return list(walk_plan(non_adaptive_df._jdf.queryExecution().executedPlan()))


def test_pivot_shuffles_unskewed_values_once_and_preaggregates_skewed_owner(
    spark, data_dir
):
    tables = open_tables(spark, str(data_dir / "sf0.1"))
    values_df = filter_values(tables["custom_values"], "issue")
    assert owners.find_skewed_owners(values_df) == [3]
    unskewed_count, skewed_count = (
        values_df.where(f"owner_id {op} 3").count() for op in ("!=", "=")
    )

    pivoted_df = pivot_report(tables)
    *other_shuffle_records, owner_shuffle_records = sorted(
        collect_plan_metrics(pivoted_df, "Exchange", "shuffleRecordsWritten")
    )
    assert owner_shuffle_records == unskewed_count
    # The remaining shuffles join reference values to their lookup tables and regroup them by owner.
    assert max(other_shuffle_records) < unskewed_count / 8
    [cell_shuffle_records] = collect_plan_metrics(
        pivoted_df, r"Exchange.*owner_id\S+ field_id", "shuffleRecordsWritten"
    )
    assert cell_shuffle_records < skewed_count / 20
    plan = get_physical_plan(pivoted_df)
    assert count_shuffles_above(plan, r"FileScan.*Not\(EqualTo\(customized_id,3") == 1
    assert re.search(r"PushedFilters: [^\n]* EqualTo\(customized_id,3\)", plan)


@pytest.mark.parametrize("listed", [10_000, 1], ids=["listed", "too many to list"])
def test_skewed_and_unskewed_cells_match_reference_concatenation(
    spark, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr(owners, "MAX_HEAVY_OWNERS", listed)
    rows = [
        *(("Issue", 1, 1, "" if n % 200 else None) for n in range(30_000)),
        *(("Issue", 2, 1 + n % 2, str(n % 9000)) for n in range(30_000)),
        *(("Issue", 3, 99, "of a deleted field") for _ in range(30_000)),
        *(("Issue", 4, 1, str(n)) for n in range(400)),
        ("Issue", 1, 2, "7"),
    ]
    source = write_tables(tmp_path, **make_small_tables() | {"custom_values": rows})
    cells = defaultdict(list)
    for _, owner_id, field_id, value in rows:
        cells[field_id, owner_id] += [] if value is None else [value]
    expected_texts = {
        owner_id: ",".join(sorted(cells[1, owner_id]))[:255] for owner_id in (1, 2, 4)
    }

    tables = open_tables(spark, source)
    skewed_owners = owners.find_skewed_owners(
        filter_values(tables["custom_values"], "issue")
    )
    assert (skewed_owners and sorted(skewed_owners)) == (
        [1, 2, 3] if listed > 1 else None
    )
    assert collect_sorted_tuples(pivot_report(tables).select("id", "Area", "Cost")) == [
        (owner_id, expected_texts.get(owner_id), 7 if owner_id == 1 else None)
        for owner_id in (1, 2, 3, 4)
    ]
    attributes_df = attributes.typed_attributes(spark, source).where("field_id = 1")
    assert (
        dict(attributes_df.select("owner_id", "text_value").collect()) == expected_texts
    )


def test_pushdown_predicate_is_equivalent_to_normalized_equality(spark):
    spellings = "Issue|iSSUE  | issue|İssue|issues|Wi\u212ai|wiki|| |É|Aİ|it's".split(
        "|"
    )
    df = create_df(spark, "kind string", [(text,) for text in [*spellings, None]])
    normalized_names = [
        row[0]
        for row in df.select(normalize_text("kind")).dropna().distinct().collect()
    ]
    equivalence_checks = (
        matches_normalized("kind", name).eqNullSafe(normalize_text("kind") == name)
        for name in normalized_names
    )
    assert all(all(row) for row in df.select(*equivalence_checks).collect())


@pytest.mark.parametrize("report", SMALL_REPORTS, ids=lambda report: report.name)
def test_small_reports_skip_issue_row_groups_when_values_are_clustered(
    spark, data_dir, tmp_path, report
):
    original_dir = data_dir / "sf0.01"
    for name in report.inputs - {"custom_values"}:
        (tmp_path / f"{name}.parquet").symlink_to(original_dir / f"{name}.parquet")
    values_pdf = pq.read_table(original_dir / "custom_values.parquet").to_pandas()
    variant_index = values_pdf[
        values_pdf.customized_type == report.owner_type.title()
    ].index[::7]
    values_pdf.loc[variant_index, "customized_type"] = (
        f"{report.owner_type.title().swapcase()}  "
    )
    clustered_pdf = values_pdf.sort_values(
        "customized_type", key=lambda owner_types: owner_types.str.lower()
    )
    clustered_pdf.to_parquet(
        tmp_path / "custom_values.parquet", index=False, row_group_size=500
    )

    matching_count = (
        values_pdf.customized_type.str.lower().str.rstrip() == report.owner_type
    ).sum()
    pivoted_df = pivot_report(open_tables(spark, str(tmp_path)), report)
    [scanned_count] = collect_plan_metrics(
        pivoted_df, "FileScan.*customized_type", "numOutputRows"
    )
    assert (
        matching_count
        <= scanned_count
        <= matching_count + 2 * 500
        < len(values_pdf) / 10
    )
    report_df = getattr(reports, f"{report.name}_report")(spark, str(tmp_path))
    assert_matches_sql(
        report_df, original_dir, getattr(reports_sql, f"{report.name.upper()}_REPORT")
    )


def test_rows_appended_to_partitioned_table_are_readable(spark, tmp_path):
    source = write_tables(tmp_path, **make_small_tables())
    merged_df = edits.merge_value_edits(spark, source, source)
    new_rows_df = merged_df.where("customized_type = 'Version'").withColumn(
        "value", F.lit("3")
    )
    TableStore(spark, source).append("custom_values", new_rows_df)
    result_df = steps.filter_values(spark, source, owner_type="version")
    assert collect_sorted_tuples(result_df) == [(5, 1, "2"), (5, 1, "3")]


def test_plain_tables_cluster_values_without_adding_columns(spark, odd_dir, tmp_path):
    values_df = open_tables(spark, odd_dir)["custom_values"]
    PlainTables(spark, str(tmp_path)).replace_tables({"custom_values": values_df})
    [file] = Path(tmp_path / "custom_values.parquet").glob("*.parquet")
    stored_pdf = pq.read_table(file).to_pandas()
    is_issue = stored_pdf.customized_type.str.lower().str.rstrip() == "issue"
    assert list(stored_pdf.columns) == values_df.columns
    assert is_issue.is_monotonic_decreasing and not is_issue.all()


@pytest.mark.parametrize("target", [TableStore, PlainTables])
def test_write_spreads_single_partition_input_across_tasks(spark, tmp_path, target):
    row_count = 1_600_000
    values_df = spark.range(row_count, numPartitions=1).selectExpr(
        "'Issue' AS customized_type", "IF(id % 4 = 0, id, 3) AS customized_id"
    )
    stored_df = target(spark, str(tmp_path)).replace_tables(
        {"custom_values": values_df}
    )["custom_values"]
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
    ]
    assert max(rows_per_file) < row_count / 2
    agg_exprs = ("count(*)", "sum(customized_id)")
    assert stored_df.columns == values_df.columns
    assert (
        stored_df.selectExpr(*agg_exprs).first()
        == values_df.selectExpr(*agg_exprs).first()
    )
