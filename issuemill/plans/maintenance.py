"""End-to-end pipelines that chain other jobs: nightly maintenance and native database import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.operators.attributes import filter_values
from issuemill.operators.denormalize import build_attribute_list
from issuemill.operators.edits import apply_column_edits, apply_value_edits
from issuemill.operators.fields import load_fields
from issuemill.operators.nested_sets import rebuild_nested_set
from issuemill.operators.permissions import RULES
from issuemill.plans.backups import DEFAULT_DATABASE, DEFAULT_ENVIRONMENT, backup_tables
from issuemill.plans.permissions import MATRIX_COLUMNS, load_permissions
from issuemill.plans.reports import ISSUES, REPORTS, build_reports
from issuemill.sources.native import NativeTables
from issuemill.sources.plain import PlainTables
from issuemill.sources.scratch import materialize, scratch_scope
from issuemill.sources.tables import Source, open_tables
from issuemill.sources.targets import open_target

MATRIX_TABLE = "permission_matrix"


def maintain_in_place(
    spark: SparkSession,
    folder: str,
    backups: str,
    *,
    database: str = DEFAULT_DATABASE,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Run nightly maintenance on a folder: back up, apply edits, repair trees, rebuild reports.

    ``issues``, ``custom_values`` and the four reports are written as plain ``<table>.parquet`` so
    any tool can read them. The job is idempotent, even after an interrupted run. Returns one row
    per issue summarizing its state in the updated tables.
    """
    store = PlainTables(spark, folder)
    store.finish_interrupted()
    tables = open_tables(spark, folder)
    tables.require([*ISSUES.inputs, "issue_edits"])
    backup_tables(spark, tables, backups, database=database, environment=environment)
    with scratch_scope(spark):
        edits = tables["issue_edits"]
        fields = load_fields(tables["custom_fields"], "issue")
        merged_issues = materialize(
            apply_column_edits(tables.scan_table("issues"), edits)
        )
        values = apply_value_edits(
            tables.scan_table("custom_values"), edits, merged_issues, fields
        )
        base_tables = store.replace_tables(
            {"issues": rebuild_nested_set(merged_issues), "custom_values": values}
        )
        reports, _ = build_reports(open_tables(spark, folder), list(REPORTS.values()))
        issues_report = store.replace_tables(reports)[ISSUES.table]

    value_counts = (
        filter_values(base_tables["custom_values"], "issue")
        .groupBy(F.expr("owner_id AS id"))
        .count()
    )
    report_summary = issues_report.selectExpr(
        "id", "(status, visible_to, lft) AS report"
    )
    return (
        base_tables["issues"]
        .select("id", "status_id", "parent_id", "root_id", "lft", "rgt")
        .join(value_counts, "id", "left")
        .join(report_summary, "id", "left")
        .selectExpr(
            "* EXCEPT (count, report)",
            "coalesce(count, 0) AS value_rows",
            "report IS NOT NULL AS in_report",
            *("report.status", "report.visible_to", "report.lft AS report_lft"),
        )
    )


def import_native_tables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``_issues`` and ``permission_matrix`` from a source in the tracker's native schema.

    Both tables preserve the source ids. Returns the issues in the report, each with the number of
    editable permission matrix cells for its tracker and status across all roles.
    """
    raw_tables = open_tables(spark, source)
    tables = (
        raw_tables if isinstance(raw_tables, NativeTables) else NativeTables(raw_tables)
    )
    reports, columns = build_reports(tables, [ISSUES])
    matrix = load_permissions(tables).matrix().select(*MATRIX_COLUMNS)
    written = open_target(spark, target).replace_tables(
        {**reports, MATRIX_TABLE: matrix}
    )
    editable_counts = (
        written[MATRIX_TABLE]
        .where(f"rule_precedence >= {RULES.index('required')}")
        .groupBy(F.expr("t_id AS tracker_id"), F.expr("s_id AS status_id"))
        .count()
    )
    id_columns = ("id", "tracker_id", "status_id", "priority_id")
    name_columns = ("tracker", "status", "priority", "target_version")
    return (
        written[ISSUES.table]
        .select(
            *id_columns,
            *name_columns,
            build_attribute_list(columns[ISSUES.table]).alias("attributes"),
        )
        .join(materialize(editable_counts), ["tracker_id", "status_id"], "left")
        .selectExpr(
            *id_columns,
            *name_columns,
            "attributes",
            "coalesce(count, 0) AS editable_cells",
        )
    )
