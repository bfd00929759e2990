"""Jobs that build, summarize and export the effective field permission matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.operators import fields
from issuemill.operators.layout import MatrixLayout
from issuemill.operators.permissions import (
    ROLE_TRACKER_FIELD_KEYS,
    Permissions,
    permission_rules,
)
from issuemill.sources.exports import export_csv
from issuemill.sources.scratch import resolve_output_folder
from issuemill.sources.tables import Source, Tables, open_tables
from issuemill.sources.targets import open_target

PERMISSION_TABLES = (
    *("enumerations", "custom_fields"),
    *("access_roles", "custom_fields_roles", "workflows"),
)
MATRIX_COLUMNS = ("r_id", "t_id", "s_id", "f_type", "f_id", "rule", "rule_precedence")
EXPORT_COLUMNS = (
    *("role", "tracker", "status", "field", "rule", "rule_precedence"),
    *("r_pos", "r_id", "r_name"),
    *("t_pos", "t_id", "t_name"),
    *("s_pos", "s_id", "s_name", "s_closed"),
    *("f_pos", "f_id", "f_name", "f_type"),
)
SUMMARY_COLUMNS = ("tracker", "field", "role", "rule_precedence", "rule")

STANDARD_FIELDS_TABLE = "_standard_fields"
MATRIX_EXPORT = "workflow-permissions"
SPREADSHEET_ROWS = 1_048_576
SUMMARY_EXPORTS = {
    "all": "workflow-permissions-summary-without-status",
    "open": "workflow-permissions-summary-for-open-statuses",
    "closed": "workflow-permissions-summary-for-closed-statuses",
}


def load_permissions(tables: Tables) -> Permissions:
    """Load the permission settings from the source tables."""
    return Permissions(
        MatrixLayout.load(tables["enumerations"], tables["custom_fields"]),
        tables["access_roles"],
        tables["custom_fields_roles"],
        permission_rules(tables["workflows"]),
    )


def export_summary(summary_df: DataFrame, path: str) -> DataFrame:
    """Export the summary's label and rule columns as a deduplicated CSV with a header."""
    return export_csv(summary_df.select(*SUMMARY_COLUMNS).distinct(), path, header=True)


def field_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``_standard_fields`` and return the catalog of standard and custom fields."""
    standard_fields_df = fields.build_standard_fields(spark)
    stored_df = open_target(spark, target).replace_table(
        STANDARD_FIELDS_TABLE, standard_fields_df
    )
    return fields.build_field_catalog(
        stored_df, open_tables(spark, source)["custom_fields"]
    ).select("f_type", "f_id", "f_pos", "f_name", "is_required", "disable_bit")


def permission_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the effective rule for each combination of role, tracker, status and field."""
    return load_permissions(open_tables(spark, source)).matrix().select(*MATRIX_COLUMNS)


def export_permission_matrix(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    max_plain_rows: int = SPREADSHEET_ROWS,
) -> DataFrame:
    """Export the full matrix as CSV, with names and sortable labels for use in a spreadsheet.

    The rows are repetitive and compress well, so the output is written as ``*.csv.gz`` when the
    row count exceeds ``max_plain_rows``, which defaults to the spreadsheet row limit.
    """
    permissions = load_permissions(open_tables(spark, source))
    row_count = permissions.access_roles.count() * permissions.layout.cells_per_role
    return export_csv(
        permissions.matrix().select(*EXPORT_COLUMNS),
        (resolve_output_folder(spark, target) / MATRIX_EXPORT).path,
        compress=row_count > max_plain_rows,
    )


def permission_summary_all(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the most permissive rule per role, tracker and field across all statuses."""
    return _export_scope(spark, source, target, "all")


def permission_summary_open(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the most permissive rule per role, tracker and field across open statuses."""
    return _export_scope(spark, source, target, "open")


def permission_summary_closed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the most permissive rule per role, tracker and field across closed statuses."""
    return _export_scope(spark, source, target, "closed")


def permission_open_closed_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the permissions that become more or less restrictive when an issue is closed."""
    return (
        load_permissions(open_tables(spark, source))
        .summarize_scopes()
        .where("open_precedence != closed_precedence")
        .selectExpr(
            *ROLE_TRACKER_FIELD_KEYS,
            "open_precedence",
            "closed_precedence",
            "IF(closed_precedence < open_precedence, 'tighter', 'looser') AS change",
        )
    )


def permission_rule_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Count matrix cells and distinct roles per tracker, field, rule source and precedence."""
    group_keys = ("t_id", "f_type", "f_id", "source", "rule_precedence")
    return (
        load_permissions(open_tables(spark, source))
        .matrix()
        .groupBy(*group_keys, "r_id")
        .count()
        .groupBy(*group_keys)
        .agg(F.expr("sum(count) AS cell_count"), F.expr("count(*) AS role_count"))
    )


def _export_scope(
    spark: SparkSession, source: Source, target: str | None, scope: str
) -> DataFrame:
    summary_df = load_permissions(open_tables(spark, source)).summarize(scope)
    return export_summary(
        summary_df, (resolve_output_folder(spark, target) / SUMMARY_EXPORTS[scope]).path
    )
