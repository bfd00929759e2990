"""Individual steps of the larger jobs, runnable in isolation to trace a value or rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuemill.functions import codes, text
from issuemill.operators import attributes, denormalize, forest, lookups, permissions
from issuemill.operators.fields import load_fields
from issuemill.operators.naming import AttributeColumn
from issuemill.plans.permissions import MATRIX_COLUMNS, load_permissions
from issuemill.plans.reports import (
    ISSUE_NAMES,
    ISSUES,
    PROJECT_STATUSES,
    USERS,
    Report,
    with_renamed_keys,
)
from issuemill.sources import exports
from issuemill.sources.scratch import resolve_output_folder
from issuemill.sources.tables import Source, Tables, open_tables
from issuemill.sources.targets import open_target


def scan_table(
    spark: SparkSession, source: Source, *, table: str = "issues"
) -> DataFrame:
    """Read one source table the same way the jobs do."""
    return open_tables(spark, source).scan_table(table)


def replace_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table: str = "workflows",
) -> DataFrame:
    """Copy one table to the target, overwriting any existing data and schema."""
    return open_target(spark, target).replace_table(
        table, scan_table(spark, source, table=table)
    )


def export_csv(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table: str = "issues",
) -> DataFrame:
    """Export one table, such as a stored report, as quoted CSV with a header."""
    path = (resolve_output_folder(spark, target) / f"export-{table}").path
    return exports.export_csv(scan_table(spark, source, table=table), path, header=True)


def filter_values(
    spark: SparkSession, source: Source, *, owner_type: str = "issue"
) -> DataFrame:
    """Filter custom values by owner type, ignoring case."""
    normalized_type = owner_type.lower()
    return attributes.filter_values(
        open_tables(spark, source).values_of(normalized_type), normalized_type
    )


def cast_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the values of all typed fields according to their field format."""
    tables = open_tables(spark, source)
    fields = [field for field in load_fields(tables["custom_fields"]) if field.is_typed]
    values = attributes.filter_field_values(tables["custom_values"], fields)
    return attributes.cast_attributes(values, fields)


def concat_multi_values(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate the values of each multi-valued field as they appear in reports."""
    tables = open_tables(spark, source)
    fields = [field for field in load_fields(tables["custom_fields"]) if field.multiple]
    return attributes.concat_multi_values(
        attributes.filter_field_values(tables["custom_values"], fields)
    )


def resolve_user_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the values of single-valued user fields to display names."""
    return _resolve_references(open_tables(spark, source), "user")


def resolve_version_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the values of single-valued version fields to version names."""
    return _resolve_references(open_tables(spark, source), "version")


def pivot_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot custom values into one row of attributes per issue id, including orphaned ids."""
    pivoted, columns = _pivot_report_attributes(open_tables(spark, source), ISSUES)
    return pivoted.select(
        "id", denormalize.build_attribute_list(columns).alias("attributes")
    )


def attach_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Join every user to their attributes, including users excluded from the users report."""
    tables = open_tables(spark, source)
    pivoted, columns = _pivot_report_attributes(tables, USERS)
    users = denormalize.attach_attributes(
        tables["users"], pivoted, keep_unattributed=True
    )
    return users.select(
        "id", "login", denormalize.build_attribute_list(columns).alias("attributes")
    )


def display_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return the display name used in reports for each user or group."""
    users = open_tables(spark, source)["users"]
    return users.select("id", text.display_name().alias("display_name"))


def decode_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Map each project's status code to its name."""
    status_name = codes.decode_codes("status", PROJECT_STATUSES).alias("status_name")
    return open_tables(spark, source)["projects"].select("id", "status", status_name)


def rename_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Rename the issues' assignee and version foreign keys for use in reports."""
    return with_renamed_keys(scan_table(spark, source))


def join_required_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Join issues to the names from the report's five required lookups, dropping unmatched rows."""
    tables = open_tables(spark, source)
    joined = lookups.join_required_lookups(tables["issues"], ISSUES.lookups(tables))
    return joined.select(
        "id", *(name for name, spec in ISSUE_NAMES.items() if spec.required)
    )


def join_optional_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Join issues to the names from the report's three optional lookups, keeping unmatched rows."""
    tables = open_tables(spark, source)
    joined = lookups.join_optional_lookups(tables["issues"], ISSUES.lookups(tables))
    return joined.select(
        "id", *(name for name, spec in ISSUE_NAMES.items() if not spec.required)
    )


def permission_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Return every cell of the permission matrix before any rules are applied."""
    grid = load_permissions(open_tables(spark, source)).permission_grid()
    return permissions.rank_rules(grid).select(*MATRIX_COLUMNS)


def apply_required(spark: SparkSession, source: Source) -> DataFrame:
    """Return cells whose field is globally required, even if a later layer overrides the rule."""
    return _get_cells_matching_layer(spark, source, permissions.apply_required)


def apply_overrides(spark: SparkSession, source: Source) -> DataFrame:
    """Return cells that have a workflow rule, even if a later layer overrides it."""
    return _get_cells_matching_layer(spark, source, permissions.apply_overrides)


def apply_hidden(spark: SparkSession, source: Source) -> DataFrame:
    """Return cells whose field is hidden from the role, even if the tracker disables it."""
    return _get_cells_matching_layer(spark, source, permissions.apply_hidden)


def apply_disabled_mask(spark: SparkSession, source: Source) -> DataFrame:
    """Return cells whose built-in field is disabled by the tracker's bitmask."""
    return _get_cells_matching_layer(spark, source, permissions.apply_disabled_mask)


def apply_disabled_unlisted(spark: SparkSession, source: Source) -> DataFrame:
    """Return cells whose custom field is not enabled for the tracker."""
    return _get_cells_matching_layer(spark, source, permissions.apply_disabled_unlisted)


def rank_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return each workflow permission rule with the precedence used to resolve conflicts."""
    rules = permissions.permission_rules(open_tables(spark, source)["workflows"])
    return permissions.rank_rules(rules)


def filter_matrix(
    spark: SparkSession, source: Source, *, scope: str = "open"
) -> DataFrame:
    """Filter the matrix to the cells used to summarize ``all``, ``open`` or ``closed`` statuses."""
    matrix = load_permissions(open_tables(spark, source)).matrix()
    return permissions.filter_matrix(matrix, scope).select(*MATRIX_COLUMNS)


def summarize_all(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize permissions by id for all statuses, before the export merges equal labels."""
    return _summarize_scope(spark, source, "all")


def summarize_open(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize permissions by id for open statuses, before the export merges equal labels."""
    return _summarize_scope(spark, source, "open")


def summarize_closed(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize permissions by id for closed statuses, before the export merges equal labels."""
    return _summarize_scope(spark, source, "closed")


def assign_roots(
    spark: SparkSession, source: Source, *, table: str = "projects"
) -> DataFrame:
    """Compute the root and depth of each reachable row in a table with a ``parent_id``."""
    return forest.Forest.of(open_tables(spark, source)[table]).assign_roots()


def unreachable_nodes(
    spark: SparkSession, source: Source, *, table: str = "projects"
) -> DataFrame:
    """Find rows in a ``parent_id`` hierarchy that are unreachable from any root, with the reason."""
    return forest.find_unreachable_nodes(open_tables(spark, source)[table])


def _resolve_references(tables: Tables, field_format: str) -> DataFrame:
    fields = load_fields(tables["custom_fields"])
    fields = [
        field for field in fields if field.is_reference and field.format == field_format
    ]
    values = attributes.filter_field_values(tables["custom_values"], fields)
    targets = attributes.reference_targets(tables["users"], tables["project_versions"])
    resolved = attributes.resolve_references(
        attributes.cast_attributes(values, fields), fields, targets
    )
    return resolved.selectExpr(*attributes.CELL_KEYS, "int_value AS target_id", "label")


def _pivot_report_attributes(
    tables: Tables, report: Report
) -> tuple[DataFrame, list[AttributeColumn]]:
    columns = report.columns(tables, load_fields(tables["custom_fields"]))
    return (
        denormalize.pivot_attributes(report.values(tables, columns), columns),
        columns,
    )


def _get_cells_matching_layer(
    spark: SparkSession, source: Source, layer: permissions.Layer
) -> DataFrame:
    grid = load_permissions(open_tables(spark, source)).permission_grid()
    return (
        permissions.resolve_rules(grid, [layer])
        .where("source != 'default'")
        .select(*MATRIX_COLUMNS)
    )


def _summarize_scope(spark: SparkSession, source: Source, scope: str) -> DataFrame:
    return load_permissions(open_tables(spark, source)).summarize(scope)
