"""Validate issues and their edits against integrity, permission and workflow rules."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.text import normalize_text, is_not_blank
from issuemill.operators.attributes import CELL_KEYS, filter_field_values, filter_values
from issuemill.operators.denormalize import build_attribute_list
from issuemill.operators.edits import with_previous_status
from issuemill.operators.fields import (
    STANDARD_FIELDS,
    StandardField,
    load_fields,
    with_tracker_fields,
)
from issuemill.operators.layout import MatrixLayout
from issuemill.operators.permissions import (
    DISABLED_BY_LIST,
    DISABLED_BY_MASK,
    FORM_KEYS,
    filter_matrix,
    is_non_admin_role,
)
from issuemill.operators.requirements import (
    bitmask_column_names,
    build_bitmask_aggregates,
    count_complete_records,
)
from issuemill.operators.transitions import (
    find_forbidden_transitions,
    get_status_transitions,
)
from issuemill.operators.validation import find_dangling_foreign_keys
from issuemill.plans.permissions import load_permissions
from issuemill.plans.reports import ISSUE_NAMES, ISSUES
from issuemill.sources.schemas import column_types
from issuemill.sources.scratch import materialize, materialize_all
from issuemill.sources.tables import Source, open_tables
from issuemill.sources.targets import open_target

_ISSUE_STATE = ("id", "tracker_id AS t_id", "status_id AS s_id")


def dangling_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return dangling foreign keys in ``issues``, flagging those that drop rows from the report."""
    tables = open_tables(spark, source)
    foreign_keys = {
        **{lookup.key: lookup.table for lookup in ISSUE_NAMES.values()},
        "parent_id": "issues",
    }
    required_keys = [lookup.key for lookup in ISSUE_NAMES.values() if lookup.required]
    return (
        find_dangling_foreign_keys(
            tables["issues"],
            foreign_keys,
            {table: tables[table] for table in foreign_keys.values()},
        )
        .withColumnsRenamed({"row_count": "issue_count", "first_id": "first_issue_id"})
        .withColumn("drops_issue", F.col("column_name").isin(required_keys))
    )


def missing_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return always-required custom fields that are enabled for an issue's tracker but empty."""
    tables = open_tables(spark, source)
    required_fields = [
        f for f in load_fields(tables["custom_fields"], "issue") if f.is_required
    ]
    cells = (
        filter_field_values(tables["custom_values"], required_fields)
        .groupBy(*CELL_KEYS)
        .agg(F.bool_or(is_not_blank("value")).alias("filled"))
    )
    return (
        with_tracker_fields(
            tables["issues"].withColumnRenamed("id", "owner_id"), required_fields
        )
        .join(cells, list(CELL_KEYS), "left")
        .where("filled IS NOT TRUE")
        .selectExpr(
            "owner_id AS issue_id",
            "field_id",
            "project_id",
            "IF(filled IS NULL, 'absent', 'blank') AS state",
        )
    )


def values_in_disabled_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Count values in fields disabled by the issue's tracker (still reported, but not editable)."""
    tables = open_tables(spark, source)
    layout = MatrixLayout.load(tables["enumerations"], tables["custom_fields"])

    def has_value(field: StandardField) -> Column:
        column = F.col(field.column)
        return column != 0 if field.name == "done_ratio" else column.isNotNull()

    standard_counts = _get_populated_standard_fields(
        tables["issues"], has_value
    ).withColumn("count", F.lit(1))
    custom_counts = (
        _get_populated_custom_fields(tables["custom_values"])
        .groupBy("id", "field_key")
        .count()
        .join(tables["issues"].selectExpr(*_ISSUE_STATE), "id")
    )
    populated_fields = layout.fields.describe(
        standard_counts.unionByName(custom_counts), "field_key"
    )
    return (
        layout.trackers.describe(populated_fields, "t_id")
        .where(f"({DISABLED_BY_MASK}) OR ({DISABLED_BY_LIST})")
        .selectExpr(
            "id AS issue_id",
            "f_type",
            "f_id",
            "t_id AS tracker_id",
            "count AS value_count",
        )
    )


def blocked_issues_by_role(spark: SparkSession, source: Source) -> DataFrame:
    """Count issues that cannot be saved because a required field is empty, per role and tracker."""
    tables = open_tables(spark, source)
    permissions = load_permissions(tables)
    layout = permissions.layout
    state_keys = ["t_id", "s_id"]
    field_count = len(layout.fields)

    def has_value(field: StandardField) -> Column:
        is_text = column_types("issues")[field.column] == "string"
        return is_not_blank(field.column) if is_text else F.isnotnull(field.column)

    # Combine issues and custom values in one aggregation; only issue rows carry tracker and status.
    populated_masks = (
        _get_populated_standard_fields(tables["issues"], has_value)
        .unionByName(
            _get_populated_custom_fields(tables["custom_values"]),
            allowMissingColumns=True,
        )
        .transform(layout.fields.describe, "field_key")
        .groupBy("id")
        .agg(
            *(F.max(key).alias(key) for key in state_keys),
            *build_bitmask_aggregates("f_index", "has", field_count),
        )
        .where("t_id IS NOT NULL")
        .groupBy(*state_keys, *bitmask_column_names("has", field_count))
        .agg(F.expr("count(*) AS records"))
    )
    required_masks = (
        filter_matrix(permissions.matrix())
        .withColumn("required", F.expr("IF(rule = 'required', f_index, NULL)"))
        .groupBy(*FORM_KEYS)
        .agg(*build_bitmask_aggregates("required", "need", field_count))
    )
    populated_masks, required_masks = materialize_all(populated_masks, required_masks)
    counts = (
        count_complete_records(required_masks, populated_masks, state_keys, field_count)
        .join(
            populated_masks.groupBy(*state_keys).agg(F.expr("sum(records) AS issues")),
            state_keys,
        )
        .select("r_id", "t_id", "issues", "complete")
    )
    roles = tables["access_roles"].where(is_non_admin_role("name"))
    role_tracker_pairs = layout.trackers.expand(
        roles.where(F.lit(layout.cells_per_role > 0))
    )
    return (
        counts.union(role_tracker_pairs.selectExpr("id", "t_id", "0", "0"))
        .groupBy(F.expr("r_id AS role_id"), F.expr("t_id AS tracker_id"))
        .agg(
            F.expr("sum(issues) AS issue_count"),
            F.expr("sum(issues - complete) AS blocked_count"),
        )
    )


def issues_report_for_role(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    role_id: int | None = None,
) -> DataFrame:
    """Write the issues report for one role, masking hidden and disabled fields with nulls.

    Defaults to the non-admin role with the lowest id. Fields with no permission matrix entry
    are also masked, so an unknown role, tracker or status fails closed.
    """
    tables = open_tables(spark, source)
    roles = tables["access_roles"]
    if role_id is None:
        role_id = (
            roles.where(is_non_admin_role("name")).selectExpr("min(id)").first()[0]
        )
    role_id_col = F.lit(role_id).cast("bigint")
    permissions = load_permissions(tables)
    visible_fields = materialize(
        dataclasses.replace(
            permissions, access_roles=roles.where(F.col("id") == role_id_col)
        )
        .matrix()
        .where("rule IS NULL OR rule NOT IN ('disabled', 'hidden')")
        .groupBy(F.expr("t_id AS tracker_id"), F.expr("s_id AS status_id"))
        .agg(F.expr("collect_list(field_key) AS `may see`"))
    )

    columns = ISSUES.columns(tables, load_fields(tables["custom_fields"]))
    column_to_field = {field.column: field.name for field in STANDARD_FIELDS}
    column_to_field |= {
        name: lookup.key
        for name, lookup in ISSUE_NAMES.items()
        if lookup.key in column_to_field
    }
    column_to_field |= {
        name: column.field.id for column in columns for name in column.names
    }
    report = ISSUES.build(tables, columns).where(role_id_col.isNotNull())
    masked_report = report.join(
        visible_fields, ["tracker_id", "status_id"], "left"
    ).selectExpr(
        *(
            (
                f"IF(array_contains(`may see`, '{column_to_field[name]}'), `{name}`, NULL) AS `{name}`"
                if name in column_to_field
                else f"`{name}`"
            )
            for name in report.columns
        )
    )
    written = open_target(spark, target).replace_table(
        f"{ISSUES.table}_role_{role_id}", masked_report
    )
    return written.select(
        "id",
        role_id_col.alias("role_id"),
        "category",
        "visible_to",
        "target_version",
        build_attribute_list(columns).alias("attributes"),
    )


def forbidden_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Return edits to fields that were read-only, hidden or disabled for the role at edit time."""
    tables = open_tables(spark, source)
    raw_edits = tables["issue_edits"].drop("received_on")
    edits = (
        with_previous_status(raw_edits)
        .where("role_id IS NOT NULL")
        .join(
            tables["issues"].selectExpr("id AS issue_id", "tracker_id", "status_id"),
            "issue_id",
        )
        .withColumn("field_key", normalize_text("field_name"))
        .selectExpr(
            "id AS edit_id",
            "issue_id",
            "user_id",
            "role_id AS r_id",
            "tracker_id AS t_id",
            "coalesce(edited_status, status_id) AS s_id",
            "field_key",
        )
    )
    return (
        load_permissions(tables)
        .look_up(edits)
        .where("rule IN ('disabled', 'hidden', 'readonly')")
        .selectExpr(
            *("edit_id", "issue_id", "user_id", "r_id AS role_id", "s_id AS status_id"),
            *("f_type", "f_id", "rule"),
        )
        .dropDuplicates(["edit_id"])
    )


def forbidden_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return status changes the workflow does not allow for the acting role, author or assignee."""
    tables = open_tables(spark, source)
    transitions = get_status_transitions(tables["issues"], tables["issue_edits"])
    return find_forbidden_transitions(transitions, tables["workflows"])


def _get_populated_standard_fields(
    issues: DataFrame, has_value: Callable[[StandardField], Column]
) -> DataFrame:
    """Return ``id, t_id, s_id, field_key`` for each populated standard field of an issue."""
    populated_keys = F.array(
        *(F.when(has_value(field), field.name) for field in STANDARD_FIELDS)
    )
    return (
        issues.withColumn("field_key", F.explode(populated_keys))
        .where("field_key IS NOT NULL")
        .selectExpr(*_ISSUE_STATE, "field_key")
    )


def _get_populated_custom_fields(custom_values: DataFrame) -> DataFrame:
    """Return ``id, field_key`` for each non-blank custom value of an issue."""
    non_blank_values = filter_values(custom_values, "issue").where(
        is_not_blank("value")
    )
    return non_blank_values.selectExpr(
        "owner_id AS id", "CAST(field_id AS string) AS field_key"
    )
