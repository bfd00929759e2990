"""Apply the edit feed, which may contain duplicate and out-of-order events.

Conflicting edits to a field are resolved by latest ``edited_on``, with ties broken by highest
``id``. This makes applying edits idempotent and independent of duplicates and arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.codes import first_match, first_reason
from issuemill.functions.parsing import (
    parse_date,
    parse_hours,
    parse_id,
    parse_int,
    parse_long,
)
from issuemill.functions.text import normalize_text
from issuemill.operators.attributes import violates_format
from issuemill.operators.fields import STANDARD_FIELDS, CustomField, is_field
from issuemill.operators.groups import OrderedGroups


class EditableColumn(NamedTuple):
    """An editable column of ``issues``. If ``clearable``, an empty value sets it to null."""

    name: str
    parse: Callable[[str], Column]
    clearable: bool


def _null_if_empty(text: str) -> Column:
    return F.nullif(F.col(text), F.lit(""))


# Keyed by the field name used in the edit feed.
EDITABLE_COLUMNS = {
    "status_id": EditableColumn("status_id", parse_long, clearable=False),
    "priority_id": EditableColumn("priority_id", parse_long, clearable=False),
    "assigned_to_id": EditableColumn("assigned_to_id", parse_long, clearable=True),
    "fixed_version_id": EditableColumn("fixed_version_id", parse_long, clearable=True),
    "parent_issue_id": EditableColumn("parent_id", parse_long, clearable=True),
    "done_ratio": EditableColumn("done_ratio", parse_int, clearable=False),
    "due_date": EditableColumn("due_date", parse_date, clearable=True),
    "estimated_hours": EditableColumn("estimated_hours", parse_hours, clearable=True),
    "subject": EditableColumn("subject", _null_if_empty, clearable=False),
}


def normalize_field_names(edits: DataFrame) -> DataFrame:
    """Normalize the ``field_name`` of each edit."""
    return edits.withColumn("field_name", normalize_text("field_name"))


def is_valid_column_edit() -> Column:
    """Return whether an edit's value is valid for its target column, or null if it has none."""
    normalized_name = normalize_text("field_name")
    is_empty = F.expr("coalesce(new_value, '') = ''")
    branches = []
    for field_name, column in EDITABLE_COLUMNS.items():
        can_parse = column.parse("new_value").isNotNull()
        branches.append(
            (
                normalized_name == field_name,
                can_parse | is_empty if column.clearable else can_parse,
            )
        )
    return first_match(branches)


def edited_custom_field_id() -> Column:
    """Parse the custom field id from ``field_name``, returning null if it is not an id."""
    return parse_id(F.rtrim("field_name"))


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit per issue and normalized field name. Supports streaming input."""
    return (
        normalize_field_names(edits)
        .groupBy("issue_id", "field_name")
        .agg(F.expr("max(struct(edited_on, id, user_id, new_value)) AS winner"))
        .selectExpr(
            "issue_id",
            "field_name",
            "winner.id AS edit_id",
            "winner.user_id",
            "winner.new_value",
            "winner.edited_on",
        )
    )


def apply_column_edits(issues: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest valid edit to each issue column and advance ``updated_on``."""
    latest_per_issue = (
        normalize_field_names(edits.where(is_valid_column_edit()))
        .groupBy(F.expr("issue_id AS _issue_id"))
        .agg(
            F.expr("max(edited_on) AS _edited_on"),
            *(
                F.expr(
                    f"max(IF(field_name = '{n}', (edited_on, id, new_value), NULL)) AS _{n}"
                )
                for n in EDITABLE_COLUMNS
            ),
        )
    )
    updated_columns = {
        column.name: F.when(F.isnull(f"_{name}"), F.col(column.name)).otherwise(
            column.parse(f"_{name}.new_value")
        )
        for name, column in EDITABLE_COLUMNS.items()
    }
    return (
        issues.join(latest_per_issue, F.expr("id = _issue_id"), "left")
        .withColumns(
            {**updated_columns, "updated_on": F.greatest("updated_on", "_edited_on")}
        )
        .selectExpr(*(f"`{name}`" for name in issues.columns))
    )


def get_parent_updates(edits: DataFrame) -> DataFrame:
    """Return ``id, parent_id`` for each issue whose parent is set or cleared by an edit."""
    parent_edits = edits.where(
        (normalize_text("field_name") == "parent_issue_id") & is_valid_column_edit()
    )
    return latest_edits(parent_edits).select(
        F.expr("issue_id AS id"), parse_long("new_value").alias("parent_id")
    )


def apply_value_edits(
    custom_values: DataFrame,
    edits: DataFrame,
    issues: DataFrame,
    fields: Sequence[CustomField],
) -> DataFrame:
    """Upsert the latest value per issue and custom field, replacing all its existing rows.

    An edit with an empty value deletes the rows instead.
    """
    latest_values = (
        latest_edits(
            edits.withColumn("field_id", edited_custom_field_id()).where(
                is_field(fields)
            )
        )
        .join(issues.selectExpr("id AS issue_id"), "issue_id", "left_semi")
        .select("issue_id", edited_custom_field_id().alias("field_id"), "new_value")
    )
    keys_match = F.expr("customized_id = issue_id AND custom_field_id = field_id")
    # Hash join on the edited keys: a sort-merge join would have to sort every row of a skewed key.
    unchanged_values = custom_values.join(
        latest_values.hint("shuffle_hash"),
        keys_match & (normalize_text("customized_type") == "issue"),
        "left_anti",
    )
    upserts = latest_values.where("new_value != ''").selectExpr(
        "'Issue' AS customized_type",
        "issue_id AS customized_id",
        "field_id AS custom_field_id",
        "new_value AS value",
    )
    return unchanged_values.unionByName(upserts, allowMissingColumns=True)


def validate_edits(edits: DataFrame, fields: Sequence[CustomField]) -> DataFrame:
    """Add a row-level ``verdict``: ``unknown_field``, ``malformed`` or ``accepted``."""
    is_built_in = normalize_text("field_name").isin(
        "status_id", *(field.name for field in STANDARD_FIELDS)
    )
    rejection_reason = first_reason(
        {
            "unknown_field": ~is_built_in
            & ~F.coalesce(is_field(fields, "_field"), F.lit(False)),
            "malformed": ~is_valid_column_edit()
            | violates_format("new_value", "_field", fields),
        }
    )
    return (
        edits.withColumn("_field", edited_custom_field_id())
        .withColumn("verdict", F.coalesce(rejection_reason, F.lit("accepted")))
        .drop("_field")
    )


def reject_unknown_issues(validated_edits: DataFrame, issues: DataFrame) -> DataFrame:
    """Set ``verdict`` to ``unknown_issue`` where the edited issue does not exist."""
    return (
        validated_edits.join(
            issues.selectExpr("id AS _known"), F.expr("issue_id = _known"), "left"
        )
        .withColumn("verdict", F.expr("IF(_known IS NULL, 'unknown_issue', verdict)"))
        .drop("_known")
    )


def build_value_history(edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the values of each issue field.

    Edits that repeat the previous value are dropped, which also deduplicates redelivered events.
    """
    changes = normalize_field_names(edits).selectExpr(
        "id", "issue_id", "field_name", "nullif(new_value, '') AS value", "edited_on"
    )
    return (
        OrderedGroups.of(changes, ["issue_id", "field_name"], ["edited_on", "id"])
        .before(previous=(F.max, F.struct("edited_on", "id", "value")))
        .where("previous IS NULL OR NOT previous.value <=> value")
        .after(valid_to=(F.min, "edited_on"))
        .rows()
        .selectExpr(
            "id AS edit_id",
            "issue_id",
            "field_name",
            "value",
            "edited_on AS valid_from",
            "valid_to",
        )
    )


def new_status() -> Column:
    """Return the status id set by an edit, or null if it is not a valid status edit."""
    return F.when(normalize_text("field_name") == "status_id", parse_long("new_value"))


def with_previous_status(edits: DataFrame) -> DataFrame:
    """Return non-status edits with ``edited_status``, the last status set strictly earlier, if any."""
    # Status edits sort last within a timestamp, so other edits in that save get the prior status.
    timeline = edits.withColumn("_status", new_status()).withColumn(
        "_last", F.isnotnull("_status")
    )
    return (
        OrderedGroups.of(timeline, ["issue_id"], ["edited_on", "_last", "id"])
        .before(_earlier=(F.max, F.expr("IF(_last, (edited_on, id, _status), NULL)")))
        .rows()
        .where("NOT _last")
        .selectExpr(*edits.columns, "_earlier._status AS edited_status")
    )
