"""Schemas that the jobs expect for the tracker's tables."""

from __future__ import annotations

from collections.abc import Iterable

SCHEMAS = {
    "issues": (
        "id bigint, tracker_id bigint, project_id bigint, category_id bigint, status_id bigint, "
        "assigned_to_id bigint, priority_id bigint, fixed_version_id bigint, author_id bigint, "
        "parent_id bigint, root_id bigint, lft bigint, rgt bigint, subject string, "
        "description string, is_private int, start_date date, due_date date, "
        "estimated_hours double, done_ratio int, created_on timestamp_ntz, "
        "updated_on timestamp_ntz, closed_on timestamp_ntz"
    ),
    "custom_values": (
        "customized_type string, customized_id bigint, custom_field_id bigint, value string"
    ),
    "custom_fields": (
        "id bigint, type string, name string, field_format string, multiple int, "
        "is_required int, visible int, position int, tracker_ids array<bigint>"
    ),
    "enumerations": (
        "id bigint, type string, name string, position int, is_closed int, fields_bits int"
    ),
    "projects": (
        "id bigint, name string, identifier string, status int, parent_id bigint, "
        "is_public int, created_on timestamp_ntz"
    ),
    "issue_categories": "id bigint, project_id bigint, name string",
    "users": (
        "id bigint, login string, firstname string, lastname string, type string, status int, "
        "created_on timestamp_ntz"
    ),
    "project_versions": (
        "id bigint, project_id bigint, name string, status string, effective_date date, "
        "created_on timestamp_ntz"
    ),
    "access_roles": "id bigint, name string, position int",
    "custom_fields_roles": "custom_field_id bigint, role_id bigint",
    "workflows": (
        "type string, role_id bigint, tracker_id bigint, old_status_id bigint, "
        "new_status_id bigint, assignee int, author int, field_name string, rule string"
    ),
    "issue_edits": (
        "id bigint, issue_id bigint, user_id bigint, role_id bigint, field_name string, "
        "new_value string, edited_on timestamp_ntz, received_on timestamp_ntz"
    ),
}


def column_types(table: str) -> dict[str, str]:
    """Map a table's column names to their declared types, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


def require_columns(
    table: str, actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from a table."""
    present = {column.lower() for column in actual_columns}
    missing = [column for column in required_columns if column not in present]
    if missing:
        raise ValueError(f"table {table} lacks the columns {', '.join(missing)}")
