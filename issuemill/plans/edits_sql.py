"""DuckDB SQL equivalents of the jobs that apply edits."""

from issuemill.functions.expressions_sql import day, normalize_text, hours, integer
from issuemill.plans.reports_sql import ISSUES_REPORT

DISTINCT_EDITS = f"SELECT DISTINCT * REPLACE ({normalize_text('field_name')} AS field_name) FROM issue_edits"

STATUS_EDITS = f"""
SELECT id, issue_id, edited_on, {integer("new_value")} AS new_status
FROM ({DISTINCT_EDITS}) WHERE field_name = 'status_id' AND new_status IS NOT NULL
"""

IS_VALID_COLUMN_EDIT = f"""
CASE WHEN field_name IN ('status_id', 'priority_id') THEN {integer("new_value")} IS NOT NULL
     WHEN field_name = 'done_ratio' THEN {integer("new_value", "INT")} IS NOT NULL
     WHEN field_name = 'subject' THEN coalesce(new_value, '') <> ''
     WHEN field_name IN ('assigned_to_id', 'fixed_version_id', 'parent_issue_id')
         THEN coalesce(new_value, '') = '' OR {integer("new_value")} IS NOT NULL
     WHEN field_name = 'due_date'
         THEN coalesce(new_value, '') = '' OR {day("new_value")} IS NOT NULL
     WHEN field_name = 'estimated_hours'
         THEN coalesce(new_value, '') = '' OR {hours("new_value")} IS NOT NULL END
"""


def _edited_column_sql(
    column: str, sql_type: str, field_name: str | None = None
) -> str:
    field_name = field_name or column
    return f"""CASE WHEN map_contains(edits, '{field_name}')
                    THEN edits['{field_name}']::{sql_type} ELSE {column} END AS {column}"""


MERGED_ISSUES = f"""
SELECT i.* REPLACE (
    {_edited_column_sql("status_id", "BIGINT")}, {_edited_column_sql("priority_id", "BIGINT")},
    {_edited_column_sql("assigned_to_id", "BIGINT")}, {_edited_column_sql("fixed_version_id", "BIGINT")},
    {_edited_column_sql("parent_id", "BIGINT", "parent_issue_id")}, {_edited_column_sql("done_ratio", "INT")},
    {_edited_column_sql("due_date", "DATE")}, {_edited_column_sql("estimated_hours", "DOUBLE")},
    {_edited_column_sql("subject", "VARCHAR")}, greatest(updated_on, last_edit) AS updated_on)
FROM issues i LEFT JOIN (
    SELECT issue_id, max(edited_on) AS last_edit,
           map_from_entries(list((field_name, nullif(new_value, '')))) AS edits
    FROM (SELECT * FROM ({DISTINCT_EDITS}) WHERE {IS_VALID_COLUMN_EDIT}
          QUALIFY row_number() OVER (PARTITION BY issue_id, field_name
                                     ORDER BY edited_on DESC, id DESC) = 1)
    GROUP BY issue_id) ON issue_id = i.id
"""

MERGE_ISSUE_EDITS = f"""
SELECT id, status_id, priority_id, assigned_to_id, fixed_version_id, parent_id, done_ratio,
       due_date, estimated_hours, subject, updated_on
FROM ({MERGED_ISSUES})
"""

MERGE_VALUE_EDITS = f"""
WITH winners AS (
    SELECT issue_id, f.id AS field_id, new_value
    FROM ({DISTINCT_EDITS}) e JOIN custom_fields f ON f.id::VARCHAR = e.field_name
    WHERE {normalize_text("f.type")} = 'issuecustomfield' AND issue_id IN (SELECT id FROM issues)
    QUALIFY row_number() OVER (PARTITION BY issue_id, f.id ORDER BY edited_on DESC, e.id DESC) = 1
)
SELECT * FROM custom_values
WHERE NOT ({normalize_text("customized_type")} = 'issue' AND EXISTS (
    SELECT 1 FROM winners WHERE issue_id = customized_id AND field_id = custom_field_id))
UNION ALL
SELECT 'Issue', issue_id, field_id, new_value FROM winners WHERE new_value <> ''
"""

REFRESH_ISSUES_REPORT_INCREMENTAL = f"""
WITH merged_issues AS ({MERGED_ISSUES}), merged_values AS ({MERGE_VALUE_EDITS})
SELECT * FROM (
    WITH issues AS (FROM merged_issues), custom_values AS (FROM merged_values)
    {ISSUES_REPORT})
"""

FIELD_HISTORY = f"""
SELECT id AS edit_id, issue_id, field_name, value, edited_on AS valid_from,
       lead(edited_on) OVER (PARTITION BY issue_id, field_name ORDER BY edited_on, id) AS valid_to
FROM (SELECT *, nullif(new_value, '') AS value FROM ({DISTINCT_EDITS})
      WINDOW history AS (PARTITION BY issue_id, field_name ORDER BY edited_on, id)
      QUALIFY row_number() OVER history = 1 OR lag(value) OVER history IS DISTINCT FROM value)
"""
