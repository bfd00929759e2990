"""DuckDB reference queries that compute the streaming jobs' final results from the full input."""

from issuemill.functions.expressions_sql import normalize_text, malformed
from issuemill.plans.attributes_sql import FIELDS
from issuemill.plans.edits_sql import DISTINCT_EDITS, IS_VALID_COLUMN_EDIT
from issuemill.plans.permissions_sql import ISSUE_FIELDS, SCOPE_PRECEDENCES
from issuemill.plans.reports_sql import ISSUE_NAME_COLUMNS, NAMED_ISSUES

STREAM_ISSUE_NAMES = f"SELECT id, {ISSUE_NAME_COLUMNS} FROM ({NAMED_ISSUES})"

STREAM_ATTRIBUTE_CELLS = f"""
SELECT {normalize_text("customized_type")} AS owner_type, customized_id AS owner_id,
       custom_field_id AS field_id, count(*) AS row_count,
       substr(string_agg(value, ',' ORDER BY value), 1, 255) AS cell
FROM custom_values GROUP BY 1, 2, 3
"""

STREAM_LATEST_EDITS = f"""
SELECT issue_id, field_name, id AS edit_id, user_id, new_value, edited_on FROM ({DISTINCT_EDITS})
QUALIFY row_number() OVER (PARTITION BY issue_id, field_name ORDER BY edited_on DESC, id DESC) = 1
"""

STREAM_PERMISSION_SUMMARY = SCOPE_PRECEDENCES

STREAM_EDIT_COUNTS = f"""
SELECT project_id, date_trunc('hour', edited_on) AS hour_start, count(*) AS edit_count,
       count(DISTINCT issue_id) AS issue_count,
       count(*) FILTER (received_on > edited_on + INTERVAL 3600 SECONDS) AS late_count
FROM ({DISTINCT_EDITS}) JOIN issues i ON i.id = issue_id
GROUP BY 1, 2
"""

STREAM_VALIDATE_EDITS = f"""
SELECT e.id AS edit_id, issue_id,
       CASE WHEN issue_id NOT IN (SELECT id FROM issues) THEN 'unknown_issue'
            WHEN field_name <> 'status_id'
                 AND field_name NOT IN (SELECT field_key FROM ({ISSUE_FIELDS})) THEN 'unknown_field'
            WHEN NOT {IS_VALID_COLUMN_EDIT} OR {malformed("new_value", "f.format")} THEN 'malformed'
            ELSE 'accepted' END AS verdict
FROM ({DISTINCT_EDITS}) e LEFT JOIN ({FIELDS}) f ON f.id::VARCHAR = field_name
"""
