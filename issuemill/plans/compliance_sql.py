"""DuckDB SQL equivalents of the compliance jobs."""

from issuemill.functions.expressions_sql import filled, normalize_text
from issuemill.plans.attributes_sql import SUITABLE_VALUES
from issuemill.plans.edits_sql import DISTINCT_EDITS, STATUS_EDITS
from issuemill.plans.permissions_sql import (
    CELLS,
    IS_MASKED,
    IS_NON_ADMIN_ROLE,
    IS_UNLISTED,
    ISSUE_FIELDS,
    TRACKERS,
    cross_join_sql,
)
from issuemill.plans.reports_sql import ATTRIBUTE_ENTRIES, NAMED_ISSUES, has_values_sql

DANGLING_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS missing_id, count(*) AS issue_count,
           min(id) AS first_issue_id, {drops_issue} AS drops_issue
    FROM issues WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {table})
    GROUP BY {column}
    """
    for column, table, drops_issue in (
        ("project_id", "projects", True),
        ("author_id", "users", True),
        ("tracker_id", "enumerations", True),
        ("status_id", "enumerations", True),
        ("priority_id", "enumerations", True),
        ("assigned_to_id", "users", False),
        ("fixed_version_id", "project_versions", False),
        ("category_id", "issue_categories", False),
        ("parent_id", "issues", False),
    )
)

# One row per issue and field, with its total and non-blank value counts.
_ISSUE_FIELD_USAGE = f"""
SELECT i.*, v.row_count,
       CASE WHEN f_type = 'custom' THEN coalesce(v.filled_count, 0) ELSE CASE f_name
           WHEN 'subject' THEN {filled("subject")}
           WHEN 'description' THEN {filled("description")}
           WHEN 'assigned_to_id' THEN assigned_to_id IS NOT NULL
           WHEN 'category_id' THEN category_id IS NOT NULL
           WHEN 'fixed_version_id' THEN fixed_version_id IS NOT NULL
           WHEN 'parent_issue_id' THEN parent_id IS NOT NULL
           WHEN 'start_date' THEN start_date IS NOT NULL
           WHEN 'due_date' THEN due_date IS NOT NULL
           WHEN 'estimated_hours' THEN estimated_hours IS NOT NULL
           ELSE true END::BIGINT END AS value_count
FROM ({cross_join_sql("FROM issues", ISSUE_FIELDS)}) i
LEFT JOIN (SELECT field_id, owner_id, count(*) AS row_count,
                  count(*) FILTER ({filled("value")}) AS filled_count
           FROM ({SUITABLE_VALUES}) GROUP BY ALL) v ON v.field_id = f_id AND v.owner_id = id
"""

MISSING_REQUIRED_VALUES = f"""
SELECT id AS issue_id, f_id AS field_id, project_id,
       CASE WHEN row_count IS NULL THEN 'absent' ELSE 'blank' END AS state
FROM ({_ISSUE_FIELD_USAGE})
WHERE is_required = 1 AND list_contains(tracker_ids, tracker_id) AND value_count = 0
"""

VALUES_IN_DISABLED_FIELDS = f"""
SELECT id AS issue_id, f_type, f_id, tracker_id, value_count
FROM ({_ISSUE_FIELD_USAGE}) JOIN ({TRACKERS}) ON t_id = tracker_id
WHERE ({IS_MASKED} OR {IS_UNLISTED}) AND value_count > 0
  AND NOT (field_key = 'done_ratio' AND done_ratio = 0)
"""

BLOCKED_ISSUES_BY_ROLE = f"""
WITH forms AS (
    SELECT r_id, t_id, s_id, list(field_key) FILTER (rule = 'required') AS required
    FROM ({CELLS}) WHERE {IS_NON_ADMIN_ROLE} GROUP BY ALL
), gaps AS (
    SELECT id, tracker_id AS t_id, status_id AS s_id,
           list(field_key) FILTER (value_count = 0) AS unfilled
    FROM ({_ISSUE_FIELD_USAGE}) GROUP BY ALL
)
SELECT r_id AS role_id, t_id AS tracker_id, count(id) AS issue_count,
       count(*) FILTER (list_has_any(required, unfilled)) AS blocked_count
FROM forms LEFT JOIN gaps USING (t_id, s_id)
GROUP BY ALL
"""

ISSUES_REPORT_FOR_ROLE = f"""
WITH report AS (
    SELECT *, (SELECT min(id) FROM access_roles WHERE {normalize_text("name")} <> 'admin') AS role_id
    FROM ({NAMED_ISSUES}) WHERE {has_values_sql("issue")}
), permitted AS (
    SELECT report.*, shown FROM report LEFT JOIN (
        SELECT r_id AS role_id, t_id AS tracker_id, s_id AS status_id, list(field_key) AS shown
        FROM ({CELLS}) WHERE rule_precedence > 1 GROUP BY ALL
    ) USING (role_id, tracker_id, status_id)
    WHERE role_id IS NOT NULL
)
SELECT id, role_id,
       CASE WHEN list_contains(shown, 'category_id') THEN category END AS category,
       CASE WHEN list_contains(shown, 'assigned_to_id') THEN visible_to END AS visible_to,
       CASE WHEN list_contains(shown, 'fixed_version_id') THEN target_version END AS target_version,
       coalesce(list(entry ORDER BY entry) FILTER (list_contains(shown, field_id::VARCHAR)), [])
           AS attributes
FROM permitted LEFT JOIN ({ATTRIBUTE_ENTRIES}) e ON e.report = 'issues' AND owner_id = id
GROUP BY 1, 2, 3, 4, 5
"""

FORBIDDEN_EDITS = f"""
WITH saves AS (
    SELECT issue_id, edited_on, arg_max(new_status, id) AS new_status
    FROM ({STATUS_EDITS}) GROUP BY ALL
), placed AS (
    SELECT e.*, i.tracker_id, coalesce(s.new_status, i.status_id) AS status_id
    FROM ({DISTINCT_EDITS}) e JOIN issues i ON i.id = e.issue_id
    ASOF LEFT JOIN saves s ON s.issue_id = e.issue_id AND e.edited_on > s.edited_on
)
SELECT id AS edit_id, issue_id, user_id, role_id, status_id, f_type, f_id, rule
FROM placed JOIN ({CELLS})
    ON r_id = role_id AND t_id = tracker_id AND s_id = status_id AND field_key = field_name
WHERE rule IN ('disabled', 'hidden', 'readonly')
"""
