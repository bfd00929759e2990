"""DuckDB SQL reference queries for the analytics jobs."""

from issuemill.functions.expressions_sql import filled
from issuemill.plans.attributes_sql import ISSUE_NUMBERS, SUITABLE_VALUES
from issuemill.plans.edits_sql import STATUS_EDITS
from issuemill.plans.reports_sql import NAMED_ISSUES, has_values_sql

IS_OPEN = "status_id IN (SELECT id FROM enumerations WHERE is_closed = 0)"

ISSUE_COUNTS_CUBE = f"""
SELECT project_id, tracker_id, status_id, count(*) AS issue_count,
       count(*) FILTER ({IS_OPEN}) AS open_count, count(DISTINCT assigned_to_id) AS assignee_count,
       sum(estimated_hours) AS estimated_hours
FROM ({NAMED_ISSUES}) WHERE {has_values_sql("issue")}
GROUP BY CUBE (project_id, tracker_id, status_id) HAVING count(*) > 0
"""

TOP_ATTRIBUTE_VALUES = f"""
SELECT project_id, field_id,
       row_number() OVER (PARTITION BY project_id, field_id
                          ORDER BY count(DISTINCT id) DESC, value)::INT AS place,
       value, count(DISTINCT id) AS issue_count
FROM ({SUITABLE_VALUES}) JOIN issues ON id = owner_id
WHERE owner_type = 'issue' AND format = 'list' AND {filled("value")}
GROUP BY project_id, field_id, value QUALIFY place <= 5
"""

NUMERIC_ATTRIBUTE_TOTALS = f"""
SELECT project_id, date_trunc('month', created_on)::DATE AS month, field_id,
       count(*) AS issue_count, sum(number) AS total, min(number) AS lowest, max(number) AS highest
FROM ({ISSUE_NUMBERS}) JOIN issues ON id = owner_id
GROUP BY ALL
"""

VERSION_PROGRESS = f"""
SELECT v.id AS version_id, count(i.id) AS issue_count, count(*) FILTER (is_open) AS open_count,
       count(*) FILTER (is_open AND assigned_to_id IS NULL) AS unassigned_count,
       count(*) FILTER (is_open AND due_date > effective_date) AS late_count,
       coalesce(sum(estimated_hours * (100 - done_ratio) / 100) FILTER (is_open), 0)
           AS remaining_hours
FROM project_versions v
LEFT JOIN (SELECT *, {IS_OPEN} AS is_open FROM issues) i ON i.fixed_version_id = v.id
GROUP BY v.id
"""

DAILY_STATUS_COUNTS = f"""
WITH issue_days AS (
    SELECT id, project_id, status_id,
           unnest((SELECT generate_series(min(edited_on)::DATE, max(edited_on)::DATE,
                                          INTERVAL 1 DAY)
                   FROM issue_edits))::DATE AS day
    FROM issues
), last_of_day AS (
    SELECT issue_id, edited_on::DATE AS day, new_status FROM ({STATUS_EDITS})
    QUALIFY row_number() OVER (PARTITION BY issue_id, day ORDER BY edited_on DESC, id DESC) = 1
)
SELECT i.day, project_id, coalesce(new_status, i.status_id) AS status_id, count(*) AS issue_count
FROM issue_days i ASOF LEFT JOIN last_of_day e ON e.issue_id = i.id AND i.day >= e.day
GROUP BY 1, 2, 3
"""
