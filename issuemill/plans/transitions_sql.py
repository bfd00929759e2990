"""DuckDB SQL equivalents of the jobs that replay status change history."""

_ID_EDITS = """
SELECT DISTINCT id, issue_id, user_id, role_id, edited_on, lower(rtrim(field_name, ' ')) AS field,
    coalesce(new_value, '') = '' AS clears,
    IF(regexp_full_match(new_value, '[+-]?[0-9]+'), TRY_CAST(new_value AS BIGINT), NULL) AS value
FROM issue_edits
"""

FORBIDDEN_TRANSITIONS = f"""
WITH edits AS ({_ID_EDITS}),
statuses AS (FROM edits WHERE field = 'status_id' AND value IS NOT NULL),
assignees AS (FROM edits WHERE field = 'assigned_to_id' AND (clears OR value IS NOT NULL)),
moves AS (
    SELECT e.id AS edit_id, issue_id, user_id, role_id, tracker_id,
        coalesce((
            SELECT value FROM statuses p WHERE p.issue_id = i.id AND p.edited_on < e.edited_on
            ORDER BY p.edited_on DESC, p.id DESC LIMIT 1
        ), status_id) AS old_status_id,
        value AS new_status_id,
        coalesce((
            SELECT [value] FROM assignees p WHERE p.issue_id = i.id AND p.edited_on < e.edited_on
            ORDER BY p.edited_on DESC, p.id DESC LIMIT 1
        ), [assigned_to_id])[1] AS assignee_id,
        author_id
    FROM statuses e JOIN issues i ON i.id = issue_id
)
SELECT edit_id, issue_id, user_id, role_id, tracker_id, old_status_id, new_status_id, assignee_id,
    IF(count(type) = 0, 'no_transition', 'wrong_person') AS reason
FROM moves LEFT JOIN (FROM workflows WHERE lower(rtrim(type, ' ')) = 'workflowtransition')
    USING (role_id, tracker_id, old_status_id, new_status_id)
WHERE role_id IS NOT NULL AND old_status_id <> new_status_id
GROUP BY ALL
HAVING count(*) FILTER (
    author = 0 AND assignee = 0
    OR author = 1 AND user_id = author_id
    OR assignee = 1 AND user_id = assignee_id
) = 0
"""

TIME_IN_STATUS = f"""
WITH events AS (
    SELECT issue_id, edited_on, id, value AS status FROM ({_ID_EDITS})
    WHERE field = 'status_id' AND value IS NOT NULL
    UNION ALL SELECT id, (SELECT min(edited_on) FROM issue_edits), NULL, status_id FROM issues
),
entries AS (
    FROM events WHERE edited_on IS NOT NULL
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY issue_id ORDER BY edited_on, id NULLS FIRST)
),
stays AS (
    SELECT issue_id, status,
        lead(edited_on) OVER (PARTITION BY issue_id ORDER BY edited_on, id NULLS FIRST) AS left_on,
        date_diff('second', edited_on, coalesce(left_on, closing)) AS seconds
    FROM entries, (SELECT max(edited_on) AS closing FROM issue_edits)
),
grouped AS (
    SELECT project_id, tracker_id, status AS status_id, count(*) AS stay_count,
        count(DISTINCT issue_id) AS issue_count, count(left_on) AS finished_count,
        sum(seconds)::BIGINT AS total_seconds,
        list(seconds ORDER BY seconds) FILTER (left_on IS NOT NULL) AS lengths
    FROM stays JOIN issues ON id = issue_id GROUP BY project_id, tracker_id, status
)
SELECT * EXCLUDE (lengths), lengths[(finished_count + 1) // 2] AS median_seconds,
    lengths[(9 * finished_count + 9) // 10] AS p90_seconds
FROM grouped
"""

REOPENED_ISSUES = f"""
WITH events AS (
    SELECT issue_id, edited_on, id AS edit_id, value AS status FROM ({_ID_EDITS})
    WHERE field = 'status_id'
    UNION ALL SELECT id, NULL, NULL, status_id FROM issues
),
histories AS (
    SELECT issue_id, string_agg(is_closed, '' ORDER BY edited_on NULLS FIRST, edit_id) AS flags
    FROM events JOIN enumerations ON id = status AND is_closed IN (0, 1) GROUP BY issue_id
),
judged AS (
    SELECT project_id, tracker_id, contains(flags, '1') OR closed_on IS NOT NULL AS ever_closed,
        is_closed = 0 AND closed_on IS NOT NULL AS earlier,
        len(string_split(coalesce(flags, ''), '10')) - 1 AS times
    FROM issues i LEFT JOIN histories ON issue_id = i.id
    LEFT JOIN enumerations e ON e.id = status_id
)
SELECT project_id, tracker_id, count(*) AS issue_count,
    count(*) FILTER (ever_closed) AS ever_closed_count, count(*) FILTER (earlier) AS earlier_count,
    count(*) FILTER (earlier OR times > 0) AS reopened_count,
    sum(times)::BIGINT AS reopening_count,
    reopened_count / nullif(ever_closed_count, 0) AS reopen_rate
FROM judged GROUP BY project_id, tracker_id
"""
