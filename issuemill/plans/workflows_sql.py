"""DuckDB SQL equivalents of the workflow audits."""

from issuemill.functions.expressions_sql import normalize_text
from issuemill.plans.permissions_sql import (
    CELLS,
    PERMISSION_RULES,
    STATUSES,
    TRACKERS,
    cross_join_sql,
    precedence_sql,
)

_WORKFLOW_KEY_ALIASES = "r_id AS role_id, t_id AS tracker_id, s_id AS old_status_id, field_key AS field_name"

WORKFLOW_RULE_CONFLICTS = f"""
SELECT {_WORKFLOW_KEY_ALIASES}, count(*) AS row_count, count(DISTINCT [rule]) AS rule_count,
       first(rule ORDER BY {precedence_sql("rule")}, rule NULLS LAST) AS winning_rule
FROM ({PERMISSION_RULES}) WHERE field_key IS NOT NULL
GROUP BY ALL HAVING rule_count > 1
"""

INEFFECTIVE_WORKFLOW_RULES = f"""
SELECT * FROM (
    SELECT {_WORKFLOW_KEY_ALIASES}, w.rule,
           CASE WHEN r_id NOT IN (SELECT id FROM access_roles) THEN 'unknown_role'
                WHEN t_id NOT IN (SELECT t_id FROM ({TRACKERS})) THEN 'unknown_tracker'
                WHEN s_id NOT IN (SELECT s_id FROM ({STATUSES})) THEN 'unknown_status'
                WHEN f_id IS NULL THEN 'unknown_field'
                WHEN masked OR unlisted THEN 'disabled'
                WHEN withheld THEN 'hidden'
                WHEN w.rule IS DISTINCT FROM winning_rule THEN 'outranked'
                WHEN w.rule = CASE WHEN is_required = 1 THEN 'required' ELSE 'optional' END
                    THEN 'redundant' END AS reason
    FROM (SELECT DISTINCT * FROM ({PERMISSION_RULES})) w
    LEFT JOIN ({CELLS}) USING (r_id, t_id, s_id, field_key))
WHERE reason IS NOT NULL
"""

STATUS_REACHABILITY = f"""
WITH RECURSIVE statuses AS ({STATUSES}), reached AS (
    SELECT role_id, t_id AS tracker_id, s_id AS status_id, s_id, s_closed, 0 AS moves
    FROM ({cross_join_sql("SELECT id AS role_id FROM access_roles", TRACKERS, STATUSES)})
    WHERE s_closed = 0
    UNION
    SELECT role_id, tracker_id, r.status_id, s.s_id, s.s_closed, r.moves + 1
    FROM reached r JOIN workflows w USING (role_id, tracker_id)
    JOIN statuses s ON s.s_id = w.new_status_id
    WHERE {normalize_text("w.type")} = 'workflowtransition' AND w.old_status_id = r.s_id
      AND r.moves < (SELECT count(*) FROM statuses)
)
SELECT role_id, tracker_id, status_id, (count(DISTINCT s_id) - 1)::INT AS reachable_count,
       min(moves) FILTER (s_closed = 1) AS moves_to_close
FROM reached GROUP BY ALL
"""
