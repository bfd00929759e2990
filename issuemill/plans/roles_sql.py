"""DuckDB SQL reference queries for the role jobs that have an exact SQL equivalent."""

from issuemill.plans.permissions_sql import CELLS, PERMISSION_RULES

EQUIVALENT_ROLES = f"""
SELECT id AS role_id, min(id) OVER alike AS group_id, count(*) OVER alike AS group_size
FROM access_roles LEFT JOIN (
    SELECT r_id, string_agg(rule_precedence, '' ORDER BY t_id, s_id, f_type, f_id) AS profile
    FROM ({CELLS}) GROUP BY r_id) ON r_id = id
WINDOW alike AS (PARTITION BY profile)
"""

# All pairs that meet the threshold. The job may miss a few, but returns no false positives.
ALL_SIMILAR_ROLES = f"""
WITH rules AS (
    SELECT *, count(*) OVER (PARTITION BY r_id) AS size
    FROM (SELECT DISTINCT * FROM ({PERMISSION_RULES}))
    WHERE field_key IS NOT NULL AND rule IS NOT NULL AND r_id IN (SELECT id FROM access_roles)
)
SELECT a.r_id AS role_a, b.r_id AS role_b, count(*) AS shared_rules,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM rules a JOIN rules b USING (t_id, s_id, field_key, rule)
WHERE a.r_id < b.r_id
GROUP BY a.r_id, b.r_id, a.size, b.size HAVING similarity >= 0.8
"""
