"""DuckDB SQL equivalents of the rollup jobs."""

from issuemill.functions.expressions_sql import filled
from issuemill.plans.analytics_sql import IS_OPEN
from issuemill.plans.attributes_sql import ISSUE_NUMBERS, SUITABLE_VALUES
from issuemill.plans.hierarchy_sql import ISSUE_ANCESTORS, nested_set_bounds_sql, paths

SUBTREE_ROLLUP = f"""
SELECT ancestor_id AS id, count(*) AS issue_count,
       count(*) FILTER (i.id NOT IN (SELECT parent_id FROM issues WHERE parent_id IS NOT NULL))
           AS leaf_count,
       count(*) FILTER ({IS_OPEN}) AS open_count, sum(estimated_hours) AS total_hours,
       min(start_date) AS first_start, max(due_date) AS last_due
FROM ({ISSUE_ANCESTORS}) JOIN issues i USING (id)
GROUP BY ancestor_id
"""

SUBTREE_ATTRIBUTE_TOTALS = f"""
SELECT ancestor_id AS id, field_id, max(number) FILTER (distance = 0) AS own_value,
       sum(number) AS total, count(*) AS contributors
FROM ({ISSUE_ANCESTORS}) a JOIN ({ISSUE_NUMBERS}) ON owner_id = a.id
GROUP BY ancestor_id, field_id
"""

INHERITED_ATTRIBUTES = f"""
SELECT a.id, field_id, value, ancestor_id AS source_id, distance
FROM ({ISSUE_ANCESTORS}) a JOIN ({SUITABLE_VALUES}) ON owner_id = ancestor_id
WHERE owner_type = 'issue' AND format = 'list' AND multiple = 0 AND {filled("value")}
QUALIFY row_number() OVER (PARTITION BY a.id, field_id ORDER BY distance, value) = 1
    AND distance > 0
"""

PROJECT_TREE_ROLLUP = f"""
SELECT b.id, b.root_id, b.lft, b.rgt, count(i.id) FILTER (i.project_id = b.id) AS own_issues,
       count(i.id) AS total_issues, count(i.id) FILTER ({IS_OPEN}) AS open_issues
FROM ({nested_set_bounds_sql("projects")}) b
JOIN (SELECT id, unnest(path) AS ancestor_id FROM ({paths("projects")})) d ON d.ancestor_id = b.id
LEFT JOIN issues i ON i.project_id = d.id
GROUP BY b.id, b.root_id, b.lft, b.rgt
"""
