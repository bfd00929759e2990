"""DuckDB SQL reference query for the publishing job, computed from the source tables."""

from issuemill.plans.permissions_sql import PERMISSION_MATRIX
from issuemill.plans.reports_sql import (
    ISSUES_REPORT,
    PROJECTS_REPORT,
    USERS_REPORT,
    VERSIONS_REPORT,
)

ENRICHED_ISSUES = f"""
SELECT i.id, r.attributes, p.status_name AS project_status, v.attributes AS version_attributes,
    u.attributes AS assignee_attributes, coalesce(roles, 0) AS assigning_roles
FROM ({ISSUES_REPORT}) r JOIN issues i USING (id)
LEFT JOIN ({PROJECTS_REPORT}) p ON p.id = i.project_id
LEFT JOIN ({VERSIONS_REPORT}) v ON v.id = i.fixed_version_id
LEFT JOIN ({USERS_REPORT}) u ON u.id = i.assigned_to_id
LEFT JOIN (
    SELECT t_id, s_id, count(*) AS roles FROM ({PERMISSION_MATRIX})
    WHERE f_type = 'standard' AND f_id = 7 AND rule_precedence IN (3, 4) GROUP BY ALL
) ON t_id = i.tracker_id AND s_id = i.status_id
"""
