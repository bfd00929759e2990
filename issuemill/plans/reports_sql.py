"""DuckDB SQL reference queries for the report jobs."""

from issuemill.functions.expressions_sql import display_name, normalize_text
from issuemill.plans.attributes_sql import FIELDS, TYPED_ATTRIBUTES
from issuemill.plans.names_sql import identifiers_sql

_REPORTS = """
SELECT 'issues' AS report, 'issue' AS owner_type,
       list(lower(column_name)) || ['tracker', 'project', 'category', 'status', 'visible_to',
                                    'priority', 'target_version', 'author'] AS own_columns
FROM (DESCRIBE issues)
UNION ALL
SELECT 'projects', 'project', list(lower(column_name)) || ['status_name'] FROM (DESCRIBE projects)
UNION ALL
SELECT 'versions', 'version', list(lower(column_name)) FROM (DESCRIBE project_versions)
UNION ALL
SELECT 'users', 'principal', list(lower(column_name)) FROM (DESCRIBE users)
"""

# Resolve name collisions by appending the field id to the base name until its columns are unique.
REPORT_COLUMNS = f"""
WITH RECURSIVE numbered AS (
    SELECT id, report, kind, identifier,
           CASE WHEN kind IN ('user', 'version') THEN '_id' ELSE '' END AS ending,
           row_number() OVER (PARTITION BY report ORDER BY id)::INT AS ordinal
    FROM ({FIELDS}) JOIN ({identifiers_sql("custom_fields", "name")}) USING (id)
    JOIN ({_REPORTS}) USING (owner_type)
), named AS (
    SELECT report, 0 AS ordinal, NULL::VARCHAR AS stem, own_columns AS taken FROM ({_REPORTS})
    UNION ALL
    SELECT report, ordinal, free, taken || [lower(free), lower(free || ending)]
    FROM (SELECT f.report, f.ordinal, f.ending, n.taken,
                 [s FOR s IN [identifier || repeat(id::VARCHAR, k) FOR k IN range(len(taken) + 1)]
                  IF NOT list_has_any(taken, [lower(s), lower(s || ending)])][1] AS free
          FROM named n JOIN numbered f ON f.report = n.report AND f.ordinal = n.ordinal + 1)
)
SELECT id AS field_id, report, ordinal, stem || ending AS column_name,
       CASE kind WHEN 'text' THEN 'string' WHEN 'bool' THEN 'int' WHEN 'date' THEN 'date'
                 WHEN 'float' THEN 'decimal(38,10)' ELSE 'bigint' END AS column_type,
       CASE WHEN ending <> '' THEN stem END AS label_column
FROM named JOIN numbered USING (report, ordinal)
"""

ATTRIBUTE_ENTRIES = f"""
SELECT * FROM (
    SELECT report, field_id, owner_id,
           unnest([column_name || '=' || coalesce(text_value, int_value::VARCHAR,
                                                  decimal_value::VARCHAR, date_value::VARCHAR),
                   label_column || '=' || label]) AS entry
    FROM ({TYPED_ATTRIBUTES}) JOIN ({REPORT_COLUMNS}) USING (field_id))
WHERE entry IS NOT NULL
"""

NAMED_ISSUES = f"""
SELECT i.*, t.name AS tracker, p.name AS project, c.name AS category, s.name AS status,
       {display_name("assignee")} AS visible_to, e.name AS priority, v.name AS target_version,
       a.login AS author
FROM issues i
JOIN enumerations t ON t.id = i.tracker_id
JOIN enumerations s ON s.id = i.status_id
JOIN enumerations e ON e.id = i.priority_id
JOIN projects p ON p.id = i.project_id
JOIN users a ON a.id = i.author_id
LEFT JOIN issue_categories c ON c.id = i.category_id
LEFT JOIN users assignee ON assignee.id = i.assigned_to_id
LEFT JOIN project_versions v ON v.id = i.fixed_version_id
"""

ISSUE_NAME_COLUMNS = (
    "tracker, project, category, status, visible_to, priority, target_version, author"
)
PROJECT_STATUS_NAME = (
    "CASE status WHEN 1 THEN 'active' WHEN 5 THEN 'closed' WHEN 9 THEN 'archived' END"
)


def has_values_sql(owner_type: str, key: str = "id") -> str:
    """Return a SQL predicate that checks whether an entity has any custom value rows."""
    return f"""{key} IN (SELECT customized_id FROM custom_values
                         WHERE {normalize_text("customized_type")} = '{owner_type}')"""


def with_attributes_sql(report: str, rows: str) -> str:
    """Return SQL that left joins a report's attribute lists to the ``rows`` query on ``id``."""
    return f"""
    SELECT base.*, coalesce(attributes, []) AS attributes
    FROM ({rows}) base
    LEFT JOIN (SELECT owner_id, list(entry ORDER BY entry) AS attributes
               FROM ({ATTRIBUTE_ENTRIES}) WHERE report = '{report}' GROUP BY owner_id)
        ON owner_id = base.id
    """


ISSUES_REPORT = with_attributes_sql(
    "issues",
    f"SELECT id, {ISSUE_NAME_COLUMNS} FROM ({NAMED_ISSUES}) WHERE {has_values_sql('issue')}",
)

PROJECTS_REPORT = with_attributes_sql(
    "projects",
    f"""SELECT id, name, status, {PROJECT_STATUS_NAME} AS status_name
        FROM projects WHERE {has_values_sql("project")}""",
)

USERS_REPORT = with_attributes_sql(
    "users",
    f"SELECT id, login, lastname FROM users WHERE {has_values_sql('principal')}",
)

VERSIONS_REPORT = with_attributes_sql(
    "versions",
    f"SELECT id, project_id, name FROM project_versions WHERE {has_values_sql('version')}",
)

ISSUES_REPORT_WITH_UNATTRIBUTED = with_attributes_sql(
    "issues",
    f"""SELECT id, assigned_to_id AS visible_to_id, visible_to,
               fixed_version_id AS target_version_id, target_version
        FROM ({NAMED_ISSUES})""",
)

REFRESH_REPORTS = f"""
SELECT '_' || report AS report, count(attributes) AS row_count,
       (len(own_columns) + coalesce(added, 0))::INT AS column_count,
       coalesce(sum(len(attributes)), 0)::BIGINT AS filled_cells
FROM ({_REPORTS})
LEFT JOIN (SELECT report, count(*) + count(label_column) AS added
           FROM ({REPORT_COLUMNS}) GROUP BY report) USING (report)
LEFT JOIN (SELECT 'issues' AS report, attributes FROM ({ISSUES_REPORT})
           UNION ALL SELECT 'projects', attributes FROM ({PROJECTS_REPORT})
           UNION ALL SELECT 'versions', attributes FROM ({VERSIONS_REPORT})
           UNION ALL SELECT 'users', attributes FROM ({USERS_REPORT})) USING (report)
GROUP BY ALL
"""

REPORT_DROPPED_ISSUES = f"""
SELECT id, list_filter(checks, lambda reason: reason IS NOT NULL) AS reasons
FROM (SELECT id, [CASE WHEN NOT {has_values_sql("issue")} THEN 'no_values' END,
                  CASE WHEN tracker_id NOT IN (SELECT id FROM enumerations) THEN 'tracker' END,
                  CASE WHEN project_id NOT IN (SELECT id FROM projects) THEN 'project' END,
                  CASE WHEN status_id NOT IN (SELECT id FROM enumerations) THEN 'status' END,
                  CASE WHEN priority_id NOT IN (SELECT id FROM enumerations) THEN 'priority' END,
                  CASE WHEN author_id NOT IN (SELECT id FROM users) THEN 'author' END] AS checks
      FROM issues)
WHERE len(reasons) > 0
"""
