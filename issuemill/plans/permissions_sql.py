"""DuckDB SQL reference queries for the permission jobs."""

from issuemill.functions.expressions_sql import normalize_text, label


def precedence_sql(rule: str) -> str:
    """Return a SQL expression for the precedence of a normalized rule."""
    ordered_rules = "['disabled', 'hidden', 'readonly', 'required']"
    return f"coalesce(list_position({ordered_rules}, {rule}) - 1, 4)::INT"


ISSUE_FIELDS = f"""
SELECT 'standard' AS f_type, n AS f_id, n::INT AS f_pos, name AS f_name,
       (n IN (1, 2, 3, 5, 6))::INT AS is_required,
       CASE WHEN n >= 7 THEN 1 << (n - 7) ELSE 0 END::INT AS disable_bit,
       name AS field_key, 1 AS visible, NULL::BIGINT[] AS tracker_ids
FROM unnest(['project_id', 'tracker_id', 'subject', 'description', 'priority_id', 'is_private',
             'assigned_to_id', 'category_id', 'fixed_version_id', 'parent_issue_id', 'start_date',
             'due_date', 'estimated_hours', 'done_ratio']) WITH ORDINALITY AS built_in(name, n)
UNION ALL
SELECT 'custom', id, position + 20, name, is_required, 0, id::VARCHAR, visible, tracker_ids
FROM custom_fields WHERE {normalize_text("type")} = 'issuecustomfield'
"""

FIELD_CATALOG = f"""
SELECT f_type, f_id, f_pos, f_name, is_required, disable_bit FROM ({ISSUE_FIELDS})
"""

TRACKERS = f"""
SELECT position AS t_pos, id AS t_id, name AS t_name, fields_bits
FROM enumerations WHERE {normalize_text("type")} = 'tracker'
"""

STATUSES = f"""
SELECT position AS s_pos, id AS s_id, name AS s_name, is_closed AS s_closed
FROM enumerations WHERE {normalize_text("type")} = 'issuestatus'
"""

PERMISSION_RULES = f"""
SELECT role_id AS r_id, tracker_id AS t_id, old_status_id AS s_id,
       {normalize_text("field_name")} AS field_key, {normalize_text("rule")} AS rule
FROM workflows WHERE {normalize_text("type")} = 'workflowpermission'
"""

WINNING_RULES = f"""
SELECT * EXCLUDE (rule), rule AS winning_rule, true AS by_workflow FROM ({PERMISSION_RULES})
QUALIFY row_number() OVER (PARTITION BY r_id, t_id, s_id, field_key
                           ORDER BY {precedence_sql("rule")}, rule NULLS LAST) = 1
"""


def cross_join_sql(query: str, *dimensions: str) -> str:
    """Return SQL that cross joins ``query`` with each of the small dimension queries."""
    for dimension in dimensions:
        dimension_rows = f"(SELECT list(member) FROM ({dimension}) member)"
        query = f"SELECT *, unnest({dimension_rows}, max_depth := 2) FROM ({query})"
    return query


_ROLES = "SELECT position AS r_pos, id AS r_id, name AS r_name FROM access_roles"

IS_MASKED = "coalesce(fields_bits, 0) & disable_bit <> 0"
IS_UNLISTED = "f_type = 'custom' AND NOT list_contains(coalesce(tracker_ids, []), t_id)"
IS_NON_ADMIN_ROLE = f"{normalize_text('r_name')} <> 'admin'"

CELLS = f"""
SELECT *, {IS_MASKED} AS masked, {IS_UNLISTED} AS unlisted,
       visible = 0 AND granted IS NULL AS withheld,
       CASE WHEN masked OR unlisted THEN 'tracker' WHEN withheld THEN 'visibility'
            WHEN by_workflow THEN 'workflow' WHEN is_required = 1 THEN 'field'
            ELSE 'default' END AS source,
       CASE source WHEN 'tracker' THEN 'disabled' WHEN 'visibility' THEN 'hidden'
                   WHEN 'workflow' THEN winning_rule WHEN 'field' THEN 'required'
                   ELSE 'optional' END AS rule,
       {precedence_sql("rule")} AS rule_precedence,
       {label("r_pos", "r_id", "r_name")} AS role, {label("t_pos", "t_id", "t_name")} AS tracker,
       {label("s_pos", "s_id", "s_name")} AS status, {label("f_pos", "f_id", "f_name")} AS field
FROM ({cross_join_sql(_ROLES, TRACKERS, STATUSES, ISSUE_FIELDS)})
LEFT JOIN ({WINNING_RULES}) USING (r_id, t_id, s_id, field_key)
LEFT JOIN (SELECT DISTINCT role_id AS r_id, custom_field_id AS f_id, true AS granted
           FROM custom_fields_roles) USING (r_id, f_id)
"""

PERMISSION_MATRIX = (
    f"SELECT r_id, t_id, s_id, f_type, f_id, rule, rule_precedence FROM ({CELLS})"
)

EXPORT_PERMISSION_MATRIX = f"""
SELECT role, tracker, status, field, rule, rule_precedence, r_pos, r_id, r_name,
       t_pos, t_id, t_name, s_pos, s_id, s_name, s_closed, f_pos, f_id, f_name, f_type
FROM ({CELLS})
"""


def summary_sql(status_filter: str) -> str:
    """Return SQL for the most permissive rule across the statuses matching ``status_filter``."""
    return f"""
    SELECT *,
           ['disabled', 'hidden', 'readonly', 'required', 'optional'][rule_precedence + 1] AS rule
    FROM (SELECT r_id, t_id, f_type, f_id, role, tracker, field,
                 max(rule_precedence) AS rule_precedence
          FROM ({CELLS}) WHERE {IS_NON_ADMIN_ROLE} AND {status_filter} GROUP BY ALL)
    """


_SUMMARY_EXPORT_SELECT = "SELECT DISTINCT tracker, field, role, rule_precedence, rule"

PERMISSION_SUMMARY_ALL = f"{_SUMMARY_EXPORT_SELECT} FROM ({summary_sql('true')})"
PERMISSION_SUMMARY_OPEN = (
    f"{_SUMMARY_EXPORT_SELECT} FROM ({summary_sql('s_closed = 0')})"
)
PERMISSION_SUMMARY_CLOSED = (
    f"{_SUMMARY_EXPORT_SELECT} FROM ({summary_sql('s_closed = 1')})"
)

SCOPE_PRECEDENCES = f"""
SELECT r_id, t_id, f_type, f_id, max(rule_precedence) AS all_precedence,
       max(rule_precedence) FILTER (s_closed = 0) AS open_precedence,
       max(rule_precedence) FILTER (s_closed = 1) AS closed_precedence
FROM ({CELLS}) WHERE {IS_NON_ADMIN_ROLE} GROUP BY ALL
"""

PERMISSION_OPEN_CLOSED_DIFF = f"""
SELECT * EXCLUDE (all_precedence),
       CASE WHEN closed_precedence < open_precedence THEN 'tighter' ELSE 'looser' END AS change
FROM ({SCOPE_PRECEDENCES}) WHERE open_precedence <> closed_precedence
"""

PERMISSION_RULE_SOURCES = f"""
SELECT t_id, f_type, f_id, source, rule_precedence, count(*) AS cell_count,
       count(DISTINCT r_id) AS role_count
FROM ({CELLS}) GROUP BY ALL
"""
