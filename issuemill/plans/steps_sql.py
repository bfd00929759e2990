"""DuckDB SQL equivalents of the individual job steps."""

from issuemill.functions.expressions_sql import display_name, normalize_text
from issuemill.plans.attributes_sql import FIELDS, TYPED_ATTRIBUTES
from issuemill.plans.hierarchy_sql import paths, unreachable_nodes_sql
from issuemill.plans.permissions_sql import (
    CELLS,
    IS_NON_ADMIN_ROLE,
    PERMISSION_RULES,
    precedence_sql,
    summary_sql,
)
from issuemill.plans.reports_sql import (
    NAMED_ISSUES,
    PROJECT_STATUS_NAME,
    with_attributes_sql,
)

SCAN_TABLE = "SELECT * FROM issues"
REPLACE_TABLE = "SELECT * FROM workflows"
EXPORT_CSV = "SELECT * FROM issues"

FILTER_VALUES = f"""
SELECT custom_field_id AS field_id, customized_id AS owner_id, value
FROM custom_values WHERE {normalize_text("customized_type")} = 'issue'
"""


def _cells(columns: str, field_predicate: str) -> str:
    return f"""
    SELECT field_id, owner_id, {columns} FROM ({TYPED_ATTRIBUTES})
    WHERE field_id IN (SELECT id FROM ({FIELDS}) WHERE {field_predicate})
    """


CAST_ATTRIBUTES = _cells("int_value, decimal_value, date_value", "kind <> 'text'")
CONCAT_MULTI_VALUES = _cells("text_value", "multiple <> 0")
RESOLVE_USER_ATTRIBUTES = _cells("int_value AS target_id, label", "kind = 'user'")
RESOLVE_VERSION_ATTRIBUTES = _cells("int_value AS target_id, label", "kind = 'version'")

PIVOT_ATTRIBUTES = with_attributes_sql(
    "issues", f"SELECT DISTINCT owner_id AS id FROM ({FILTER_VALUES})"
)
ATTACH_ATTRIBUTES = with_attributes_sql("users", "SELECT id, login FROM users")

DISPLAY_NAME = f"SELECT id, {display_name('users')} AS display_name FROM users"
DECODE_CODES = f"SELECT id, status, {PROJECT_STATUS_NAME} AS status_name FROM projects"

RENAME_KEYS = """
SELECT * RENAME (assigned_to_id AS visible_to_id, fixed_version_id AS target_version_id) FROM issues
"""

JOIN_REQUIRED_LOOKUPS = f"""
SELECT id, tracker, project, status, priority, author FROM ({NAMED_ISSUES})
"""

JOIN_OPTIONAL_LOOKUPS = f"""
SELECT id, (SELECT name FROM issue_categories c WHERE c.id = category_id) AS category,
       (SELECT {display_name("u")} FROM users u WHERE u.id = assigned_to_id) AS visible_to,
       (SELECT name FROM project_versions v WHERE v.id = fixed_version_id) AS target_version
FROM issues
"""


def _layer_sql(rule: str, predicate: str) -> str:
    return f"""
    SELECT r_id, t_id, s_id, f_type, f_id, {rule} AS rule, {precedence_sql(rule)} AS rule_precedence
    FROM ({CELLS}) WHERE {predicate}
    """


PERMISSION_GRID = _layer_sql("'optional'", "true")
APPLY_REQUIRED = _layer_sql("'required'", "is_required = 1")
APPLY_OVERRIDES = _layer_sql("winning_rule", "by_workflow")
APPLY_HIDDEN = _layer_sql("'hidden'", "withheld")
APPLY_DISABLED_MASK = _layer_sql("'disabled'", "masked")
APPLY_DISABLED_UNLISTED = _layer_sql("'disabled'", "unlisted")
FILTER_MATRIX = _layer_sql("rule", f"{IS_NON_ADMIN_ROLE} AND s_closed = 0")

RANK_RULES = (
    f"SELECT *, {precedence_sql('rule')} AS rule_precedence FROM ({PERMISSION_RULES})"
)

SUMMARIZE_ALL = summary_sql("true")
SUMMARIZE_OPEN = summary_sql("s_closed = 0")
SUMMARIZE_CLOSED = summary_sql("s_closed = 1")

ASSIGN_ROOTS = f"""
SELECT id, parent_id, path[1] AS root_id, (len(path) - 1)::INT AS depth FROM ({paths("projects")})
"""

UNREACHABLE_NODES = unreachable_nodes_sql("projects")
