"""DuckDB SQL equivalents of the naming jobs."""

from issuemill.functions.expressions_sql import normalize_text, label


def identifiers_sql(table: str, column: str) -> str:
    """Return SQL selecting ``id, identifier, suffixed`` for the names in the given column."""
    return f"""
    SELECT id, CASE WHEN regexp_matches(body, '^[0-9]') THEN '_' ELSE '' END || body AS identifier,
           suffixed
    FROM (SELECT id, NOT regexp_full_match({column}, '[A-Za-z0-9_ ]+') AS suffixed,
                 regexp_replace({column} || CASE WHEN suffixed THEN id::VARCHAR ELSE '' END,
                                '[^A-Za-z0-9_]', '_', 'g') AS body
          FROM {table})
    """


SANITIZE_NAMES = identifiers_sql("issues", "subject")

DEDUPE_NAMES = f"""
SELECT *, count(*) OVER (PARTITION BY lower(identifier)) > 1 AS clashes
FROM (SELECT id, stem,
             CASE WHEN id = min(id) OVER (PARTITION BY lower(stem))
                       AND lower(stem) NOT IN ('id', 'name')
                  THEN stem ELSE stem || id END AS identifier
      FROM (SELECT id, identifier AS stem FROM ({identifiers_sql("project_versions", "name")})))
"""

SORT_LABELS = f"""
WITH named AS (
    SELECT 'role' AS kind, position, id, name FROM access_roles
    UNION ALL
    SELECT 'tracker', position, id, name FROM enumerations WHERE {normalize_text("type")} = 'tracker'
    UNION ALL
    SELECT 'status', position, id, name FROM enumerations WHERE {normalize_text("type")} = 'issuestatus'
    UNION ALL
    SELECT 'field', position + 20, id, name FROM custom_fields
    WHERE {normalize_text("type")} = 'issuecustomfield'
), sized AS (
    SELECT *, max(greatest(length(position::VARCHAR), length(id::VARCHAR), 2))
                  OVER (PARTITION BY kind)::INT AS width
    FROM named
)
SELECT kind, id, {label("position", "id", "name")} AS label,
       {label("position", "id", "name", "width")} AS wide_label,
       count(*) OVER (PARTITION BY kind, label) AS sharing
FROM sized
"""
