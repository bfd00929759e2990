"""DuckDB SQL reference queries for the attribute jobs."""

from issuemill.functions.expressions_sql import (
    amount,
    day,
    display_name,
    filled,
    parse_flag_sql,
    normalize_text,
    integer,
    malformed,
)

FIELDS = f"""
SELECT *, {normalize_text("field_format")} AS format,
       CASE WHEN multiple = 0 AND format IN ('bool', 'date', 'float', 'int', 'user', 'version')
            THEN format ELSE 'text' END AS kind,
       CASE {normalize_text("type")} WHEN 'issuecustomfield' THEN 'issue'
                           WHEN 'projectcustomfield' THEN 'project'
                           WHEN 'versioncustomfield' THEN 'version'
                           WHEN 'usercustomfield' THEN 'principal'
                           WHEN 'groupcustomfield' THEN 'principal' END AS owner_type
FROM custom_fields
"""

SUITABLE_VALUES = f"""
SELECT f.id AS field_id, v.customized_id AS owner_id, v.value,
       f.owner_type, f.format, f.kind, f.multiple
FROM custom_values v
JOIN ({FIELDS}) f ON f.id = v.custom_field_id AND f.owner_type = {normalize_text("v.customized_type")}
"""

TYPED_ATTRIBUTES = f"""
WITH cells AS (
    SELECT field_id, owner_id, kind, string_agg(value, ',' ORDER BY value) AS cell
    FROM ({SUITABLE_VALUES}) GROUP BY ALL
), typed AS (
    SELECT field_id, owner_id, kind,
           CASE WHEN kind = 'text' THEN substr(cell, 1, 255) END AS text_value,
           CASE WHEN kind = 'bool' THEN {parse_flag_sql("cell")}
                WHEN kind IN ('int', 'user', 'version') THEN {integer("cell")} END AS int_value,
           CASE WHEN kind = 'float' THEN {amount("cell")} END AS decimal_value,
           CASE WHEN kind = 'date' THEN {day("cell")} END AS date_value
    FROM cells
)
SELECT t.* EXCLUDE (kind),
       CASE kind WHEN 'user' THEN {display_name("u")} WHEN 'version' THEN v.name END AS label
FROM typed t
LEFT JOIN users u ON u.id = t.int_value
LEFT JOIN project_versions v ON v.id = t.int_value
"""

ISSUE_NUMBERS = f"""
SELECT field_id, owner_id, coalesce(decimal_value, int_value::DECIMAL(38,10)) AS number
FROM ({TYPED_ATTRIBUTES}) JOIN ({FIELDS}) f ON f.id = field_id
WHERE f.owner_type = 'issue' AND f.kind IN ('int', 'float') AND number IS NOT NULL
"""

TRUNCATED_REPORT_CELLS = f"""
SELECT field_id, owner_id, count(value) AS value_count,
       length(string_agg(value, ',')) AS full_length, full_length - 255 AS lost_length
FROM ({SUITABLE_VALUES}) WHERE kind = 'text'
GROUP BY field_id, owner_id HAVING full_length > 255
"""

MULTI_VALUE_COUNTS = f"""
SELECT field_id, owner_id, value, count(*) AS occurrences
FROM ({SUITABLE_VALUES}) WHERE multiple <> 0 GROUP BY ALL
"""

MULTI_VALUE_ARRAYS = f"""
SELECT field_id, owner_id,
       coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) AS value_list,
       coalesce(list(n ORDER BY value) FILTER (value IS NOT NULL), []) AS value_counts,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_count
FROM (SELECT *, occurrences AS n FROM ({MULTI_VALUE_COUNTS}))
GROUP BY field_id, owner_id
"""

RESOLVE_MULTI_REFERENCES = f"""
SELECT field_id, owner_id, target_id, mentions,
       CASE format WHEN 'user' THEN u.id ELSE v.id END IS NOT NULL AS found,
       CASE format WHEN 'user' THEN {display_name("u")} ELSE v.name END AS label
FROM (SELECT field_id, owner_id, format, {integer("value")} AS target_id, count(*) AS mentions
      FROM ({SUITABLE_VALUES}) WHERE multiple <> 0 AND format IN ('user', 'version') GROUP BY ALL)
LEFT JOIN users u ON u.id = target_id
LEFT JOIN project_versions v ON v.id = target_id
WHERE target_id IS NOT NULL
"""

SINGLE_VALUE_CONFLICTS = f"""
SELECT field_id, owner_id, count(*) AS value_count,
       list(DISTINCT value ORDER BY value) AS distinct_values,
       CASE WHEN count(DISTINCT value) = 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM ({SUITABLE_VALUES}) WHERE multiple = 0 AND value IS NOT NULL
GROUP BY field_id, owner_id HAVING count(*) > 1
"""

ATTRIBUTE_PROFILE = f"""
SELECT f.id AS field_id, count(owner_id) AS row_count,
       count(owner_id) FILTER (NOT {filled("value")}) AS blank_count,
       count(DISTINCT owner_id) FILTER ({filled("value")}) AS filled_owners,
       count(DISTINCT value) FILTER ({filled("value")}) AS distinct_values,
       (max(length(value)) FILTER ({filled("value")}))::INT AS max_length
FROM custom_fields f LEFT JOIN ({SUITABLE_VALUES}) v ON v.field_id = f.id
GROUP BY f.id
"""

VALIDATE_CUSTOM_VALUES = f"""
WITH owners AS (
    SELECT 'issue' AS kind, id FROM issues
    UNION ALL SELECT 'project', id FROM projects
    UNION ALL SELECT 'version', id FROM project_versions
    UNION ALL SELECT 'principal', id FROM users
), judged AS (
    SELECT v.*, CASE
        WHEN {normalize_text("customized_type")} NOT IN ('issue', 'project', 'version', 'principal')
            THEN 'unknown_owner_type'
        WHEN f.id IS NULL THEN 'unknown_field'
        WHEN f.owner_type IS DISTINCT FROM {normalize_text("customized_type")} THEN 'wrong_owner_type'
        WHEN o.id IS NULL THEN 'missing_owner'
        WHEN {malformed("value", "f.format")} THEN 'malformed'
        WHEN value <> '' AND f.format IN ('user', 'version') AND t.id IS NULL
            THEN 'dangling_reference' END AS reason
    FROM custom_values v
    LEFT JOIN ({FIELDS}) f ON f.id = custom_field_id
    LEFT JOIN owners o ON o.kind = {normalize_text("customized_type")} AND o.id = customized_id
    LEFT JOIN owners t
        ON t.kind = replace(f.format, 'user', 'principal') AND t.id = {integer("value")}
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

SINGLE_VALUE_CONFLICT_COUNTS = f"""
SELECT field_id, owner_id, value, count(*) AS occurrences, value_count, kind
FROM ({SINGLE_VALUE_CONFLICTS}) c
JOIN custom_fields f ON f.id = field_id
JOIN custom_values ON custom_field_id = field_id AND customized_id = owner_id
WHERE value IS NOT NULL AND lower(rtrim(customized_type, ' ')) || 'customfield'
    = regexp_replace(lower(rtrim(f.type, ' ')), '^(user|group)', 'principal')
GROUP BY ALL
"""
