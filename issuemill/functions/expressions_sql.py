"""DuckDB SQL equivalents of the comparison and parsing rules, used by the ``*_sql`` modules."""

from __future__ import annotations


def normalize_text(text: str) -> str:
    """Build SQL that lowercases text and trims trailing spaces."""
    return f"lower(rtrim({text}, ' '))"


def filled(text: str) -> str:
    """Build a predicate that is true unless the text is null, empty or only spaces."""
    return f"coalesce(rtrim({text}, ' ') <> '', false)"


def display_name(user_alias: str) -> str:
    """Build SQL for a ``users`` row's login, falling back to the last name if it is blank."""
    return f"CASE WHEN rtrim({user_alias}.login, ' ') = '' THEN {user_alias}.lastname ELSE {user_alias}.login END"


def label(position: str, key: str, name: str, width: str = "2") -> str:
    """Build SQL for a sortable ``position:id:name`` label."""
    padded = ", ".join(
        f"lpad({number}::VARCHAR, {width}, '0')" for number in (position, key)
    )
    return f"concat_ws(':', {padded}, {name})"


def integer(text: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that parses text as an integer, or null if invalid."""
    return _try_cast_sql(text, "[+-]?[0-9]+", sql_type)


def parse_flag_sql(text: str) -> str:
    """Build SQL that parses text as 0 or 1, or null if invalid."""
    return _try_cast_sql(text, "[01]", "BIGINT")


def day(text: str) -> str:
    """Build SQL that parses text as a date, or null if invalid."""
    date = _try_cast_sql(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")
    return f"CASE WHEN {text} >= '0001' THEN {date} END"


def hours(text: str) -> str:
    """Build SQL that parses text as an unsigned double, or null if invalid."""
    return _try_cast_sql(text, "[0-9]+([.][0-9]+)?", "DOUBLE")


def amount(text: str) -> str:
    """Build SQL that parses text as a decimal, or null if invalid."""
    return _try_cast_sql(
        text, "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", "DECIMAL(38,10)"
    )


def malformed(text: str, field_format: str) -> str:
    """Build a predicate for non-empty text that is invalid for its normalized field format."""
    return f"""({text} <> '' AND CASE
        WHEN {field_format} = 'bool' THEN {parse_flag_sql(text)} IS NULL
        WHEN {field_format} IN ('int', 'user', 'version') THEN {integer(text)} IS NULL
        WHEN {field_format} = 'date' THEN {day(text)} IS NULL
        WHEN {field_format} = 'float' THEN {amount(text)} IS NULL END)"""


def _try_cast_sql(text: str, pattern: str, sql_type: str) -> str:
    validated = f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {text} END"
    return f"TRY_CAST({validated} AS {sql_type})"
