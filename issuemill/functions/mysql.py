"""Convert Spark values and types to and from MySQL literals and column types."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuemill.functions.moments import to_utc_timestamp_ntz

# Backslash escape sequences in string literals.
ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}

# Java regex for one literal. Possessive quantifiers avoid stack overflows on long strings.
LITERAL = r"(?:_binary\s*+|[bBxX])?'(?:[^'\\]++|\\(?s:.)|'')*+'|[\w.+-]++"

# Spark to MySQL type mapping. Decimals keep their type name; other unlisted types become longtext.
DATABASE_TYPES = {
    "boolean": "tinyint(1)",
    "tinyint": "tinyint",
    "smallint": "smallint",
    "int": "int",
    "bigint": "bigint",
    "float": "float",
    "double": "double",
    "binary": "longblob",
    "date": "date",
    "timestamp": "datetime(6)",
    "timestamp_ntz": "datetime(6)",
}
# MySQL to Spark type mapping. The first matching pattern is used.
SPARK_TYPES = {
    "bigint unsigned": "decimal(20,0)",
    "bigint|int(eger)? unsigned": "bigint",
    "(tiny|small|medium)?int(eger)?( unsigned)?|bool(ean)?|year": "int",
    "(float|double|real)( unsigned)?": "double",
    "(var)?char|(tiny|medium|long)?text|enum|set|json|time|uuid|inet[46]": "string",
    "(var)?binary|(tiny|medium|long)?blob|bit": "binary",
    "date": "date",
    "datetime|timestamp": "timestamp_ntz",
}
MAX_PRECISION = 38

_NUMBER = r"\A[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def database_type(dtype: str) -> str:
    """Return the MySQL column type that stores :func:`to_literal` values of a Spark type."""
    return (
        dtype if dtype.startswith("decimal") else DATABASE_TYPES.get(dtype, "longtext")
    )


def spark_type(name: str, type_args: str | None, unsigned: bool) -> str | None:
    """Return a Spark type that can hold every value of a MySQL type, or None if unknown."""
    name = name.lower()
    if name in ("decimal", "numeric"):
        precision, scale, *_ = map(int, f"{type_args or 10},0".split(","))
        return (
            f"decimal({precision},{scale})" if precision <= MAX_PRECISION else "string"
        )
    mysql_type = f"{name} unsigned" if unsigned else name
    return next(
        (
            dtype
            for pattern, dtype in SPARK_TYPES.items()
            if re.fullmatch(pattern, mysql_type)
        ),
        None,
    )


def to_literal(value: Column, dtype: str) -> Column:
    """Serialize a Spark value as a single-line SQL literal.

    MySQL has no non-finite numbers, zoned timestamps or arrays. Non-finite numbers become ``NULL``,
    timestamps are converted to UTC, integer arrays become comma-separated strings with nulls
    skipped, and other nested values become JSON.
    """
    if dtype in ("float", "double"):
        text = F.when(F.abs(value) < float("inf"), value.cast("string"))
    elif dtype == "binary":
        text = F.concat(F.lit("X'"), F.hex(value), F.lit("'"))
    elif dtype == "boolean":
        text = value.cast("int").cast("string")
    elif re.fullmatch(r"\w*int|decimal.*", dtype):
        text = value.cast("string")
    else:
        text = F.concat(
            F.lit("'"), _escape_string(_cast_to_string(value, dtype)), F.lit("'")
        )
    return F.coalesce(text, F.lit("NULL"))


def equals_exactly(name: str, value: Column, dtype: str) -> Column:
    """Build a null-safe equality predicate on the quoted column ``name``. Text is compared
    bytewise, regardless of how the collation treats case, accents and trailing spaces.
    """
    if database_type(dtype) != "longtext":
        return F.concat(F.lit(f"{name} <=> "), to_literal(value, dtype))
    as_binary = f"CAST(CONVERT({name} USING utf8mb4) AS BINARY)"
    return F.concat(
        F.lit(f"{as_binary} <=> CAST("), to_literal(value, dtype), F.lit(" AS BINARY)")
    )


def from_literal(literal: Column, dtype: str, charset: str = "UTF-8") -> Column:
    """Parse a SQL literal, returning null if it is missing or invalid for ``dtype``.

    ``charset`` is the encoding used to decode the literal. ISO-8859-1 preserves binary data.
    """
    unquoted = F.when(literal.endswith("'"), _unquote_literal(literal))
    if dtype == "binary":
        return (
            F.when(
                literal.rlike("^(0x|[xX]')"),
                F.unhex(F.regexp_extract(literal, r"..(\w*)", 1)),
            )
            .when(literal.rlike("^[bB]'"), F.unhex(F.conv(unquoted, 2, 16)))
            .otherwise(F.encode(unquoted, charset))
        )
    text = F.when(literal.startswith("'"), unquoted).when(
        literal.rlike(_NUMBER), literal
    )
    if dtype == "string" and charset != "UTF-8":
        return F.try_validate_utf8(F.encode(text, charset).cast("string"))
    return text.try_cast(dtype)


def is_missing(literal: Column, dtype: str) -> Column:
    """Check whether a literal is ``NULL`` or a zero date, which MySQL allows in place of null."""
    zero_date_pattern = "|'0000-00-00.*" if dtype in ("date", "timestamp_ntz") else ""
    return literal.rlike(rf"\A(?:(?i)NULL{zero_date_pattern})\z")


def _cast_to_string(value: Column, dtype: str) -> Column:
    if re.fullmatch(r"array<\w*int>", dtype):
        return F.array_join(value.cast("array<string>"), ",")
    if "<" in dtype:
        return F.to_json(value)
    return (to_utc_timestamp_ntz(value) if dtype == "timestamp" else value).cast(
        "string"
    )


def _escape_string(text: Column) -> Column:
    for letter, character in {"\\": "\\", "'": "'", **ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(f"\\{letter}"))
    return text


def _unquote_literal(literal: Column) -> Column:
    """Unquote and unescape a string literal.

    Splitting on escaped backslashes first ensures each remaining backslash starts an escape.
    """

    def unescape(segment: Column) -> Column:
        for letter, character in ESCAPES.items():
            segment = F.replace(segment, F.lit(f"\\{letter}"), F.lit(character))
        return F.regexp_replace(segment, r"\\([^%_])|'(')", "$1$2")

    start = F.instr(literal, "'")
    body = F.substring(literal, start + 1, F.length(literal) - start - 1)
    unescaped = F.array_join(F.transform(F.split(body, r"\\\\"), unescape), "\\")
    return F.when(literal.contains("\\") | literal.contains("''"), unescaped).otherwise(
        body
    )
