"""Sanitize free text into identifiers that are safe to use as column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_invalid_chars(text: Column | str) -> Column:
    """Replace each code point outside ``[A-Za-z0-9_]`` with an underscore."""
    return F.regexp_replace(text, "[^A-Za-z0-9_]", "_")


def needs_suffix(name: Column | str) -> Column:
    """Check if the name is empty or has invalid non-space characters, which risks a collision."""
    return F.regexp_like(name, F.lit(r"\A\z|[^A-Za-z0-9_ ]"))


def safe_identifier(name: Column | str, suffix: Column | str) -> Column:
    """An identifier matching ``[A-Za-z_][A-Za-z0-9_]*``, or null for a null name.

    The suffix is appended only where :func:`needs_suffix` holds; an empty one counts as ``0``.
    """
    safe_suffix = F.coalesce(
        F.nullif(replace_invalid_chars(suffix), F.lit("")), F.lit("0")
    )
    identifier = F.concat(
        replace_invalid_chars(name),
        F.when(needs_suffix(name), safe_suffix).otherwise(""),
    )
    return F.regexp_replace(identifier, r"\A(?=[0-9])", "_")


def quote_name(name: str) -> str:
    """Quote an identifier with backticks for Spark or MySQL."""
    return f"`{name.replace('`', '``')}`"


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quote_name(name))
