"""Strict parsers for values that the tracker stores as text.

Spark's casts trim spaces and accept partial dates. These parsers require the entire untrimmed
string to match the expected format and return null otherwise, regardless of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuemill.functions.decimals import AMOUNT_TYPE

_INTEGER = "[+-]?[0-9]+"
_DECIMAL = "[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS = "[0-9]+(?:[.][0-9]+)?"


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches, otherwise null, to avoid expensive failed casts."""
    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.rlike(rf"\A{pattern}\z"), column)


def parse_flag(text: Column | str) -> Column:
    """Parse a ``0`` or ``1`` flag as an integer."""
    return _null_unless_matches(text, "[01]").try_cast("int")


def parse_int(text: Column | str) -> Column:
    """Parse a signed 32-bit integer."""
    return _null_unless_matches(text, _INTEGER).try_cast("int")


def parse_long(text: Column | str) -> Column:
    """Parse a signed 64-bit integer."""
    return _null_unless_matches(text, _INTEGER).try_cast("bigint")


def parse_id(text: Column | str) -> Column:
    """Parse a 64-bit integer in canonical form: ``3``, but not ``03`` or ``+3``."""
    return _null_unless_matches(text, "(?:0|-?[1-9][0-9]*)").try_cast("bigint")


def parse_date(text: Column | str) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _null_unless_matches(text, _DATE).try_cast("date")


def parse_hours(text: Column | str) -> Column:
    """Parse an unsigned number without an exponent as a double."""
    return _null_unless_matches(text, _HOURS).try_cast("double")


def parse_amount(text: Column | str) -> Column:
    """Parse a number with an optional exponent as ``decimal(38,10)``, rounding half up."""
    number = _null_unless_matches(text, _DECIMAL)
    # Rounding 1e-9999999 as a decimal takes seconds, so detect near-zero values as doubles first.
    is_near_zero = F.abs(number.try_cast("double")) < 1e-11
    return F.when(is_near_zero, "0").otherwise(number).try_cast(AMOUNT_TYPE)
