"""Text normalization and display formatting that follow the tracker's rules."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_WIDTH = 2
# Matches the leading letters of a normalized name that have exactly two case variants. The Kelvin
# sign also lowercases to k, and a dotted capital I lowercases to i plus a combining dot.
PUSHDOWN_PREFIX_PATTERN = "[a-jl-z]{1,3}(?!\u0307)|"


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces to compare types, formats, rules and names.

    The tracker's database ignores case and trailing spaces, so stored values vary in both.
    """
    return F.lower(F.rtrim(text))


def matches_normalized(column: str, *names: str) -> Column:
    """Check whether the normalized column is in ``names``, with support for predicate pushdown.

    Parquet cannot evaluate :func:`normalize_text` but does support prefix filters, so the
    predicate also lists every case variant of each name's prefix.
    """
    prefixes = {
        "".join(letters)
        for name in names
        for letters in itertools.product(
            *(c + c.upper() for c in re.match(PUSHDOWN_PREFIX_PATTERN, name)[0])
        )
    }

    def starts_with_any(length: int) -> str:
        # Title-case variants are the most common, so test them first.
        ordered = sorted(
            {prefix[:length] for prefix in prefixes}, key=lambda s: (not s.istitle(), s)
        )
        return " OR ".join(f"startswith({column}, '{prefix}')" for prefix in ordered)

    capitalized_names = [name.capitalize() for name in names if name.isascii()]
    is_match = F.col(column).isin(capitalized_names) | normalize_text(column).isin(
        *names
    )
    return F.expr(f"({starts_with_any(1)}) AND ({starts_with_any(3)})") & is_match


def is_not_blank(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only spaces."""
    return F.coalesce(F.rtrim(text) != "", F.lit(False))


def display_name(login: str = "login", lastname: str = "lastname") -> Column:
    """Return the login, or the last name if it is blank (as for groups). Null logins stay null."""
    return F.when(F.rtrim(login) == "", F.col(lastname)).otherwise(F.col(login))


def sort_label(
    position: str, key: str, name: str, width: Column | int = LABEL_WIDTH
) -> Column:
    """Build a ``position:id:name`` label that sorts lexicographically in display order.

    Null parts are skipped. Numbers are zero-padded or truncated to ``width``, so labels can collide
    and must not be used as keys.
    """
    padded = (
        F.lpad(F.col(number).cast("string"), width, "0") for number in (position, key)
    )
    return F.concat_ws(":", *padded, name)
