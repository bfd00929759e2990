"""Map codes and conditions to labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(branches: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, defaulting to null."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(None) if case_expr is None else case_expr


def decode_codes(code_col: str, mapping: Mapping[Any, Any]) -> Column:
    """Map a code column to its labels. Unknown or null codes map to null."""
    column = F.col(code_col)
    return first_match((column == code, label) for code, label in mapping.items())


def first_reason(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return first_match((condition, name) for name, condition in conditions.items())


def all_reasons(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in input order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
