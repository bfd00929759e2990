"""Embed small Python collections in a query plan as literals.

Each helper builds a single expression, avoiding one JVM call to ``lit`` per element.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark turns longer IN lists into a hash set of boxed values, far slower than direct comparisons.
MAX_EQUALITY_COMPARISONS = 10


def is_in(column: str, values: Iterable[int]) -> Column:
    """Check whether an integer column is in ``values``. Supports Parquet predicate pushdown."""
    return F.expr(is_in_sql(column, values))


def is_in_sql(column: str, values: Iterable[int]) -> str:
    """Return the :func:`is_in` predicate as SQL, for use in a larger expression."""
    values = list(values)
    if not values:
        return "false"
    value_set = set(values)
    starts, ends = (
        sorted(n for n in value_set if n + step not in value_set) for step in (-1, 1)
    )
    if len(starts) <= MAX_EQUALITY_COMPARISONS < len(value_set):
        ranges = map(
            f"{column} >= {{:d}}L AND {column} <= {{:d}}L".format, starts, ends
        )
        return f"({' OR '.join(ranges)})"
    return f"{column} IN ({', '.join(f'{value:d}L' for value in values)})"


def literal_array(items: Iterable[Any], item_type: str) -> Column:
    """Build an array literal from JSON-serializable items; dictionaries become structs."""
    return F.from_json(
        F.lit(json.dumps(list(items))), f"array<{item_type}>", {"mode": "FAILFAST"}
    )
