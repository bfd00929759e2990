"""Move small configuration tables between Spark and the driver, with a row limit on collection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.literals import literal_array

MAX_CONFIGURATION_ROWS = 10_000


def collect_configuration(
    df: DataFrame, description: str, order_by: Sequence[Column | str]
) -> list[dict[str, Any]]:
    """Collect the sorted rows of a table used to build a query plan, such as the field catalog.

    Administrators maintain these tables by hand, so they do not grow with the data. A table that
    exceeds the row limit raises ``ValueError`` instead of being truncated.
    """
    rows = df.orderBy(*order_by).take(MAX_CONFIGURATION_ROWS + 1)
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(f"expected at most {MAX_CONFIGURATION_ROWS} {description}")
    return [row.asDict() for row in rows]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, avoiding a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(rows, f"struct<{schema}>"))
    )
