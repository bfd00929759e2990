"""Resolve foreign keys to names with lookup joins.

There are no broadcast hints because users, projects and versions grow with the data. Spark
broadcasts the tables it measures as small, and applies skew join optimization to the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.functions.codes import all_reasons


@dataclass(frozen=True)
class Lookup:
    """A lookup that joins foreign key ``key`` to ``names.id`` and adds ``name`` as ``column``."""

    column: str
    key: str
    names: DataFrame
    required: bool = False

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Add the name column, and the matched id as ``_<column>`` (null if unmatched)."""
        lookup_df = self.names.selectExpr(
            f"id AS _{self.column}", f"name AS {self.column}"
        )
        return df.join(lookup_df, F.expr(f"{self.key} = _{self.column}"), how)


def join_required_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Inner join the required lookups, dropping rows with an unmatched key."""
    return _join_lookups(df, [lookup for lookup in lookups if lookup.required], "inner")


def join_optional_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join the optional lookups, leaving the name null for unmatched keys."""
    return _join_lookups(
        df, [lookup for lookup in lookups if not lookup.required], "left"
    )


def join_required_lookups_with_reasons(
    df: DataFrame, lookups: Sequence[Lookup]
) -> DataFrame:
    """Left join the required lookups and list each row's failed lookups in ``reasons``."""
    required = [lookup for lookup in lookups if lookup.required]
    for lookup in required:
        df = lookup.join(df, "left")
    reasons = all_reasons(
        {lookup.column: F.isnull(f"_{lookup.column}") for lookup in required}
    )
    return df.withColumn("reasons", reasons).drop(
        *(f"_{lookup.column}" for lookup in required)
    )


def _join_lookups(df: DataFrame, lookups: Sequence[Lookup], how: str) -> DataFrame:
    for lookup in lookups:
        df = lookup.join(df, how)
    return df.drop(*(f"_{lookup.column}" for lookup in lookups))
