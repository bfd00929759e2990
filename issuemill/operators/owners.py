"""Partition values by owner in a single shuffle, with handling for data skew.

Most owners have only a few rows, which are shuffled without sorting or ranking. Skewed owners are
detected by sampling the owner ids. Only their rows pass through a rank filter, which drops rows
that cannot affect a cell before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.functions.literals import is_in_sql
from issuemill.operators.attributes import (
    CELL_KEYS,
    TEXT_LIMIT,
    cast_attributes,
    select_leading_rows,
    parsed_columns,
    resolve_references,
)
from issuemill.operators.fields import CustomField, is_field

# An owner with 10,000 rows is sampled 20 times on average, and under 10 times in 1 of 200 cases.
# An owner with 30,000 rows, which still fit in any task, is missed in 1 of 10 ** 15 cases.
SAMPLE_RATE = 0.002
MIN_DRAWS = 10
MAX_HEAVY_OWNERS = 10_000


def find_skewed_owners(rows: DataFrame) -> list[int] | None:
    """The owners with many value rows, or None if they are too many to list."""
    counts = rows.sample(SAMPLE_RATE, seed=0).groupBy("owner_id").count()
    skewed = counts.where(f"count >= {MIN_DRAWS} AND owner_id IS NOT NULL").take(
        MAX_HEAVY_OWNERS + 1
    )
    return [row.owner_id for row in skewed] if len(skewed) <= MAX_HEAVY_OWNERS else None


def partition_by_owner(rows: DataFrame, skewed_ids: Sequence[int] | None) -> DataFrame:
    """Partition value rows by owner, pruning skewed owners to the rows that can affect a cell.

    Skewed and non-skewed rows use the same key and partition count, so their union preserves the
    partitioning.
    """
    if not skewed_ids:
        # All consumers must apply the same filter, or Spark cannot reuse the shuffle.
        valid_df = rows.where("owner_id IS NOT NULL")
        return (
            select_leading_rows(valid_df) if skewed_ids is None else valid_df
        ).repartition("owner_id")
    is_skewed = is_in_sql("owner_id", skewed_ids)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    non_skewed_df = rows.where(f"NOT {is_skewed}").repartition(
        num_partitions, "owner_id"
    )
    return non_skewed_df.union(
        select_leading_rows(rows.where(is_skewed)).repartition(
            num_partitions, "owner_id"
        )
    )


def field_position_sql(field_id: str) -> str:
    """Build SQL for the 1-based position of a field's first value, or 0 if it has none.

    The expression applies to the output of :meth:`OwnerPartitionedValues.by_owner`.
    """
    return f"int(array_position(fields, {field_id}))"


def single_value_sql(position: str) -> str:
    """Build SQL for the typed cell's value at ``position``; null unless it has exactly one."""
    return (
        f"IF({_has_multiple_values_sql(position)}, NULL, get(values, {position} - 1))"
    )


def concat_values_sql(position: str) -> str:
    """Build SQL to concatenate and truncate the cell's values at ``position``; null if empty."""
    count = f"size(fields) - size(array_remove(fields, get(fields, {position})))"
    joined = f"array_join(slice(values, greatest({position}, 1), {count}), ',')"
    return f"left(IF({_has_multiple_values_sql(position)}, {joined}, get(values, {position} - 1)), {TEXT_LIMIT})"


def _has_multiple_values_sql(position: str) -> str:
    return f"get(fields, {position} - 1) = get(fields, {position})"


@dataclass(frozen=True)
class OwnerPartitionedValues:
    """Value rows partitioned by owner. All derived DataFrames reuse the same shuffle."""

    dealt: DataFrame
    fields: Sequence[CustomField]
    targets: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        fields: Sequence[CustomField],
        targets: DataFrame,
        skewed_ids: Sequence[int] | None,
    ) -> OwnerPartitionedValues:
        """Partition rows by owner. Rows of unlisted fields only mark their owner as present."""
        is_typed = is_in_sql(
            "field_id", (field.id for field in fields if field.is_typed)
        )
        # Check the byte length, which is constant-time, unlike the character length.
        is_long = f"octet_length(value) > {4 * TEXT_LIMIT} AND NOT {is_typed}"
        value = f"IF({is_long}, left(value, {TEXT_LIMIT}), value) AS value"
        return cls(
            partition_by_owner(rows.selectExpr(*CELL_KEYS, value), skewed_ids),
            fields,
            targets,
        )

    @property
    def references(self) -> list[CustomField]:
        """The fields that reference a single user or version."""
        return [field for field in self.fields if field.is_reference]

    def by_owner(self) -> DataFrame:
        """Aggregate the non-reference fields into one row per ``owner_id``.

        ``values`` is sorted by field and value, with nulls last. ``fields`` holds the field id of
        each non-null value, and ``present`` lists the fields that have at least one row.
        """
        is_non_reference = is_in_sql(
            "field_id", (field.id for field in self.fields if not field.is_reference)
        )
        entry = f"IF({is_non_reference}, (value IS NULL, field_id, value), NULL)"
        return (
            self.dealt.groupBy("owner_id")
            .agg(
                F.expr(f"sort_array(collect_list({entry})) AS entries"),
                F.expr(
                    f"int(count_if({is_non_reference} AND value IS NOT NULL)) AS filled"
                ),
            )
            .selectExpr(
                "owner_id",
                "array_distinct(entries.field_id) AS present",
                "slice(entries.field_id, 1, filled) AS fields",
                "entries.value AS values",
            )
        )

    def reference_cells(self) -> DataFrame:
        """Return the cells of the :attr:`references`, with ``int_value`` and ``label``.

        These need only counts and numeric values, and are the only cells joined to the targets.
        """
        is_reference = is_in_sql("field_id", (field.id for field in self.references))
        # A filter would be pushed down below the shared shuffle, causing another scan and shuffle.
        reference_values_sql = (
            f"inline(IF({is_reference}, array((field_id, value)), NULL))"
        )
        rows = self.dealt.selectExpr("owner_id", reference_values_sql)
        cells = cast_attributes(rows, self.references).select(*CELL_KEYS, "int_value")
        return resolve_references(cells, self.references, self.targets).drop("found")

    def typed_cells(self) -> DataFrame:
        """Return one row per cell with ``text_value`` or a typed value, and any reference ``label``."""
        scalar_fields = [
            field for field in self.fields if field.is_typed and not field.is_reference
        ]
        text = F.when(~is_field(scalar_fields), F.expr(concat_values_sql("place")))
        cells = (
            self.by_owner()
            .selectExpr("*", "explode(present) AS field_id")
            .selectExpr("*", f"{field_position_sql('field_id')} AS place")
            .select(
                *CELL_KEYS,
                text.alias("text_value"),
                F.expr(single_value_sql("place")).alias("value"),
            )
            .withColumns(parsed_columns(scalar_fields))
            .drop("value")
        )
        if not self.references:
            return cells.withColumn("label", F.lit(None).cast("string"))
        return cells.unionByName(self.reference_cells(), allowMissingColumns=True)
