"""Denormalize an entity table by joining its attributes and resolving foreign keys to names."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.decimals import AMOUNT_TYPE
from issuemill.operators.attributes import PARSERS
from issuemill.operators.lookups import (
    Lookup,
    join_optional_lookups,
    join_required_lookups,
)
from issuemill.operators.naming import AttributeColumn
from issuemill.operators.owners import (
    OwnerPartitionedValues,
    concat_values_sql,
    field_position_sql,
    single_value_sql,
)


def pivot_attributes(
    values: OwnerPartitionedValues, columns: Sequence[AttributeColumn]
) -> DataFrame:
    """Pivot to one row per owner with any value rows: ``id``, attribute columns, then labels.

    The values are already partitioned by owner, so they are not shuffled again.
    """

    def pivot_reference(column: AttributeColumn, source_col: str, alias: str) -> Column:
        return F.expr(
            f"max({source_col}) FILTER (WHERE field_id = {column.field.id}L) AS `{alias}`"
        )

    owner_id = F.col("owner_id").alias("id")
    pivoted = _pivot_plain_attributes(
        values.by_owner(), [column for column in columns if not column.label]
    )
    if reference_columns := [column for column in columns if column.label]:
        ids = (
            pivot_reference(column, "int_value", column.name)
            for column in reference_columns
        )
        labels = (
            pivot_reference(column, "label", column.label)
            for column in reference_columns
        )
        pivoted = pivoted.join(
            values.reference_cells().groupBy(owner_id).agg(*ids, *labels), "id", "left"
        )
    return pivoted.select(
        "id", *(c.name for c in columns), *(c.label for c in reference_columns)
    )


def attach_attributes(
    entities: DataFrame, attributes: DataFrame, *, keep_unattributed: bool = False
) -> DataFrame:
    """Join pivoted attributes to their entities. By default, entities without any are dropped."""
    return entities.join(attributes, "id", "left" if keep_unattributed else "inner")


def denormalize(
    entities: DataFrame,
    values: OwnerPartitionedValues,
    columns: Sequence[AttributeColumn],
    *,
    lookups: Sequence[Lookup] = (),
    derived: Mapping[str, Column] | None = None,
    keep_unattributed: bool = False,
) -> DataFrame:
    """Build the wide report from entity, attribute, lookup, derived and label columns.

    Lookups are joined to the key columns only and the results are combined on ``id``, so the wide
    entity rows are shuffled at most once.
    """
    derived = derived or {}
    report = attach_attributes(
        entities, pivot_attributes(values, columns), keep_unattributed=keep_unattributed
    )
    if lookups:
        join_keys = dict.fromkeys(lookup.key for lookup in lookups)
        lookup_values = join_required_lookups(
            entities.select("id", *join_keys), lookups
        )
        report = report.join(
            join_optional_lookups(lookup_values, lookups).drop(*join_keys), "id"
        )
    column_order = [
        *entities.columns,
        *(column.name for column in columns),
        *(lookup.column for lookup in lookups),
        *derived,
        *(column.label for column in columns if column.label),
    ]
    return report.withColumns(dict(derived)).selectExpr(
        *(f"`{name}`" for name in column_order)
    )


def build_attribute_list(
    columns: Sequence[AttributeColumn],
    shown_as: Sequence[AttributeColumn] | None = None,
) -> Column:
    """Return a wide row's non-null attributes and labels as a sorted array of ``column=value``.

    This keeps a report's schema stable when fields are added or renamed. ``shown_as`` provides
    display names to use in place of the stored column names.
    """
    entries = ["''"]
    for column, alias in zip(columns, shown_as or columns, strict=True):
        for name, display_name in zip(column.names, alias.names, strict=True):
            value_sql = f"CAST(`{name}` AS string)"
            if column.type == AMOUNT_TYPE:
                value_sql = f"format_number(`{name}`, '0.0000000000')"
            entries.append(f"coalesce(concat('{display_name}=', {value_sql}), '')")
    return F.expr(f"sort_array(array_remove(array({', '.join(entries)}), ''))")


def _pivot_plain_attributes(
    owners: DataFrame, columns: Sequence[AttributeColumn]
) -> DataFrame:
    """Parse the cells into one array per format, then select each output column by index.

    A parser per column would make Spark generate a method too large for the JVM to compile.
    """
    columns_by_format: dict[str, list[AttributeColumn]] = defaultdict(list)
    for column in columns:
        columns_by_format[
            column.field.format if column.field.is_typed else "text"
        ].append(column)

    def parse_cells(fmt: str) -> Column:
        field_ids = ", ".join(
            f"{column.field.id}L" for column in columns_by_format[fmt]
        )
        positions_sql = (
            f"transform(array({field_ids}), id -> {field_position_sql('id')})"
        )
        if fmt not in PARSERS:
            return F.expr(
                f"transform({positions_sql}, place -> {concat_values_sql('place')})"
            )
        single_values = F.expr(
            f"transform({positions_sql}, place -> {single_value_sql('place')})"
        )
        return F.transform(single_values, PARSERS[fmt][0])

    select_exprs = (
        f"CAST({fmt}_cells[{index}] AS {column.type}) AS `{column.name}`"
        for fmt, format_columns in columns_by_format.items()
        for index, column in enumerate(format_columns)
    )
    cell_arrays = (parse_cells(fmt).alias(f"{fmt}_cells") for fmt in columns_by_format)
    return owners.select("owner_id", *cell_arrays).selectExpr(
        "owner_id AS id", *select_exprs
    )
