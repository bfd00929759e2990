"""Convert entity-attribute-value rows into typed cells.

A *value row* is ``field_id, owner_id, value``. A *cell* holds one owner's values for one field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuemill.functions.codes import first_match
from issuemill.functions.decimals import AMOUNT_TYPE
from issuemill.functions.parsing import parse_amount, parse_date, parse_flag, parse_long
from issuemill.functions.text import (
    display_name,
    normalize_text,
    matches_normalized,
    is_not_blank,
)
from issuemill.operators.fields import (
    OWNER_TYPES,
    REFERENCE_FORMATS,
    CustomField,
    is_field,
)

CELL_KEYS = ("field_id", "owner_id")
TEXT_LIMIT = 255
# Inputs with more files than this are first salted into SALTS buckets per cell to limit skew.
MAX_UNSALTED_FILES = 1024
SALTS = 256

# Maps each typed format to its parser and output column.
PARSERS = {
    "bool": (parse_flag, "int_value"),
    "int": (parse_long, "int_value"),
    "user": (parse_long, "int_value"),
    "version": (parse_long, "int_value"),
    "float": (parse_amount, "decimal_value"),
    "date": (parse_date, "date_value"),
}
TYPED_COLUMNS = {
    "int_value": "bigint",
    "decimal_value": AMOUNT_TYPE,
    "date_value": "date",
}

_VALUE_SELECT_EXPRS = (
    "custom_field_id AS field_id",
    "customized_id AS owner_id",
    "value",
)


def filter_values(custom_values: DataFrame, owner_type: str) -> DataFrame:
    """Return the value rows for one owner type, including those of unknown fields."""
    return custom_values.where(
        matches_normalized("customized_type", owner_type)
    ).selectExpr(*_VALUE_SELECT_EXPRS)


def expected_owner_type(fields: Sequence[CustomField]) -> Column:
    """Return the normalized owner type of a ``custom_values`` row's field, or null if unknown."""
    return first_match(
        (
            is_field(
                (f for f in fields if f.owner_type == owner_type), "custom_field_id"
            ),
            owner_type,
        )
        for owner_type in dict.fromkeys(OWNER_TYPES.values())
    )


def filter_field_values(
    custom_values: DataFrame, fields: Sequence[CustomField]
) -> DataFrame:
    """Return the value rows for the given fields, excluding rows with a mismatched owner type."""
    # Fast path: nearly all rows use the canonical spelling, much cheaper to match than normalize.
    when_clauses = " ".join(
        f"WHEN '{name.title()}' THEN '{name}'" for name in OWNER_TYPES.values()
    )
    owner_type = F.coalesce(
        F.expr(f"CASE customized_type {when_clauses} END"),
        normalize_text("customized_type"),
    )
    is_match = is_field(fields, "custom_field_id") & (
        owner_type == expected_owner_type(fields)
    )
    return custom_values.where(is_match).selectExpr(*_VALUE_SELECT_EXPRS)


def collect_leading_values(
    df: DataFrame, keys: Sequence[str] = ("owner_id", "field_id")
) -> DataFrame:
    """Collect the values that can appear in each cell's text into the sorted array ``leading``.

    Each additional value adds at least a comma, so only the first ``TEXT_LIMIT + 1`` values and the
    first ``TEXT_LIMIT`` characters of each can appear. Spark also applies the rank filter before
    the shuffle, which keeps very large cells cheap.
    """
    truncated = df.withColumn("value", F.left("value", F.lit(TEXT_LIMIT)))
    sorted_values = F.expr("sort_array(collect_list(value)) AS leading")
    return select_leading_rows(truncated, keys).groupBy(*keys).agg(sorted_values)


def select_leading_rows(
    df: DataFrame, keys: Sequence[str] = ("owner_id", "field_id")
) -> DataFrame:
    """Select the top-ranked rows per cell for :func:`collect_leading_values`.

    Each task shuffles only its own top rows. Inputs with many files get a salted first stage.
    """
    if len(df.inputFiles()) > MAX_UNSALTED_FILES:
        salted = df.withColumn("_salt", F.spark_partition_id() % SALTS)
        df = _limit_rows_per_cell(salted, [*keys, "_salt"]).drop("_salt")
    return _limit_rows_per_cell(df, keys)


def concat_leading_values() -> Column:
    """Concatenate ``leading`` with commas and truncate to ``TEXT_LIMIT``; null if it is empty."""
    return F.expr(
        f"IF(size(leading) > 0, left(array_join(leading, ','), {TEXT_LIMIT}), NULL)"
    )


def concat_multi_values(df: DataFrame) -> DataFrame:
    """Concatenate each cell's non-null values into ``text_value`` in byte order, with duplicates."""
    return collect_leading_values(df).select(
        *CELL_KEYS, concat_leading_values().alias("text_value")
    )


def count_values(df: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct value per cell, including null."""
    return df.groupBy(*CELL_KEYS, "value").agg(F.expr("count(*) AS occurrences"))


def collect_value_lists(df: DataFrame) -> DataFrame:
    """Collect distinct, untruncated values per cell as ``value_list, value_counts, null_count``."""
    entries_sql = (
        "sort_array(collect_list(IF(value IS NULL, NULL, struct(value, occurrences))))"
    )
    return (
        count_values(df)
        .groupBy(*CELL_KEYS)
        .agg(
            F.expr(f"{entries_sql} AS entries"),
            F.expr("sum(IF(value IS NULL, occurrences, 0)) AS null_count"),
        )
        .selectExpr(
            *CELL_KEYS,
            "entries.value AS value_list",
            "entries.occurrences AS value_counts",
            "null_count",
        )
    )


def first_non_blank_values(df: DataFrame) -> DataFrame:
    """Return each cell's first non-blank ``value`` in byte order, dropping cells with none."""
    return (
        df.where(is_not_blank("value"))
        .groupBy(*CELL_KEYS)
        .agg(F.min("value").alias("value"))
    )


def cast_attributes(df: DataFrame, fields: Sequence[CustomField]) -> DataFrame:
    """Parse the cells of typed fields into ``int_value``, ``decimal_value`` or ``date_value``.

    Malformed values and multi-valued cells yield null. Parsing happens before aggregation, so only
    fixed-width numbers are shuffled.
    """
    aggregates = (
        F.when(F.expr("count(value) = 1"), F.max(parsed)).alias(column)
        for column, parsed in parsed_columns(fields).items()
    )
    return df.where(is_field(fields)).groupBy(*CELL_KEYS).agg(*aggregates)


def numeric_cells(custom_values: DataFrame, fields: Sequence[CustomField]) -> DataFrame:
    """Return ``field_id, owner_id, number`` for the numeric fields' cells with a valid number."""
    numeric_fields = [field for field in fields if field.is_numeric]
    return (
        cast_attributes(
            filter_field_values(custom_values, numeric_fields), numeric_fields
        )
        .selectExpr(
            *CELL_KEYS,
            f"coalesce(decimal_value, CAST(int_value AS {AMOUNT_TYPE})) AS number",
        )
        .where("number IS NOT NULL")
    )


def violates_format(
    value_col: str, field_id_col: str, fields: Sequence[CustomField]
) -> Column:
    """Return true if a non-null, non-empty value fails to parse in its field's format."""
    parse_failed = first_match(
        (
            is_field((f for f in fields if f.format == fmt), field_id_col),
            parse(value_col).isNull(),
        )
        for fmt, (parse, _) in PARSERS.items()
    )
    return F.coalesce(F.expr(f"{value_col} != ''") & parse_failed, F.lit(False))


def reference_targets(users: DataFrame, versions: DataFrame) -> DataFrame:
    """Build a ``target_type, target_id, label`` lookup of everything an attribute can reference."""
    user_targets = users.select(F.lit("user"), "id", display_name())
    version_targets = versions.select(F.lit("version"), "id", "name")
    return user_targets.union(version_targets).toDF("target_type", "target_id", "label")


def target_type(
    fields: Sequence[CustomField], field_id_col: str = "field_id"
) -> Column:
    """Return ``user`` or ``version`` for rows of reference fields, otherwise null."""
    return first_match(
        (is_field((f for f in fields if f.format == fmt), field_id_col), fmt)
        for fmt in REFERENCE_FORMATS
    )


def resolve_references(
    cells: DataFrame, fields: Sequence[CustomField], targets: DataFrame
) -> DataFrame:
    """Add ``found`` and ``label`` for the user or version whose id is in ``int_value``.

    A single join handles all fields of both formats. Cells with a null reference use their owner id
    as the join key to avoid skew.
    """
    join_keys = {
        "target_type": F.when(F.expr("int_value IS NOT NULL"), target_type(fields)),
        "target_id": F.expr("coalesce(int_value, owner_id)"),
    }
    return (
        cells.withColumns(join_keys)
        .join(targets.withColumn("found", F.lit(True)), list(join_keys), "left")
        .withColumn("found", F.expr("found IS NOT NULL"))
        .drop(*join_keys)
    )


def parsed_columns(fields: Sequence[CustomField]) -> dict[str, Column]:
    """Map each typed column to ``value`` parsed in its field's format; null for other formats."""
    columns = {}
    for column, column_type in TYPED_COLUMNS.items():
        formats = dict.fromkeys(
            f.format for f in fields if PARSERS[f.format][1] == column
        )
        columns[column] = first_match(
            (is_field(f for f in fields if f.format == fmt), PARSERS[fmt][0]("value"))
            for fmt in formats
        ).cast(column_type)
    return columns


def _limit_rows_per_cell(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.asc_nulls_last("value"))
    )
    return (
        df.withColumn("_rank", rank).where(f"_rank <= {TEXT_LIMIT + 1}").drop("_rank")
    )
