"""Validate foreign keys and formats that the tracker's database does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.functions.codes import decode_codes, first_reason
from issuemill.functions.parsing import parse_long
from issuemill.functions.text import normalize_text
from issuemill.operators.attributes import (
    violates_format,
    expected_owner_type,
    target_type,
)
from issuemill.operators.fields import CustomField, is_field
from issuemill.sources.scratch import materialize

# Maps each reference format to the owner type that its values refer to.
_REFERENCE_OWNER_TYPES = {"user": "principal", "version": "version"}


def validate_values(
    custom_values: DataFrame,
    fields: Sequence[CustomField],
    owner_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Add a ``reason`` column with each row's first validation failure, or null if it is valid.

    ``owner_tables`` maps each normalized owner type to its table. Referenced ids that do not exist
    are found first. There are few of them, so the value rows usually need no shuffle.
    """
    keyed = custom_values.withColumns(
        {
            "_owner": normalize_text("customized_type"),
            "_target": target_type(fields, "custom_field_id"),
        }
    ).withColumns(
        {
            "_target": decode_codes("_target", _REFERENCE_OWNER_TYPES),
            "_target_id": F.when(F.isnotnull("_target"), parse_long("value")),
        }
    )
    missing_ids = materialize(
        keyed.selectExpr(
            "stack(2, _owner, customized_id, _target, _target_id) AS (kind, id)"
        )
        .where(F.col("kind").isin(*owner_tables) & F.isnotnull("id"))
        .distinct()
        .join(_union_ids_by_kind(owner_tables), ["kind", "id"], "left_anti")
    )

    def flag_missing_ids(
        df: DataFrame, flag_col: str, kind_col: str, id_col: str
    ) -> DataFrame:
        flags = missing_ids.selectExpr(
            f"kind AS {kind_col}", f"id AS {id_col}", f"true AS {flag_col}"
        )
        return df.join(flags, [kind_col, id_col], "left")

    is_reference = is_field(
        (f for f in fields if f.format in _REFERENCE_OWNER_TYPES), "custom_field_id"
    )
    references = flag_missing_ids(
        keyed.where(is_reference), "_no_target", "_target", "_target_id"
    )
    keyed = references.unionByName(keyed.where(~is_reference), allowMissingColumns=True)
    keyed = flag_missing_ids(keyed, "_no_owner", "_owner", "customized_id")
    reason = first_reason(
        {
            "unknown_owner_type": ~F.col("_owner").isin(*owner_tables),
            "unknown_field": ~is_field(fields, "custom_field_id"),
            "wrong_owner_type": ~F.col("_owner").eqNullSafe(
                expected_owner_type(fields)
            ),
            "missing_owner": F.isnotnull("_no_owner"),
            "malformed": violates_format("value", "custom_field_id", fields),
            "dangling_reference": F.isnotnull("_no_target"),
        }
    )
    return keyed.select(*custom_values.columns, reason.alias("reason"))


def find_dangling_foreign_keys(
    df: DataFrame, foreign_keys: Mapping[str, str], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``column_name, missing_id, row_count, first_id`` for each unmatched foreign key value.

    ``foreign_keys`` maps each column to the table it references. Values are aggregated before the
    join, so one scan covers all columns and a hot key is joined only once.
    """
    stack_args = ", ".join(
        f"'{column}', '{table}', {column}" for column, table in foreign_keys.items()
    )
    return (
        df.selectExpr(
            "id",
            f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, kind, key)",
        )
        .where("key IS NOT NULL")
        .groupBy("column_name", "kind", "key")
        .agg(F.expr("count(*) AS row_count"), F.expr("min(id) AS first_id"))
        .join(
            _union_ids_by_kind(tables).toDF("kind", "key"), ["kind", "key"], "left_anti"
        )
        .selectExpr("column_name", "key AS missing_id", "row_count", "first_id")
    )


def _union_ids_by_kind(tables: Mapping[str, DataFrame]) -> DataFrame:
    id_dfs = (df.select(F.lit(kind).alias("kind"), "id") for kind, df in tables.items())
    return reduce(DataFrame.union, id_dfs)
