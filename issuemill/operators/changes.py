"""Generate SQL statements that sync a live table to a desired state, touching only changed rows.

Rows are matched by ``id`` if it is a unique, non-null key in both states. Otherwise identical rows
are counted, and each distinct row gets one statement to insert missing or delete surplus copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.identifiers import column_named, quote_name
from issuemill.functions.mysql import equals_exactly, to_literal
from issuemill.operators.comparison import differing_columns

KEY = "id"
# Above this many copies of a row, the database generates them instead of reading a VALUES list.
MAX_INLINE_DUPLICATES = 100
_DIGITS_SUBQUERY = f"({' UNION ALL '.join(f'SELECT {digit}' for digit in range(10))})"


def diff_rows(table: str, current: DataFrame, desired: DataFrame) -> DataFrame:
    """Return one row per change: ``table_name, action, cells, row_count, statement``.

    Both inputs must have the same columns. ``cells`` lists ``column=value``, or just the column
    name for null. It holds the id and changed values for an update, otherwise the whole row.
    Strings are compared exactly, and comparisons are null-safe.
    """
    keyed = KEY in current.columns and _has_unique_key(current, desired)
    if keyed:
        # If no rows are inserted or deleted, unchanged columns can be pruned before the shuffle.
        changed_cols = differing_columns(current, desired, KEY)
        required_cols = [
            name
            for name in current.columns
            if {KEY, name} & changed_cols or name == KEY
        ]
        current, desired = (
            df.select(*map(column_named, required_cols)) for df in (current, desired)
        )
    changes = (
        _diff_by_key(current, desired)
        if keyed
        else _diff_by_row_count(current, desired)
    )
    formatter = _ChangeFormatter(quote_name(table), dict(current.dtypes), keyed)
    return changes.select(
        F.lit(table).alias("table_name"),
        "action",
        formatter.cells().alias("cells"),
        "row_count",
        formatter.statement().alias("statement"),
    )


def _has_unique_key(current: DataFrame, desired: DataFrame) -> bool:
    ids = current.select(KEY, F.lit(0).alias("side")).union(
        desired.select(KEY, F.lit(1))
    )
    return (
        ids.groupBy(KEY, "side").count().where(f"count > 1 OR {KEY} IS NULL").isEmpty()
    )


def _diff_by_key(current: DataFrame, desired: DataFrame) -> DataFrame:
    action = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        current.selectExpr(KEY, "struct(*) AS old")
        .join(desired.selectExpr(KEY, "struct(*) AS new"), KEY, "full")
        .where("NOT old <=> new")
        .selectExpr(
            f"{action} AS action", "coalesce(new, old) AS row", "old", "1L AS row_count"
        )
    )


def _diff_by_row_count(current: DataFrame, desired: DataFrame) -> DataFrame:
    return (
        current.selectExpr("struct(*) AS row", "-1 AS lacking")
        .union(desired.selectExpr("struct(*)", "1"))
        .groupBy("row")
        .agg(F.sum("lacking").alias("lacking"))
        .where("lacking != 0")
        .selectExpr(
            "IF(lacking > 0, 'insert', 'delete') AS action",
            *("row", "row AS old", "abs(lacking) AS row_count"),
        )
    )


class _ChangeFormatter:
    """Formats a change as cells and SQL, using its ``action``, ``row`` and ``old`` columns."""

    def __init__(self, table: str, types: dict[str, str], keyed: bool) -> None:
        self._table = table
        self._types = types
        self._keyed = keyed
        self._row = F.col("row")
        self._action = F.col("action")

    def cells(self) -> Column:
        def format_cell(name: str) -> Column:
            include = (
                (self._action != "update") | self._differs(name) | F.lit(name == KEY)
            )
            return F.when(
                include, F.concat_ws("=", F.lit(name), self._row[name].cast("string"))
            )

        return F.array_compact(F.array(*map(format_cell, self._types)))

    def statement(self) -> Column:
        def format_assignment(name: str) -> Column:
            return F.when(
                self._differs(name),
                _concat_as_string(f"{quote_name(name)} = ", self._literal(name)),
            )

        def format_condition(name: str) -> Column:
            return equals_exactly(quote_name(name), self._row[name], self._types[name])

        predicate = (
            format_condition(KEY)
            if self._keyed
            else self._joined(" AND ", format_condition)
        )
        where_clause = _concat_as_string(
            " WHERE ", predicate, " LIMIT ", F.col("row_count"), ";"
        )
        update_sql = _concat_as_string(
            f"UPDATE {self._table} SET ",
            self._joined(", ", format_assignment),
            where_clause,
        )
        return (
            F.when(self._action == "update", update_sql)
            .when(
                self._action == "delete",
                _concat_as_string(f"DELETE FROM {self._table}", where_clause),
            )
            .otherwise(self._insert())
        )

    def _insert(self) -> Column:
        values = self._joined(", ", self._literal)
        row_count = F.col("row_count")
        inline_rows = F.array_join(
            F.array_repeat(_concat_as_string("(", values, ")"), row_count.cast("int")),
            ", ",
        )
        digit_positions = F.sequence(F.lit(1), F.length(row_count.cast("string")))
        digit_tables = F.array_join(
            F.transform(
                digit_positions,
                lambda i: _concat_as_string(f"{_DIGITS_SUBQUERY} AS d", i),
            ),
            ", ",
        )
        source_clause = F.when(
            row_count <= MAX_INLINE_DUPLICATES,
            _concat_as_string("VALUES ", inline_rows),
        ).otherwise(
            _concat_as_string(
                "SELECT ", values, " FROM ", digit_tables, " LIMIT ", row_count
            )
        )
        column_list = ", ".join(map(quote_name, self._types))
        return _concat_as_string(
            f"INSERT INTO {self._table} ({column_list}) ", source_clause, ";"
        )

    def _literal(self, name: str) -> Column:
        return to_literal(self._row[name], self._types[name])

    def _differs(self, name: str) -> Column:
        return ~self._row[name].eqNullSafe(F.col("old")[name])

    def _joined(self, separator: str, format_column: Callable[[str], Column]) -> Column:
        return F.concat_ws(separator, *map(format_column, self._types))


def _concat_as_string(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part).cast("string") for part in parts))
