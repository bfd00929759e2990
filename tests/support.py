"""Test helpers for building small tables and comparing results against DuckDB."""

import io
import itertools
import math
from contextlib import contextmanager
from pathlib import Path
from types import FunctionType
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer

from issuemill.sources.schemas import SCHEMAS, column_types

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}


def create_arrow_table(types, rows):
    """Create an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in types.items()])
    return pa.Table.from_pylist(records, schema)


def create_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and rows."""
    types = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(create_arrow_table(types, rows), schema)


def write_tables(directory, **tables):
    """Write every tracker table to a directory as Parquet. Omitted tables are written empty."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = create_arrow_table(column_types(name), tables.get(name, []))
        pq.write_table(table, Path(directory) / f"{name}.parquet")
    return str(directory)


def collect_sorted_tuples(df):
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def run_sql(directory, sql):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, directory, sql):
    """Assert that column names, types and rows, including duplicates, match a DuckDB query.

    Doubles are compared with a small tolerance.
    """
    actual = df.toArrow()
    expected = run_sql(directory, sql)
    assert _shape(actual) == _shape(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df):
    """Return the physical plan as text (the final adaptive plan if ``df`` has been collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def workers_without_the_package():
    """Fail if a task function serialized in this context requires issuemill on the workers."""
    original_dumps = CloudPickleSerializer.dumps

    def check_and_serialize(serializer, function):
        ImportCheckingPickler(io.BytesIO()).dump(function)
        return original_dumps(serializer, function)

    class ImportCheckingPickler(cloudpickle.Pickler):
        def reducer_override(self, value):
            reduced = super().reducer_override(value)
            if reduced is NotImplemented and isinstance(value, type | FunctionType):
                assert not value.__module__.startswith(
                    "issuemill"
                ), f"a task must import {value}"
            return reduced

    with mock.patch.object(CloudPickleSerializer, "dumps", check_and_serialize):
        yield


class Interrupted(Exception):
    """Raised to simulate an external job interruption."""


@contextmanager
def stop_before(owner, method, call=1):
    """Patch a method to raise :class:`Interrupted` instead of running the given call (1-based)."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Interrupted
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, wrapper):
        yield


def _shape(table):
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sorted_rows(table):
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def _row_sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
