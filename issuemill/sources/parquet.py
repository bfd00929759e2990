"""Detect the Parquet tables in a folder by content, and read them regardless of file name."""

from __future__ import annotations

import logging
import posixpath
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from issuemill.functions.identifiers import column_named
from issuemill.functions.moments import from_epoch_nanos
from issuemill.sources.copies import copy_tables
from issuemill.sources.files import Location, is_hidden
from issuemill.sources.scratch import resolve_output_folder

SUFFIX = ".parquet"
MAGIC = b"PAR1"
# Metadata-only Parquet files that some writers put next to a table's part files.
SUMMARY_FILES = ("_metadata", "_common_metadata")
FOOTER_READ_BYTES = 16 << 10
SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
COMPATIBLE_ARROW_TYPES = (
    *(pa.bool_(), pa.int32(), pa.int64(), pa.float32(), pa.float64()),
    *(pa.string(), pa.date32(), pa.timestamp("us")),
)
COMPATIBLE_SPARK_TYPES = set(
    b"struct array boolean integer long float double string date timestamp_ntz".split()
)
UNSUPPORTED_TYPE_ERRORS = ("PARQUET_TYPE_ILLEGAL", "PARQUET_TYPE_NOT_SUPPORTED")
# Maps Arrow types with no Spark equivalent to the types that Spark reads them as.
TYPE_SUBSTITUTIONS = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20),
    pa.float16(): pa.binary(),
    pa.string_view(): pa.string(),
    pa.binary_view(): pa.binary(),
}

log = logging.getLogger(__name__)


def table_name(entry: Location) -> str | None:
    """Return the table name for a file or folder, without extension, or None if it is not a table.

    Anything named ``*.parquet`` counts as a table even if corrupt, so the error surfaces on read.
    """
    if entry.name.endswith(SUFFIX):
        return entry.name.removesuffix(SUFFIX)
    file = None if entry.name in SUMMARY_FILES else _find_first_data_file(entry)
    if file is None or file.read_bytes(last=len(MAGIC)) != MAGIC:
        return None
    return posixpath.splitext(entry.name)[0] if file is entry else entry.name


def read_parquet(table: Location) -> DataFrame:
    """Read a Parquet file or folder, including any ``key=value`` partition folders.

    Spark ignores files whose names start with ``_`` or ``.``, so these are first copied to the
    shared folder. Nanosecond timestamps are rounded down to microseconds. Other unsupported types,
    and nanosecond timestamps in arrays or structs, are read as their underlying numbers or bytes.
    """
    if is_hidden(table.name) and table.is_file():
        copy_location = resolve_output_folder(table.spark, None)
        log.warning("copying %s to %s, where Spark can read it", table, copy_location)
        copy_tables({table.name: table}, {table.name: copy_location})
        table = copy_location
    footer = _read_footer(table)
    arrow_schema = _get_arrow_schema(footer)
    if not _has_compatible_types(footer):
        try:
            return table.spark.read.parquet(table.pattern)
        except AnalysisException as error:
            if error.getCondition() not in UNSUPPORTED_TYPE_ERRORS:
                raise
    read_schema = from_arrow_schema(
        pa.schema(map(_to_spark_compatible_field, arrow_schema)),
        prefer_timestamp_ntz=True,
    )
    df = table.spark.read.schema(read_schema).parquet(table.pattern)
    if not any(map(_has_nanosecond_timestamps, arrow_schema.types)):
        return df
    return df.withColumns(
        {
            field.name: from_epoch_nanos(
                column_named(field.name), zoned=bool(field.type.tz)
            )
            for field in arrow_schema
            if _has_nanosecond_timestamps(field.type)
        }
    )


def _find_first_data_file(table: Location) -> Location | None:
    if table.is_file():
        return table
    candidates = (
        _find_first_data_file(child)
        for child in table.iter_children()
        if not is_hidden(child.name) and (child.is_file() or "=" in child.name)
    )
    return next((file for file in candidates if file and file.size_bytes()), None)


def _read_footer(table: Location) -> pq.FileMetaData:
    if not (file := _find_first_data_file(table)):
        raise FileNotFoundError(f"{table} holds no Parquet files")
    tail = file.read_bytes(last=FOOTER_READ_BYTES)
    if not tail.endswith(MAGIC):
        raise OSError(f"{file} is not a whole Parquet file")
    if (footer_length := int.from_bytes(tail[-8:-4], "little") + 8) > len(tail):
        tail = file.read_bytes(last=footer_length)
    return pq.read_metadata(pa.BufferReader(MAGIC + tail))


def _has_compatible_types(footer: pq.FileMetaData) -> bool:
    """Return whether Spark and Arrow agree on all types, so no schema inference job is needed."""
    arrow_types = footer.schema.to_arrow_schema().types
    value_types = (
        dtype.value_type if pa.types.is_list(dtype) else dtype for dtype in arrow_types
    )
    # Spark records its own schema in the footer, which may be more specific than the Parquet types.
    spark_types = re.findall(
        rb'[tT]ype":"([^"]*)', (footer.metadata or {}).get(SPARK_SCHEMA_KEY, b"")
    )
    return (
        all(dtype in COMPATIBLE_ARROW_TYPES for dtype in value_types)
        and set(spark_types) <= COMPATIBLE_SPARK_TYPES
    )


def _get_arrow_schema(footer: pq.FileMetaData) -> pa.Schema:
    """Return the file's Arrow schema, mapping INT96 timestamps to the type Spark reads them as."""
    int96_columns = {
        column.path for column in footer.schema if column.physical_type == "INT96"
    }
    return pa.schema(
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if field.name in int96_columns
            else field
        )
        for field in footer.schema.to_arrow_schema()
    )


def _has_nanosecond_timestamps(kind: pa.DataType) -> bool:
    return pa.types.is_timestamp(kind) and kind.unit == "ns"


def _to_spark_compatible_field(field: pa.Field) -> pa.Field:
    dtype = getattr(field.type, "storage_type", field.type)
    if pa.types.is_dictionary(dtype):
        return _to_spark_compatible_field(field.with_type(dtype.value_type))
    if pa.types.is_struct(dtype):
        dtype = pa.struct(map(_to_spark_compatible_field, dtype))
    elif pa.types.is_map(dtype):
        dtype = pa.map_(
            _to_spark_compatible_field(dtype.key_field),
            _to_spark_compatible_field(dtype.item_field),
        )
    elif pa.types.is_nested(dtype):
        dtype = pa.list_(_to_spark_compatible_field(dtype.value_field))
    elif (
        _has_nanosecond_timestamps(dtype)
        or pa.types.is_time(dtype)
        or pa.types.is_duration(dtype)
    ):
        dtype = pa.int64() if dtype.bit_width == 64 else pa.int32()
    return field.with_type(TYPE_SUBSTITUTIONS.get(dtype, dtype))
