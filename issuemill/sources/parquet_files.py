"""Executor-side helpers that copy, recompress or validate a Parquet file, bypassing Spark's types.

Spark has no unsigned or nanosecond types and rewrites timezone-aware timestamps, so a round trip
through a DataFrame is lossy. Files are instead streamed through Arrow a few batches at a time, or
copied byte for byte if Arrow would also change the schema.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import shutil
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GZIP_LEVEL = 1
BUFFER_BYTES = 4 << 20
BATCH_BYTES, BATCH_ROWS = 2 << 20, 65_536
# Each core buffers one decoded row group and needs several times that memory to re-encode it.
ROW_GROUP_BYTES = 12 << 20
# Arrow's names for the properties that distinguish Parquet logical types.
TYPE_PROPERTIES = (
    "Type bitWidth isSigned precision scale timeUnit isAdjustedToUTC".split()
)


def transfer_file_part(
    source: str, target: str | None, codec: str | None, part: int, parts: int
) -> dict[str, Any] | None:
    """Copy one split of a file to ``target`` and return a summary of the written file.

    Without a ``codec`` the file is copied unchanged, and without a ``target`` it is only summarized.
    Return None if the split has nothing to copy.
    """
    if target is None:
        return describe(source)
    with _open_input_file(source) as stream:
        # Only Spark-written INT96 timestamps are decoded: they have microsecond precision, in any year.
        file = pq.ParquetFile(
            stream, buffer_size=1 << 20, coerce_int96_timestamp_unit="us"
        )
        footer = file.metadata
        should_rewrite = codec is not None and _can_rewrite(file)
        parts, num_groups = parts if should_rewrite else 1, footer.num_row_groups
        row_groups = range(num_groups)[
            part * num_groups // parts : (part + 1) * num_groups // parts
        ]
        if not row_groups and (num_groups or part):
            return None
        with _open_atomic_output(target) as sink:
            if should_rewrite:
                _rewrite(file, row_groups, sink, codec)
            else:
                stream.seek(0)
                shutil.copyfileobj(stream, sink, BUFFER_BYTES)
    summary = describe(target)
    expected = sum(footer.row_group(index).num_rows for index in row_groups), _types(
        footer
    )
    if (summary["row_count"], summary["types"]) != expected:
        raise OSError(f"{target} does not have the rows and types of {source}")
    return summary


def describe(uri: str) -> dict[str, Any]:
    """Return a file's footer metadata, size and CRC32 checksum."""
    with _open_input_file(uri) as stream:
        footer, checksum = pq.ParquetFile(stream).metadata, 0
        stream.seek(0)
        while chunk := stream.read(BUFFER_BYTES):
            checksum = zlib.crc32(chunk, checksum)
        schema = footer.schema.to_arrow_schema()
        return {
            "row_count": footer.num_rows,
            "size_bytes": stream.size(),
            "columns": schema.names,
            "fields": [f"{field.name}: {field.type}" for field in schema],
            "types": _types(footer),
            "checksum": checksum,
        }


def _types(footer: pq.FileMetaData) -> str:
    """Hash each column's path, physical and logical types, and maximum definition level."""
    column_specs = [
        (
            column.path,
            column.physical_type,
            _get_logical_type_properties(column),
            column.max_definition_level,
        )
        for column in footer.schema
    ]
    return hashlib.sha256(repr(column_specs).encode()).hexdigest()[:16]


def _get_logical_type_properties(column: pq.ColumnSchema) -> list[Any]:
    logical_type = json.loads(column.logical_type.to_json())
    return [logical_type.get(name) for name in TYPE_PROPERTIES]


def _can_rewrite(file: pq.ParquetFile) -> bool:
    key_value_metadata = file.metadata.metadata or {}
    if _has_int96(file) and b"org.apache.spark.version" not in key_value_metadata:
        return False
    buffer = pa.BufferOutputStream()
    try:
        _rewrite(file, (), buffer, "none")
    except pa.ArrowException:
        return False
    return _types(pq.read_metadata(pa.BufferReader(buffer.getvalue()))) == _types(
        file.metadata
    )


def _has_int96(file: pq.ParquetFile) -> bool:
    return any(column.physical_type == "INT96" for column in file.schema)


def _rewrite(
    file: pq.ParquetFile, row_groups: Iterable[int], sink: pa.NativeFile, codec: str
) -> None:
    decimal_columns = [
        column for column in file.schema if column.logical_type.type == "DECIMAL"
    ]
    with pq.ParquetWriter(
        sink,
        file.schema_arrow,
        compression=codec,
        compression_level=GZIP_LEVEL if codec == "gzip" else None,
        store_decimal_as_integer=any(
            column.physical_type.startswith("INT") for column in decimal_columns
        ),
        use_deprecated_int96_timestamps=_has_int96(file),
        use_compliant_nested_type=False,
        store_schema=False,
    ) as writer:
        writer.add_key_value_metadata(file.metadata.metadata or {})
        for table in _iter_row_groups(file, row_groups):
            writer.write_table(table)


def _iter_row_groups(
    file: pq.ParquetFile, row_groups: Iterable[int]
) -> Iterator[pa.Table]:
    """Yield row groups as Arrow tables, splitting large ones to limit task memory usage."""
    for index in row_groups:
        row_group = file.metadata.row_group(index)
        batches = []
        buffered_bytes = 0
        rows_per_batch = (
            row_group.num_rows * BATCH_BYTES // max(row_group.total_byte_size, 1) + 1
        )
        for batch in file.iter_batches(
            min(rows_per_batch, BATCH_ROWS), [index], use_threads=False
        ):
            batches.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= ROW_GROUP_BYTES:
                yield pa.Table.from_batches(batches)
                batches, buffered_bytes = [], 0
        if batches:
            yield pa.Table.from_batches(batches)


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it, so failed or retried tasks expose no partial file."""
    fs, path = FileSystem.from_uri(uri)
    folder = posixpath.dirname(path)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    fs.move(temp_path, path)
