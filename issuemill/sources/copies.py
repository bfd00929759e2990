"""Copy whole Parquet tables file by file, preserving all data types exactly.

All tables in a call share one Spark job, which splits large files by row group. Each task
validates its copy against the source footer, and only one summary per table is collected.
"""

from __future__ import annotations

import math
import posixpath
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import functions as F

from issuemill.sources.files import Location, is_hidden
from issuemill.sources.parquet_files import transfer_file_part

MIN_TASK_BYTES = 2 << 20
MAX_TASK_BYTES = 128 << 20
TASKS_PER_CORE = 2

_FILE_SPLIT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["table", "source", "target"], pa.string()),
        **dict.fromkeys(["part", "parts", "task"], pa.int32()),
        "partitions": pa.list_(pa.string()),
    }
)
_FILE_SUMMARY_SCHEMA = (
    "table string, row_count bigint, size_bytes bigint, columns array<string>, "
    "fields array<string>, types string, checksum bigint"
)


@dataclass(frozen=True)
class TableSummary:
    """Statistics and schema metadata aggregated over a table's files.

    ``columns`` includes the partition columns, and ``fields`` is one file's Arrow schema as strings.
    ``types`` holds a hash of each distinct Parquet schema among the files.
    """

    row_count: int
    size_bytes: int
    columns: list[str]
    # The string form of a schema may differ between Arrow versions.
    fields: list[str] = field(compare=False)
    types: list[str]
    checksum: int


class _DataFile(NamedTuple):
    uri: str
    subfolder: str
    size: int


def can_copy_with_arrow(*locations: Location) -> bool:
    """Return whether Arrow can access all locations.

    Spark supports more file systems and credential providers than Arrow does.
    """
    try:
        for location in locations:
            fs, path = FileSystem.from_uri(_to_arrow_uri(location))
            fs.get_file_info(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def copy_tables(
    sources: Mapping[str, Location],
    targets: Mapping[str, Location],
    codec: str | None = None,
) -> dict[str, TableSummary]:
    """Copy each table to its target folder, recompressing it if a ``codec`` is given.

    ``key=value`` partition folders are preserved. Return summaries read back from the copies.
    """
    summaries = _process_tables(sources, targets, codec)
    for name, summary in summaries.items():
        if sum(file.size for file in _list_files(targets[name])) != summary.size_bytes:
            raise OSError(
                f"{targets[name]} lacks files that executors wrote; is it shared?"
            )
    return summaries


def summarize_tables(sources: Mapping[str, Location]) -> dict[str, TableSummary]:
    """Read every file of each table and return the same summaries as :func:`copy_tables`."""
    return _process_tables(sources, {}, None)


def _to_arrow_uri(location: Location) -> str:
    return re.sub("^s3[an]:", "s3:", location.uri)


def _list_files(table: Location) -> list[_DataFile]:
    uri = _to_arrow_uri(table)
    fs, path = FileSystem.from_uri(uri)
    if (file_info := fs.get_file_info(path)).is_file:
        return [_DataFile(uri, "", file_info.size)]
    files = []
    for entry in fs.get_file_info(FileSelector(path, recursive=True)):
        rel_path = posixpath.relpath(entry.path, path)
        if (
            entry.is_file
            and entry.size
            and not any(map(is_hidden, rel_path.split("/")))
        ):
            files.append(
                _DataFile(
                    f"{uri}/{quote(rel_path)}", posixpath.dirname(rel_path), entry.size
                )
            )
    if not files:
        raise FileNotFoundError(f"{table} holds no Parquet files")
    return sorted(files)


def _process_tables(
    sources: Mapping[str, Location], targets: Mapping[str, Location], codec: str | None
) -> dict[str, TableSummary]:
    if not sources:
        return {}
    spark = next(iter(sources.values())).spark
    files_by_table = {name: _list_files(location) for name, location in sources.items()}
    total_bytes = sum(file.size for files in files_by_table.values() for file in files)
    ideal_task_bytes = total_bytes // (
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    task_bytes = min(max(ideal_task_bytes, MIN_TASK_BYTES), MAX_TASK_BYTES)
    splits = list(
        _plan_file_splits(
            files_by_table, targets, task_bytes, may_split=codec is not None
        )
    )

    def process_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                summary = transfer_file_part(
                    split["source"],
                    split["target"],
                    codec,
                    split["part"],
                    split["parts"],
                )
                if summary:
                    summary["columns"] = list(
                        dict.fromkeys(summary["columns"] + split["partitions"])
                    )
                    yield pa.RecordBatch.from_pylist(
                        [{"table": split["table"], **summary}]
                    )

    summary_df = (
        spark.createDataFrame(pa.Table.from_pylist(splits, _FILE_SPLIT_SCHEMA))
        .repartitionById(splits[-1]["task"] + 1, "task")
        .mapInArrow(process_splits, _FILE_SUMMARY_SCHEMA)
        .groupBy("table")
        .agg(
            *(
                F.sum("row_count"),
                F.sum("size_bytes"),
                F.max("columns"),
                F.max("fields"),
            ),
            *(F.sort_array(F.collect_set("types")), F.sum("checksum")),
        )
    )
    return {name: TableSummary(*summary) for name, *summary in summary_df.collect()}


def _plan_file_splits(
    files_by_table: Mapping[str, list[_DataFile]],
    targets: Mapping[str, Location],
    task_bytes: int,
    *,
    may_split: bool,
) -> Iterator[dict[str, Any]]:
    """Yield file splits, bin-packed into tasks of about ``task_bytes`` bytes each."""
    task_id, assigned_bytes = 0, 0
    for name, files in files_by_table.items():
        target_uri = _to_arrow_uri(targets[name]) if targets else None
        for file_index, file in enumerate(files):
            parts = math.ceil(file.size / task_bytes) if may_split else 1
            for part in range(parts):
                if assigned_bytes and assigned_bytes + file.size / parts > task_bytes:
                    task_id, assigned_bytes = task_id + 1, 0
                assigned_bytes += file.size / parts
                rel_path = posixpath.join(
                    file.subfolder, f"part-{file_index:05d}-{part:03d}.parquet"
                )
                yield {
                    "table": name,
                    "source": file.uri,
                    "target": target_uri and f"{target_uri}/{quote(rel_path)}",
                    "part": part,
                    "parts": parts,
                    "task": task_id,
                    "partitions": re.findall("([^/=]+)=[^/]*", file.subfolder),
                }
