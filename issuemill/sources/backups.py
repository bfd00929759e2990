"""Named, rotated backups with one Parquet folder per table and a manifest for verification::

    <root>/_data/<name>-<unique>/<table>/part-*.parquet
    <root>/<name>/manifest.json

Data files are never moved. Rotation renames only the manifest's folder, so it is cheap even on an
object store.

Parquet tables are copied at the file level (:mod:`~issuemill.sources.copies`), which preserves
their exact types, and the manifest records a checksum of their bytes. Other tables, and those on a
file system that only Spark can access, are written by Spark and stored with Spark's types.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from issuemill.operators.comparison import count_rows
from issuemill.session import map_concurrently
from issuemill.sources.catalog import CatalogStore
from issuemill.sources.copies import (
    TableSummary,
    can_copy_with_arrow,
    copy_tables,
    summarize_tables,
)
from issuemill.sources.files import Location
from issuemill.sources.parquet import read_parquet
from issuemill.sources.plain import PlainTables
from issuemill.sources.scratch import resolve_output_folder
from issuemill.sources.tables import RawTable, read_raw_table
from issuemill.sources.targets import Target

MANIFEST_FILE = "manifest.json"
DATA_FOLDER = "_data"

log = logging.getLogger(__name__)


class BackupError(Exception):
    """Raised when a backup is missing, is unreadable or fails verification."""


def backup_name(database: str, environment: str) -> str:
    """Return the name of the current backup for a database and environment."""
    return f"db_{database}_{environment}"


@dataclass(frozen=True)
class TableEntry:
    """Manifest entry for a table written by Spark."""

    schema: dict[str, Any]
    row_count: int
    size_bytes: int

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromJson(self.schema).names


@dataclass(frozen=True)
class Backup:
    """A completed backup, with its data folder and manifest entries."""

    folder: Location
    tables: dict[str, TableEntry | TableSummary]

    def read(self, table: str) -> DataFrame:
        """Read one table from the backup."""
        if table not in self.tables:
            raise BackupError(f"backup {self.folder} has no table {table}")
        if table in self._copied():
            return read_parquet(self.folder / table)
        schema = StructType.fromJson(self.tables[table].schema)
        return self.folder.spark.read.schema(schema).parquet(
            (self.folder / table).pattern
        )

    def verify(self) -> None:
        """Raise :class:`BackupError` unless every table matches the manifest."""
        self._verify_written()
        with self._reading():
            self._compare(summarize_tables(self._copied()))

    def restore(self, target: Target | PlainTables) -> dict[str, DataFrame]:
        """Replace the target's tables after all backup tables have been verified and copied."""
        spark = self.folder.spark
        if isinstance(target, CatalogStore) or not can_copy_with_arrow(target.root):
            self.verify()
            return target.replace_tables(
                {table: self.read(table) for table in self.tables}
            )
        self._verify_written()
        with target.receiving(self.tables) as folders, self._reading():

            def write_table(table: str) -> None:
                self.read(table).write.parquet(folders[table].path, mode="append")

            self._compare(copy_tables(self._copied(), folders))
            map_concurrently(spark, write_table, self._written())
        return dict(
            zip(folders, map_concurrently(spark, target.read, folders), strict=True)
        )

    def _written(self) -> list[str]:
        return [
            table
            for table, entry in self.tables.items()
            if isinstance(entry, TableEntry)
        ]

    def _copied(self) -> dict[str, Location]:
        spark_tables = set(self._written())
        return {
            table: self.folder / table
            for table in self.tables
            if table not in spark_tables
        }

    @contextmanager
    def _reading(self) -> Iterator[None]:
        try:
            yield
        except (PySparkException, Py4JJavaError, OSError) as error:
            raise BackupError(
                f"cannot read or copy the tables of {self.folder}"
            ) from error

    def _compare(self, summaries: Mapping[str, TableSummary]) -> None:
        for table, summary in summaries.items():
            if summary != (expected := self.tables[table]):
                raise BackupError(
                    f"{self.folder / table} holds {summary} instead of {expected}"
                )

    def _verify_written(self) -> None:
        if not (names := self._written()):
            return
        with self._reading():
            folders = [self.folder / table for table in names]
            dfs = map_concurrently(self.folder.spark, read_parquet, folders)
            dfs_by_table = dict(zip(names, dfs, strict=True))
            row_counts = count_rows(dfs_by_table)
        for table in names:
            entry = self.tables[table]
            expected = (
                StructType.fromJson(entry.schema).simpleString(),
                entry.row_count,
            )
            actual = (dfs_by_table[table].schema.simpleString(), row_counts[table])
            if actual != expected:
                raise BackupError(
                    f"{self.folder / table} holds {actual} instead of {expected}"
                )


class BackupFolder:
    """A folder of current and rotated backups. Backups are never deleted."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.root = resolve_output_folder(spark, folder)

    def snapshot_tables(
        self, tables: Mapping[str, RawTable], name: str, *, compress: bool = True
    ) -> Backup:
        """Back up the tables under the given name.

        The backup is first written and verified under a pending name. Only then is any existing
        backup rotated, suffixed with its modification time as ``-yyyyMMdd-HHmmss`` in UTC.
        """
        current = self._named(name)
        with (
            (self.root / DATA_FOLDER).new_folder(name) as data_folder,
            self.root.new_folder(f"{name}.pending") as pending,
        ):
            manifest = _write_tables(
                tables, data_folder, "gzip" if compress else "none"
            )
            raw_entries = {table: asdict(entry) for table, entry in manifest.items()}
            (pending / MANIFEST_FILE).write_json(
                {"data": data_folder.name, "tables": raw_entries}
            )
        if current.exists():
            mtime_path = (
                current / MANIFEST_FILE
                if (current / MANIFEST_FILE).exists()
                else current
            )
            current.rotate(mtime_path.modified_at())
        pending.rename_to(current)
        log.info("backed up %d tables to %s", len(manifest), current)
        return Backup(data_folder, manifest)

    def open(self, name: str) -> Backup:
        """Open a current or rotated backup by name."""
        folder = self._named(name)
        if not folder.exists():
            folder = self._interrupted(name)
        try:
            manifest = (folder / MANIFEST_FILE).read_json()
            # Legacy backups have no separate data folder and store tables next to the manifest.
            if isinstance(manifest.get("data"), str):
                folder, manifest = (
                    self.root / DATA_FOLDER / manifest["data"],
                    manifest["tables"],
                )
            return Backup(
                folder,
                {
                    table: _parse_manifest_entry(entry)
                    for table, entry in manifest.items()
                },
            )
        except (
            Py4JJavaError,
            ValueError,
            TypeError,
            KeyError,
            AttributeError,
        ) as error:
            raise BackupError(f"cannot read the manifest of {folder}") from error

    def earlier_names(self, name: str) -> list[str]:
        """List the names of a backup's rotated versions, oldest first."""
        rotated_pattern = re.compile(re.escape(name) + r"-\d{8}-\d{6}")
        return [
            child for child in self.root.children() if rotated_pattern.fullmatch(child)
        ]

    def _named(self, name: str) -> Location:
        if not re.fullmatch(r"[^\W_][\w.-]*", name):
            raise ValueError(
                f"a backup name has only letters, digits, '_', '.' and '-': {name!r}"
            )
        return self.root / name

    def _interrupted(self, name: str) -> Location:
        """Find the latest complete backup left by a run interrupted before its final rename."""
        candidates = [
            self.root / child
            for child in self.root.children()
            if child.startswith(f"{name}.pending-")
            and (self.root / child / MANIFEST_FILE).exists()
        ]
        if not candidates:
            raise BackupError(f"no backup {name} in {self.root}")
        latest = max(
            candidates, key=lambda folder: (folder / MANIFEST_FILE).modified_at()
        )
        log.warning(
            "backup %s was interrupted while taking its name; using %s", name, latest
        )
        return latest


def _parse_manifest_entry(entry: dict[str, Any]) -> TableEntry | TableSummary:
    return TableEntry(**entry) if "schema" in entry else TableSummary(**entry)


def _write_tables(
    tables: Mapping[str, RawTable], data_folder: Location, codec: str
) -> dict[str, TableEntry | TableSummary]:
    """Write the tables to a new folder and verify each against its source."""
    folders = {name: data_folder.entry(name) for name in tables}
    file_tables = {
        name: table for name, table in tables.items() if isinstance(table, Location)
    }
    if file_tables and not can_copy_with_arrow(data_folder, *file_tables.values()):
        log.warning(
            "Arrow cannot reach the source or %s, so tables get Spark's types",
            data_folder,
        )
        file_tables = {}
    spark_tables = [name for name in tables if name not in file_tables]

    def write_table(name: str) -> TableEntry:
        df = read_raw_table(tables[name])
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(folders[name].path, compression=codec)
        return TableEntry(
            df.schema.jsonValue(), observation.get["rows"], folders[name].size_bytes()
        )

    spark_entries = dict(
        zip(
            spark_tables,
            map_concurrently(data_folder.spark, write_table, spark_tables),
            strict=True,
        )
    )
    Backup(data_folder, spark_entries).verify()
    entries = spark_entries | copy_tables(file_tables, folders, codec)
    return {name: entries[name] for name in tables}
