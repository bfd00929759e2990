"""Read the tracker's input tables from a folder, a catalog database or DataFrames."""

from __future__ import annotations

import logging
import os
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from issuemill.functions.identifiers import quote_name
from issuemill.session import map_concurrently
from issuemill.sources.clustering import VALUES_TABLE
from issuemill.sources.files import CATALOG_PREFIX, Location, is_hidden
from issuemill.sources.parquet import SUFFIX, read_parquet, table_name
from issuemill.sources.schemas import SCHEMAS, column_types, require_columns
from issuemill.sources.store import TableStore, Version

# An unmodified source table: either the location of its Parquet files or a DataFrame.
RawTable = Location | DataFrame

log = logging.getLogger(__name__)


class Tables(ABC):
    """A set of input tables. ``tables[name]`` casts a table to its declared schema, or raises."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def scan_table(self, name: str) -> DataFrame:
        """Read the table with its source schema, including undeclared columns."""

    def __getitem__(self, name: str) -> DataFrame:
        return _cast_to_declared_schema(name, self.scan_table(name))

    def values_of(self, *owner_types: str) -> DataFrame:
        """Read ``custom_values``, pruning partitions by normalized owner type where possible."""
        return self[VALUES_TABLE]

    def original(self, name: str) -> RawTable:
        """Return a table listed in :meth:`names` in the raw form best suited to an exact copy."""
        return self.scan_table(name)

    def require(self, names: Iterable[str]) -> None:
        """Raise unless all the given tables exist with their declared columns."""
        map_concurrently(self.spark, lambda name: self[name], names)

    def codes(self, code_type: str) -> DataFrame:
        """Return the id lookup table for one type of ``enumerations``, such as ``Tracker``."""
        return self["enumerations"]

    @abstractmethod
    def names(self) -> list[str]:
        """List all table names in the source, including tables with no declared schema."""

    def needed_names(self) -> list[str]:
        """List the source names of the tables that the jobs read."""
        return list(SCHEMAS)

    def stream(
        self, name: str, sink: TableStore, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as an append-only stream, for a job that writes to ``sink``."""
        raise ValueError(f"{name} can be streamed only from a folder of Parquet files")


class FolderTables(Tables):
    """Tables in a folder, one per Parquet file or Parquet subfolder, regardless of extension.

    A table published in the same folder takes precedence over the extract, so jobs can write back
    to their source and a restore target can also serve as a source. Each instance lists a table's
    files once and caches that snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self._published = TableStore(spark, folder)
        self._folder = self._published.root
        self._versions: dict[str, Version | None] = {}
        self._whole: dict[str, DataFrame] = {}
        self._declared: dict[str, DataFrame] = {}

    def scan_table(self, name: str) -> DataFrame:
        if name not in self._whole:
            version = self._version(name)
            self._whole[name] = (
                self._published.read(name, version=version)
                if version
                else read_parquet(self._locate(name))
            )
        return self._whole[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._declared:
            self._declared[name] = super().__getitem__(name)
        return self._declared[name]

    def values_of(self, *owner_types: str) -> DataFrame:
        if not (version := self._version(VALUES_TABLE)):
            return super().values_of(*owner_types)
        pruned_df = self._published.read(
            VALUES_TABLE, version=version, owner_types=owner_types
        )
        return _cast_to_declared_schema(VALUES_TABLE, pruned_df)

    def original(self, name: str) -> RawTable:
        if self._published.exists(name):
            return self._published.copied_files(name) or self.scan_table(name)
        return self._locate(name)

    def names(self) -> list[str]:
        return sorted(self._contents)

    def stream(
        self, name: str, sink: TableStore, files_per_batch: int | None = None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self._published.exists(name):
            version = self._published.version(name)
            if version.changes or not version.rows:
                raise ValueError(
                    f"compact {name} in {self._folder} before streaming it"
                )
            folder, parts = self._folder / name, version.rows
            reader = reader.option("recursiveFileLookup", version.by_owner)
        else:
            folder = self._folder
            parts = [self._locate(name).name]
        self.require([name])
        # Resuming from a checkpoint would treat a replaced table's files as newly appended data.
        source_marker = sink.root / "checkpoints" / f"{name}.json"
        if not source_marker.exists():
            source_marker.write_json(parts[0])
        elif source_marker.read_json() != parts[0]:
            raise ValueError(
                f"{name} was replaced since it fed {sink.root}; use a new target"
            )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a single file path, but accepts a glob matching a file or folder.
        return reader.parquet(f"{folder.pattern}/{{{','.join(parts)}}}")

    def _version(self, name: str) -> Version | None:
        if name not in self._versions:
            is_published = self._published.exists(name)
            self._versions[name] = (
                self._published.version(name) if is_published else None
            )
        return self._versions[name]

    def _locate(self, name: str) -> Location:
        if (default_location := self._folder / f"{name}{SUFFIX}").exists():
            return default_location
        if name not in self._contents:
            raise FileNotFoundError(f"no table {name} in {self._folder}")
        return self._contents[name]

    @cached_property
    def _contents(self) -> dict[str, Location]:
        """Map table names to locations, logging a warning for any other non-hidden entry."""
        extracts, published = {}, {}
        for entry in map(self._folder.entry, self._folder.children()):
            if not entry.is_file() and self._published.exists(entry.name):
                published[entry.name] = entry
            elif name := table_name(entry):
                if extracts.setdefault(name, entry) is not entry:
                    raise ValueError(
                        f"both {extracts[name]} and {entry} hold a table {name}"
                    )
            elif not is_hidden(entry.name):
                log.warning("%s is not a Parquet table, and is left out", entry)
        return extracts | published


class CatalogTables(Tables):
    """Tables of one database in the session's catalog."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        super().__init__(spark)
        self._database = database

    def scan_table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self._database}.{quote_name(name)}")

    def names(self) -> list[str]:
        catalog_tables = self.spark.catalog.listTables(self._database)
        return sorted(table.name for table in catalog_tables if not table.isTemporary)


class DataFrameTables(Tables):
    """Tables backed by DataFrames, with an optional fallback source for the remaining tables."""

    def __init__(
        self,
        spark: SparkSession,
        dfs: Mapping[str, DataFrame],
        fallback: Tables | None = None,
    ) -> None:
        super().__init__(spark)
        self._frames = dfs
        self._others = fallback

    def scan_table(self, name: str) -> DataFrame:
        if name in self._frames or self._others is None:
            return self._frames[name]
        return self._others.scan_table(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames or self._others is None:
            return super().__getitem__(name)
        return self._others[name]

    def values_of(self, *owner_types: str) -> DataFrame:
        if VALUES_TABLE in self._frames or self._others is None:
            return super().values_of(*owner_types)
        return self._others.values_of(*owner_types)

    def original(self, name: str) -> RawTable:
        if name in self._frames or self._others is None:
            return super().original(name)
        return self._others.original(name)

    def codes(self, code_type: str) -> DataFrame:
        if "enumerations" in self._frames or self._others is None:
            return super().codes(code_type)
        return self._others.codes(code_type)

    def names(self) -> list[str]:
        return sorted({*self._frames, *(self._others.names() if self._others else ())})


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a job's source: a folder, ``catalog:<database>``, or a :class:`Tables` instance."""
    if isinstance(source, Tables):
        return source
    location = os.fspath(source)
    if location.startswith(CATALOG_PREFIX):
        return CatalogTables(spark, location.removeprefix(CATALOG_PREFIX))
    return FolderTables(spark, location)


def read_raw_table(table: RawTable) -> DataFrame:
    """Return a raw table as a DataFrame."""
    return read_parquet(table) if isinstance(table, Location) else table


def _cast_to_declared_schema(name: str, df: DataFrame) -> DataFrame:
    """Cast to the declared schema, parsing arrays that databases store as ``1,2`` or ``[1,2]``."""
    declared = column_types(name)
    actual = {column.lower(): dtype for column, dtype in df.dtypes}
    require_columns(name, actual, declared)

    def build_cast_expr(column: str, dtype: str) -> str:
        if dtype.startswith("array") and actual[column] == "string":
            json_array = f"'[' || btrim({column}, '[]') || ']'"
            return f"from_json({json_array}, '{dtype}', map('mode', 'FAILFAST')) AS {column}"
        return f"CAST({column} AS {dtype}) AS {column}"

    return df.selectExpr(*map(build_cast_expr, declared, declared.values()))
