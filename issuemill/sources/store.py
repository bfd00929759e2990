"""Versioned result tables with atomic commits, so readers never see a partial write.

Spark writes rows to a new Parquet folder. A small, numbered version file then lists the
folders that make up the table, and readers use the latest version::

    <root>/<table>/rows-<unique>/part-*.parquet
    <root>/<table>/versions/00000002.json

No data is renamed or overwritten, so this is safe on object stores and a job may replace the
table it reads. Each table expects one writer at a time. ``custom_values`` is partitioned by
owner type, which is exposed to readers only for partition pruning.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from issuemill.session import map_concurrently
from issuemill.sources import clustering
from issuemill.sources.files import Location
from issuemill.sources.parquet import read_parquet
from issuemill.sources.scratch import resolve_output_folder

MAX_CHANGE_SETS = 8
MAX_CHANGED_SHARE = 0.1

# Change set metadata columns. The hyphen prevents name collisions with report columns.
_KEPT = "change-kept"
_VERSION = "change-version"
_AGE = "change-age"

CommitMarker = int | str | list[int | str] | None

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders and the change sets to merge on ``keys`` at read time.

    ``by_owner`` means the first folder is partitioned by owner type. If ``schema`` is None, that
    folder holds copied files, whose types may differ from Spark's.
    """

    number: int
    schema: dict[str, Any] | None
    rows: Sequence[str] = ()
    changes: Sequence[str] = ()
    keys: Sequence[str] = ()
    mark: CommitMarker = None
    by_owner: bool = False


class TableStore:
    """Versioned result tables under a root folder, which defaults to a new scratch subfolder.

    A write can record a commit marker (``mark``), such as a batch id. It is committed atomically
    with the rows, so a restarted job knows exactly where to resume.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = resolve_output_folder(spark, root)

    def exists(self, name: str) -> bool:
        """Return whether the table has a published version."""
        return self._version_file(name) is not None

    def version(self, name: str) -> Version:
        """Return the current version of a table."""
        version_file = self._version_file(name)
        if version_file is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return Version(**version_file.read_json())

    def read(
        self,
        name: str,
        keys: DataFrame | None = None,
        *,
        version: Version | None = None,
        owner_types: Sequence[str] = (),
    ) -> DataFrame:
        """Read a snapshot of the current or given version, unaffected by later writes.

        ``keys`` filters rows by key before change sets are merged, which is much cheaper than
        joining afterwards. ``owner_types`` allows pruning the partitions of other owner types.
        """
        version = version or self.version(name)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys is None else df.join(keys, keys.columns, "left_semi")

        base_df = filter_by_keys(self._rows(name, version, owner_types))
        if not version.changes:
            return base_df
        changes = filter_by_keys(self._changes(name, version))
        upserts = (
            _get_latest_changes(changes, version.keys)
            .where(F.col(_KEPT))
            .drop(_KEPT, _VERSION)
        )
        return upserts.unionByName(
            base_df.join(changes, list(version.keys), "left_anti")
        )

    def copied_files(self, name: str) -> Location | None:
        """Return the data folder if the table consists only of files copied as is, else None."""
        version = self.version(name)
        is_copy = (
            version.schema is None and len(version.rows) == 1 and not version.changes
        )
        return self.root / name / version.rows[0] if is_copy else None

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(name):
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(name, Version(1, table_schema.jsonValue()))

    def replace_table(
        self, name: str, rows: DataFrame, mark: CommitMarker = None
    ) -> DataFrame:
        """Replace a table's data and schema, and return a DataFrame over the written files."""
        return self.replace_tables({name: rows}, mark)[name]

    def replace_tables(
        self, tables: Mapping[str, DataFrame], mark: CommitMarker = None
    ) -> dict[str, DataFrame]:
        """Write replacements for all tables, then publish them in the given order."""
        with self.staged(tables, mark) as staged_tables:
            return staged_tables

    @contextmanager
    def staged(
        self, tables: Mapping[str, DataFrame], mark: CommitMarker = None
    ) -> Iterator[dict[str, DataFrame]]:
        """Stage replacements and yield them for validation; publish unless the block raises."""
        drafts = {
            name: Version(
                0,
                df.schema.jsonValue(),
                mark=mark,
                by_owner=clustering.is_values_table(name, df),
            )
            for name, df in tables.items()
        }
        with self._replacing(drafts) as folders:

            def stage_table(name: str) -> DataFrame:
                if drafts[name].by_owner:
                    with clustering.with_owner_partition(
                        tables[name]
                    ) as partitioned_df:
                        writer = partitioned_df.write.partitionBy(
                            clustering.OWNER_PARTITION
                        )
                        writer.parquet(folders[name].path, mode="append")
                else:
                    tables[name].write.parquet(folders[name].path, mode="append")
                staged_version = dataclasses.replace(
                    drafts[name], rows=[folders[name].name]
                )
                return self._rows(name, staged_version)

            yield dict(
                zip(
                    tables,
                    map_concurrently(self.spark, stage_table, tables),
                    strict=True,
                )
            )

    @contextmanager
    def receiving(self, names: Iterable[str]) -> Iterator[dict[str, Location]]:
        """Yield a staging folder per table to fill with Parquet files, then publish them."""
        with self._replacing(dict.fromkeys(names, Version(0, None))) as folders:
            yield folders

    def append(self, name: str, rows: DataFrame, mark: CommitMarker = None) -> None:
        """Append rows to an existing table, in a separate folder until the next :meth:`compact`."""
        version = self._next_version(name, mark)
        folder = self._write(name, "rows", rows)
        self._publish(name, dataclasses.replace(version, rows=[*version.rows, folder]))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        delete: DataFrame | None = None,
        mark: CommitMarker = None,
    ) -> None:
        """Delete the keys in ``delete``, then upsert ``rows``, which must be unique on ``keys``.

        Only the changes are written. Once ``MAX_CHANGE_SETS`` accumulate, they are compacted into
        one change set, or into the base table if they are large enough to justify a rewrite.
        """
        version = self._next_version(name, mark)
        if not version.rows:
            self.append(name, rows, mark)
            return
        changes = rows.withColumn(_KEPT, F.lit(True))
        if delete is not None:
            tombstones = delete.select(*keys, F.lit(False).alias(_KEPT))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        folder = self._write(
            name, "changes", changes.withColumn(_VERSION, F.lit(version.number))
        )
        version = dataclasses.replace(
            version, changes=[*version.changes, folder], keys=keys
        )
        self._publish(name, version)
        if len(version.changes) >= MAX_CHANGE_SETS:
            self._merge_changes(name, version)

    def compact(self, name: str) -> None:
        """Rewrite a table as a single Parquet folder, preserving its rows and commit marker."""
        self.replace_table(name, self.read(name), self.version(name).mark)

    def expose(self, name: str, database: str) -> None:
        """Register the table's current snapshot as a catalog view of the same name."""
        version = self.version(name)
        if version.changes or len(version.rows) != 1:
            self.compact(name)
        folder = self.root / name / self.version(name).rows[0]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.`{name}` AS SELECT * FROM parquet.`{folder}`"
        )

    def unused_folders(self, name: str) -> list[str]:
        """List folders from old versions and aborted runs, for a retention policy to delete.

        Call only when no job is writing the table: in-progress writes also appear unreferenced.
        """
        version = self.version(name)
        referenced = {"versions", *version.rows, *version.changes}
        folder = self.root / name
        return [
            (folder / child).path
            for child in folder.children()
            if child not in referenced
        ]

    @contextmanager
    def _replacing(
        self, drafts: Mapping[str, Version]
    ) -> Iterator[dict[str, Location]]:
        """Yield staging folders, then publish them. On any failure, delete the unpublished ones."""
        with ExitStack() as stack:
            cleanups = {name: stack.enter_context(ExitStack()) for name in drafts}
            folders = {
                name: cleanups[name].enter_context(
                    self.root.entry(name).new_folder("rows")
                )
                for name in drafts
            }
            yield folders
            for name, draft in drafts.items():
                number = self.version(name).number + 1 if self.exists(name) else 1
                version = dataclasses.replace(
                    draft, number=number, rows=[folders[name].name]
                )
                try:
                    self._publish(name, version)
                finally:
                    # Publishing can fail after writing the version file; keep the data if it exists.
                    if self._file_of(name, version).exists():
                        cleanups[name].close()

    def _version_file(self, name: str) -> Location | None:
        return (self.root / name / "versions").last_child("*.json")

    def _next_version(self, name: str, mark: CommitMarker) -> Version:
        current = self.version(name)
        return dataclasses.replace(current, number=current.number + 1, mark=mark)

    def _file_of(self, name: str, version: Version) -> Location:
        return self.root / name / "versions" / f"{version.number:08d}.json"

    def _publish(self, name: str, version: Version) -> None:
        self._file_of(name, version).write_json(dataclasses.asdict(version))
        log.info("published version %d of %s in %s", version.number, name, self.root)

    def _write(self, name: str, prefix: str, rows: DataFrame) -> str:
        with (self.root / name).new_folder(prefix) as folder:
            rows.write.parquet(folder.path, mode="append")
        return folder.name

    def _scan(self, name: str, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = ((self.root / name / folder).pattern for folder in folders)
        df = self.spark.read.schema(schema).parquet(*paths)
        # limit(0) tells the optimizer the relation is empty, so it can eliminate downstream joins.
        return df if folders else df.limit(0)

    def _rows(
        self, name: str, version: Version, owner_types: Sequence[str] = ()
    ) -> DataFrame:
        if version.schema is None:
            base_df = read_parquet(self.root / name / version.rows[0])
        elif version.by_owner:
            schema = StructType.fromJson(version.schema).add(
                clustering.OWNER_PARTITION, "string"
            )
            predicate = (
                clustering.owner_partition_filter(owner_types)
                if owner_types
                else F.lit(True)
            )
            pruned_df = self._scan(name, version.rows[:1], schema).where(predicate)
            base_df = pruned_df.drop(clustering.OWNER_PARTITION)
        else:
            return self._scan(name, version.rows, StructType.fromJson(version.schema))
        appended = version.rows[1:]
        return (
            base_df.union(self._scan(name, appended, base_df.schema))
            if appended
            else base_df
        )

    def _changes(self, name: str, version: Version) -> DataFrame:
        fields = self._rows(name, version).schema.fields
        schema = StructType([*fields]).add(_KEPT, "boolean").add(_VERSION, "integer")
        return self._scan(name, version.changes, schema)

    def _merge_changes(self, name: str, version: Version) -> None:
        def total_bytes(folders: Sequence[str]) -> int:
            return sum((self.root / name / folder).size_bytes() for folder in folders)

        if total_bytes(version.changes) > MAX_CHANGED_SHARE * total_bytes(version.rows):
            self.compact(name)
            return
        merged = self._write(
            name,
            "changes",
            _get_latest_changes(self._changes(name, version), version.keys),
        )
        next_version = self._next_version(name, version.mark)
        self._publish(name, dataclasses.replace(next_version, changes=[merged]))


def _get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key. Windows stay small: at most two rows per change set."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc(_VERSION), F.desc(_KEPT))
    ranked_df = changes.withColumn(_AGE, F.row_number().over(latest_first))
    return ranked_df.where(F.col(_AGE) == 1).drop(_AGE)
