"""Tables stored as plain ``<table>.parquet`` folders, readable by any tool and replaced in place.

All new tables are staged first, then renamed into place one by one. A journal lets the next run
complete an interrupted commit. Replaced tables are archived under ``_replaced``. Renames are cheap
on HDFS and local disks; on an object store, prefer :class:`~issuemill.sources.store.TableStore`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from issuemill.session import map_concurrently
from issuemill.sources.clustering import clustered
from issuemill.sources.files import Location
from issuemill.sources.parquet import read_parquet
from issuemill.sources.store import TableStore

STAGED, REPLACED = "_staged", "_replaced"
JOURNAL = "tables.json"
CLOSED_JOURNAL = "moved.json"


class PlainTables:
    """Store for plain Parquet tables under one root folder. Single writer only."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._published = TableStore(spark, root)
        self.root = self._published.root

    def read(self, name: str) -> DataFrame:
        """Read a table directly from its Parquet folder."""
        return read_parquet(self.root / f"{name}.parquet")

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace each table's data and schema. The new data may derive from the tables it replaces."""
        with self.receiving(tables) as folders:

            def stage_table(name: str) -> None:
                with clustered(name, tables[name]) as df:
                    df.write.parquet(folders[name].path)

            map_concurrently(self.spark, stage_table, tables)
        return dict(
            zip(tables, map_concurrently(self.spark, self.read, tables), strict=True)
        )

    @contextmanager
    def receiving(self, names: Iterable[str]) -> Iterator[dict[str, Location]]:
        """Yield a staging folder for each table's Parquet files, then commit them on success."""
        self.finish_interrupted()
        with (self.root / STAGED).new_folder("tables") as staging_dir:
            folders = {name: staging_dir.entry(f"{name}.parquet") for name in names}
            yield folders
            (staging_dir / JOURNAL).write_json(list(folders))
        self._move_in(staging_dir)

    def unused_folders(self) -> list[str]:
        """List archived tables and leftover staging folders, for a retention policy to remove.

        Call only while no job is writing here: an in-progress write is also listed as unused.
        """
        parent_dirs = (self.root / REPLACED, self.root / STAGED)
        folders = (
            parent / child for parent in parent_dirs for child in parent.children()
        )
        return [folder.path for folder in folders if not (folder / JOURNAL).exists()]

    def finish_interrupted(self) -> None:
        """Complete the commit of any run that was interrupted after staging all its tables."""
        for child in (self.root / STAGED).children():
            if (self.root / STAGED / child / JOURNAL).exists():
                self._move_in(self.root / STAGED / child)

    def _move_in(self, staging_dir: Location) -> None:
        for name in (staging_dir / JOURNAL).read_json():
            source = staging_dir / f"{name}.parquet"
            target = self.root / f"{name}.parquet"
            if not source.exists():
                continue
            # A TableStore table with the same name would shadow the plain table in the library's jobs.
            if self._published.exists(name):
                self._set_aside(self.root / name)
            if target.exists():
                self._set_aside(target)
            source.rename_to(target)
        (staging_dir / JOURNAL).rename_to(staging_dir / CLOSED_JOURNAL)

    def _set_aside(self, table: Location) -> None:
        with (self.root / REPLACED).new_folder(table.name) as archive_dir:
            target = archive_dir / table.name
        table.rename_to(target)
