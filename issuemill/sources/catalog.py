"""Tables in the session's SQL catalog, which any of its users can list, query and join by name.

New data is written to a staging table in a new folder under the database location. If the schema
and layout are unchanged, the target table is atomically repointed to that folder. Otherwise the
tables are swapped by renaming. A failed swap is rolled back immediately, or by the next run if the
process was killed. Old files are retained so running queries can finish; other sessions see the
new data after ``REFRESH TABLE``.

The entity tables and their reports are bucketed and sorted by id. A join on that id, such as
joining attributes to issues, then shuffles only the other side.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from issuemill.functions.identifiers import quote_name
from issuemill.session import map_concurrently
from issuemill.sources.clustering import clustered
from issuemill.sources.files import Location

# These tables grow with the tracker, and their ids are unique, so the buckets are not skewed.
BUCKETED_TABLES = (
    *("issues", "projects", "users", "project_versions"),
    *("_issues", "_projects", "_users", "_versions"),
)
BUCKET_KEY = "id"
STAGED = "{}__issuemill_staged"
PREVIOUS = "{}__issuemill_previous"
# Table metadata that must match before a table can be repointed to another table's files.
TABLE_LAYOUT_PROPERTIES = "type provider columns partition_columns num_buckets bucket_columns sort_columns".split()

log = logging.getLogger(__name__)


class CatalogStore:
    """Store for the output tables of one database, which is created if needed. Single writer only.

    ``num_buckets`` defaults to the session's shuffle partition count, so joins need no extra shuffle.
    """

    def __init__(
        self, spark: SparkSession, database: str, num_buckets: int | None = None
    ) -> None:
        self.spark = spark
        self._database = database
        self._buckets = num_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def exists(self, name: str) -> bool:
        """Return whether the database has a table or view with this name."""
        return self.spark.catalog.tableExists(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(self._qualified(name))

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's data and schema, and return the published table."""
        return self.replace_tables({name: df})[name]

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage all tables, then publish them. The new data may derive from the tables it replaces."""
        with self.staged(tables) as staged_tables:
            names = list(staged_tables)
        return {name: self.read(name) for name in names}

    @contextmanager
    def staged(self, tables: Mapping[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
        """Write staging tables and yield them for validation; publish unless the block raises."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")
        with ExitStack() as cleanup:
            rollback_stacks, folders = {}, {}
            for name in tables:
                self._settle(name)
                rollback_stacks[name] = cleanup.enter_context(ExitStack())
                new_folder = self._versions(name).new_folder("rows")
                folders[name] = rollback_stacks[name].enter_context(new_folder)
                cleanup.callback(self._settle, name)

            def stage_table(name: str) -> DataFrame:
                self._write(name, tables[name], folders[name])
                return self.read(STAGED.format(name))

            yield dict(
                zip(
                    tables,
                    map_concurrently(self.spark, stage_table, tables),
                    strict=True,
                )
            )
            for name in tables:
                # The catalog may reference the folder from here on, so a failure must not delete it.
                rollback_stacks[name].close()
                self._publish(name, folders[name])

    def unused_folders(self, name: str) -> list[str]:
        """List folders from old versions and killed runs, for a retention policy to remove.

        Call only while no job is writing the table: an in-progress write is also listed as unused.
        """
        versions_dir = self._versions(name)
        current_version = Location(self.spark, self._described(name)["location"]).name
        return [
            (versions_dir / child).path
            for child in versions_dir.children()
            if child != current_version
        ]

    def _versions(self, name: str) -> Location:
        root = Location(
            self.spark, self.spark.catalog.getDatabase(self._database).locationUri
        )
        return root.entry(f"{name}.versions")

    def _qualified(self, name: str) -> str:
        return f"{self._database}.{quote_name(name)}"

    def _write(self, name: str, df: DataFrame, folder: Location) -> None:
        with clustered(name, df) as clustered_df:
            writer = clustered_df.write
            if name in BUCKETED_TABLES and BUCKET_KEY in df.columns:
                # Use one task, and so one file, per bucket. No shuffle if already partitioned this way.
                repartitioned_df = df.repartition(self._buckets, BUCKET_KEY)
                writer = repartitioned_df.write.bucketBy(
                    self._buckets, BUCKET_KEY
                ).sortBy(BUCKET_KEY)
            writer.saveAsTable(
                self._qualified(STAGED.format(name)), "parquet", path=folder.path
            )

    def _publish(self, name: str, folder: Location) -> None:
        staging_name = STAGED.format(name)
        if self.exists(name) and self._shape(name) == self._shape(staging_name):
            path = folder.path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {self._qualified(name)} SET LOCATION '{path}'")
        else:
            if self.exists(name):
                self._rename(name, PREVIOUS.format(name))
            self._rename(staging_name, name)
        log.info("published %s from %s", self._qualified(name), folder)

    def _settle(self, name: str) -> None:
        """Roll back an interrupted swap and remove the staging and backup names from the catalog."""
        backup_name = PREVIOUS.format(name)
        if self.exists(backup_name) and not self.exists(name):
            self._rename(backup_name, name)
        for temp_name in filter(self.exists, (backup_name, STAGED.format(name))):
            table_type = self._described(temp_name)["type"]
            if table_type == "MANAGED":
                archive_name = f"{name}__replaced_{uuid.uuid4().hex[:8]}"
                log.warning(
                    "dropping the earlier %s would delete its files; see %s",
                    name,
                    archive_name,
                )
                self._rename(temp_name, archive_name)
            else:
                keyword = "VIEW" if table_type == "VIEW" else "TABLE"
                self.spark.sql(f"DROP {keyword} {self._qualified(temp_name)}")

    def _rename(self, old: str, new: str) -> None:
        keyword = "VIEW" if self._described(old)["type"] == "VIEW" else "TABLE"
        self.spark.sql(
            f"ALTER {keyword} {self._qualified(old)} RENAME TO {self._qualified(new)}"
        )

    def _shape(self, name: str) -> list[Any]:
        return list(map(self._described(name).get, TABLE_LAYOUT_PROPERTIES))

    def _described(self, name: str) -> dict[str, Any]:
        [[metadata_json]] = self.spark.sql(
            f"DESCRIBE EXTENDED {self._qualified(name)} AS JSON"
        ).collect()
        return json.loads(metadata_json)
