"""Read the tracker's native schema, which has a separate lookup table for each code type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.sources.schemas import require_columns
from issuemill.sources.store import TableStore
from issuemill.sources.tables import RawTable, Tables

RENAMED_TABLES = {"access_roles": "roles", "project_versions": "versions"}

# Maps each code type to its lookup table and type-specific columns.
CODE_TABLES = {
    "Tracker": ("trackers", ["fields_bits"]),
    "IssueStatus": ("issue_statuses", ["is_closed"]),
    "IssuePriority": ("enumerations", ["type"]),
}


class NativeTables(Tables):
    """Adapter from the native schema to the tables that the jobs expect. Ids are preserved.

    Native tracker, status and priority ids overlap, so lookups are scoped by code type.
    """

    def __init__(self, source: Tables) -> None:
        super().__init__(source.spark)
        self._stored = source

    def scan_table(self, name: str) -> DataFrame:
        if name == "enumerations":
            return reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                map(self.codes, CODE_TABLES),
            )
        df = self._stored.scan_table(RENAMED_TABLES.get(name, name))
        if name != "custom_fields":
            return df
        tracker_ids_df = (
            self._select("custom_fields_trackers", ["custom_field_id", "tracker_id"])
            .groupBy(F.expr("custom_field_id AS id"))
            .agg(F.expr("sort_array(collect_set(tracker_id)) AS tracker_ids"))
        )
        return df.join(tracker_ids_df, "id", "left")

    def codes(self, code_type: str) -> DataFrame:
        table, extra_columns = CODE_TABLES[code_type]
        df = self._select(table, ["id", "name", "position", *extra_columns])
        return (
            df if "type" in extra_columns else df.withColumn("type", F.lit(code_type))
        )

    def values_of(self, *owner_types: str) -> DataFrame:
        return self._stored.values_of(*owner_types)

    def names(self) -> list[str]:
        return self._stored.names()

    def needed_names(self) -> list[str]:
        native_names = (
            RENAMED_TABLES.get(name, name) for name in super().needed_names()
        )
        lookup_tables = (table for table, _ in CODE_TABLES.values())
        return list(
            dict.fromkeys([*native_names, *lookup_tables, "custom_fields_trackers"])
        )

    def original(self, name: str) -> RawTable:
        return self._stored.original(name)

    def stream(
        self, name: str, sink: TableStore, files_per_batch: int | None = None
    ) -> DataFrame:
        return self._stored.stream(name, sink, files_per_batch)

    def _select(self, table: str, columns: list[str]) -> DataFrame:
        df = self._stored.scan_table(table)
        require_columns(table, df.columns, columns)
        return df.select(*columns)
