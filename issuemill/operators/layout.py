"""Dimensions of the permission matrix: trackers, statuses and fields."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.literals import literal_array
from issuemill.functions.text import normalize_text, sort_label
from issuemill.operators.fields import build_field_catalog, build_standard_fields
from issuemill.sources.small_tables import collect_configuration, create_literal_df

TRACKER_SCHEMA = "t_index int, t_id bigint, t_pos int, t_name string, tracker string, fields_bits int"
STATUS_SCHEMA = (
    "s_index int, s_id bigint, s_pos int, s_name string, status string, s_closed int"
)
FIELD_SCHEMA = (
    "f_index int, f_type string, f_id bigint, f_pos int, f_name string, field string, "
    "field_key string, is_required int, disable_bit int, visible int, tracker_ids array<bigint>"
)


@dataclass(frozen=True)
class Axis:
    """A small dimension of the permission matrix, embedded in the query plan as literals."""

    members: list[dict[str, Any]]
    schema: str

    @classmethod
    def side_by_side(cls, key_schema: str, **axes: Axis) -> Axis:
        """Full outer join the axes on their key columns, with one nullable struct per axis."""
        key_columns = [column.split()[0] for column in key_schema.split(",")]
        merged: dict[tuple, dict[str, Any]] = {}
        for axis_name, axis in axes.items():
            for member in axis:
                key = {name: member[name] for name in key_columns}
                merged.setdefault(tuple(key.values()), key)[axis_name] = member
        struct_fields = (
            f"{axis_name} struct<{axis.schema}>" for axis_name, axis in axes.items()
        )
        return cls(list(merged.values()), ", ".join([key_schema, *struct_fields]))

    def __len__(self) -> int:
        return len(self.members)

    def __iter__(self) -> Iterator[dict[str, Any]]:
        return iter(self.members)

    def expand(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per member, adding its columns without a shuffle."""
        return df.select("*", F.inline(self._constants()))

    def describe(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Add the member columns with a broadcast join on ``key``."""
        members_df = create_literal_df(df.sparkSession, self.members, self.schema)
        return df.join(F.broadcast(members_df), key, how)

    def index_of(self, key: str) -> Column:
        """Return the index of the member matching each row's ``key``, or -1 if none matches."""
        return F.array_position(self._constants()[key], F.col(key)).cast("int") - 1

    def _constants(self) -> Column:
        return literal_array(self.members, f"struct<{self.schema}>")


@dataclass(frozen=True)
class MatrixLayout:
    """The three fixed matrix axes. Each member has a zero-based index and a sortable label."""

    trackers: Axis
    statuses: Axis
    fields: Axis

    @classmethod
    def load(cls, enumerations: DataFrame, custom_fields: DataFrame) -> MatrixLayout:
        """Collect the axes to the driver, enforcing the size limit for configuration tables."""
        labelled = enumerations.withColumns(
            {
                "type": normalize_text("type"),
                "label": sort_label("position", "id", "name"),
            }
        )
        enum_rows = collect_configuration(labelled, "enumerations", ["id"])
        trackers = (
            {
                **_build_axis_member(row, "t", "tracker"),
                "fields_bits": row["fields_bits"],
            }
            for row in enum_rows
            if row["type"] == "tracker"
        )
        statuses = (
            {**_build_axis_member(row, "s", "status"), "s_closed": row["is_closed"]}
            for row in enum_rows
            if row["type"] == "issuestatus"
        )
        catalog = build_field_catalog(
            build_standard_fields(custom_fields.sparkSession), custom_fields
        )
        catalog = catalog.withColumn("field", sort_label("f_pos", "f_id", "f_name"))
        fields = collect_configuration(
            catalog, "issue fields", [F.desc("f_type"), "f_id"]
        )
        return cls(
            Axis(_add_indexes(trackers, "t_index"), TRACKER_SCHEMA),
            Axis(_add_indexes(statuses, "s_index"), STATUS_SCHEMA),
            Axis(_add_indexes(fields, "f_index"), FIELD_SCHEMA),
        )

    @property
    def cells_per_role(self) -> int:
        """The number of combinations of tracker, status and field."""
        return len(self.trackers) * len(self.statuses) * len(self.fields)

    def cell_number(self) -> Column:
        """Return a cell's zero-based flat index within its role."""
        return F.expr(
            f"(t_index * {len(self.statuses)}L + s_index) * {len(self.fields)} + f_index"
        )

    def expand(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per combination of tracker, status and field."""
        return self.fields.expand(self.statuses.expand(self.trackers.expand(df)))


def _build_axis_member(
    enum_row: dict[str, Any], prefix: str, label_column: str
) -> dict[str, Any]:
    return {
        f"{prefix}_id": enum_row["id"],
        f"{prefix}_pos": enum_row["position"],
        f"{prefix}_name": enum_row["name"],
        label_column: enum_row["label"],
    }


def _add_indexes(
    members: Iterable[dict[str, Any]], index_column: str
) -> list[dict[str, Any]]:
    return [{**member, index_column: index} for index, member in enumerate(members)]
