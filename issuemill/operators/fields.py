"""Catalog of built-in issue fields and administrator-defined custom fields."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.identifiers import safe_identifier
from issuemill.functions.literals import is_in, literal_array
from issuemill.functions.text import normalize_text
from issuemill.sources.small_tables import collect_configuration, create_literal_df

# Maps each custom field type to its owner entity type. Keys and values are normalized.
OWNER_TYPES = {
    "issuecustomfield": "issue",
    "projectcustomfield": "project",
    "versioncustomfield": "version",
    "usercustomfield": "principal",
    "groupcustomfield": "principal",
}

REFERENCE_FORMATS = ("user", "version")
TYPED_FORMATS = ("bool", "date", "float", "int", *REFERENCE_FORMATS)

# Custom fields are shown after the built-in ones.
CUSTOM_POSITION_OFFSET = 20


class StandardField(NamedTuple):
    """A built-in issue field. A tracker disables it by setting its bit in ``fields_bits``."""

    id: int
    name: str
    is_required: int
    disable_bit: int

    @property
    def column(self) -> str:
        """The name of the ``issues`` column that stores this field."""
        return "parent_id" if self.name == "parent_issue_id" else self.name


# The tracker's built-in issue fields. The id is also the display position.
STANDARD_FIELDS = (
    StandardField(1, "project_id", 1, 0),
    StandardField(2, "tracker_id", 1, 0),
    StandardField(3, "subject", 1, 0),
    StandardField(4, "description", 0, 0),
    StandardField(5, "priority_id", 1, 0),
    StandardField(6, "is_private", 1, 0),
    StandardField(7, "assigned_to_id", 0, 1),
    StandardField(8, "category_id", 0, 2),
    StandardField(9, "fixed_version_id", 0, 4),
    StandardField(10, "parent_issue_id", 0, 8),
    StandardField(11, "start_date", 0, 16),
    StandardField(12, "due_date", 0, 32),
    StandardField(13, "estimated_hours", 0, 64),
    StandardField(14, "done_ratio", 0, 128),
)


@dataclass(frozen=True)
class CustomField:
    """A ``custom_fields`` row with normalized type and format, and a sanitized name in ``stem``."""

    id: int
    type: str
    stem: str
    format: str
    multiple: bool
    is_required: bool
    tracker_ids: list[int]

    @property
    def owner_type(self) -> str | None:
        """The normalized ``customized_type`` of the field's values; None if no report covers it."""
        return OWNER_TYPES.get(self.type)

    @property
    def is_typed(self) -> bool:
        """Whether the field holds a single parsed value rather than concatenated text."""
        return not self.multiple and self.format in TYPED_FORMATS

    @property
    def is_reference(self) -> bool:
        """Whether the field holds a single user or version id."""
        return not self.multiple and self.format in REFERENCE_FORMATS

    @property
    def is_numeric(self) -> bool:
        """Whether the field holds a single number that can be summed."""
        return not self.multiple and self.format in ("int", "float")

    @property
    def is_single_choice(self) -> bool:
        """Whether the field is a single-select list."""
        return not self.multiple and self.format == "list"


def select_attributes(custom_fields: DataFrame, *owner_types: str) -> DataFrame:
    """Filter custom field definitions to the given owner types."""
    field_types = [name for name, owner in OWNER_TYPES.items() if owner in owner_types]
    return custom_fields.where(normalize_text("type").isin(field_types))


def load_fields(
    custom_fields: DataFrame, owner_type: str | None = None
) -> list[CustomField]:
    """Collect custom fields in id order, optionally filtered by owner type."""
    if owner_type:
        custom_fields = select_attributes(custom_fields, owner_type)
    definitions = custom_fields.select(
        "id",
        normalize_text("type").alias("type"),
        safe_identifier("name", F.expr("CAST(id AS string)")).alias("stem"),
        normalize_text("field_format").alias("format"),
        F.expr("multiple != 0 AS multiple"),
        F.expr("is_required = 1 AS is_required"),
        F.expr("array_compact(coalesce(tracker_ids, array())) AS tracker_ids"),
    )
    return [
        CustomField(**row)
        for row in collect_configuration(definitions, "fields", ["id"])
    ]


def is_field(fields: Iterable[CustomField], column: str = "field_id") -> Column:
    """Return whether ``column`` matches the id of any of the given fields."""
    return is_in(column, (field.id for field in fields))


def with_tracker_fields(issues: DataFrame, fields: Iterable[CustomField]) -> DataFrame:
    """Explode each issue into one row per field enabled for its tracker, adding ``field_id``."""
    field_trackers = literal_array(
        ({"field_id": field.id, "tracker_ids": field.tracker_ids} for field in fields),
        "struct<field_id bigint, tracker_ids array<bigint>>",
    )
    return (
        issues.select("*", F.inline(field_trackers))
        .where("array_contains(tracker_ids, tracker_id)")
        .drop("tracker_ids")
    )


def build_standard_fields(spark: SparkSession) -> DataFrame:
    """Return the built-in fields as a DataFrame."""
    return create_literal_df(
        spark,
        ({**field._asdict(), "position": field.id} for field in STANDARD_FIELDS),
        "id bigint, name string, is_required int, position int, disable_bit int",
    )


def build_field_catalog(
    standard_fields: DataFrame, custom_fields: DataFrame
) -> DataFrame:
    """Union built-in and custom issue fields. Their ids overlap, so the key is ``f_type, f_id``.

    Workflows and edits reference a field by ``field_key``: its name if built in, otherwise its id.
    """
    standard_df = standard_fields.selectExpr(
        "'standard' AS f_type",
        "id AS f_id",
        "position AS f_pos",
        "name AS f_name",
        "is_required",
        "disable_bit",
        "name AS field_key",
        "1 AS visible",
    )
    custom_df = select_attributes(custom_fields, "issue").selectExpr(
        "'custom' AS f_type",
        "id AS f_id",
        f"try_add(position, {CUSTOM_POSITION_OFFSET}) AS f_pos",
        "name AS f_name",
        "is_required",
        "0 AS disable_bit",
        "CAST(id AS string) AS field_key",
        "visible",
        "tracker_ids",
    )
    return standard_df.unionByName(custom_df, allowMissingColumns=True)
