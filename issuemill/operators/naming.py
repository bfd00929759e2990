"""Generate sanitized, deduplicated and sortable names for table rows and report columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.functions.codes import decode_codes
from issuemill.functions.identifiers import (
    needs_suffix,
    safe_identifier,
    replace_invalid_chars,
)
from issuemill.functions.text import LABEL_WIDTH, sort_label
from issuemill.operators.attributes import PARSERS, TYPED_COLUMNS
from issuemill.operators.fields import CustomField
from issuemill.operators.groups import with_group_totals
from issuemill.sources.scratch import materialize
from issuemill.sources.small_tables import collect_configuration


@dataclass(frozen=True)
class AttributeColumn:
    """The report columns for a custom field. A reference field has two: id and label."""

    field: CustomField
    stem: str

    @property
    def name(self) -> str:
        """The name of the value column."""
        return f"{self.stem}_id" if self.field.is_reference else self.stem

    @property
    def label(self) -> str | None:
        """The column that holds the user or version name, or None for a non-reference field."""
        return self.stem if self.field.is_reference else None

    @property
    def names(self) -> list[str]:
        """The names of the field's one or two output columns."""
        return [self.name, self.stem] if self.field.is_reference else [self.name]

    @property
    def cell_column(self) -> str:
        """The source column of the value in a typed cell."""
        return PARSERS[self.field.format][1] if self.field.is_typed else "text_value"

    @property
    def type(self) -> str:
        """The SQL type of the value column."""
        if not self.field.is_typed:
            return "string"
        return "int" if self.field.format == "bool" else TYPED_COLUMNS[self.cell_column]


def name_attribute_columns(
    fields: Sequence[CustomField], reserved: Iterable[str]
) -> list[AttributeColumn]:
    """Assign column names in field order, appending the field id until unique (ignoring case)."""
    used_names = {name.lower() for name in reserved}
    columns = []
    for field in fields:
        column = AttributeColumn(field, field.stem)
        while any(name.lower() in used_names for name in column.names):
            column = AttributeColumn(
                field, column.stem + str(field.id).replace("-", "_")
            )
        used_names.update(name.lower() for name in column.names)
        columns.append(column)
    return columns


def sanitize_names(df: DataFrame, name_col: str, suffix_col: str) -> DataFrame:
    """Add a sanitized ``identifier`` for each name, and a ``suffixed`` flag for suffixed ones."""
    identifier = safe_identifier(name_col, F.col(suffix_col).cast("string"))
    return df.withColumns(
        {"identifier": identifier, "suffixed": needs_suffix(name_col)}
    )


def dedupe_names(
    df: DataFrame, name_col: str, reserved: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate sanitized names, returning ``id, stem, identifier, clashes``.

    Names are compared case-insensitively. The lowest id keeps its name unless it is reserved, and
    all other rows get their id appended. A suffixed name can collide with another row's name; such
    rows are flagged in ``clashes`` and not renamed again.
    """
    id_text = F.expr("CAST(id AS string)")
    stems = df.select("id", safe_identifier(name_col, id_text).alias("stem"))
    stems = with_group_totals(
        stems.withColumn("folded", F.lower("stem")),
        ["folded"],
        "id",
        first_id=(F.min, "id"),
    )
    keeps_stem = F.expr("id = first_id") & ~F.col("folded").isin(
        [n.lower() for n in reserved]
    )
    identifier = F.concat(
        "stem", F.when(keeps_stem, "").otherwise(replace_invalid_chars(id_text))
    )
    named_df = materialize(stems.select("id", "stem", identifier.alias("identifier")))
    return with_group_totals(
        named_df.withColumn("folded", F.lower("identifier")),
        ["folded"],
        "id",
        uses=(F.sum, F.lit(1)),
    ).selectExpr("id", "stem", "identifier", "uses > 1 AS clashes")


def with_sort_labels(df: DataFrame) -> DataFrame:
    """Build sort labels from ``kind, position, id, name`` and count the rows ``sharing`` each one.

    ``wide_label`` pads to the longest number within each kind, so numbers are never truncated.
    """
    lengths = "length(CAST(position AS string)), length(CAST(id AS string))"
    widths = df.groupBy("kind").agg(
        F.expr(f"max(greatest({lengths}, {LABEL_WIDTH})) AS width")
    )
    width_rows = collect_configuration(widths, "kinds of label", ["kind"])
    width = decode_codes("kind", {row["kind"]: row["width"] for row in width_rows})
    label_cols = ("position", "id", "name")
    labelled_df = df.withColumn("label", sort_label(*label_cols))
    return (
        with_group_totals(
            labelled_df, ["kind", "label"], "id", sharing=(F.sum, F.lit(1))
        )
        .withColumn("wide_label", sort_label(*label_cols, width))
        .select("kind", "id", "label", "wide_label", "sharing")
    )
