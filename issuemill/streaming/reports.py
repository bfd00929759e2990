"""Incrementally update the report inputs: lookup names and concatenated attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuemill.functions.text import normalize_text
from issuemill.operators.attributes import (
    TEXT_LIMIT,
    concat_leading_values,
    collect_leading_values,
)
from issuemill.operators.lookups import (
    join_optional_lookups,
    join_required_lookups_with_reasons,
)
from issuemill.plans.reports import ISSUE_NAMES, ISSUES
from issuemill.sources.store import TableStore
from issuemill.sources.tables import Source, open_tables
from issuemill.streaming.batches import append_once, is_batch_applied, process_available

NAMES_TABLE = "issue_names"
NAMES_QUARANTINE = "issue_names_quarantine"
CELLS_TABLE = "attribute_cells"

_CELL = ["owner_type", "owner_id", "field_id"]


def stream_issue_names(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich issues with the report's eight names; quarantine those that fail a required lookup."""
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    lookups = ISSUES.lookups(tables)

    def route(issues: DataFrame) -> dict[str, DataFrame]:
        joined_df = join_required_lookups_with_reasons(issues, lookups)
        enriched_df = join_optional_lookups(
            joined_df.where("size(reasons) = 0"), lookups
        )
        return {
            NAMES_TABLE: enriched_df.select("id", *ISSUE_NAMES),
            NAMES_QUARANTINE: joined_df.where("size(reasons) > 0").select(
                *issues.columns, "reasons"
            ),
        }

    issues = tables.stream("issues", store, files_per_batch)
    for table, output_df in route(issues).items():
        store.create(table, output_df.schema)
    process_available(
        issues,
        store,
        NAMES_TABLE,
        lambda df, batch_id: append_once(store, route(df), batch_id),
    )
    return store.read(NAMES_TABLE)


def stream_attribute_cells(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each cell's concatenated text and row count as values arrive in any order.

    Each cell stores only the leading values that can appear in its truncated text. These are enough
    to merge later rows exactly, so the state stays bounded even for the largest cell.
    """
    store = TableStore(spark, target)
    values_stream = (
        open_tables(spark, source)
        .stream("custom_values", store, files_per_batch)
        .select(
            normalize_text("customized_type"),
            "customized_id",
            "custom_field_id",
            "value",
        )
        .toDF(*_CELL, "value")
    )
    store.create(
        CELLS_TABLE,
        "owner_type string, owner_id bigint, field_id bigint, row_count bigint, "
        "leading array<string>, cell string",
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(store, CELLS_TABLE, batch_id):
            store.upsert(
                CELLS_TABLE, _merge_cells(batch_df, store), _CELL, mark=batch_id
            )

    process_available(values_stream, store, CELLS_TABLE, apply_batch)
    return store.read(CELLS_TABLE).drop("leading")


def _merge_cells(values: DataFrame, store: TableStore) -> DataFrame:
    """Merge new values with the stored state and return the updated cells."""
    counts = values.groupBy(*_CELL).count()
    existing_df = store.read(CELLS_TABLE, keys=counts.select(*_CELL)).selectExpr(
        *_CELL, "row_count", "leading AS earlier"
    )
    merged = f"slice(sort_array(concat(leading, coalesce(earlier, array()))), 1, {TEXT_LIMIT + 1})"
    return (
        collect_leading_values(values, _CELL)
        .join(counts, _CELL)
        .join(existing_df, _CELL, "left")
        .selectExpr(
            *_CELL,
            "count + coalesce(row_count, 0) AS row_count",
            f"{merged} AS leading",
        )
        .withColumn("cell", concat_leading_values())
    )
