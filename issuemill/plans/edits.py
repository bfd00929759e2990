"""Apply the edit feed to the extracted tables and refresh the report built from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.text import normalize_text
from issuemill.operators.denormalize import build_attribute_list
from issuemill.operators.edits import (
    EDITABLE_COLUMNS,
    apply_column_edits,
    apply_value_edits,
    validate_edits,
    reject_unknown_issues,
    build_value_history,
)
from issuemill.operators.fields import load_fields
from issuemill.operators.naming import AttributeColumn
from issuemill.plans.reports import ISSUE_NAMES, ISSUES
from issuemill.sources.scratch import (
    materialize,
    materialize_all,
    materialize_and_measure,
    scratch_scope,
)
from issuemill.sources.store import TableStore
from issuemill.sources.tables import DataFrameTables, Source, Tables, open_tables
from issuemill.sources.targets import open_target


def merge_issue_edits(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``issues`` with the latest valid edit applied to each column.

    Rejected column edits are written to ``issue_edits_quarantine`` with a reason.
    """
    tables = open_tables(spark, source)
    issues = tables.scan_table("issues")
    edits = tables["issue_edits"].where(
        normalize_text("field_name").isin(*EDITABLE_COLUMNS)
    )
    rejected = (
        reject_unknown_issues(validate_edits(edits, fields=()), issues)
        .where("verdict != 'accepted'")
        .withColumnRenamed("verdict", "reason")
        .dropDuplicates(["id"])
    )
    written = open_target(spark, target).replace_tables(
        {
            "issue_edits_quarantine": rejected,
            "issues": apply_column_edits(issues, edits),
        }
    )
    editable_columns = (column.name for column in EDITABLE_COLUMNS.values())
    return written["issues"].select("id", *editable_columns, "updated_on")


def merge_value_edits(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``custom_values`` with each edited field overwritten or cleared by its latest edit."""
    tables = open_tables(spark, source)
    merged = apply_value_edits(
        tables.scan_table("custom_values"),
        tables["issue_edits"],
        tables["issues"],
        load_fields(tables["custom_fields"], "issue"),
    )
    return open_target(spark, target).replace_table("custom_values", merged)


def field_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``field_history`` with the validity period of each edited field value (SCD Type 2)."""
    history = build_value_history(open_tables(spark, source)["issue_edits"])
    return open_target(spark, target).replace_table("field_history", history)


def refresh_issues_report_incremental(
    spark: SparkSession, source: Source, target: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Refresh ``_issues`` incrementally, upserting only the rows of edited issues.

    Pending edits are split into ``batches`` ranges of ``received_on``. The end of each range is
    committed with its rows as a watermark, from which the next run or a restart resumes. The
    table is fully rebuilt only if it is missing or field changes have altered its schema.
    """
    if batches < 1:
        raise ValueError("at least one batch is needed")
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    columns = ISSUES.columns(tables, load_fields(tables["custom_fields"]))
    initial_report = ISSUES.build(tables, columns)
    if (
        not store.exists(ISSUES.table)
        or store.read(ISSUES.table).dtypes != initial_report.dtypes
    ):
        store.replace_table(ISSUES.table, initial_report)

    with scratch_scope(spark):
        _apply_pending_edits(tables, store, columns, batches)
    attributes = build_attribute_list(columns).alias("attributes")
    return store.read(ISSUES.table).select("id", *ISSUE_NAMES, attributes)


def _apply_pending_edits(
    tables: Tables, store: TableStore, columns: Sequence[AttributeColumn], batches: int
) -> None:
    """Apply edits received at or after the watermark, unless all have already been processed.

    More edits may arrive in the watermark's second, so that second's edit count is stored with it.
    """
    watermark, processed_count = store.version(ISSUES.table).mark or (datetime.min, 0)
    pending, metrics = materialize_and_measure(
        tables["issue_edits"]
        .where(f"received_on >= TIMESTAMP_NTZ '{watermark}'")
        .select("issue_id", "received_on"),
        count="count(*)",
        first="string(min(received_on))",
        last="string(max(received_on))",
    )
    if metrics["count"] in (0, processed_count):
        return
    filtered = _filter_tables_by_issue_ids(
        tables, materialize(pending.selectExpr("issue_id AS id").distinct())
    )
    materialized = dict(zip(filtered, materialize_all(*filtered.values()), strict=True))
    staged_tables = DataFrameTables(tables.spark, materialized, tables)

    min_ts = datetime.fromisoformat(metrics["first"])
    max_ts = datetime.fromisoformat(metrics["last"])
    for batch_id in range(batches):
        start, end = (
            min_ts + (max_ts - min_ts) * step / batches
            for step in (batch_id, batch_id + 1)
        )
        range_filter = (
            f"received_on BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        )
        batch = pending.where(
            range_filter
            if min_ts < max_ts
            else f"pmod(issue_id, {batches}) = {batch_id}"
        )
        edited_ids = materialize(batch.selectExpr("issue_id AS id").distinct())
        is_last_batch = batch_id == batches - 1
        processed_count = (
            pending.where(f"received_on = TIMESTAMP_NTZ '{end}'").count()
            if is_last_batch
            else 0
        )
        report_rows = _rebuild_report_rows(staged_tables, columns, edited_ids, end)
        store.upsert(
            ISSUES.table,
            report_rows,
            ["id"],
            delete=edited_ids,
            mark=[str(end), processed_count],
        )


def _filter_tables_by_issue_ids(tables: Tables, ids: DataFrame) -> dict[str, DataFrame]:
    """Filter ``issues``, ``custom_values`` and ``issue_edits`` to the given issue ids."""
    edited_ids = ids.toDF("edited_id")
    join_inputs = {
        "issues": (tables.scan_table("issues"), "id"),
        "custom_values": (tables["custom_values"], "customized_id"),
        "issue_edits": (tables["issue_edits"], "issue_id"),
    }
    return {
        name: df.join(edited_ids, F.expr(f"{join_key} = edited_id"), "left_semi")
        for name, (df, join_key) in join_inputs.items()
    }


def _rebuild_report_rows(
    tables: Tables,
    columns: Sequence[AttributeColumn],
    edited_ids: DataFrame,
    end: datetime,
) -> DataFrame:
    """Rebuild the issues' report rows, replaying all edits up to ``end`` to order late arrivals."""
    issues, values, edits = _filter_tables_by_issue_ids(tables, edited_ids).values()
    history = edits.where(f"received_on <= TIMESTAMP_NTZ '{end}'")
    fields = [column.field for column in columns]
    issues, values = materialize_all(
        apply_column_edits(issues, history),
        apply_value_edits(values, history, issues, fields),
    )
    updated_tables = DataFrameTables(
        tables.spark, {"issues": issues, "custom_values": values}, tables
    )
    return ISSUES.build(updated_tables, columns)
