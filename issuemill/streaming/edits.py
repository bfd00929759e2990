"""Streaming jobs over the issue edit feed.

Late or duplicate edits can arrive after any delay, so these jobs set no watermark and never drop
late data. Their state grows with the feed; on a cluster, use Spark's RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.operators.edits import (
    validate_edits,
    latest_edits,
    reject_unknown_issues,
)
from issuemill.operators.fields import load_fields
from issuemill.sources.schemas import SCHEMAS
from issuemill.sources.scratch import materialize
from issuemill.sources.store import TableStore
from issuemill.sources.tables import Source, open_tables
from issuemill.streaming.batches import append_once, process_available

LATEST_TABLE = "latest_edits"
ISSUE_HOURS_TABLE = "issue_edit_counts"
PROJECT_HOURS_TABLE = "project_edit_counts"
ACCEPTED_TABLE = "accepted_edits"
QUARANTINE_TABLE = "rejected_edits"

LATE_AFTER = "INTERVAL 3600 SECONDS"


def stream_latest_edits(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest edit per issue and field. An older edit never overwrites a newer one."""
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    latest_df = latest_edits(tables.stream("issue_edits", store, files_per_batch))
    store.create(LATEST_TABLE, latest_df.schema)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.upsert(LATEST_TABLE, batch_df, ["issue_id", "field_name"], mark=batch_id)

    process_available(latest_df, store, LATEST_TABLE, apply_batch, "update")
    return store.read(LATEST_TABLE)


def stream_edit_counts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count edits per project and hour, correcting past hours when late edits arrive.

    Streaming aggregations cannot count distinct issues, so the state holds counts per issue and
    hour. Each batch then re-aggregates those counts for the affected project hours.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    issue_projects = tables["issues"].selectExpr("id AS issue_id", "project_id")
    # Truncate with interval arithmetic so the result is independent of the session time zone.
    day_start = "CAST(to_date(edited_on) AS timestamp_ntz)"
    issue_counts = (
        tables.stream("issue_edits", store, files_per_batch)
        .selectExpr(
            "id",
            "issue_id",
            f"{day_start} + make_dt_interval(0, hour(edited_on)) AS hour_start",
            f"received_on - edited_on > {LATE_AFTER} AS is_late",
        )
        .dropDuplicates(["id"])
        .groupBy("issue_id", "hour_start")
        .agg(
            F.expr("count(*) AS edit_count"), F.expr("count_if(is_late) AS late_count")
        )
    )
    store.create(
        ISSUE_HOURS_TABLE,
        "issue_id bigint, hour_start timestamp_ntz, edit_count bigint, late_count bigint, "
        "project_id bigint",
    )
    store.create(
        PROJECT_HOURS_TABLE,
        _aggregate_by_project_hour(store.read(ISSUE_HOURS_TABLE)).schema,
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df.join(issue_projects, "issue_id"), spark)
        store.upsert(
            ISSUE_HOURS_TABLE, updates, ["issue_id", "hour_start"], mark=batch_id
        )
        keys = ["project_id", "hour_start"]
        affected_df = store.read(
            ISSUE_HOURS_TABLE, keys=updates.select(*keys).distinct()
        )
        # This lower bound is only an optimization: it lets the scan skip files for earlier hours.
        min_hour = updates.selectExpr("min(hour_start)").scalar()
        pruned_df = affected_df.where(F.col("hour_start") >= min_hour)
        store.upsert(
            PROJECT_HOURS_TABLE,
            _aggregate_by_project_hour(pruned_df),
            keys,
            mark=batch_id,
        )

    process_available(issue_counts, store, PROJECT_HOURS_TABLE, apply_batch, "update")
    return store.read(PROJECT_HOURS_TABLE)


def stream_validate_edits(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate and write each edit exactly once, as accepted or quarantined with its verdict."""
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    fields = load_fields(tables["custom_fields"], "issue")
    store.create(ACCEPTED_TABLE, SCHEMAS["issue_edits"])
    store.create(QUARANTINE_TABLE, f"{SCHEMAS['issue_edits']}, verdict string")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE, so run the join in the job's session, where it is enabled.
        validated_df = materialize(validate_edits(batch_df, fields), spark)
        validated_df = reject_unknown_issues(validated_df, tables["issues"])
        outputs = {
            ACCEPTED_TABLE: validated_df.where("verdict = 'accepted'").drop("verdict"),
            QUARANTINE_TABLE: validated_df.where("verdict != 'accepted'"),
        }
        append_once(store, outputs, batch_id)

    deduplicated_df = tables.stream(
        "issue_edits", store, files_per_batch
    ).dropDuplicates(["id"])
    process_available(deduplicated_df, store, ACCEPTED_TABLE, apply_batch)
    rejected_df = store.read(QUARANTINE_TABLE).selectExpr(
        "id AS edit_id", "issue_id", "verdict"
    )
    return rejected_df.union(
        store.read(ACCEPTED_TABLE).selectExpr("id", "issue_id", "'accepted'")
    )


def _aggregate_by_project_hour(issue_counts: DataFrame) -> DataFrame:
    return issue_counts.groupBy("project_id", "hour_start").agg(
        F.expr("sum(edit_count) AS edit_count"),
        F.expr("count(*) AS issue_count"),
        F.expr("sum(late_count) AS late_count"),
    )
