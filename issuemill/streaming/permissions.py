"""Incrementally update the permission summaries as workflow rules arrive."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.operators.permissions import (
    FORM_KEYS,
    ROLE_TRACKER_FIELD_KEYS,
    SUMMARY_LABELS,
    permission_rules,
    winning_rule,
)
from issuemill.plans.permissions import load_permissions
from issuemill.sources.scratch import materialize
from issuemill.sources.store import TableStore
from issuemill.sources.tables import Source, open_tables
from issuemill.streaming.batches import append_once, process_available

RULES_TABLE = "permission_rules"
SUMMARY_TABLE = "permission_summary"


def stream_permission_summary(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each role's most permissive rule across all, open and closed statuses.

    The summary is initialized with no workflow rules. Each batch recomputes the affected rows from
    all rules received so far, so conflicts are resolved by precedence, not arrival order.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    rules_stream = permission_rules(tables.stream("workflows", store, files_per_batch))
    store.create(RULES_TABLE, rules_stream.schema)
    settings = dataclasses.replace(
        load_permissions(tables), rules=store.read(RULES_TABLE)
    )
    if not store.exists(SUMMARY_TABLE):
        store.replace_table(
            SUMMARY_TABLE, settings.summarize_scopes().drop(*SUMMARY_LABELS)
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        rules = batch_df.groupBy(*FORM_KEYS, "field_key").agg(
            winning_rule().alias("rule")
        )
        rules = materialize(rules, spark)
        append_once(store, {RULES_TABLE: rules}, batch_id)
        role_ids = rules.select("r_id").distinct()
        role_settings = dataclasses.replace(
            settings,
            access_roles=settings.access_roles.join(
                role_ids, F.expr("id = r_id"), "left_semi"
            ),
            rules=store.read(RULES_TABLE).join(role_ids, "r_id", "left_semi"),
        )
        affected_df = settings.layout.fields.describe(rules, "field_key")
        keys = list(ROLE_TRACKER_FIELD_KEYS)
        summary = role_settings.summarize_scopes().join(
            affected_df.select(keys).distinct(), keys
        )
        store.upsert(SUMMARY_TABLE, summary.drop(*SUMMARY_LABELS), keys, mark=batch_id)

    process_available(rules_stream, store, SUMMARY_TABLE, apply_batch)
    return store.read(SUMMARY_TABLE)
