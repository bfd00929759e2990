"""Derive status transitions, time in status and reopenings from the edit feed.

Edits can be heavily skewed toward one issue, so all timelines use :class:`OrderedGroups`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.codes import first_match
from issuemill.functions.literals import is_in
from issuemill.functions.parsing import parse_long
from issuemill.functions.text import normalize_text
from issuemill.operators.edits import (
    normalize_field_names,
    is_valid_column_edit,
    new_status,
)
from issuemill.operators.groups import OrderedGroups
from issuemill.sources.scratch import materialize, materialize_all
from issuemill.sources.small_tables import collect_configuration

STATUS_PERIOD_KEYS = ["project_id", "tracker_id", "status_id"]
_TRANSITION_KEYS = ["role_id", "tracker_id", "old_status_id", "new_status_id"]


def get_status_transitions(issues: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each valid status edit with the status and assignee from before it was saved.

    Redelivered edits are not deduplicated.
    """
    timeline = (
        normalize_field_names(edits.where(is_valid_column_edit()))
        .where("field_name IN ('status_id', 'assigned_to_id')")
        .withColumn("value", parse_long("new_value"))
        .drop("new_value", "received_on")
        # Split each status edit into a read row and a write row (``acts``). Reads sort first, so
        # all edits saved together see the state from before that save.
        .withColumn("acts", F.expr("explode(array(false, true))"))
        .where("acts OR field_name = 'status_id'")
    )
    latest_value_aggs = {
        name: (
            F.max,
            F.expr(
                f"IF(acts AND field_name = '{field}', (edited_on, id, value), NULL)"
            ),
        )
        for name, field in (("status", "status_id"), ("assignee", "assigned_to_id"))
    }
    issue_columns = (
        "id AS issue_id",
        "tracker_id",
        "status_id",
        "assigned_to_id",
        "author_id",
    )
    return (
        OrderedGroups.of(timeline, ["issue_id"], ["edited_on", "acts", "id"])
        .before(**latest_value_aggs)
        .rows()
        .where("NOT acts")
        .join(issues.selectExpr(*issue_columns), "issue_id")
        .selectExpr(
            *("id AS edit_id", "issue_id", "user_id", "role_id", "tracker_id"),
            "coalesce(status.value, status_id) AS old_status_id",
            "value AS new_status_id",
            "IF(assignee IS NULL, assigned_to_id, assignee.value) AS assignee_id",
            "author_id",
        )
    )


def find_forbidden_transitions(
    transitions: DataFrame, workflows: DataFrame
) -> DataFrame:
    """Return the distinct transitions that no workflow rule allows, each with a ``reason``.

    ``transitions`` is the output of :func:`get_status_transitions`.
    """
    allowed = materialize(
        workflows.where(normalize_text("type") == "workflowtransition")
        .groupBy(*_TRANSITION_KEYS)
        .agg(
            F.expr("count_if(author = 0 AND assignee = 0) > 0 AS for_anyone"),
            F.expr("bool_or(author = 1) AS for_author"),
            F.expr("bool_or(assignee = 1) AS for_assignee"),
        )
    )
    reason = """CASE WHEN for_anyone IS NULL THEN 'no_transition'
        WHEN for_anyone OR for_author AND user_id = author_id THEN NULL
        WHEN for_assignee AND user_id = assignee_id THEN NULL
        ELSE 'wrong_person' END"""
    return (
        transitions.where("role_id IS NOT NULL AND old_status_id != new_status_id")
        .join(allowed, _TRANSITION_KEYS, "left")
        .selectExpr(*transitions.drop("author_id").columns, f"{reason} AS reason")
        .where("reason IS NOT NULL")
        .distinct()
    )


def compute_status_periods(issues: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per period an issue spent in a status within the feed's time range.

    ``seconds`` is the duration, and ``finished`` is whether the issue left the status.
    """
    time_range = edits.selectExpr(
        "string(min(edited_on))", "string(max(edited_on))"
    ).first()
    feed_start, feed_end = (
        F.lit(timestamp).cast("timestamp_ntz") for timestamp in time_range
    )
    snapshot = issues.selectExpr("id AS issue_id", *STATUS_PERIOD_KEYS).where(
        feed_start.isNotNull()
    )
    status_edits = materialize(
        edits.select("issue_id", "id", "edited_on", new_status().alias("entered"))
        .where("entered IS NOT NULL")
        .join(snapshot, "issue_id")
    )
    changes = materialize(
        OrderedGroups.of(status_edits, ["issue_id"], ["edited_on", "id"])
        .before(previous=(F.max, F.struct("edited_on", "id", "entered")))
        .where("NOT entered <=> coalesce(previous.entered, status_id)")
        .after(left_on=(F.min, "edited_on"))
        .rows()
    )
    first_changes = changes.groupBy("issue_id").agg(F.expr("min(edited_on) AS left_on"))

    def to_periods(df: DataFrame, start: Column) -> DataFrame:
        seconds = (
            (F.coalesce("left_on", feed_end) - start).cast("bigint").alias("seconds")
        )
        finished = F.isnotnull("left_on").alias("finished")
        return df.select("issue_id", *STATUS_PERIOD_KEYS, seconds, finished)

    later_periods = to_periods(
        changes.withColumn("status_id", F.col("entered")), F.col("edited_on")
    )
    return to_periods(
        snapshot.join(first_changes, "issue_id", "left"), feed_start
    ).union(later_periods)


def count_reopenings(
    issues: DataFrame, edits: DataFrame, enumerations: DataFrame
) -> DataFrame:
    """Count the issues that were ever closed and those that were reopened, per project and tracker.

    Statuses marked neither open nor closed are ignored. An open issue with a ``closed_on`` counts
    as reopened before the start of the feed.
    """
    statuses = collect_configuration(
        enumerations.select("id", "is_closed"), "enumerations", ["id"]
    )

    def is_closed(column: str) -> Column:
        return first_match(
            (
                is_in(
                    column, (row["id"] for row in statuses if row["is_closed"] == flag)
                ),
                flag,
            )
            for flag in (True, False)
        )

    status_edits = materialize(
        edits.withColumn("entered", new_status())
        .select("issue_id", "edited_on", "id", is_closed("entered").alias("closes"))
        .where("closes IS NOT NULL")
    )
    histories = (
        OrderedGroups.of(status_edits, ["issue_id"], ["edited_on", "id"])
        .before(previous=(F.max, F.struct("edited_on", "id", "closes")))
        .rows()
        .groupBy("issue_id")
        .agg(
            F.expr("bool_or(closes) AS closed_in_feed"),
            F.expr("bool_or(previous IS NULL AND NOT closes) AS opens_first"),
            F.expr("count_if(previous.closes AND NOT closes) AS later"),
        )
    )
    return (
        issues.join(histories, F.expr("id = issue_id"), "left")
        .withColumn("was_closed", is_closed("status_id"))
        .withColumn("earlier", F.expr("NOT was_closed AND closed_on IS NOT NULL"))
        .withColumn(
            "times", F.expr("coalesce(later, 0) + IF(was_closed AND opens_first, 1, 0)")
        )
        .groupBy("project_id", "tracker_id")
        .agg(
            F.expr("count(*) AS issue_count"),
            F.expr(
                "count_if(was_closed OR closed_in_feed OR closed_on IS NOT NULL)"
            ).alias("ever_closed_count"),
            F.expr("count_if(earlier) AS earlier_count"),
            F.expr("count_if(earlier OR times > 0) AS reopened_count"),
            F.expr("sum(times) AS reopening_count"),
        )
        .withColumn("reopen_rate", F.try_divide("reopened_count", "ever_closed_count"))
    )


def summarize_status_periods(periods: DataFrame) -> DataFrame:
    """Compute period counts, total time and exact percentiles per project, tracker and status.

    Percentiles use cumulative counts over the distinct durations, so no group is collected.
    """
    keyed = periods.withColumn("place", F.struct(*STATUS_PERIOD_KEYS))
    totals, duration_counts = materialize_all(
        keyed.groupBy("place").agg(
            F.expr("count(*) AS stay_count"),
            F.expr("count(DISTINCT issue_id) AS issue_count"),
            F.expr("count_if(finished) AS finished_count"),
            F.expr("sum(seconds) AS total_seconds"),
        ),
        keyed.where("finished").groupBy("place", "seconds").count(),
    )

    def percentile(percent: int) -> Column:
        meets_threshold = (
            f"100 * (coalesce(shorter, 0) + count) >= {percent} * finished_count"
        )
        return F.expr(f"min(IF({meets_threshold}, seconds, NULL))")

    percentiles = (
        OrderedGroups.of(duration_counts, ["place"], ["seconds"])
        .before(shorter=(F.sum, "count"))
        .rows()
        .join(totals, "place")
        .groupBy("place")
        .agg(
            percentile(50).alias("median_seconds"), percentile(90).alias("p90_seconds")
        )
    )
    return totals.join(percentiles, "place", "left").selectExpr(
        "place.*", "* EXCEPT (place)"
    )
