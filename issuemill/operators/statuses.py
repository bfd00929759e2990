"""Workflow status reachability and daily issue counts per status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuemill.functions.literals import is_in, literal_array
from issuemill.functions.text import normalize_text
from issuemill.operators.edits import new_status
from issuemill.operators.layout import MatrixLayout
from issuemill.session import task_count

# Breadth-first search from ``s_id`` over the edges in ``moves``, bounded by the number of statuses.
_REACHABILITY_SQL = """
    aggregate(
        sequence(0, {status_count}),
        (CAST(array() AS array<bigint>) AS seen,
         CAST(array(s_id) AS array<bigint>) AS frontier,
         CAST(NULL AS int) AS moves_to_close),
        (search, step) -> IF(size(search.frontier) = 0, search, (
            concat(search.seen, search.frontier) AS seen,
            array_except(
                filter(moves, move -> array_contains(search.frontier, move.origin)).destination,
                concat(search.seen, search.frontier)) AS frontier,
            coalesce(search.moves_to_close,
                     IF(arrays_overlap(search.frontier, closed), step, NULL)) AS moves_to_close)))
"""


def with_open_flag(issues: DataFrame, enumerations: DataFrame) -> DataFrame:
    """Add ``is_open``: whether the issue's status exists and is marked as not closed."""
    open_statuses = enumerations.where("is_closed = 0").selectExpr("id AS _open_status")
    return (
        issues.join(open_statuses, F.expr("status_id = _open_status"), "left")
        .withColumn("is_open", F.isnotnull("_open_status"))
        .drop("_open_status")
    )


def compute_status_reachability(
    roles: DataFrame, workflows: DataFrame, layout: MatrixLayout
) -> DataFrame:
    """Compute the number of reachable statuses and the shortest path length to a closed status.

    Returns one row per role, tracker and open status. Each role and tracker pair has its own
    transition graph, bounded in size by the number of statuses, so the search runs within a row
    after a single shuffle.
    """
    status_ids = [status["s_id"] for status in layout.statuses]
    transitions = (
        workflows.where(normalize_text("type") == "workflowtransition")
        .withColumnsRenamed({"old_status_id": "origin", "new_status_id": "destination"})
        .where(is_in("origin", status_ids) & is_in("destination", status_ids))
        .groupBy("role_id", F.expr("tracker_id AS t_id"))
        .agg(F.expr("collect_set((origin, destination)) AS moves"))
    )
    partitioned_roles = roles.repartition(
        task_count(roles.sparkSession), "id"
    ).selectExpr("id AS role_id")
    graphs = (
        layout.trackers.expand(partitioned_roles)
        .join(transitions, ["role_id", "t_id"], "left")
        .withColumn("moves", F.expr("coalesce(moves, array())"))
    )
    closed_ids = (
        status["s_id"] for status in layout.statuses if status["s_closed"] == 1
    )
    return (
        layout.statuses.expand(graphs)
        .where("s_closed = 0")
        .withColumn("closed", literal_array(closed_ids, "bigint"))
        .withColumn(
            "found", F.expr(_REACHABILITY_SQL.format(status_count=len(layout.statuses)))
        )
        .selectExpr(
            "role_id",
            "t_id AS tracker_id",
            "s_id AS status_id",
            "size(found.seen) - 1 AS reachable_count",
            "found.moves_to_close",
        )
    )


def compute_daily_status_counts(issues: DataFrame, edits: DataFrame) -> DataFrame:
    """``day, project_id, status_id, issue_count`` at the end of each day that the feed spans.

    Issues are never repeated per day. Each adds one to a status when it enters and takes one away
    when it leaves, and only the running counts are carried over the days without a change.
    """
    min_date, max_date = edits.selectExpr(
        "to_date(min(edited_on))", "to_date(max(edited_on))"
    ).first()
    first_day = F.lit(min_date).cast("date")
    last_day = F.lit(max_date).cast("date")
    # Both windows below have at most one row per day in each partition.
    deltas = (
        edits.withColumn("entered", new_status())
        .where("entered IS NOT NULL")
        .groupBy(F.expr("issue_id AS id"), F.expr("to_date(edited_on) AS day"))
        .agg(F.max_by("entered", F.struct("edited_on", "id")).alias("entered"))
        .withColumn(
            "previous", F.lag("entered").over(Window.partitionBy("id").orderBy("day"))
        )
        .join(issues, "id")
        .selectExpr(
            "day",
            "project_id",
            "stack(2, entered, 1, coalesce(previous, status_id), -1) AS (status_id, change)",
        )
    )
    initial_counts = issues.select(first_day, "project_id", "status_id", F.lit(1))
    status_window = Window.partitionBy("project_id", "status_id").orderBy("day")
    valid_until = F.coalesce(F.date_sub(F.lead("day").over(status_window), 1), last_day)
    return (
        deltas.union(initial_counts)
        .groupBy("day", "project_id", "status_id")
        .agg(F.expr("sum(change) AS change"))
        .withColumns(
            {"issue_count": F.sum("change").over(status_window), "until": valid_until}
        )
        .where("issue_count > 0")
        .withColumn("day", F.explode(F.sequence("day", "until")))
        .select("day", "project_id", "status_id", "issue_count")
    )
