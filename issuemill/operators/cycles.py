"""Detect and break parent-pointer cycles of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.operators.forest import HOPS_PER_PASS
from issuemill.sources.scratch import materialize_and_measure


def find_cycle_members(links: DataFrame) -> DataFrame:
    """Return one row per node that is part of a cycle.

    ``cycle_id`` is the cycle's lowest id and ``steps`` is the number of parent hops to reach it.
    Summing ``arrivals`` over a cycle gives the number of its members and their descendants.
    """
    walks = _walk_to_cycles(links)
    endpoint_counts = walks.groupBy(F.col("next_id").alias("id")).agg(
        F.count("*").alias("arrivals")
    )
    return endpoint_counts.join(
        walks.selectExpr("id", "lowest AS cycle_id", "steps"), "id"
    )


def describe_cycles(links: DataFrame) -> DataFrame:
    """Return ``cycle_id, cycle_length, members, nodes_below``, members in parent-pointer order."""
    sorted_members_sql = "sort_array(collect_list(struct(steps > 0, -steps, id)))"
    return (
        find_cycle_members(links)
        .groupBy("cycle_id")
        .agg(
            F.expr("CAST(count(*) AS int) AS cycle_length"),
            F.expr(f"{sorted_members_sql}.id AS members"),
            F.expr("sum(arrivals) - count(*) AS nodes_below"),
        )
    )


def find_links_to_remove(links: DataFrame) -> DataFrame:
    """Return ``id, parent_id, action`` for the fewest links to remove so every node is reachable.

    These are the links to missing parents (``orphan``) and the parent link of each cycle's lowest
    id (``cycle``).
    """
    children = links.select("id", "parent_id").where("parent_id IS NOT NULL")
    orphans = children.join(
        links.selectExpr("id AS parent_id"), "parent_id", "left_anti"
    )
    cycle_links = children.join(
        find_cycle_members(links).where("id = cycle_id"), "id", "left_semi"
    )
    return orphans.selectExpr("id", "parent_id", "'orphan' AS action").union(
        cycle_links.selectExpr("id", "parent_id", "'cycle' AS action")
    )


def _walk_to_cycles(links: DataFrame) -> DataFrame:
    """Traverse parents by pointer jumping, tracking the lowest id visited and the distance to it.

    Walks that reach a root or a missing parent are dropped. In the result, every ``next_id`` is on
    a cycle, and each cycle member's walk has visited that cycle's lowest id.
    """
    walks = links.where("parent_id IS NOT NULL").selectExpr(
        "id", "parent_id AS next_id", "id AS lowest", "0L AS steps"
    )
    walk_length, previous_count = 1, None
    while True:
        walks, metrics = materialize_and_measure(
            _extend_walks(walks, walk_length),
            survivors="count(*)",
            improved=f"count_if(steps >= {walk_length})",
        )
        is_stable = metrics["survivors"] == previous_count and not metrics["improved"]
        if not metrics["survivors"] or (is_stable and _has_converged(walks)):
            return walks
        walk_length = walk_length * (HOPS_PER_PASS + 1)
        previous_count = metrics["survivors"]


def _extend_walks(walks: DataFrame, walk_length: int) -> DataFrame:
    jump_table = walks.selectExpr(
        "id AS ahead_id", "struct(next_id, lowest, steps) AS ahead"
    )
    walks = walks.withColumn("earlier_next_id", F.col("next_id"))
    for hop in range(1, HOPS_PER_PASS + 1):
        walks = walks.join(jump_table, F.expr("next_id = ahead_id")).selectExpr(
            "id",
            "earlier_next_id",
            "ahead.next_id",
            "least(lowest, ahead.lowest) AS lowest",
            f"IF(ahead.lowest < lowest, {hop * walk_length} + ahead.steps, steps) AS steps",
        )
    return walks


def _has_converged(walks: DataFrame) -> bool:
    """Check whether the last pass preserved the distinct endpoint count, so all are on cycles."""
    return walks.selectExpr(
        "count(DISTINCT next_id) = count(DISTINCT earlier_next_id)"
    ).first()[0]
