"""Inspect and repair the hierarchy of issues and their subtasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuemill.operators import nested_sets
from issuemill.operators.cycles import (
    find_cycle_members,
    describe_cycles,
    find_links_to_remove,
)
from issuemill.operators.edits import get_parent_updates
from issuemill.operators.forest import Forest, find_unreachable_nodes
from issuemill.operators.nested_sets import BOUNDS
from issuemill.sources.scratch import materialize, scratch_scope
from issuemill.sources.store import TableStore
from issuemill.sources.tables import Source, open_tables
from issuemill.sources.targets import open_target

REMOVED_LINKS_TABLE = "removed_parent_links"
NUMBERING_TABLE = "issue_numbering"


def rebuild_nested_set(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``issues`` with roots and nested set bounds recomputed from the parent pointers.

    Bounds are numbered globally across all trees. Unreachable issues keep their stored values.
    """
    issues = open_tables(spark, source).scan_table("issues")
    with scratch_scope(spark):
        repaired = nested_sets.rebuild_nested_set(issues)
        written = open_target(spark, target).replace_table("issues", repaired)
    return written.select("id", "parent_id", *BOUNDS)


def rebuild_nested_set_per_root(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``issues`` with bounds starting at 1 per tree; flag ``changed`` rows in the result."""
    issues = open_tables(spark, source).scan_table("issues")
    with scratch_scope(spark):
        repaired = nested_sets.rebuild_nested_set(issues, per_root=True)
        written = open_target(spark, target).replace_table("issues", repaired)
    bounds = f"struct({', '.join(BOUNDS)})"
    return written.join(
        issues.selectExpr("id", f"{bounds} AS _before"), "id"
    ).selectExpr("id", *BOUNDS, f"NOT _before <=> {bounds} AS changed")


def issue_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reachable issue's root, depth and path of ids from the root."""
    return Forest.of(open_tables(spark, source)["issues"]).paths()


def sibling_offsets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reachable issue's subtree size, sibling rank and size of preceding siblings."""
    return nested_sets.compute_sibling_offsets(
        Forest.of(open_tables(spark, source)["issues"])
    )


def unreachable_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Return issues that a rebuild skips as unreachable from any root, with the reason."""
    return find_unreachable_nodes(open_tables(spark, source)["issues"])


def parent_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cycle of parent pointers with its members and count of non-member descendants."""
    cycles = describe_cycles(open_tables(spark, source)["issues"])
    return cycles.withColumnRenamed("nodes_below", "issues_below")


def issues_on_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each issue in a cycle with the number of parent hops to that cycle's lowest id."""
    return find_cycle_members(open_tables(spark, source)["issues"]).select(
        "id", "cycle_id", "steps"
    )


def reattach_unreachable_issues(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``issues`` as a valid forest, making orphans roots and removing one link per cycle.

    Removed links are recorded in ``removed_parent_links`` first, so none are lost.
    """
    issues = open_tables(spark, source).scan_table("issues")
    store = open_target(spark, target)
    removed_links = audit_log = materialize(find_links_to_remove(issues))
    if store.exists(REMOVED_LINKS_TABLE):
        audit_log = store.read(REMOVED_LINKS_TABLE).union(removed_links).distinct()
    new_roots = removed_links.selectExpr("id", "CAST(NULL AS bigint) AS parent_id")
    reparented = nested_sets.apply_parent_updates(issues, new_roots)
    forest = Forest.of(materialize(reparented.select("id", "parent_id")))
    repaired = nested_sets.with_bounds(
        reparented, nested_sets.compute_nested_set_bounds(forest)
    )
    return (
        store.replace_tables({REMOVED_LINKS_TABLE: audit_log, "issues": repaired})[
            "issues"
        ]
        .select("id", "parent_id", *BOUNDS)
        .join(removed_links.select("id", "action"), "id", "left")
        .fillna({"action": "none"})
    )


def renumber_after_moves(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply parent updates from the edit feed to the stored nested set and return changed rows.

    The first run seeds ``issue_numbering`` from the unedited hierarchy; later runs are incremental.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    if not store.exists(NUMBERING_TABLE):
        links = tables["issues"].select("id", "parent_id")
        store.replace_table(
            NUMBERING_TABLE, nested_sets.rebuild_nested_set(links, per_root=True)
        )
    parent_updates = materialize(get_parent_updates(tables["issue_edits"]))
    changes = materialize(
        nested_sets.renumber_moved_trees(store.read(NUMBERING_TABLE), parent_updates)
    )
    store.upsert(NUMBERING_TABLE, changes.drop("old_root_id"), ["id"])
    return changes


def nested_set_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return issues whose stored root or bounds are invalid and need repair."""
    return nested_sets.audit_bounds(open_tables(spark, source)["issues"])


def descendants_by_interval(spark: SparkSession, source: Source) -> DataFrame:
    """Count issues and sum hours within each issue's stored bounds, as the application would."""
    totals = nested_sets.compute_interval_totals(
        open_tables(spark, source)["issues"], "estimated_hours"
    )
    return totals.withColumnRenamed("total", "contained_hours")


def issue_ancestors(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``issue_ancestors``, the closure table that maps each issue to all its ancestors."""
    closure = Forest.of(open_tables(spark, source)["issues"]).closure()
    return open_target(spark, target).replace_table("issue_ancestors", closure)
