"""Compute, validate and query nested-set bounds without a sequential tree traversal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.functions.codes import all_reasons
from issuemill.operators.exact_sums import split_by_magnitude
from issuemill.operators.forest import Forest
from issuemill.operators.groups import OrderedGroups
from issuemill.sources.scratch import materialize, materialize_and_measure

BOUNDS = ("root_id", "lft", "rgt")

_HAS_VALID_BOUNDS = "root_id IS NOT NULL AND lft < rgt"


def compute_sibling_offsets(forest: Forest, *, per_root: bool = False) -> DataFrame:
    """Return ``id, parent_id, subtree_size, size_before, sibling_rank``, ordering siblings by id.

    Roots are treated as siblings of one another unless ``per_root`` is set.
    """
    sizes = forest.subtree_totals(
        forest.nodes.withColumn("subtree_size", F.lit(1)),
        {"subtree_size": F.sum},
        own=["parent_id"],
    )
    sizes, metrics = materialize_and_measure(sizes, nodes="count(*)")
    sizes = sizes.withColumn("lone_root", F.expr("IF(parent_id IS NULL, id, NULL)"))
    group_keys = ["parent_id", "lone_root"] if per_root else ["parent_id"]
    return (
        OrderedGroups.of(sizes, group_keys, ["id"], metrics["nodes"])
        .before(size_before=(F.sum, "subtree_size"), siblings_before=(F.sum, F.lit(1)))
        .rows()
        .selectExpr(
            "id",
            "parent_id",
            "subtree_size",
            "coalesce(size_before, 0) AS size_before",
            "coalesce(siblings_before, 0) + 1 AS sibling_rank",
        )
    )


def compute_nested_set_bounds(forest: Forest, *, per_root: bool = False) -> DataFrame:
    """Return ``id, root_id, lft, rgt``, numbered as in a depth-first traversal in id order.

    Between entering a parent and entering its child, the traversal uses two numbers for each node
    in the preceding siblings' subtrees, so ``lft`` is the sum of those offsets along the path from
    the root. Numbering spans the whole forest, or restarts at 1 per tree if ``per_root`` is set.
    """
    offsets = compute_sibling_offsets(forest, per_root=per_root).withColumn(
        "lft", F.expr("1 + 2 * size_before")
    )
    # A node's own subtree is the smallest on its path, so min() recovers its size without a join.
    return forest.path_totals(
        offsets, {"lft": F.sum, "subtree_size": F.min}
    ).selectExpr("id", "root_id", "lft", "lft + 2 * subtree_size - 1 AS rgt")


def rebuild_nested_set(nodes: DataFrame, *, per_root: bool = False) -> DataFrame:
    """Recompute the table's bounds. Nodes unreachable from any root keep their stored bounds."""
    return with_bounds(
        nodes, compute_nested_set_bounds(Forest.of(nodes), per_root=per_root)
    )


def with_bounds(nodes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Update the nodes listed in ``bounds``, adding the three bounds columns if missing."""
    new_bounds = bounds.select("id", F.struct(*BOUNDS).alias("_fresh"))
    input_cols = nodes.columns
    updates = {
        name: (
            F.coalesce(f"_fresh.{name}", name)
            if name in input_cols
            else F.col(f"_fresh.{name}")
        )
        for name in BOUNDS
    }
    added_cols = [name for name in BOUNDS if name not in input_cols]
    return (
        nodes.join(new_bounds, "id", "left")
        .withColumns(updates)
        .select(*input_cols, *added_cols)
    )


def apply_parent_updates(nodes: DataFrame, moves: DataFrame) -> DataFrame:
    """Reparent the nodes listed in ``moves`` (``id, parent_id``). A null parent makes a root."""
    updates = moves.selectExpr("id", "struct(parent_id) AS _move")
    return (
        nodes.join(updates, "id", "left")
        .withColumn(
            "parent_id", F.expr("IF(_move IS NULL, parent_id, _move.parent_id)")
        )
        .select(*nodes.columns)
    )


def renumber_moved_trees(nodes: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply moves to a per-root nested set and return the changed rows with their ``old_root_id``.

    Only the source and destination trees of a move are renumbered. Unreachable nodes have null
    bounds and are treated as one additional tree, since a move may reattach them.
    """
    endpoint_ids = (
        moves.selectExpr("id", "parent_id AS new_parent_id")
        .join(nodes, "id")
        .where("NOT parent_id <=> new_parent_id")
        .selectExpr("explode(array(id, new_parent_id)) AS id")
        .distinct()
    )
    affected_roots = (
        nodes.join(endpoint_ids, "id").selectExpr("root_id AS touched_root").distinct()
    )
    affected_nodes = nodes.join(
        affected_roots, F.expr("root_id <=> touched_root"), "left_semi"
    )
    state = "struct(parent_id, root_id, lft, rgt)"
    edges = apply_parent_updates(
        affected_nodes.selectExpr("id", "parent_id", f"{state} AS old"), moves
    )
    return (
        rebuild_nested_set(materialize(edges), per_root=True)
        .where(f"NOT old <=> {state}")
        .selectExpr("id", "parent_id", *BOUNDS, "old.root_id AS old_root_id")
    )


def audit_bounds(nodes: DataFrame) -> DataFrame:
    """Return ``id, faults`` for nodes whose bounds are invalid or conflict with ``parent_id``."""
    nodes = nodes.select("id", "parent_id", *BOUNDS)
    # With siblings sorted by lft, the preceding max rgt and following min lft detect every overlap.
    valid_children = nodes.where(f"parent_id IS NOT NULL AND {_HAS_VALID_BOUNDS}")
    overlapping = (
        OrderedGroups.of(valid_children, ["parent_id", "root_id"], ["lft", "id"])
        .before(earlier_end=(F.max, "rgt"))
        .after(later_start=(F.min, "lft"))
        .rows()
        .where("earlier_end >= lft OR later_start <= rgt")
        .selectExpr("id", "true AS overlapping")
    )
    parents = nodes.selectExpr(
        "id AS parent_id",
        f"struct(root_id, lft, rgt, {_HAS_VALID_BOUNDS} AS sound) AS parent",
    )
    checks = {
        "unset": "root_id IS NULL OR lft IS NULL OR rgt IS NULL",
        "inverted": "lft >= rgt",
        "missing_parent": "parent_id IS NOT NULL AND parent IS NULL",
        "wrong_root": "root_id != IF(parent_id IS NULL, id, parent.root_id)",
        "outside_parent": f"{_HAS_VALID_BOUNDS} AND parent.sound AND (lft <= parent.lft OR rgt >= parent.rgt)",
        "overlaps_sibling": "overlapping",
    }
    faults = all_reasons(
        {name: F.expr(condition) for name, condition in checks.items()}
    )
    return (
        nodes.join(parents, "parent_id", "left")
        .join(overlapping, "id", "left")
        .select("id", faults.alias("faults"))
        .where("size(faults) > 0")
    )


def compute_interval_totals(nodes: DataFrame, measure_col: str) -> DataFrame:
    """Return ``id, contained, total``: the node count and measure sum inside each interval.

    A range join would pair each node with every node it contains. Instead, a sweep line scans each
    tree once in order, and an interval's total is the difference of the prefix sums at its bounds.
    """
    positioned_nodes = nodes.where("root_id IS NOT NULL AND lft IS NOT NULL")
    parts = split_by_magnitude(positioned_nodes, measure_col)
    points = positioned_nodes.selectExpr(
        *("root_id", "id", "lft AS place", "0 AS side", "1 AS points"),
        *(f"{part.amount} AS {part.name}" for part in parts),
    )
    # On ties, rgt sorts before the points and lft after them, so both bounds are exclusive.
    endpoints = nodes.where(_HAS_VALID_BOUNDS).selectExpr(
        "root_id", "id", "stack(2, lft, 1, rgt, -1) AS (place, side)"
    )
    events = points.unionByName(endpoints, allowMissingColumns=True)
    prefix_sums = {
        name: (F.sum, name) for name in ("points", *(part.name for part in parts))
    }
    return (
        OrderedGroups.of(events, ["root_id"], ["place", "side", "id"])
        .before(**prefix_sums)
        .rows()
        .where("side != 0")
        .groupBy("id")
        .agg(
            *(
                F.expr(f"coalesce(sum(IF(side < 0, {n}, -{n})), 0) AS {n}")
                for n in prefix_sums
            )
        )
        .selectExpr(
            "id",
            "points AS contained",
            f"{' + '.join(['0D', *(part.worth for part in parts)])} AS total",
        )
    )
