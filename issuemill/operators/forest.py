"""Index a forest of parent pointers and aggregate values over descendants or ancestors.

All nodes are resolved to their roots in parallel by pointer jumping, with each pass quadrupling
the distance covered. The number of passes is logarithmic in the depth, and a node's path is only
extended until it reaches a root.

Each node stores its ancestor path in ``line``: itself and its nearest ancestors, up to
``LINE_LENGTH`` entries. Deeper forests add tiers that store every 64th ancestor, every 4096th and
so on. Any distance decomposes uniquely into one step per tier, so applying the tiers in sequence
visits each ancestor exactly once without materializing a deep node's full ancestor list.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.operators.groups import Aggregate
from issuemill.sources.scratch import materialize, materialize_and_measure

HOPS_PER_PASS = 3
PASSES_PER_TIER = 3
LINE_LENGTH = (HOPS_PER_PASS + 1) ** PASSES_PER_TIER

NODE_COLUMNS = ("id", "parent_id", "root_id", "depth")


@dataclass(frozen=True)
class Forest:
    """An ancestor index of the nodes that are reachable from a root.

    Attributes:
        nodes: ``id, parent_id, root_id, depth, line``.
        upper_tiers: ``id, line`` for each additional tier; empty for shallow forests.
    """

    nodes: DataFrame
    upper_tiers: Sequence[DataFrame] = ()

    @classmethod
    def of(cls, edges: DataFrame) -> Forest:
        """Build the index from rows with a unique ``id`` and a ``parent_id`` (null for roots).

        Orphaned nodes, nodes in a cycle, and their descendants are excluded.
        """
        paths = edges.selectExpr(
            "id",
            "parent_id",
            "id AS root_id",
            "0 AS depth",
            "array(id) AS line",
            "parent_id AS next_id",
        )
        resolved = paths.where("next_id IS NULL")
        pending = paths.where("next_id IS NOT NULL")
        tiers = []
        for pass_number in itertools.count(1):
            paths, metrics = materialize_and_measure(
                _extend_walks(pending, resolved.union(pending)),
                climbing="count(next_id)",
                deepest="coalesce(max(IF(next_id IS NULL, depth, NULL)), 0)",
            )
            resolved = resolved.union(paths.where("next_id IS NULL"))
            pending = paths.where("next_id IS NOT NULL")
            # Depths are contiguous: if a searched depth is empty, pending nodes are unreachable.
            searched_depth = (HOPS_PER_PASS + 1) ** pass_number - 1
            if not metrics["climbing"] or metrics["deepest"] < searched_depth:
                break
            if pass_number % PASSES_PER_TIER == 0:
                tiers.append(resolved.union(pending).select("id", "line"))
                resolved = resolved.withColumn("line", F.array("id"))
                pending = pending.withColumn("line", F.array("id"))
        if not tiers:
            return cls(resolved.drop("next_id"))
        nodes = materialize(resolved.select(*NODE_COLUMNS).join(tiers[0], "id"))
        return cls(nodes, [*tiers[1:], resolved.select("id", "line")])

    def assign_roots(self) -> DataFrame:
        """Return ``id, parent_id, root_id, depth`` for each node."""
        return self.nodes.drop("line")

    def subtree_totals(
        self,
        rows: DataFrame,
        totals: Mapping[str, Aggregate],
        *,
        by: Sequence[str] = (),
        own: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate columns over each node and all its descendants.

        Args:
            rows: rows of :attr:`nodes` with the columns to aggregate, unique on ``id`` and ``by``.
            totals: the aggregate function for each column.
            by: additional grouping columns.
            own: columns to keep from the node's own row; null if it has none.
        """
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in totals.items()]
        agg_exprs += [
            F.expr(f"max(IF(step = 0, {name}, NULL)) AS {name}") for name in own
        ]

        def propagate_up(paths: DataFrame) -> DataFrame:
            exploded = paths.selectExpr(
                "posexplode(line) AS (step, id)", *by, *totals, *own
            )
            return exploded.groupBy("id", *by).agg(*agg_exprs)

        rows = propagate_up(rows)
        for tier in self.upper_tiers:
            rows = propagate_up(rows.join(tier, "id"))
        return rows

    def path_totals(
        self,
        rows: DataFrame,
        totals: Mapping[str, Aggregate],
        *,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate columns of ``rows``, keyed by ``id``, over each node and all its ancestors.

        The result also includes each node's ``parent_id``, ``root_id`` and ``depth``.
        """
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in totals.items()]

        def propagate_down(
            paths: DataFrame, node_columns: Sequence[str], values: DataFrame
        ) -> DataFrame:
            # Force a sort-merge join: Spark's size estimate ignores the explode and could
            # trigger an oversized broadcast.
            return (
                paths.selectExpr(*node_columns, "explode(line) AS ancestor_id")
                .hint("merge")
                .join(
                    values.selectExpr("id AS ancestor_id", *by, *totals), "ancestor_id"
                )
                .groupBy(*node_columns, *by)
                .agg(*agg_exprs)
            )

        for tier in self.upper_tiers:
            rows = materialize(propagate_down(tier, ["id"], rows))
        return propagate_down(self.nodes, NODE_COLUMNS, rows)

    def closure(self) -> DataFrame:
        """Return the transitive closure as ``id, ancestor_id, distance``, including self-pairs."""
        pairs = self.nodes.selectExpr(
            "id", "posexplode(line) AS (distance, ancestor_id)"
        )
        for level, tier in enumerate(self.upper_tiers, start=1):
            pairs = (
                pairs.join(tier.withColumnRenamed("id", "ancestor_id"), "ancestor_id")
                .selectExpr("id", "distance", "posexplode(line) AS (step, ancestor_id)")
                .withColumn(
                    "distance", F.expr(f"distance + step * {LINE_LENGTH**level}")
                )
            )
        return pairs.select("id", "ancestor_id", "distance")

    def paths(self) -> DataFrame:
        """Return ``id, root_id, depth, path``, with each path ordered from root to node."""
        shallow_paths = self.nodes.where(f"depth < {LINE_LENGTH}").selectExpr(
            "id", "root_id", "depth", "reverse(line) AS path"
        )
        if not self.upper_tiers:
            return shallow_paths
        deep_forest = Forest(
            self.nodes.where(f"depth >= {LINE_LENGTH}"), self.upper_tiers
        )
        sorted_ancestors_sql = (
            "sort_array(collect_list(struct(distance, ancestor_id)), false)"
        )
        return shallow_paths.union(
            deep_forest.closure()
            .groupBy("id")
            .agg(F.expr(f"{sorted_ancestors_sql}.ancestor_id AS path"))
            .selectExpr("id", "path[0] AS root_id", "size(path) - 1 AS depth", "path")
        )


def find_unreachable_nodes(edges: DataFrame) -> DataFrame:
    """Return ``id, parent_id, reason`` for nodes that are not reachable from any root.

    The reason is ``missing_parent`` for orphans, or ``unreachable_parent`` for nodes in a cycle
    and for descendants of an orphan or cycle.
    """
    parents = edges.selectExpr("id AS parent_id", "'unreachable_parent' AS reason")
    return (
        edges.select("id", "parent_id")
        .where("parent_id IS NOT NULL")
        .join(Forest.of(edges).nodes.where("parent_id IS NOT NULL"), "id", "left_anti")
        .join(parents, "parent_id", "left")
        .selectExpr("id", "parent_id", "coalesce(reason, 'missing_parent') AS reason")
    )


def _extend_walks(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass, dropping paths that hit a missing node or a cycle."""
    next_paths = all_paths.selectExpr(
        "id AS ahead_id", "struct(root_id, depth, line, next_id) AS ahead"
    )
    # Resolved paths join to themselves, which allows an inner join with no null keys.
    join_condition = F.expr("coalesce(next_id, id) = ahead_id")
    for _ in range(HOPS_PER_PASS):
        paths = paths.join(next_paths, join_condition).selectExpr(
            "id",
            "parent_id",
            "IF(next_id IS NULL, root_id, ahead.root_id) AS root_id",
            "IF(next_id IS NULL, depth, depth + 1 + ahead.depth) AS depth",
            "IF(next_id IS NULL, line, concat(line, ahead.line)) AS line",
            "IF(next_id IS NULL, NULL, ahead.next_id) AS next_id",
        )
    return paths.where("next_id IS NULL OR NOT array_contains(line, next_id)")
