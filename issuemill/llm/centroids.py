"""Compute subtree totals over a forest using centroid decomposition.

Nodes whose subtree holds more than half of their component's weight form a path from the component
root to the centroid. The centroid's subtree total is added to every node on that path. The centroid
is then removed and the remaining components, each with at most half the weight, are processed
recursively. Each node contributes to each ancestor exactly once, when a centroid first separates
them, and the number of levels is logarithmic in the weight regardless of tree depth or width.

Large components are split with distributed joins, one level per iteration. Small components are
batched and finish their remaining levels within a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.llm.selection import materialize_and_count_keys, materialize_join_keys
from issuemill.llm.tasks import map_whole_groups
from issuemill.sources.scratch import materialize

MAX_TASK_NODES = 1024
# Depth bucket size, used in the join key to avoid skew on very long paths.
STRETCH = 4096


def subtree_totals(
    nodes: DataFrame,
    paths: DataFrame,
    max_task_nodes: int = MAX_TASK_NODES,
    **measures: Column,
) -> DataFrame:
    """Sum each integer measure over every node's subtree, including the node itself.

    Args:
        nodes: Materialized DataFrame with ``node``, ``parent``, ``depth``, the ``component`` id of
            the node's tree, any ``path`` through the node, and a ``weight`` greater than the sum
            of its children's weights. Weights are only used to select centroids.
        paths: Downward paths from the roots, with ``path``, ``node``, ``parent``, ``depth`` and
            the path's ``last_depth``.
        max_task_nodes: Components larger than this are split with joins. Does not affect totals.
    """
    names = list(measures)
    passthrough_cols = nodes.drop("component", "weight").columns
    nodes = nodes.withColumns(
        {
            _own_column_name(name): measure.cast("bigint")
            for name, measure in measures.items()
        }
    ).withColumns(dict.fromkeys(names, F.lit(0).cast("bigint")))
    small_dfs = []
    while True:
        sizes_df = nodes.groupBy("component").agg(
            F.count("*").alias("size"), F.max("weight").alias("whole_weight")
        )
        large_df, num_large = materialize_and_count_keys(
            sizes_df.where(F.col("size") > max_task_nodes).drop("size")
        )
        if not num_large:
            break
        small_dfs.append(nodes.join(large_df, "component", "left_anti"))
        nodes = _split(nodes.join(large_df, "component"), paths, names).select(
            nodes.columns
        )
    remaining_df = reduce(DataFrame.unionByName, small_dfs, nodes)
    schema = remaining_df.select(*passthrough_cols, *names).schema.toNullable()
    return map_whole_groups(
        remaining_df,
        "component",
        partial(_build_result_batch, passthrough_cols, names),
        schema,
    )


def _own_column_name(measure: str) -> str:
    return f"own_{measure}"


def _split(nodes: DataFrame, paths: DataFrame, names: Sequence[str]) -> DataFrame:
    """Run one distributed decomposition level. Each centroid becomes a singleton component."""
    on_path = 2 * F.col("weight") > F.col("whole_weight")
    centroids_df = materialize_join_keys(
        nodes.where(on_path)
        .groupBy("component")
        .agg(
            F.min_by("node", "weight").alias("centroid"),
            F.min("weight").alias("cut_weight"),
        )
    )
    depth_bucket, last_bucket = (
        F.floor(F.col(depth_col) / STRETCH) for depth_col in ("depth", "last_depth")
    )
    branches_df = paths.join(centroids_df, F.col("parent") == F.col("centroid")).select(
        "component",
        "path",
        F.explode(F.sequence(depth_bucket, last_bucket)).alias("stretch"),
        F.col("node").alias("branch"),
    )
    assigned_df = materialize(
        nodes.withColumn("stretch", depth_bucket)
        .join(branches_df, ["component", "path", "stretch"], "left")
        .withColumn("branch", F.when(~on_path, F.col("branch")))
    ).join(centroids_df, "component")

    is_centroid = F.col("node") == F.col("centroid")
    centroid_totals_df = materialize_join_keys(
        assigned_df.where(is_centroid | F.isnotnull("branch"))
        .groupBy("component")
        .agg(
            F.struct(
                *(F.sum(_own_column_name(name)).alias(name) for name in names)
            ).alias("cut_totals")
        )
    )

    def mask_to_path(col_name: str) -> Column:
        return F.when(on_path, F.col(col_name)).otherwise(0)

    return assigned_df.join(centroid_totals_df, "component").withColumns(
        {
            **{
                name: F.col(name) + mask_to_path(f"cut_totals.{name}") for name in names
            },
            **{
                value_col: F.when(is_centroid, 0).otherwise(F.col(value_col))
                for value_col in map(_own_column_name, names)
            },
            "weight": F.when(is_centroid, 1).otherwise(
                F.col("weight") - mask_to_path("cut_weight")
            ),
            "component": F.coalesce(
                F.when(is_centroid, F.col("node")), "branch", "component"
            ),
        }
    )


def _build_result_batch(
    kept: Sequence[str], names: Sequence[str], nodes: pa.RecordBatch
) -> pa.RecordBatch:
    indices = np.arange(len(nodes))
    parents = pc.index_in(nodes["parent"], nodes["node"]).fill_null(-1).to_numpy()
    components = nodes["component"].dictionary_encode().indices.to_numpy()
    is_root = (parents < 0) | (components[parents] != components)
    totals = _decompose(
        np.where(is_root, indices, parents),
        nodes["weight"].to_numpy(),
        np.column_stack([nodes[_own_column_name(name)] for name in names]),
    )
    sums = [pc.add(nodes[name], totals[:, i]) for i, name in enumerate(names)]
    return pa.record_batch([*nodes.select(kept).columns, *sums], [*kept, *names])


def _decompose(parents: np.ndarray, weights: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Run all decomposition levels in memory and return the totals. A root is its own parent."""
    totals = np.zeros_like(own)
    remaining = np.arange(len(own))
    while len(remaining):
        indices = np.arange(len(remaining))
        roots = _find_roots(parents)
        on_path = 2 * weights > weights[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != indices)]] = False
        in_centroid_subtree = is_centroid[
            _find_roots(np.where(is_centroid, indices, parents))
        ]

        centroid_totals = np.zeros_like(own)
        centroid_weights = np.zeros_like(weights)
        np.add.at(centroid_totals, roots[in_centroid_subtree], own[in_centroid_subtree])
        centroid_weights[roots[is_centroid]] = weights[is_centroid]
        totals[remaining[on_path]] += centroid_totals[roots[on_path]]
        weights = weights - on_path * centroid_weights[roots]

        keep_mask = ~is_centroid
        parents = (np.cumsum(keep_mask) - 1)[
            np.where(is_centroid[parents], indices, parents)
        ][keep_mask]
        remaining = remaining[keep_mask]
        weights = weights[keep_mask]
        own = own[keep_mask]
    return totals


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents
