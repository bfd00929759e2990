"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.llm.selection import materialize_join_keys
from issuemill.sources.scratch import materialize_and_measure


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each input edge connects a ``node`` to a smaller ``root``. In each iteration, a node takes its
    smallest neighbour as its parent, points to its grandparent and moves its other edges to the
    parent (Liu and Tarjan, 2019), which halves path lengths. Iterations use only aggregations and
    joins on materialized tables, so skewed partitions from high-degree nodes can be split.
    """
    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    source = F.when(root == parent, node).otherwise(parent)
    target = F.coalesce("grandparent", root)
    while True:
        parents_df = materialize_join_keys(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        updated_df = (
            edges_df.join(parents_df, "node")
            .join(parents_df.toDF("root", "grandparent"), "root", "left")
            .where(source != target)
            .groupBy(
                F.greatest(source, target).alias("high"),
                F.least(source, target).alias("low"),
            )
            .agg(F.bool_or((source != node) | (target != root)))
            .toDF("node", "root", "has_moved")
        )
        materialized_df, metrics = materialize_and_measure(
            updated_df, moves="count_if(has_moved)"
        )
        edges_df = materialized_df.select("node", "root")
        if not metrics["moves"]:
            return edges_df
