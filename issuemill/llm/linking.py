"""Find the connected members of each candidate group without enumerating all pairs.

Each group is hash-partitioned into blocks of bounded size, and a task runs union-find on each
block. Most groups fit in one block and need no further work. In larger groups, a few hub members
are replicated to every block, so that many near-duplicates merge into one core component in linear
time. Only the outliers (members outside the core) are then compared with the other blocks, two
blocks at a time. If there are many outliers, a member is compared only with blocks that share one
of its blocking keys (the ``circle`` column). No link needed for connectivity is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.llm.selection import materialize_join_keys
from issuemill.llm.tasks import Record, map_small_groups
from issuemill.sources.scratch import materialize, materialize_and_measure

# Takes a block's rows and returns a predicate that tests one row against an array of candidates.
Matcher = Callable[[list[Record]], Callable[[int, np.ndarray], np.ndarray]]
# Maps nodes to rows of ``circle`` (the blocking key), ``node`` and ``is_anchor``. Any two linked
# nodes must share a blocking key for which at least one of them is an anchor.
BlockingKeyFunction = Callable[[DataFrame], DataFrame]

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 2048
HUBS = 4


def find_spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    blocking_key_fn: BlockingKeyFunction,
) -> DataFrame:
    """Return links from ``node`` to a smaller ``root`` that span each component of matching nodes.

    ``members`` is a materialized table of ``group``, ``node`` and ``bytes``, the size of the node's
    row in ``payloads``. The matcher reads the columns of ``payloads``.
    """
    large_groups, metrics = materialize_and_measure(
        _find_large_groups(members), count="count(*)"
    )
    is_hub = F.array_contains("hubs", F.col("node"))
    hash_block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    blocks = F.when(is_hub, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(hash_block)
    )
    assignments = (
        members.join(large_groups, "group", "left")
        .select(
            "group",
            "node",
            "bytes",
            is_hub.alias("is_hub"),
            F.explode(blocks).alias("block"),
        )
        .withColumns({"root": F.col("node"), "other_block": F.col("block")})
    )
    links = materialize(_join_in_tiles(assignments, payloads, matcher))
    if metrics["count"]:
        large_group_links = links.where(F.col("is_hub").isNotNull())
        reassigned, metrics = materialize_and_measure(
            _reassign_outlier_blocks(large_group_links),
            strays="count_if(block < 0)",
            scattered="count_if(is_scattered)",
        )
        if metrics["strays"]:
            keyed_members = reassigned.where("NOT is_scattered").withColumns(
                {"circle": F.col("group"), "is_anchor": F.lit(True)}
            )
            if metrics["scattered"]:
                scattered = reassigned.where("is_scattered")
                keyed_scattered = scattered.join(
                    blocking_key_fn(scattered.select("node").distinct()), "node"
                )
                keyed_members = materialize(keyed_members.unionByName(keyed_scattered))
            outlier_links = _join_in_tiles(
                _stray_visits(keyed_members), payloads, matcher
            )
            links = links.unionByName(materialize(outlier_links))
    return links.where("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )


def _block_fraction() -> Column:
    return F.greatest(F.col("bytes") / BLOCK_BYTES, F.lit(1 / BLOCK_ROWS))


def _find_large_groups(members: DataFrame) -> DataFrame:
    """Return the groups that span multiple blocks, with their ``blocks`` count and ``hubs``."""
    hub_bucket = F.pmod(F.xxhash64("group", "node"), HUBS)
    hubs = [
        F.min(F.when(hub_bucket == bucket, F.col("node"))) for bucket in range(HUBS)
    ]
    return (
        members.groupBy("group")
        .agg(
            F.ceil(F.sum(_block_fraction())).alias("blocks"),
            F.array_compact(F.array(*hubs)).alias("hubs"),
        )
        .where("blocks > 1")
    )


def _reassign_outlier_blocks(links: DataFrame) -> DataFrame:
    """Move members outside their group's largest component into blocks with negative ids.

    ``is_scattered`` flags groups whose outliers need more than one block.
    """
    components = links.groupBy("group", "root").agg(
        F.sum(_block_fraction()).alias("size")
    )
    cores = components.groupBy("group").agg(
        F.max_by("root", F.struct("size", "root")).alias("core"),
        (F.floor(F.sum("size") - F.max("size")) + 1).alias("stray_blocks"),
    )
    outlier_block = -1 - F.pmod(F.xxhash64("node"), F.col("stray_blocks"))
    block = F.when(F.col("root") == F.col("core"), F.col("block")).otherwise(
        outlier_block
    )
    with_core = links.join(materialize_join_keys(cores), "group")
    is_scattered = F.expr("stray_blocks > 1 AS is_scattered")
    return with_core.withColumn("block", block).select(*links.columns, is_scattered)


def _stray_visits(in_circles: DataFrame) -> DataFrame:
    """Return one row per member and block that it must be compared with.

    Within a blocking key, outliers are compared with all blocks and core members only with
    outlier blocks.
    """
    keys = ["group", "circle"]
    blocks_by_key = materialize(
        in_circles.groupBy(*keys, F.col("block").alias("other_block")).agg(
            F.bool_or("is_anchor").alias("has_anchor")
        )
    )
    # A pair must include an outlier and an anchor. Enumerating the flags each block accepts puts
    # that condition in the join key, so the many non-anchors never join blocks without an anchor.
    flag_cols = ["is_stray", "is_anchor"]
    target_blocks = (
        blocks_by_key.withColumn("is_stray", F.explode(F.lit([True, False])))
        .withColumn("is_anchor", F.explode(F.lit([True, False])))
        .where("(is_stray OR other_block < 0) AND (is_anchor OR has_anchor)")
    )
    assignments = in_circles.withColumn("is_stray", F.col("block") < 0).join(
        target_blocks, keys + flag_cols
    )
    return assignments.drop(
        "circle", "has_anchor", "is_scattered", *flag_cols
    ).distinct()


def _join_in_tiles(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Label each row with its component root within its tile (one block or a pair of blocks)."""

    def assign_tile_roots(rows: list[Record]) -> Iterator[Record]:
        # Sort hubs first so that a component containing hubs has the same root in every block.
        rows.sort(key=lambda row: (not row["is_hub"], row["node"]))
        is_match = matcher(rows)
        first_index_by_root: dict[int, int] = {}
        labels = np.array(
            [
                first_index_by_root.setdefault(row["root"], i)
                for i, row in enumerate(rows)
            ]
        )
        blocks = np.array([row["block"] for row in rows])
        for i, row in enumerate(rows[:-1]):
            is_candidate = (labels[i:] != labels[i]) & (
                blocks[i:] == row["other_block"]
            )
            candidates = i + np.flatnonzero(is_candidate)
            if len(candidates) and len(matches := candidates[is_match(i, candidates)]):
                is_merged = np.zeros(len(rows), bool)
                is_merged[labels[matches]] = is_merged[labels[i]] = True
                labels[is_merged[labels]] = is_merged.argmax()
        return (
            {**row, "root": rows[label]["root"]}
            for row, label in zip(rows, labels, strict=True)
        )

    tiled = payloads.join(materialize_join_keys(assignments), "node").withColumns(
        {
            "low": F.least("block", "other_block"),
            "high": F.greatest("block", "other_block"),
        }
    )
    schema = "group bigint, node bigint, bytes bigint, is_hub boolean, block bigint, root bigint"
    return map_small_groups(tiled, ["group", "low", "high"], assign_tile_roots, schema)
