"""Build a trie of conversation prefixes and measure the tokens saved by prefix sharing.

A node is a distinct sequence of leading turns, identified by a 128-bit hash of that sequence. Texts
are hashed map-side, so building the trie shuffles only a few numbers per turn. The root has one
subtree per distinct first turn, whose totals are computed by :mod:`~issuemill.llm.centroids`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.llm.centroids import MAX_TASK_NODES, subtree_totals
from issuemill.llm.columns import text_or_empty
from issuemill.llm.selection import materialize_join_keys
from issuemill.operators.groups import OrderedGroups
from issuemill.sources.scratch import materialize, materialize_and_measure

WORD = r"[^\x20\x09-\x0D]+"
# Salt buckets for the child-parent join, to avoid skew on nodes such as a common system prompt.
SALTS = 1024


@dataclass(frozen=True)
class PrefixTrie:
    """The ``nodes`` of a trie, and the terminal node of each conversation in ``ends``.

    Each node has its ``node`` and ``parent`` hashes, ``depth``, ``n_children``, and the ``digest``
    and ``n_words`` of its last turn. ``n_convs`` counts the conversations that share its prefix,
    ``conv_id`` is their smallest id, and ``parent_conv_id`` is the parent's ``conv_id``.
    ``n_leaves`` counts the leaves in its subtree, and ``saved_tokens`` counts the words saved there
    by storing each turn once instead of once per conversation. The root has depth 0, no parent and
    no turn.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(
        cls,
        numbered_turns: DataFrame,
        conversations: DataFrame | None = None,
        max_task_nodes: int = MAX_TASK_NODES,
    ) -> PrefixTrie:
        """Build a trie from the output of :func:`number_turns`.

        Any ``conv_id`` in ``conversations`` that has no turns is assigned to the root.
        """
        conv_ids = numbered_turns.select("conv_id")
        if conversations is not None:
            conv_ids = conv_ids.union(conversations.select("conv_id").dropna())
        root_rows = conv_ids.distinct().withColumns(
            {"depth": F.lit(0), "n_words": F.lit(0)}
        )
        paths = _build_paths(
            numbered_turns.unionByName(root_rows, allowMissingColumns=True)
        )
        nodes = _aggregate_nodes(paths)
        measures = {
            "n_leaves": (F.col("n_children") == 0).cast("bigint"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("n_words"),
        }
        forest = nodes.where("depth > 0").drop("salts")
        root = nodes.select(
            F.any_value(F.when(F.col("depth") == 0, F.struct("*")), True).alias("root"),
            *(F.sum(measure).alias(name) for name, measure in measures.items()),
        )
        forest_totals = subtree_totals(
            forest, paths.drop("component"), max_task_nodes, **measures
        )
        node_totals = forest_totals.unionByName(
            root.where("root IS NOT NULL").select("root.*", *measures),
            allowMissingColumns=True,
        )
        parents = nodes.select(
            F.col("node").alias("parent"),
            F.explode("salts").alias("salt"),
            F.col("path").alias("parent_conv_id"),
        )
        with_parents = node_totals.withColumn("salt", _salt()).join(
            parents, ["parent", "salt"], "left"
        )
        return cls(
            with_parents.withColumnRenamed("path", "conv_id").select(
                *(
                    "node",
                    "parent",
                    "conv_id",
                    "depth",
                    "parent_conv_id",
                    "digest",
                    "n_words",
                ),
                *("n_convs", "n_children", "n_leaves", "saved_tokens"),
            ),
            paths.where("depth = last_depth").select(
                F.col("path").alias("conv_id"), "node"
            ),
        )

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn; null for the root."""
        texts = _normalize_turns(turns).select(
            "conv_id", _turn_digest(), "role", "text"
        )
        join_keys = ["conv_id", "digest"]
        joined = self.nodes.join(texts.dropDuplicates(join_keys), join_keys, "left")
        return joined.select(*self.nodes.columns, "role", "text")


def build_prefix_trie(turns: DataFrame) -> PrefixTrie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A null role or text is treated as empty, and texts are compared in full. Null turn numbers sort
    first, ties are broken by role and then text, and duplicate rows count as separate turns. Rows
    with a null ``conv_id`` are ignored. Empty input yields no nodes. Other columns are not read.
    """
    return PrefixTrie.of(number_turns(turns))


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, role and text ``digest``, and ``n_words``.

    Text is shuffled only for turns with a duplicate turn number, where it is needed to break ties.
    """
    keyed = _normalize_turns(turns).withColumn("slot", F.xxhash64("conv_id", "turn"))
    duplicate_keys = materialize_join_keys(
        keyed.groupBy("slot").count().where("count > 1")
    )
    hashed = keyed.join(duplicate_keys, "slot", "left").select(
        "conv_id",
        "turn",
        F.when(F.isnotnull("count"), F.struct("role", "text")).alias("tie"),
        F.monotonically_increasing_id().alias("row"),
        _turn_digest(),
        F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words"),
    )
    ranked = _group_by_conversation(hashed, "turn", "tie", "row").before(
        earlier=(F.sum, F.lit(1))
    )
    depth = (F.coalesce("earlier", F.lit(0)) + 1).alias("depth")
    return materialize(ranked.rows().select("conv_id", depth, "digest", "n_words"))


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.where(F.isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )


def _hash(*cols: Column | str) -> Column:
    return F.unhex(F.substring(F.sha2(F.concat_ws(":", *cols), 256), 1, 32))


def _turn_digest() -> Column:
    return _hash(F.length("role"), "role", "text").alias("digest")


def _salt() -> Column:
    return F.pmod(F.hash("node"), SALTS)


def _group_by_conversation(df: DataFrame, *order_by: str) -> OrderedGroups:
    materialized, metrics = materialize_and_measure(df, count="count(*)")
    return OrderedGroups.of(materialized, ["conv_id"], order_by, metrics["count"])


def _build_paths(turns: DataFrame) -> DataFrame:
    """Convert each conversation to a ``path`` of nodes, with its first turn as the ``component``.

    A node's hash is derived from the running sum of its turns' hashes, each keyed by depth, so it
    can be computed in blocks.
    """
    turn_hashes = {
        lane: F.xxhash64(F.lit(lane), "depth", "digest").cast("decimal(20,0)")
        for lane in ("high", "low")
    }
    first_digest = F.when(F.col("depth") == 1, F.col("digest"))
    cumulative = (
        _group_by_conversation(turns, "depth")
        .before(
            opening=(F.min, first_digest),
            **{lane: (F.sum, value) for lane, value in turn_hashes.items()},
        )
        .after(last_depth=(F.max, "depth"))
    )
    prefix_sums = (
        F.coalesce(lane, F.lit(0)) + value for lane, value in turn_hashes.items()
    )
    return materialize(
        cumulative.rows().select(
            F.col("conv_id").alias("path"),
            _hash(*prefix_sums).alias("node"),
            F.when(F.col("depth") > 0, _hash(*turn_hashes)).alias("parent"),
            *("depth", "digest", "n_words"),
            F.coalesce("opening", "digest").alias("component"),
            F.coalesce("last_depth", "depth").alias("last_depth"),
        )
    )


def _aggregate_nodes(paths: DataFrame) -> DataFrame:
    """Aggregate paths into distinct nodes. ``weight`` counts the path rows at or below a node."""
    nodes = materialize(
        paths.groupBy("node", "parent", "component", "depth", "digest", "n_words").agg(
            F.min("path").alias("path"),
            F.count("*").alias("n_convs"),
            F.sum(F.col("last_depth") - F.col("depth") + 1).alias("weight"),
        )
    )
    child_stats = nodes.groupBy("parent").agg(F.count("*"), F.collect_set(_salt()))
    with_children = nodes.join(
        child_stats.toDF("node", "n_children", "salts"), "node", "left"
    )
    return materialize(with_children.fillna({"n_children": 0}))
