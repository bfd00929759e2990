"""Near-duplicate clustering with HyperMinHash.

1. Sketch every text in a single scan. Documents with identical shingle sets become one node.
2. Treat nodes that match on a band of registers as candidates. Assuming independent registers,
   about one in a million pairs at a similarity of 0.75 would share no band.
3. Cluster the candidates whose collision-corrected estimate could reach the threshold.
4. Fetch each cluster's texts and verify its links against the full shingle sets.

Steps 3 and 4 use :mod:`~issuemill.llm.linking` to avoid enumerating all pairs in a group. For large
groups of similar but unlinked texts, :mod:`~issuemill.llm.rare_shingles` provides blocking keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.llm.columns import document_join_condition, text_hash, text_or_empty
from issuemill.llm.components import connected_components
from issuemill.llm.hyperminhash import (
    BUCKETS,
    REGISTER,
    estimate_jaccard,
    extract_shingles,
    sketch,
)
from issuemill.llm.linking import Matcher, find_spanning_links
from issuemill.llm.rare_shingles import RareShingleIndex, rare_shingle_blocking_keys
from issuemill.llm.selection import only_listed, materialize_join_keys, without_listed
from issuemill.llm.tasks import Record, map_texts
from issuemill.sources.scratch import materialize, materialize_and_measure

MIN_PERCENT = 75
BAND_REGISTERS = 5
BANDS = BUCKETS // BAND_REGISTERS
# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
MARGIN_STANDARD_ERRORS = 5


def cluster_near_duplicates(
    docs: DataFrame, threshold_pct: int = MIN_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Documents are linked if their five-word shingles have a Jaccard similarity of at least
    ``threshold_pct`` percent. A component's id is its smallest document id, and that document is
    kept. Null texts and texts without words are never linked. A component's id is null only if it
    has no non-null document id. Rows that share an id are evaluated separately, each on its own
    text. Other columns are not read.
    """
    components = _assign_components(docs, threshold_pct)
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = MIN_PERCENT
) -> DataFrame:
    """Keep exactly one row per component, plus all texts without words, preserving all columns.

    If the kept id is duplicated within its component, only one of those rows is retained.
    """
    with_words = _assign_components(docs, threshold_pct).where("root IS NOT NULL")
    components = materialize(with_words.select("doc_id", "text_hash", "root", "kept"))
    representative = F.min(F.when(F.col("kept"), F.struct("doc_id", "text_hash")))
    duplicate_ids, metrics = materialize_and_measure(
        components.groupBy("root")
        .agg(representative.alias("keeper"), F.count_if("kept").alias("rows"))
        .where("rows > 1")
        .select("root", "keeper.*"),
        count="count(*)",
    )
    to_drop = components.where("NOT kept").unionByName(
        components.join(duplicate_ids, "root", "left_semi")
    )
    deduplicated = without_listed(docs, to_drop)
    if not metrics["count"]:
        return deduplicated
    return deduplicated.unionByName(
        only_listed(docs, duplicate_ids).dropDuplicates(["doc_id", "text"])
    )


def _assign_components(docs: DataFrame, threshold_pct: int) -> DataFrame:
    if not MIN_PERCENT <= threshold_pct <= 100:
        raise ValueError(
            f"the bands are laid out for similarities of {MIN_PERCENT} to 100 percent"
        )
    sketch_type = "struct<n_shingles: bigint, digest: binary, registers: binary>"
    sketch_col = map_texts(text_or_empty().cast("binary"), sketch, sketch_type).alias(
        "sketch"
    )
    sketches = materialize(
        docs.select(
            "doc_id", text_hash(), F.octet_length("text").alias("bytes"), sketch_col
        )
        .select("doc_id", "text_hash", "bytes", "sketch.*")
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Node ids are stable once materialized. Each shingle set is represented by its first row.
    first_row = F.struct(
        "node", "doc_id", "text_hash", "bytes", "n_shingles", "registers"
    )
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(first_row).alias("first_row"), F.min("doc_id").alias("first_id"))
        .select("digest", "first_id", "first_row.*")
    )

    clusters = connected_components(
        find_spanning_links(
            _find_candidate_groups(nodes).withColumn(
                "bytes", F.lit(BUCKETS * REGISTER.itemsize)
            ),
            nodes.select("node", "n_shingles", "registers"),
            _make_approximate_matcher(threshold_pct),
            lambda node_ids: rare_shingle_blocking_keys(
                _get_node_texts(docs, nodes.join(node_ids, "node")), threshold_pct
            ),
        )
    )
    roots = connected_components(_verify_links(docs, nodes, clusters, threshold_pct))

    digest_roots = materialize(
        nodes.join(roots, "node", "left").select(
            "digest", "first_id", F.coalesce("root", "node").alias("root")
        )
    )
    component_ids = materialize_join_keys(
        digest_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    digest_components = materialize(
        digest_roots.join(component_ids, "root").select(
            "digest", "root", "component_id"
        )
    )
    return (
        sketches.join(digest_components, "digest", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Group nodes that share an LSH band, merging buckets that have the same smallest node."""
    band_bytes = BAND_REGISTERS * REGISTER.itemsize
    band = F.col("band")
    bucket = F.xxhash64(
        band, F.substring("registers", band * band_bytes + 1, band_bytes)
    )
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    ).select("node", bucket.alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    buckets = materialize_join_keys(buckets.where("size > 1").drop("size"))
    return materialize(
        banded.join(buckets, "bucket").select("group", "node").distinct()
    )


def _verify_links(
    docs: DataFrame, nodes: DataFrame, clusters: DataFrame, threshold_pct: int
) -> DataFrame:
    roots = clusters.select("root", F.col("root").alias("node")).distinct()
    with_roots = clusters.unionByName(roots).withColumnRenamed("root", "group")
    members = materialize(
        with_roots.join(nodes.select("node", "doc_id", "text_hash", "bytes"), "node")
    )
    texts = materialize(_get_node_texts(docs, members))
    return find_spanning_links(
        members.select("group", "node", "bytes"),
        texts,
        _make_exact_matcher(threshold_pct),
        lambda node_ids: rare_shingle_blocking_keys(
            texts.join(materialize_join_keys(node_ids), "node"), threshold_pct
        ),
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "text")
    node_keys = materialize_join_keys(nodes.select("doc_id", "text_hash", "node"))
    matched = texts.join(node_keys, document_join_condition(texts, node_keys))
    return matched.select("node", F.col("text").cast("binary").alias("text")).distinct()


def _make_approximate_matcher(threshold_pct: int) -> Matcher:
    threshold = threshold_pct / 100

    def build_predicate(rows: list[Record]) -> Callable[[int, np.ndarray], np.ndarray]:
        packed = b"".join(row["registers"] for row in rows)
        registers = np.frombuffer(packed, REGISTER).reshape(-1, BUCKETS)
        sizes = np.array([row["n_shingles"] for row in rows])

        def may_match(i: int, candidates: np.ndarray) -> np.ndarray:
            size = sizes[i]
            candidate_sizes = sizes[candidates]
            estimate, used_buckets = estimate_jaccard(
                registers[i], size, registers[candidates], candidate_sizes
            )
            std_error = np.sqrt(threshold * (1 - threshold) / used_buckets)
            passes_size_filter = 100 * np.minimum(
                size, candidate_sizes
            ) >= threshold_pct * np.maximum(size, candidate_sizes)
            return passes_size_filter & (
                estimate + MARGIN_STANDARD_ERRORS * std_error + 1 / used_buckets
                >= threshold
            )

        return may_match

    return build_predicate


def _make_exact_matcher(threshold_pct: int) -> Matcher:
    def build_predicate(rows: list[Record]) -> Callable[[int, np.ndarray], np.ndarray]:
        shingle_ids: dict[tuple[bytes, ...], int] = {}
        shingle_sets = [
            np.array(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in extract_shingles(row["text"])
                ]
            )
            for row in rows
        ]
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        index = RareShingleIndex(shingle_sets, threshold_pct)
        shingle_mask = np.zeros(len(shingle_ids), bool)

        def is_similar(i: int, candidates: np.ndarray) -> np.ndarray:
            is_match = index.may_link(i, candidates)
            to_verify = candidates[is_match]
            shingle_mask[shingle_sets[i]] = True
            overlap = np.array(
                [
                    np.count_nonzero(shingle_mask[shingle_sets[j]])
                    for j in to_verify.tolist()
                ]
            )
            shingle_mask[shingle_sets[i]] = False
            is_match[is_match] = 100 * overlap >= threshold_pct * (
                sizes[i] + sizes[to_verify] - overlap
            )
            return is_match

        return is_similar

    return build_predicate
