"""Find sets with a high Jaccard similarity without an all-pairs comparison.

Identical sets are deduplicated first. Candidate pairs must pass a length filter and a prefix filter
(sharing one of their rarest elements), and are then verified exactly. The filters have no false
negatives (Xiao et al., 2008), and common elements from a shared template generate no candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuemill.operators.groups import with_group_totals
from issuemill.session import task_count
from issuemill.sources.scratch import materialize

# Filters use a slightly lower threshold so that rounding errors cannot drop a valid pair.
SLACK = 1e-9
# Large buckets and duplicate groups are salted into tiles of about this many members for joins.
TILE_SIZE = 128


def with_duplicate_groups(sets: DataFrame) -> DataFrame:
    """Add ``original`` (the lowest id with identical ``elements``) and the number of ``copies``."""
    return with_group_totals(
        sets, ["elements"], "id", original=(F.min, "id"), copies=(F.sum, F.lit(1))
    )


def find_similar_distinct_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``id_a, id_b, shared, similarity`` for the pairs at or above the Jaccard threshold.

    The input has ``id, elements`` and must not contain duplicate sets.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    return (
        generate_candidate_pairs(sets, threshold)
        .join(sets.selectExpr("id AS id_a", "elements AS a"), "id_a")
        .join(sets.selectExpr("id AS id_b", "elements AS b"), "id_b")
        .withColumn("shared", F.expr("CAST(size(array_intersect(a, b)) AS bigint)"))
        .selectExpr(
            "id_a",
            "id_b",
            "shared",
            "shared / (size(a) + size(b) - shared) AS similarity",
        )
        .where(F.col("similarity") >= threshold)
    )


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Find similar pairs like :func:`find_similar_distinct_sets`, but allow duplicate sets.

    ``elements`` must be sorted. Duplicates are excluded from the search and joined back afterwards.
    """
    members = materialize(
        _assign_tiles(with_duplicate_groups(materialize(sets)), "copies")
    )
    distinct_sets = members.where("id = original")
    self_pairs = distinct_sets.where("copies > 1").selectExpr(
        "id", "id", "size(elements)", "1D"
    )
    pairs = find_similar_distinct_sets(distinct_sets, threshold).union(self_pairs)
    pairs = pairs.toDF("original_a", "original_b", "shared", "similarity")
    for side in "ab":
        join_key = f"original_{side}"
        pairs = _join_tiles(
            pairs.join(
                distinct_sets.selectExpr(f"id AS {join_key}", "tiles"), join_key
            ),
            members.selectExpr(f"original AS {join_key}", "tile", f"id AS {side}"),
            join_key,
        )
    return pairs.where("original_a != original_b OR a < b").selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "shared", "similarity"
    )


def generate_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct ``id_a, id_b`` pairs whose similarity may reach the threshold.

    Each set's elements are ordered rarest first. The first shared element must be followed by
    enough elements in both sets, which gives the smaller set a stricter prefix filter.
    """
    min_sim = threshold - SLACK
    elements = sets.selectExpr(
        "id", "size(elements) AS size", "explode(elements) AS element"
    )
    frequencies = with_group_totals(
        elements, ["element"], "id", holders=(F.sum, F.lit(1))
    )
    remaining = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("holders"), F.desc("element"))
    )
    prefixes = materialize(
        _assign_tiles(frequencies, "holders")
        .withColumn("remaining", remaining)
        .where(f"holders > 1 AND remaining >= {min_sim}D * size")
    )
    short_prefixes = prefixes.where(
        f"remaining >= {2 * min_sim / (1 + min_sim)}D * size"
    )
    min_overlap = f"{min_sim / (1 + min_sim)}D * (small.size + large.size)"
    return (
        _join_tiles(
            short_prefixes.selectExpr(
                "element", "tiles", "(size, id, remaining) AS small"
            ),
            prefixes.selectExpr("element", "tile", "(size, id, remaining) AS large"),
            "element",
        )
        .where(
            f"small < large AND least(small.remaining, large.remaining) >= {min_overlap}"
        )
        .selectExpr(
            "least(small.id, large.id) AS id_a", "greatest(small.id, large.id) AS id_b"
        )
        .distinct()
    )


def _assign_tiles(members: DataFrame, size_col: str) -> DataFrame:
    """Add ``tiles``, the group's number of salt buckets, and ``tile``, the member's salt."""
    return members.withColumn(
        "tiles", F.expr(f"ceil({size_col} / {TILE_SIZE})")
    ).withColumn("tile", F.expr("pmod(xxhash64(id), tiles)"))


def _join_tiles(rows: DataFrame, members: DataFrame, group: str) -> DataFrame:
    """Join rows to their group's members, salting the join key with ``tile`` to avoid skew."""
    return (
        rows.selectExpr("* EXCEPT (tiles)", "explode(sequence(0L, tiles - 1)) AS tile")
        .repartition(task_count(rows.sparkSession), group, "tile")
        .join(members, [group, "tile"])
        .drop("tile")
    )
