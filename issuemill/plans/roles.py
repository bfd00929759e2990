"""Jobs that find roles to merge: exact duplicates, near-duplicates and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.operators.clustering import cluster_vectors
from issuemill.operators.permissions import RULES, Permissions, permission_rules
from issuemill.operators.similarity import (
    with_duplicate_groups,
    find_similar_distinct_sets,
    find_similar_sets,
)
from issuemill.plans.permissions import load_permissions
from issuemill.sources.scratch import materialize
from issuemill.sources.small_tables import create_literal_df
from issuemill.sources.tables import Source, Tables, open_tables
from issuemill.sources.targets import open_target


def equivalent_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Group roles that have identical effective permissions."""
    return _group_by_permissions(
        load_permissions(open_tables(spark, source))
    ).selectExpr("id AS role_id", "original AS group_id", "copies AS group_size")


def similar_roles(
    spark: SparkSession, source: Source, *, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of near-duplicate roles by the Jaccard similarity of their workflow rules.

    Every pair at or above the threshold is returned, with exact counts and similarity scores.
    """
    pairs_df = find_similar_sets(
        _build_rule_sets(open_tables(spark, source)), threshold
    )
    return pairs_df.toDF("role_a", "role_b", "shared_rules", "similarity")


def similar_role_groups(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    threshold: float = 0.8,
) -> DataFrame:
    """Like ``similar_roles``, but compare groups of exact duplicates, keyed by lowest role id.

    A group with multiple roles is also paired once with itself, and group membership is written to
    ``role_groups``. This keeps the result from growing with the number of duplicates.
    """
    roles_df = materialize(
        with_duplicate_groups(materialize(_build_rule_sets(open_tables(spark, source))))
    )
    members_df = roles_df.selectExpr("id AS role_id", "original AS group_id")
    open_target(spark, target).replace_table("role_groups", members_df)
    groups_df = roles_df.where("id = original")
    self_pairs_df = groups_df.where("copies > 1").selectExpr(
        "id", "id", "size(elements)", "1D"
    )
    pairs_df = find_similar_distinct_sets(groups_df, threshold).union(self_pairs_df)
    return (
        pairs_df.toDF("group_a", "group_b", "shared_rules", "similarity")
        .join(groups_df.selectExpr("id AS group_a", "copies AS size_a"), "group_a")
        .join(groups_df.selectExpr("id AS group_b", "copies AS size_b"), "group_b")
        .select("group_a", "group_b", "shared_rules", "similarity", "size_a", "size_b")
    )


def cluster_roles(
    spark: SparkSession, source: Source, target: str | None = None, *, clusters: int = 8
) -> DataFrame:
    """Cluster roles by effective permissions and write the centroids to ``role_templates``.

    Return each role's cluster and its distance from the centroid.
    """
    permissions = load_permissions(open_tables(spark, source))
    roles_df = materialize(
        _group_by_permissions(permissions).where("size(elements) > 0")
    )
    vectors_df = roles_df.where("id = original").selectExpr(
        "id", "elements AS vector", "copies AS weight"
    )
    clustering = cluster_vectors(vectors_df, clusters)

    centroids_df = create_literal_df(
        spark,
        (
            {"cluster_id": cluster_id, "mean": centroid}
            for cluster_id, centroid in enumerate(clustering.means)
        ),
        "cluster_id int, mean array<double>",
    )
    mean_precedence = F.get("mean", permissions.layout.cell_number().cast("int")).alias(
        "mean_precedence"
    )
    templates_df = permissions.layout.expand(centroids_df).select(
        "cluster_id", "t_id", "s_id", "f_type", "f_id", mean_precedence
    )
    open_target(spark, target).replace_table("role_templates", templates_df)

    assignments_df = clustering.points.selectExpr(
        "id AS original", "cluster_id", "distance"
    )
    return roles_df.join(assignments_df, "original").selectExpr(
        "id AS role_id", "cluster_id", "distance"
    )


def _build_rule_sets(tables: Tables) -> DataFrame:
    """Collect sorted, distinct rule hashes into ``elements`` for each role that has rules."""
    # Deduplication happens before the shuffle, so set size is bounded by the configuration.
    return (
        permission_rules(tables["workflows"])
        .where("field_key IS NOT NULL AND rule IS NOT NULL")
        .groupBy(F.expr("r_id AS id"))
        .agg(
            F.expr(
                "sort_array(collect_set(xxhash64(t_id, s_id, field_key, rule))) AS elements"
            )
        )
        .join(tables["access_roles"], "id", "left_semi")
    )


def _group_by_permissions(permissions: Permissions) -> DataFrame:
    """Return each role's duplicate group and precedence vector (``elements``, in cell order)."""
    if not permissions.layout.cells_per_role:
        empty_vector_expr = "CAST(array() AS array<tinyint>) AS elements"
        return with_duplicate_groups(
            permissions.access_roles.selectExpr("id", empty_vector_expr)
        )
    # Pack the cell index and precedence into one integer, which sorts much faster than a struct.
    packed = permissions.layout.cell_number() * len(RULES) + F.col("rule_precedence")
    vectors_df = (
        permissions.matrix()
        .groupBy(F.expr("r_id AS id"))
        .agg(F.sort_array(F.collect_list(packed)).alias("cells"))
        .selectExpr(
            "id",
            f"transform(cells, c -> CAST(c % {len(RULES)} AS tinyint)) AS elements",
        )
    )
    return with_duplicate_groups(materialize(vectors_df))
