"""Learn a per-host tree of URL path templates from labelled pages, using only built-in functions.

Numbers and identifiers in a path are first replaced with wildcards, then the tree is expanded to
the full depth of every path. Under each node, rare segments are collapsed into the wildcard, and
branches whose bad-page rates do not differ significantly are merged along with their subtrees.
A template is rejected if its smoothed bad-page rate is high.

A node with few paths has its whole subtree built within a single row. Larger nodes are expanded
one fork at a time by aggregating and joining materialized tables, so a host may be of any size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.llm.path_branches import (
    WILDCARD,
    TreeSettings,
    bad_rate_band,
    merge_pools,
    make_pool,
    sort_name,
    build_subtree_templates,
)
from issuemill.sources.scratch import materialize, materialize_and_measure

# Matches a whole segment of hex characters and dashes with at least one digit, or any number.
VARIABLE_PART = r"(?<=/)(?=[a-fA-F-]*[0-9])[0-9a-fA-F-]{8,}(?![0-9A-Za-z-])|[0-9]+"
COUNTS = ("n_urls", "n_labelled", "n_bad")
NODE = ("host", "template")
# These thresholds only select the expansion strategy and do not affect the resulting templates.
# With few levels left, looking ahead saves no passes.
FEW_LEVELS = 2
MAX_ROW_SHAPES, MAX_ROW_BYTES = 2048, 2 << 20


def path_shape(path: Column) -> Column:
    """Split a path into non-empty segments, replacing numbers and identifiers with wildcards."""
    return F.array_remove(
        F.split(F.regexp_replace(path, VARIABLE_PART, WILDCARD), "/"), ""
    )


def learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return ``template``, ``bad_share`` and ``rejected`` for each ``host`` and path ``shape``.

    ``urls`` has ``host``, ``path`` and ``is_bad``, which is null for an unlabelled page. Merged
    branches are written ``{de+2}``, for ``de`` and two more, or as the wildcard if they include it.
    """
    shapes = _with_templates(
        urls.groupBy("host", path_shape(F.col("path")).alias("shape"))
        .agg(F.count("*"), F.count("is_bad"), F.count_if("is_bad"))
        .toDF("host", "shape", *COUNTS),
        settings,
    )

    n_bad = F.sum("n_bad")
    n_labelled = F.sum("n_labelled")
    host_priors = materialize(
        shapes.groupBy("host").agg(((n_bad + 1) / (n_labelled + 2)).alias("prior"))
    )
    smoothed_rate = (F.col("n_bad") + settings.smoothing * F.col("prior")) / (
        F.col("n_labelled") + settings.smoothing
    )
    templates = materialize(shapes.groupBy(*NODE).agg(*_count_aggregates())).join(
        host_priors, "host"
    )
    scored_templates = templates.select(*NODE, smoothed_rate.alias("bad_share"))
    return materialize(
        shapes.select(*NODE, "shape")
        .join(scored_templates, list(NODE))
        .withColumn("rejected", F.col("bad_share") >= settings.reject_share)
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNTS]


def _branch_or_wildcard(settings: TreeSettings) -> Column:
    return F.when(F.col("n_urls") >= settings.min_urls, F.col("branch")).otherwise(
        WILDCARD
    )


def _with_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add each shape's ``template``. A temporary ``level`` column counts the segments covered."""
    completed_dfs = []

    def split_off_completed(df: DataFrame) -> tuple[DataFrame, int]:
        materialized, metrics = materialize_and_measure(
            df, levels_left="coalesce(max(size(shape) - level), 0)"
        )
        completed_dfs.append(materialized.where("level = size(shape)"))
        return materialized.where("level < size(shape)"), metrics["levels_left"]

    root_shapes = shapes.withColumns({"template": F.lit(""), "level": F.lit(0)})
    pending, levels_left = split_off_completed(root_shapes)
    while levels_left:
        if levels_left > FEW_LEVELS:
            heavy_nodes, n_heavy = _find_heavy_nodes(pending)
            completed_dfs.append(
                _expand_subtrees(
                    pending.join(heavy_nodes, list(NODE), "left_anti"), settings
                )
            )
            if not n_heavy:
                break
            pending = pending.join(heavy_nodes, list(NODE), "left_semi")
            pending, levels_left = split_off_completed(
                _expand_to_forks(pending, settings)
            )
        if levels_left:
            pending, levels_left = split_off_completed(
                _expand_one_level(pending, settings)
            )
    return reduce(DataFrame.unionByName, completed_dfs).drop("level")


def _find_heavy_nodes(shapes: DataFrame) -> tuple[DataFrame, int]:
    size_bytes = F.sum(F.octet_length(F.array_join("shape", "/")))
    is_heavy = (F.count("*") > MAX_ROW_SHAPES) | (size_bytes > MAX_ROW_BYTES)
    nodes = shapes.groupBy(*NODE).agg(is_heavy.alias("is_heavy")).where("is_heavy")
    materialized, metrics = materialize_and_measure(
        nodes.select(*NODE), count="count(*)"
    )
    return materialized, metrics["count"]


def _expand_subtrees(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Complete each shape's template, expanding all remaining levels of a node at once."""
    leaves = build_subtree_templates(
        F.col("shapes"), F.col("template"), F.col("level"), settings
    )
    return materialize(
        shapes.groupBy(*NODE, "level")
        .agg(F.collect_list(F.struct("shape", *COUNTS)).alias("shapes"))
        .select("host", "level", "shapes", F.inline(leaves))
        .selectExpr(
            "host", "level", "template", "inline(transform(members, at -> shapes[at]))"
        )
    )


def _expand_to_forks(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each shape's template down to the next fork under its node.

    A node's URLs do not diverge before that fork, so those levels can be counted in one pass.
    """
    # Key each node by a hash to avoid repeating a long template for every exploded segment.
    keyed = shapes.withColumns(
        {
            "node": F.sha2(F.concat(*NODE), 256),
            "tail": F.slice("shape", F.col("level") + 1, F.size("shape")),
        }
    )
    branch = _branch_or_wildcard(settings)
    fork_position = F.array_position("levels.is_fork", True).cast("int")
    run_length = F.when(fork_position > 0, fork_position - 1).otherwise(
        F.size("levels")
    )
    runs = materialize(
        keyed.select("node", "n_urls", F.posexplode("tail").alias("at", "branch"))
        .groupBy("node", "at", "branch")
        .agg(F.sum("n_urls").alias("n_urls"))
        .groupBy("node", "at")
        .agg(
            F.min(branch).alias("name"),
            (F.min(branch) != F.max(branch)).alias("is_fork"),
        )
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "name", "is_fork"))).alias(
                "levels"
            )
        )
        .select("node", F.slice("levels.name", 1, run_length).alias("run"))
    )
    segments = F.slice("run", 1, F.size("tail"))
    return (
        keyed.join(runs, "node")
        .withColumn("template", F.concat_ws("/", "template", segments))
        .withColumn("level", F.col("level") + F.size(segments))
        .drop("node", "tail", "run")
    )


def _expand_one_level(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each shape's template with the branch that its next segment maps to."""
    shapes = shapes.withColumn("branch", F.get("shape", F.col("level")))
    branches = materialize(
        shapes.groupBy(*NODE, "branch")
        .agg(*_count_aggregates())
        .groupBy(*NODE, _branch_or_wildcard(settings).alias("branch"))
        .agg(*_count_aggregates())
        .withColumn(
            "band", bad_rate_band(F.col("n_bad"), F.col("n_labelled"), settings)
        )
    )
    merged_names = materialize(_name_merged_branches(branches, settings))
    edges = branches.join(merged_names, [*NODE, "band"], "left").select(
        *NODE, "branch", F.coalesce("name", "branch").alias("name")
    )
    segment = F.coalesce("name", F.lit(WILDCARD))
    return (
        shapes.join(edges, [*NODE, "branch"], "left")
        .withColumn("template", F.concat_ws("/", "template", segment))
        .withColumn("level", F.col("level") + 1)
        .drop("branch", "name")
    )


def _name_merged_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the merged branch name for each node and bad-page rate band.

    Siblings in the same band are pooled first, so a node has few entries regardless of fan-out.
    """
    first_branch = F.min(sort_name(F.col("branch")))
    pool = make_pool(
        F.array("band"), F.sum("n_bad"), F.sum("n_labelled"), first_branch, F.count("*")
    )
    return (
        branches.where(F.col("band").isNotNull())
        .groupBy(*NODE, "band")
        .agg(pool.alias("entry"))
        .groupBy(*NODE)
        .agg(F.collect_list("entry").alias("entries"))
        .select(*NODE, F.inline(merge_pools(F.col("entries"), settings)))
        .select(*NODE, "name", F.explode("bands").alias("band"))
    )
