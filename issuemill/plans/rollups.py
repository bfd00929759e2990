"""Subtree rollups and attribute values inherited from ancestors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.decimals import fractional_part, combine_parts, integer_part
from issuemill.operators.attributes import (
    filter_field_values,
    first_non_blank_values,
    numeric_cells,
)
from issuemill.operators.fields import load_fields
from issuemill.operators.forest import Forest
from issuemill.operators.nested_sets import compute_nested_set_bounds
from issuemill.operators.statuses import with_open_flag
from issuemill.sources.scratch import materialize
from issuemill.sources.tables import Source, open_tables


def subtree_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate issue counts, hours and the date range over each reachable issue's subtree."""
    tables = open_tables(spark, source)
    issues = tables["issues"]
    forest = Forest.of(issues)
    parents = issues.selectExpr("parent_id AS id", "true AS has_children").distinct()
    metrics = (
        with_open_flag(issues, tables["enumerations"])
        .join(forest.nodes.select("id", "line"), "id")
        .join(parents, "id", "left")
        .selectExpr(
            "line",
            "1 AS issue_count",
            "IF(has_children, 0, 1) AS leaf_count",
            "IF(is_open, 1, 0) AS open_count",
            "estimated_hours AS total_hours",
            "start_date AS first_start",
            "due_date AS last_due",
        )
    )
    sum_aggs = dict.fromkeys(
        ["issue_count", "leaf_count", "open_count", "total_hours"], F.sum
    )
    return forest.subtree_totals(
        metrics, {**sum_aggs, "first_start": F.min, "last_due": F.max}
    )


def subtree_attribute_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each numeric custom field over each issue's subtree, e.g. to get an epic's budget."""
    tables = open_tables(spark, source)
    forest = Forest.of(tables["issues"])
    numeric_values = (
        numeric_cells(
            tables["custom_values"], load_fields(tables["custom_fields"], "issue")
        )
        .join(forest.nodes, F.expr("owner_id = id"))
        .withColumns(
            {
                "whole": integer_part("number"),
                "fraction": fractional_part("number"),
                "contributors": F.lit(1),
            }
        )
    )
    sum_aggs = dict.fromkeys(["whole", "fraction", "contributors"], F.sum)
    return forest.subtree_totals(
        numeric_values, sum_aggs, by=["field_id"], own=["number"]
    ).select(
        "id",
        "field_id",
        F.col("number").alias("own_value"),
        combine_parts("whole", "fraction").alias("total"),
        "contributors",
    )


def inherited_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest non-blank ancestor value for each empty list field of a subtask."""
    tables = open_tables(spark, source)
    forest = Forest.of(tables["issues"])
    fields = [
        f for f in load_fields(tables["custom_fields"], "issue") if f.is_single_choice
    ]
    explicit_values = materialize(
        first_non_blank_values(filter_field_values(tables["custom_values"], fields))
        .join(forest.nodes, F.expr("owner_id = id"))
        .selectExpr("id", "field_id", "struct(depth, id, value) AS nearest")
    )
    subtasks = Forest(forest.nodes.where("depth > 0"), forest.upper_tiers)
    return (
        subtasks.path_totals(explicit_values, {"nearest": F.max}, by=["field_id"])
        .where("nearest.id != id")
        .selectExpr(
            "id",
            "field_id",
            "nearest.value",
            "nearest.id AS source_id",
            "depth - nearest.depth AS distance",
        )
    )


def project_tree_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each project's nested set bounds and its issue counts, including subprojects."""
    tables = open_tables(spark, source)
    forest = Forest.of(tables["projects"])
    direct_counts = (
        with_open_flag(tables["issues"], tables["enumerations"])
        .groupBy(F.expr("project_id AS id"))
        .agg(
            F.expr("count(*) AS own_issues"), F.expr("count_if(is_open) AS open_issues")
        )
        .withColumn("total_issues", F.col("own_issues"))
        .join(forest.nodes, "id")
    )
    totals = forest.subtree_totals(
        direct_counts, {"total_issues": F.sum, "open_issues": F.sum}, own=["own_issues"]
    )
    count_columns = ["own_issues", "total_issues", "open_issues"]
    bounds = compute_nested_set_bounds(forest)
    return bounds.join(totals.select("id", *count_columns), "id", "left").fillna(
        0, count_columns
    )
