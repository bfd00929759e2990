"""Analytics jobs for user-facing tracker metrics: counts, totals, rankings and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuemill.functions.decimals import fractional_part, combine_parts, integer_part
from issuemill.functions.text import is_not_blank
from issuemill.operators.attributes import (
    filter_field_values,
    filter_values,
    numeric_cells,
)
from issuemill.operators.fields import load_fields
from issuemill.operators.lookups import join_required_lookups
from issuemill.operators.statuses import compute_daily_status_counts, with_open_flag
from issuemill.operators.transitions import (
    count_reopenings,
    compute_status_periods,
    summarize_status_periods,
)
from issuemill.plans.reports import ISSUES
from issuemill.sources.tables import Source, Tables, open_tables

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def issue_counts_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Cube the issues report's counts and hours by project, tracker and status."""
    tables = open_tables(spark, source)
    dimensions = ("project_id", "tracker_id", "status_id")
    ids_with_values = (
        filter_values(tables["custom_values"], "issue").select("owner_id").distinct()
    )
    # Pre-aggregate so that the cube's 8x row expansion applies to groups rather than issues.
    pre_aggregated = (
        join_required_lookups(tables["issues"], ISSUES.lookups(tables))
        .join(ids_with_values, F.expr("id = owner_id"))
        .groupBy(*dimensions, "assigned_to_id")
        .agg(F.expr("count(*) AS issues"), F.expr("sum(estimated_hours) AS hours"))
    )
    return (
        with_open_flag(pre_aggregated, tables["enumerations"])
        .cube(*dimensions)
        .agg(
            F.expr("sum(issues) AS issue_count"),
            F.expr("sum(IF(is_open, issues, 0)) AS open_count"),
            F.expr("count(DISTINCT assigned_to_id) AS assignee_count"),
            F.expr("sum(hours) AS estimated_hours"),
        )
    )


def top_attribute_values(
    spark: SparkSession, source: Source, *, places: int = 5
) -> DataFrame:
    """Return the top ``places`` values by issue count for each project and list field."""
    tables = open_tables(spark, source)
    fields = [
        f for f in load_fields(tables["custom_fields"], "issue") if f.format == "list"
    ]
    rank_window = Window.partitionBy("project_id", "field_id").orderBy(
        F.desc("count"), "value"
    )
    return (
        filter_field_values(tables["custom_values"], fields)
        .where(is_not_blank("value"))
        .distinct()
        .join(tables["issues"], F.expr("owner_id = id"))
        .groupBy("project_id", "field_id", "value")
        .count()
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .selectExpr("project_id", "field_id", "place", "value", "count AS issue_count")
    )


def numeric_attribute_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact sum, min and max of each numeric field per project and creation month."""
    return (
        _load_numeric_issue_values(open_tables(spark, source))
        .groupBy(
            "project_id",
            F.expr("trunc(to_date(created_on), 'month') AS month"),
            "field_id",
        )
        .agg(
            F.expr("count(*) AS issue_count"),
            F.sum(integer_part("number")).alias("whole"),
            F.sum(fractional_part("number")).alias("fraction"),
            F.expr("min(number) AS lowest"),
            F.expr("max(number) AS highest"),
        )
        .withColumn("total", combine_parts("whole", "fraction"))
        .select(
            "project_id",
            "month",
            "field_id",
            "issue_count",
            "total",
            "lowest",
            "highest",
        )
    )


def approx_attribute_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 of each numeric field per tracker."""
    quantiles = (
        f"percentile_approx(double(number), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        _load_numeric_issue_values(open_tables(spark, source))
        .groupBy("field_id", "tracker_id")
        .agg(F.expr("count(*) AS value_count"), F.expr(f"{quantiles} AS q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def version_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Compute roadmap metrics per version: open, unassigned and late issues, and remaining hours."""
    tables = open_tables(spark, source)
    versions = tables["project_versions"].selectExpr(
        "id AS version_id", "effective_date"
    )
    remaining_hours = "estimated_hours * (100L - done_ratio) / 100"
    # Totals per due date are enough to count late issues, and avoid join skew from large versions.
    due_date_totals = (
        with_open_flag(tables["issues"], tables["enumerations"])
        .where("fixed_version_id IS NOT NULL")
        .groupBy(F.expr("fixed_version_id AS version_id"), "due_date")
        .agg(
            F.expr("count(*) AS issues"),
            F.expr("count_if(is_open) AS open"),
            F.expr("count_if(is_open AND assigned_to_id IS NULL) AS unassigned"),
            F.expr(f"sum(IF(is_open, {remaining_hours}, NULL)) AS hours"),
        )
    )
    return (
        versions.join(due_date_totals, "version_id", "left")
        .groupBy("version_id")
        .agg(
            F.expr("coalesce(sum(issues), 0) AS issue_count"),
            F.expr("coalesce(sum(open), 0) AS open_count"),
            F.expr("coalesce(sum(unassigned), 0) AS unassigned_count"),
            F.expr("sum(IF(due_date > effective_date, open, 0)) AS late_count"),
            F.expr("coalesce(sum(hours), 0) AS remaining_hours"),
        )
    )


def daily_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count issues per project and status at the end of each day.

    This recovers the history that a full rebuild does not retain.
    """
    tables = open_tables(spark, source)
    return compute_daily_status_counts(tables["issues"], tables["issue_edits"])


def time_in_status(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the time issues spent in each status, per project and tracker."""
    tables = open_tables(spark, source)
    return summarize_status_periods(
        compute_status_periods(tables["issues"], tables["issue_edits"])
    )


def reopened_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Count the issues that went from a closed status to an open one, per project and tracker."""
    tables = open_tables(spark, source)
    return count_reopenings(
        tables["issues"], tables["issue_edits"], tables["enumerations"]
    )


def _load_numeric_issue_values(tables: Tables) -> DataFrame:
    """Return numeric custom field values joined to their issues."""
    cells = numeric_cells(
        tables["custom_values"], load_fields(tables["custom_fields"], "issue")
    )
    return cells.join(tables["issues"], F.expr("owner_id = id"))
