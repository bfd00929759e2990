"""Jobs that cast, aggregate, profile and validate custom field values in long format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.parsing import parse_long
from issuemill.functions.text import normalize_text, is_not_blank
from issuemill.operators.attributes import (
    CELL_KEYS,
    TEXT_LIMIT,
    count_values,
    filter_field_values,
    reference_targets,
    resolve_references,
    collect_value_lists,
)
from issuemill.operators.comparison import hold_same_rows
from issuemill.operators.fields import REFERENCE_FORMATS, load_fields
from issuemill.operators.groups import with_group_totals
from issuemill.operators.owners import OwnerPartitionedValues, find_skewed_owners
from issuemill.operators.validation import validate_values
from issuemill.plans.reports import REPORTS
from issuemill.session import run_concurrently
from issuemill.sources.scratch import materialize
from issuemill.sources.tables import Source, open_tables
from issuemill.sources.targets import open_target

# HyperLogLog sketches with 2 ** 14 registers have a standard error below 1%.
SKETCH_BITS = 14


def typed_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return typed cells for all four reports in long format, with references resolved to names."""
    tables = open_tables(spark, source)
    fields, targets, skewed_owners = run_concurrently(
        spark,
        lambda: load_fields(tables["custom_fields"]),
        lambda: reference_targets(tables["users"], tables["project_versions"]),
        lambda: find_skewed_owners(
            tables["custom_values"].selectExpr("customized_id AS owner_id")
        ),
    )
    values = filter_field_values(tables["custom_values"], fields)
    return OwnerPartitionedValues.of(
        values, fields, targets, skewed_owners
    ).typed_cells()


def truncated_report_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return text cells over the report length limit, with the number of characters truncated."""
    tables = open_tables(spark, source)
    fields = [
        field for field in load_fields(tables["custom_fields"]) if not field.is_typed
    ]
    return (
        filter_field_values(tables["custom_values"], fields)
        .groupBy(*CELL_KEYS)
        .agg(
            F.expr("count(value) AS value_count"),
            F.expr("sum(length(value)) + count(value) - 1 AS full_length"),
        )
        .withColumn("lost_length", F.expr(f"full_length - {TEXT_LIMIT}"))
        .where("lost_length > 0")
    )


def multi_value_arrays(spark: SparkSession, source: Source) -> DataFrame:
    """Return multi-valued cells as arrays, avoiding the reports' ambiguous commas and truncation."""
    tables = open_tables(spark, source)
    fields = [field for field in load_fields(tables["custom_fields"]) if field.multiple]
    return collect_value_lists(filter_field_values(tables["custom_values"], fields))


def multi_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count occurrences of each value per multi-valued cell, for cells too large for an array."""
    tables = open_tables(spark, source)
    fields = [field for field in load_fields(tables["custom_fields"]) if field.multiple]
    return count_values(filter_field_values(tables["custom_values"], fields))


def resolve_multi_references(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve multi-valued user and version references to names. Reports show them as raw ids."""
    tables = open_tables(spark, source)
    fields = load_fields(tables["custom_fields"])
    fields = [
        field
        for field in fields
        if field.multiple and field.format in REFERENCE_FORMATS
    ]
    reference_counts = (
        filter_field_values(tables["custom_values"], fields)
        .groupBy(*CELL_KEYS, parse_long("value").alias("int_value"))
        .count()
        .where("int_value IS NOT NULL")
    )
    targets = reference_targets(tables["users"], tables["project_versions"])
    return resolve_references(reference_counts, fields, targets).selectExpr(
        *CELL_KEYS, "int_value AS target_id", "count AS mentions", "found", "label"
    )


def single_value_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find single-valued cells with duplicate or conflicting values.

    Reports render these cells as null or as concatenated text.
    """
    tables = open_tables(spark, source)
    fields = [
        field for field in load_fields(tables["custom_fields"]) if not field.multiple
    ]
    values = filter_field_values(tables["custom_values"], fields).where(
        "value IS NOT NULL"
    )
    return (
        count_values(values)
        .groupBy(*CELL_KEYS)
        .agg(
            F.expr("sum(occurrences) AS value_count"),
            F.expr("sort_array(collect_list(value)) AS distinct_values"),
        )
        .where("value_count > 1")
        .withColumn(
            "kind", F.expr("IF(size(distinct_values) = 1, 'repeat', 'conflict')")
        )
    )


def single_value_conflict_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``single_value_conflicts`` with one row per distinct value, for cells of any size."""
    tables = open_tables(spark, source)
    fields = [
        field for field in load_fields(tables["custom_fields"]) if not field.multiple
    ]
    values = filter_field_values(tables["custom_values"], fields).where(
        "value IS NOT NULL"
    )
    total_aggs = {"value_count": (F.sum, "occurrences")}
    return (
        with_group_totals(
            materialize(count_values(values)), CELL_KEYS, "value", **total_aggs
        )
        .where("value_count > 1")
        .withColumn(
            "kind", F.expr("IF(occurrences = value_count, 'repeat', 'conflict')")
        )
    )


def attribute_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute usage statistics per custom field to help find unused or misused fields."""
    tables = open_tables(spark, source)
    count_exprs = {
        "row_count": "count(*)",
        "blank_count": "count(*) - count(filled)",
        "filled_owners": "count(DISTINCT IF(filled IS NULL, NULL, owner_id))",
        "distinct_values": "count(DISTINCT filled)",
    }
    usage = (
        filter_field_values(
            tables["custom_values"], load_fields(tables["custom_fields"])
        )
        .withColumn("filled", F.when(is_not_blank("value"), F.col("value")))
        .groupBy("field_id")
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
            F.expr("max(length(filled)) AS max_length"),
        )
    )
    field_ids = tables["custom_fields"].selectExpr("id AS field_id")
    return field_ids.join(usage, "field_id", "left").fillna(0, list(count_exprs))


def approx_distinct_values(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct value and owner counts per field, shuffling only HLL sketches, not rows."""

    def approx_distinct_sql(hash_col: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({hash_col}, {SKETCH_BITS}))"

    return (
        open_tables(spark, source)["custom_values"]
        .withColumn(
            "owner_hash", F.xxhash64(normalize_text("customized_type"), "customized_id")
        )
        .withColumn("value_hash", F.expr("IF(value IS NULL, NULL, xxhash64(value))"))
        .groupBy(F.expr("custom_field_id AS field_id"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"{approx_distinct_sql('value_hash')} AS distinct_values"),
            F.expr(f"{approx_distinct_sql('owner_hash')} AS distinct_owners"),
        )
    )


def validate_custom_values(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split ``custom_values`` into clean and quarantine tables, and return the quarantined rows.

    Neither table is published unless their union exactly matches the input rows.
    """
    tables = open_tables(spark, source)
    values = tables["custom_values"]
    owner_tables = {
        report.owner_type: tables[report.base_table] for report in REPORTS.values()
    }
    validated = validate_values(
        values, load_fields(tables["custom_fields"]), owner_tables
    )
    outputs = {
        "custom_values_clean": validated.where("reason IS NULL").drop("reason"),
        "custom_values_quarantine": validated.where("reason IS NOT NULL"),
    }
    with open_target(spark, target).staged(outputs) as staged_tables:
        clean, quarantine = staged_tables.values()
        if not hold_same_rows(values, clean.union(quarantine.drop("reason"))):
            raise RuntimeError(
                "the clean and quarantined rows do not add up to custom_values"
            )
    return quarantine
