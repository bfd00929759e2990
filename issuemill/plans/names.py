"""Generate identifiers and labels from the name columns of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuemill.functions.codes import decode_codes
from issuemill.functions.text import normalize_text
from issuemill.operators import naming
from issuemill.operators.fields import CUSTOM_POSITION_OFFSET, select_attributes
from issuemill.sources.tables import Source, open_tables


def sanitize_names(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each issue subject to a safe identifier, appending the id if characters are lost."""
    issues = open_tables(spark, source)["issues"]
    return naming.sanitize_names(issues, "subject", "id").select(
        "id", "identifier", "suffixed"
    )


def dedupe_names(spark: SparkSession, source: Source) -> DataFrame:
    """Generate deduplicated identifiers for version names, which are frequently repeated."""
    versions = open_tables(spark, source)["project_versions"]
    return naming.dedupe_names(versions, "name", reserved=("id", "name"))


def sort_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the export label of each role, tracker, status and field, and report collisions."""
    tables = open_tables(spark, source)
    roles = tables["access_roles"].selectExpr(
        "'role' AS kind", "position", "id", "name"
    )
    kind = decode_codes("type", {"tracker": "tracker", "issuestatus": "status"})
    trackers_and_statuses = (
        tables["enumerations"]
        .withColumn("type", normalize_text("type"))
        .select(kind.alias("kind"), "position", "id", "name")
        .where("kind IS NOT NULL")
    )
    fields = select_attributes(tables["custom_fields"], "issue").selectExpr(
        "'field'", f"try_add(position, {CUSTOM_POSITION_OFFSET})", "id", "name"
    )
    return naming.with_sort_labels(roles.union(trackers_and_statuses).union(fields))
