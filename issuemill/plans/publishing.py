"""Publish the reports and permissions as catalog tables that can be queried by name in SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.operators.denormalize import build_attribute_list
from issuemill.operators.fields import build_standard_fields
from issuemill.operators.naming import AttributeColumn
from issuemill.operators.permissions import RULES
from issuemill.plans.permissions import (
    EXPORT_COLUMNS,
    STANDARD_FIELDS_TABLE,
    load_permissions,
)
from issuemill.plans.reports import (
    ISSUES,
    PROJECTS,
    REPORTS,
    USERS,
    VERSIONS,
    build_reports,
)
from issuemill.sources.catalog import CatalogStore
from issuemill.sources.scratch import scratch_scope
from issuemill.sources.tables import Source, open_tables

PERMISSIONS_TABLE = "_workflow_permissions"


def publish_reporting_database(
    spark: SparkSession,
    source: Source,
    *,
    database: str = "tracker",
    buckets: int | None = None,
) -> DataFrame:
    """Publish the four reports, ``_standard_fields`` and ``_workflow_permissions`` as tables.

    The database is created if it is missing, and its other tables stay. No table is replaced until
    all six are written, and running the job again is always safe. The reports are bucketed by id.

    The result is read from the catalog alone: each reported issue with the status of its project,
    the attributes of its version and assignee, and how many roles may assign it.
    """
    tables = open_tables(spark, source)
    store = CatalogStore(spark, database, buckets)
    with scratch_scope(spark):
        matrix_df = load_permissions(tables).matrix().select(*EXPORT_COLUMNS)
        report_dfs, columns = build_reports(tables, list(REPORTS.values()))
        store.replace_tables(
            {
                **report_dfs,
                STANDARD_FIELDS_TABLE: build_standard_fields(spark),
                PERMISSIONS_TABLE: matrix_df,
            }
        )
    return _enrich_issues(store, columns)


def _enrich_issues(
    store: CatalogStore, columns: Mapping[str, Sequence[AttributeColumn]]
) -> DataFrame:
    def read_attributes(table: str) -> DataFrame:
        return store.read(table).select("id", build_attribute_list(columns[table]))

    versions_df = read_attributes(VERSIONS.table).toDF(
        "fixed_version_id", "version_attributes"
    )
    assignees_df = read_attributes(USERS.table).toDF(
        "assigned_to_id", "assignee_attributes"
    )
    project_statuses_df = store.read(PROJECTS.table).select("id", "status_name")
    assigning_role_counts_df = (
        store.read(PERMISSIONS_TABLE)
        .where("f_type = 'standard' AND f_name = 'assigned_to_id'")
        .where(F.col("rule_precedence") >= RULES.index("required"))
        .groupBy(F.expr("t_id AS tracker_id"), F.expr("s_id AS status_id"))
        .count()
    )
    keys = (
        "id",
        "project_id",
        "fixed_version_id",
        "assigned_to_id",
        "tracker_id",
        "status_id",
    )
    return (
        store.read(ISSUES.table)
        .select(*keys, build_attribute_list(columns[ISSUES.table]).alias("attributes"))
        .join(
            project_statuses_df.toDF("project_id", "project_status"),
            "project_id",
            "left",
        )
        .join(versions_df, "fixed_version_id", "left")
        .join(assignees_df, "assigned_to_id", "left")
        .join(assigning_role_counts_df, ["tracker_id", "status_id"], "left")
        .selectExpr(
            *(
                "id",
                "attributes",
                "project_status",
                "version_attributes",
                "assignee_attributes",
            ),
            "coalesce(count, 0) AS assigning_roles",
        )
    )
