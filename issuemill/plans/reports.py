"""Jobs that build the denormalized reporting tables for issues, projects, versions and users."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.codes import decode_codes
from issuemill.functions.text import display_name, matches_normalized
from issuemill.operators.attributes import filter_values, reference_targets
from issuemill.operators.denormalize import build_attribute_list, denormalize
from issuemill.operators.fields import CustomField, load_fields
from issuemill.operators.lookups import Lookup, join_required_lookups_with_reasons
from issuemill.operators.naming import AttributeColumn, name_attribute_columns
from issuemill.operators.owners import OwnerPartitionedValues, find_skewed_owners
from issuemill.session import map_concurrently
from issuemill.sources.scratch import materialize, scratch_scope
from issuemill.sources.small_tables import create_literal_df
from issuemill.sources.store import TableStore
from issuemill.sources.tables import DataFrameTables, Source, Tables, open_tables
from issuemill.sources.targets import open_target


class LookupSource(NamedTuple):
    """Definition of a lookup that resolves a report's foreign key to a display name."""

    key: str
    table: str
    required: bool = False
    name: Callable[[], Column] = lambda: F.col("name")
    code_type: str | None = None

    def names(self, tables: Tables) -> DataFrame:
        """Return the ``id, name`` lookup table for the foreign key."""
        lookup_df = (
            tables.codes(self.code_type) if self.code_type else tables[self.table]
        )
        return lookup_df.select("id", self.name().alias("name"))


ISSUE_NAMES = {
    "tracker": LookupSource(
        "tracker_id", "enumerations", required=True, code_type="Tracker"
    ),
    "project": LookupSource("project_id", "projects", required=True),
    "category": LookupSource("category_id", "issue_categories"),
    "status": LookupSource(
        "status_id", "enumerations", required=True, code_type="IssueStatus"
    ),
    "visible_to": LookupSource("assigned_to_id", "users", name=display_name),
    "priority": LookupSource(
        "priority_id", "enumerations", required=True, code_type="IssuePriority"
    ),
    "target_version": LookupSource("fixed_version_id", "project_versions"),
    "author": LookupSource(
        "author_id", "users", required=True, name=lambda: F.col("login")
    ),
}

# The tracker's project status codes.
PROJECT_STATUSES = {1: "active", 5: "closed", 9: "archived"}

RENAMED_KEYS = {
    "assigned_to_id": "visible_to_id",
    "fixed_version_id": "target_version_id",
}


@dataclass(frozen=True)
class Report:
    """Definition of a reporting table: its base table, owner type, lookups and code mappings."""

    name: str
    base_table: str
    owner_type: str
    names: Mapping[str, LookupSource] = field(default_factory=dict)
    codes: Mapping[str, tuple[str, Mapping[int, str]]] = field(default_factory=dict)

    @property
    def table(self) -> str:
        """The name of the report's output table."""
        return f"_{self.name}"

    @property
    def inputs(self) -> set[str]:
        """The names of the report's input tables."""
        attribute_tables = {
            "custom_values",
            "custom_fields",
            "users",
            "project_versions",
        }
        return {
            self.base_table,
            *attribute_tables,
            *(s.table for s in self.names.values()),
        }

    def lookups(self, tables: Tables) -> list[Lookup]:
        """Build the report's lookups from the source tables."""
        return [
            Lookup(column, source.key, source.names(tables), source.required)
            for column, source in self.names.items()
        ]

    def columns(
        self,
        tables: Tables,
        fields: Sequence[CustomField],
        extra_reserved: Sequence[str] = (),
    ) -> list[AttributeColumn]:
        """Return the attribute columns for the fields matching the report's owner type."""
        base_columns = tables.scan_table(self.base_table).columns
        return name_attribute_columns(
            [field for field in fields if field.owner_type == self.owner_type],
            [*base_columns, *self.names, *self.codes, *extra_reserved],
        )

    def values(
        self, tables: Tables, columns: Sequence[AttributeColumn]
    ) -> OwnerPartitionedValues:
        """Return the custom values for the report's owner type, partitioned by owner."""
        values_df = filter_values(tables.values_of(self.owner_type), self.owner_type)
        targets = reference_targets(tables["users"], tables["project_versions"])
        return OwnerPartitionedValues.of(
            values_df,
            [c.field for c in columns],
            targets,
            find_skewed_owners(values_df),
        )

    def build(
        self,
        tables: Tables,
        columns: Sequence[AttributeColumn],
        *,
        keep_unattributed: bool = False,
    ) -> DataFrame:
        """Build the denormalized report, with one row per entity."""
        return denormalize(
            tables.scan_table(self.base_table),
            self.values(tables, columns),
            columns,
            lookups=self.lookups(tables),
            derived={
                name: decode_codes(*code_spec) for name, code_spec in self.codes.items()
            },
            keep_unattributed=keep_unattributed,
        )


ISSUES = Report("issues", "issues", "issue", names=ISSUE_NAMES)
PROJECTS = Report(
    "projects",
    "projects",
    "project",
    codes={"status_name": ("status", PROJECT_STATUSES)},
)
VERSIONS = Report("versions", "project_versions", "version")
USERS = Report("users", "users", "principal")
REPORTS = {report.name: report for report in (ISSUES, PROJECTS, VERSIONS, USERS)}


def with_renamed_keys(issues: DataFrame) -> DataFrame:
    """Rename the assignee and version keys to match their lookup columns, keeping column order."""
    return issues.withColumnsRenamed(RENAMED_KEYS)


def build_reports(
    tables: Tables, reports: Sequence[Report]
) -> tuple[dict[str, DataFrame], dict[str, list[AttributeColumn]]]:
    """Return the reports' DataFrames and attribute columns, both keyed by output table name."""
    _check_inputs(tables, reports)
    fields = load_fields(tables["custom_fields"])
    columns = {report.table: report.columns(tables, fields) for report in reports}
    inputs = _share_non_issue_scan(tables, reports)
    report_dfs = map_concurrently(
        tables.spark,
        lambda r: r.build(inputs.get(r.name, tables), columns[r.table]),
        reports,
    )
    return dict(zip(columns, report_dfs, strict=True)), columns


def issues_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``_issues``: one row per issue, with typed custom fields and eight lookup columns.

    Issues are dropped if they have no custom value rows or a required lookup has no match.
    """
    return _publish(spark, source, target, ISSUES, ["id", *ISSUE_NAMES])


def projects_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``_projects``: projects that have custom values, with their fields and status name."""
    return _publish(
        spark, source, target, PROJECTS, ["id", "name", "status", "status_name"]
    )


def users_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``_users``: users and groups that have custom values, with user and group fields."""
    return _publish(spark, source, target, USERS, ["id", "login", "lastname"])


def versions_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``_versions``: versions that have custom values, with their fields."""
    return _publish(spark, source, target, VERSIONS, ["id", "project_id", "name"])


def issues_report_with_unattributed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``_issues``, keeping issues without custom values and applying ``RENAMED_KEYS``."""
    output_columns = [
        "id",
        "visible_to_id",
        "visible_to",
        "target_version_id",
        "target_version",
    ]
    return _publish(
        spark,
        source,
        target,
        ISSUES,
        output_columns,
        keep_unattributed=True,
        renamed=True,
    )


def refresh_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    only: str | None = None,
    views_in: str | None = None,
) -> DataFrame:
    """Run the daily full refresh of all four reports, or ``only`` one, and return output stats.

    No report is replaced until all are written, and the job is idempotent. If ``views_in`` is set,
    the reports are written to a folder and also registered as views in that catalog database.
    """
    if only is not None and only not in REPORTS:
        raise ValueError(f"unknown report {only!r}; choose from {', '.join(REPORTS)}")
    reports = [REPORTS[only]] if only else list(REPORTS.values())
    tables = open_tables(spark, source)
    store = TableStore(spark, target) if views_in else open_target(spark, target)
    with scratch_scope(spark):
        report_dfs, columns = build_reports(tables, reports)
        stored_dfs = store.replace_tables(report_dfs)
    if views_in:
        for name in stored_dfs:
            store.expose(name, views_in)
    return reduce(
        DataFrame.union,
        (
            _compute_report_stats(name, df, columns[name])
            for name, df in stored_dfs.items()
        ),
    )


def report_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reports' data dictionary: the column name and type of each custom field."""
    tables = open_tables(spark, source)
    fields = load_fields(tables["custom_fields"])
    columns_per_report = map_concurrently(
        spark, lambda r: r.columns(tables, fields), REPORTS.values()
    )
    entries = (
        {
            "field_id": column.field.id,
            "report": report,
            "ordinal": ordinal,
            "column_name": column.name,
            "column_type": column.type,
            "label_column": column.label,
        }
        for report, columns in zip(REPORTS, columns_per_report, strict=True)
        for ordinal, column in enumerate(columns, start=1)
    )
    return create_literal_df(
        spark,
        entries,
        "field_id bigint, report string, ordinal int, column_name string, column_type string, "
        "label_column string",
    )


def report_dropped_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Return the issues dropped from the issues report, with all the reasons for each."""
    tables = open_tables(spark, source)
    owner_ids_df = (
        filter_values(tables.values_of("issue"), "issue").select("owner_id").distinct()
    )
    no_values_expr = "IF(owner_id IS NULL, array('no_values'), array())"
    return (
        join_required_lookups_with_reasons(tables["issues"], ISSUES.lookups(tables))
        .join(owner_ids_df, F.expr("id = owner_id"), "left")
        .selectExpr("id", f"concat({no_values_expr}, reasons) AS reasons")
        .where("size(reasons) > 0")
    )


def _publish(
    spark: SparkSession,
    source: Source,
    target: str | None,
    report: Report,
    shown: Sequence[str],
    *,
    keep_unattributed: bool = False,
    renamed: bool = False,
) -> DataFrame:
    """Write a denormalized report and return its ``shown`` columns plus an attributes array."""
    tables = open_tables(spark, source)
    store = open_target(spark, target)
    _check_inputs(tables, [report])
    fields = load_fields(tables["custom_fields"])
    columns = report.columns(
        tables, fields, list(RENAMED_KEYS.values()) if renamed else []
    )
    report_df = report.build(tables, columns, keep_unattributed=keep_unattributed)
    stored_df = store.replace_table(
        report.table, with_renamed_keys(report_df) if renamed else report_df
    )
    attributes = build_attribute_list(columns, shown_as=report.columns(tables, fields))
    return stored_df.select(*shown, attributes.alias("attributes"))


def _check_inputs(tables: Tables, reports: Sequence[Report]) -> None:
    tables.require(sorted({name for report in reports for name in report.inputs}))


def _share_non_issue_scan(
    tables: Tables, reports: Sequence[Report]
) -> dict[str, Tables]:
    """Share one filtered scan across non-issue reports, as nearly all values belong to issues."""
    non_issue_reports = [report for report in reports if report is not ISSUES]
    if len(non_issue_reports) < 2:
        return {}
    owner_types = [report.owner_type for report in non_issue_reports]
    values_df = materialize(
        tables.values_of(*owner_types).where(
            matches_normalized("customized_type", *owner_types)
        )
    )
    filtered_tables = DataFrameTables(
        tables.spark, {"custom_values": values_df}, tables
    )
    return {report.name: filtered_tables for report in non_issue_reports}


def _compute_report_stats(
    name: str, rows: DataFrame, columns: Sequence[AttributeColumn]
) -> DataFrame:
    non_null_counts_sql = "".join(
        f" + count(`{column}`)" for attribute in columns for column in attribute.names
    )
    return rows.selectExpr(
        f"'{name}' AS report",
        "count(*) AS row_count",
        f"{len(rows.columns)} AS column_count",
        f"0L{non_null_counts_sql} AS filled_cells",
    )
