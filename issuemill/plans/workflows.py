"""Audit the workflow configuration for conflicting rules, ineffective rules and dead-end statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.codes import first_reason
from issuemill.operators.layout import MatrixLayout
from issuemill.operators.permissions import FORM_KEYS, permission_rules, winning_rule
from issuemill.operators.statuses import compute_status_reachability
from issuemill.plans.permissions import load_permissions
from issuemill.sources.tables import Source, open_tables

_AS_STORED = (
    "r_id AS role_id",
    "t_id AS tracker_id",
    "s_id AS old_status_id",
    "field_key AS field_name",
)

_WHY_INEFFECTIVE = {
    "unknown_role": "role IS NULL",
    "unknown_tracker": "tracker IS NULL",
    "unknown_status": "status IS NULL",
    "unknown_field": "field IS NULL",
    "disabled": "source = 'tracker'",
    "hidden": "source = 'visibility'",
    "outranked": "NOT own_rule <=> rule",
    "redundant": "own_rule = IF(is_required = 1, 'required', 'optional')",
}


def workflow_rule_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find matrix cells with conflicting workflow rules, and the rule that takes precedence."""
    return (
        permission_rules(open_tables(spark, source)["workflows"])
        .where("field_key IS NOT NULL")
        .groupBy(*FORM_KEYS, "field_key", "rule")
        .count()
        .groupBy(*FORM_KEYS, "field_key")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS rule_count"),
            winning_rule().alias("winning_rule"),
        )
        .where("rule_count > 1")
        .selectExpr(*_AS_STORED, "row_count", "rule_count", "winning_rule")
    )


def ineffective_workflow_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find permission rules that can be removed without changing the matrix, with the reason."""
    permissions = load_permissions(open_tables(spark, source))
    rules = permissions.rules.distinct().withColumnRenamed("rule", "own_rule")
    reason = first_reason(
        {name: F.expr(predicate) for name, predicate in _WHY_INEFFECTIVE.items()}
    )
    return (
        permissions.look_up(rules, "left")
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .selectExpr(*_AS_STORED, "own_rule AS rule", "reason")
    )


def status_reachability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fewest transitions a role needs to close an issue from each open status.

    The count is null if no closed status is reachable.
    """
    tables = open_tables(spark, source)
    layout = MatrixLayout.load(tables["enumerations"], tables["custom_fields"])
    return compute_status_reachability(
        tables["access_roles"], tables["workflows"], layout
    )
