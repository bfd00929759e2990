"""Compare two configurations of the permissions without building either matrix.

The sparse settings of each role and tracker are joined, and those that are the same on both sides
drop out. The cells of the others are generated once, after the last shuffle, and both of their
rules are decided in the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.operators.layout import Axis, MatrixLayout
from issuemill.operators.permissions import (
    FORM_KEYS,
    Permissions,
    resolve_rules,
    rule_precedence,
)
from issuemill.session import task_count

CELL_KEYS = (*FORM_KEYS, "f_type", "f_id")

# All that a rule takes from its status and field; names and positions are left out.
_STATUS_PROPERTIES = ("s_index",)
_FIELD_PROPERTIES = ("f_index", "is_required", "disable_bit", "visible", "tracker_ids")

_CHANGE_TYPE_SQL = """CASE WHEN old_precedence IS NULL THEN 'added'
    WHEN new_precedence IS NULL THEN 'removed'
    WHEN new_precedence < old_precedence THEN 'tighter'
    WHEN new_precedence > old_precedence THEN 'looser'
    ELSE 'reworded' END"""


def diff_cells(old: Permissions, new: Permissions) -> DataFrame:
    """The cells that only one of two matrices has, or whose rules differ, with the ``change``.

    Each side may have roles, trackers, statuses and fields of its own. A null rule equals only a
    null one, and a side without the cell has neither a rule nor a precedence.
    """
    statuses = Axis.side_by_side(
        "s_id bigint", old_status=old.layout.statuses, new_status=new.layout.statuses
    )
    fields = Axis.side_by_side(
        "f_type string, f_id bigint",
        old_field=old.layout.fields,
        new_field=new.layout.fields,
    )
    settings = diff_settings(old, new)
    spread = settings.repartition(task_count(settings.sparkSession), "r_id", "t_id")
    cells = _with_rule(
        _with_rule(fields.expand(statuses.expand(spread)), "old", old), "new", new
    )
    old_precedence, new_precedence = (
        F.when(F.col(f"in_{side}"), rule_precedence(f"{side}_rule")).alias(
            f"{side}_precedence"
        )
        for side in ("old", "new")
    )
    return (
        cells.where("in_old != in_new OR NOT old_rule <=> new_rule")
        .select(*CELL_KEYS, "old_rule", old_precedence, "new_rule", new_precedence)
        .withColumn("change", F.expr(_CHANGE_TYPE_SQL))
    )


def diff_settings(old: Permissions, new: Permissions) -> DataFrame:
    """Each ``r_id, t_id`` in which a rule may differ, with its ``old`` and ``new`` settings.

    A change to the statuses or fields themselves can reach every role, so it leaves none out.
    """
    settings = F.struct("fields_bits", "granted_fields", "overrides")
    before, after = (
        own.tracker_settings().select("r_id", "t_id", settings.alias(side))
        for side, own in (("old", old), ("new", new))
    )
    pairs = before.join(after, ["r_id", "t_id"], "full")
    if _get_layout_properties(old.layout) != _get_layout_properties(new.layout):
        return pairs
    return pairs.where(
        f"NOT {_comparable_settings_sql('old')} <=> {_comparable_settings_sql('new')}"
    )


def _get_layout_properties(layout: MatrixLayout) -> list[list]:
    statuses = [
        [status[name] for name in ("s_id", *_STATUS_PROPERTIES)]
        for status in layout.statuses
    ]
    fields = [
        [own[name] for name in ("f_type", "f_id", *_FIELD_PROPERTIES)]
        for own in layout.fields
    ]
    return statuses + fields


def _comparable_settings_sql(side: str) -> str:
    """SQL for one side's settings in a fixed order, and without maps, which have no equality."""
    overrides = f"sort_array(map_entries({side}.overrides))"
    return f"({side} IS NULL, {side}.fields_bits, sort_array({side}.granted_fields), {overrides})"


def _with_rule(cells: DataFrame, side: str, permissions: Permissions) -> DataFrame:
    """Add ``in_<side>``, whether that side's matrix has the cell, and its ``<side>_rule``."""
    facts = cells.select(
        "*",
        f"{side}.*",
        *(f"{side}_status.{name}" for name in _STATUS_PROPERTIES),
        *(f"{side}_field.{name}" for name in _FIELD_PROPERTIES),
    )
    exists = (
        f"{side} IS NOT NULL AND {side}_status IS NOT NULL AND {side}_field IS NOT NULL"
    )
    return resolve_rules(permissions.undecided(facts)).selectExpr(
        *cells.columns,
        f"{exists} AS in_{side}",
        f"IF({exists}, rule, NULL) AS {side}_rule",
    )
