"""Resolve layered field permissions into one rule per role, tracker, status and field.

A *form* is what one role sees for one tracker and status, and a *cell* is one field of a form.
The sparse settings are joined to roles and their trackers first. Cells are generated last and
resolved with column expressions, so rule resolution never joins or shuffles the dense matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.codes import decode_codes
from issuemill.functions.literals import is_in
from issuemill.functions.text import normalize_text, sort_label
from issuemill.operators.layout import MatrixLayout
from issuemill.session import task_count
from issuemill.sources.scratch import materialize_all

# Ordered from most restrictive to most permissive; a rule's index is its precedence.
RULES = ("disabled", "hidden", "readonly", "required", "optional")

# Maps each summary scope to the ``is_closed`` flag of the statuses it covers.
SCOPES = {"all": None, "open": 0, "closed": 1}

ADMIN_ROLES = ("ADMIN",)

FORM_KEYS = ("r_id", "t_id", "s_id")
ROLE_TRACKER_FIELD_KEYS = ("r_id", "t_id", "f_type", "f_id")
SUMMARY_LABELS = ("role", "tracker", "field")
_CELL_INDEX_KEYS = ["r_id", "t_id", "s_index", "f_index"]

DISABLED_BY_MASK = "coalesce(fields_bits & disable_bit, 0) != 0"
DISABLED_BY_LIST = (
    "f_type = 'custom' AND NOT coalesce(array_contains(tracker_ids, t_id), false)"
)

Layer = Callable[[DataFrame], DataFrame]


def rule_precedence(rule_col: str = "rule") -> Column:
    """Return a rule's precedence. Unknown and null rules are unrestricted, like ``optional``."""
    cases = " ".join(
        f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(RULES[:-1])
    )
    return F.expr(f"CASE {rule_col} {cases} ELSE {len(RULES) - 1} END")


def permission_rules(workflows: DataFrame) -> DataFrame:
    """Return ``r_id, t_id, s_id, field_key, rule`` for the permission rows, with normalized text."""
    return workflows.where(normalize_text("type") == "workflowpermission").select(
        F.expr("role_id AS r_id"),
        F.expr("tracker_id AS t_id"),
        F.expr("old_status_id AS s_id"),
        normalize_text("field_name").alias("field_key"),
        normalize_text("rule").alias("rule"),
    )


def winning_rule() -> Column:
    """Aggregate to a cell's most restrictive rule, breaking ties by rule text with nulls last."""
    return F.min(F.struct(rule_precedence(), F.isnull("rule"), "rule"))["rule"]


def apply_required(cells: DataFrame) -> DataFrame:
    """Set the rule to ``required`` for globally required fields."""
    return _override_rule(cells, "field", "is_required = 1", "'required'")


def apply_overrides(cells: DataFrame) -> DataFrame:
    """Apply the workflow override where one exists, even if its rule is unknown or null."""
    return _override_rule(cells, "workflow", "override IS NOT NULL", "override.rule")


def apply_hidden(cells: DataFrame) -> DataFrame:
    """Hide the restricted fields that the role has not been granted."""
    is_hidden = (
        "visible = 0 AND NOT coalesce(array_contains(granted_fields, f_id), false)"
    )
    return _override_rule(cells, "visibility", is_hidden, "'hidden'")


def apply_disabled_mask(cells: DataFrame) -> DataFrame:
    """Disable the built-in fields whose bit is set in the tracker's bitmask."""
    return _override_rule(cells, "tracker", DISABLED_BY_MASK, "'disabled'")


def apply_disabled_unlisted(cells: DataFrame) -> DataFrame:
    """Disable the custom fields that do not list the tracker."""
    return _override_rule(cells, "tracker", DISABLED_BY_LIST, "'disabled'")


# Later layers override earlier ones.
LAYERS = (
    apply_required,
    apply_overrides,
    apply_hidden,
    apply_disabled_mask,
    apply_disabled_unlisted,
)


def rank_rules(cells: DataFrame) -> DataFrame:
    """Set ``rule_precedence`` from ``rule``."""
    return cells.withColumn("rule_precedence", rule_precedence())


def resolve_rules(cells: DataFrame, layers: Sequence[Layer] = LAYERS) -> DataFrame:
    """Apply the layers to unresolved cells. ``source`` names the last layer that set the rule."""
    return rank_rules(reduce(lambda df, layer: layer(df), layers, cells))


@dataclass(frozen=True)
class Permissions:
    """The settings needed to resolve the rule of any cell."""

    layout: MatrixLayout
    access_roles: DataFrame
    field_roles: DataFrame
    rules: DataFrame

    def permission_grid(self) -> DataFrame:
        """Return every cell with the default ``optional`` rule and the layers' input columns."""
        forms = self.layout.statuses.expand(self.tracker_settings())
        return self.undecided(self.layout.fields.expand(forms))

    def tracker_settings(self) -> DataFrame:
        """Return the sparse matrix: one row per role and tracker, with grants and ``overrides``."""
        return self._per_tracker(self.access_roles, self._winners(), self._place())

    def undecided(self, cells: DataFrame) -> DataFrame:
        """Add the ``override`` and default rule to cells expanded from :meth:`tracker_settings`."""
        return _with_default_rule(
            cells.withColumn("override", F.expr(f"overrides[{self._place()}]"))
        )

    def matrix(self) -> DataFrame:
        """Return every cell with its effective ``rule``, ``rule_precedence`` and ``source``."""
        return resolve_rules(self.permission_grid())

    def summarize_scopes(
        self, excluded_roles: Sequence[str] = ADMIN_ROLES
    ) -> DataFrame:
        """Return the maximum ``<scope>_precedence`` for each scope, per role, tracker and field.

        A scope without statuses yields null. Only the workflow layer depends on the status, so the
        other layers are applied once, and the statuses are neither expanded nor aggregated.
        """
        scopes = {scope: self._statuses_in(scope) for scope in SCOPES}
        scope_aggs = (
            _aggregate_workflow_rules(statuses).alias(scope)
            for scope, statuses in scopes.items()
        )
        entries = (
            rank_rules(self._placed_rules())
            .groupBy("r_id", "t_id", "f_index")
            .agg(F.struct(*scope_aggs).alias("override"))
        )
        roles = self.access_roles.where(is_non_admin_role("name", excluded_roles))
        df = self.layout.fields.expand(self._per_tracker(roles, entries, "f_index"))
        df = resolve_rules(
            _with_default_rule(df),
            [layer for layer in LAYERS if layer is not apply_overrides],
        )
        effective_override = (
            "IF(source IN ('default', 'field'), overrides[f_index], NULL)"
        )

        def max_precedence_sql(scope: str) -> str:
            fallback = f"IF(override.{scope}.everywhere, NULL, rule_precedence)"
            precedence = (
                f"greatest(override.{scope}.top, {fallback})"
                if scopes[scope]
                else "NULL"
            )
            return f"CAST({precedence} AS int) AS {scope}_precedence"

        return (
            df.withColumn("override", F.expr(effective_override))
            .where(F.lit(bool(scopes["all"])))
            .selectExpr(
                *ROLE_TRACKER_FIELD_KEYS,
                *SUMMARY_LABELS,
                *map(max_precedence_sql, scopes),
            )
        )

    def summarize(
        self, scope: str, excluded_roles: Sequence[str] = ADMIN_ROLES
    ) -> DataFrame:
        """Return the most permissive rule in a scope, per role, tracker and field.

        The result is empty if the scope has no statuses.
        """
        precedence = f"{scope}_precedence AS rule_precedence"
        return (
            self.summarize_scopes(excluded_roles)
            .where(F.lit(bool(self._statuses_in(scope))))
            .selectExpr(*ROLE_TRACKER_FIELD_KEYS, *SUMMARY_LABELS, precedence)
            .withColumn("rule", decode_codes("rule_precedence", dict(enumerate(RULES))))
        )

    def look_up(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Resolve only the cells identified by ``r_id, t_id, s_id, field_key`` in ``df``.

        With ``how="left"``, unmatched rows are kept; one of ``role``, ``tracker``, ``status`` and
        ``field`` is then null, and their rule should be ignored.
        """
        df = self.layout.trackers.describe(df, "t_id", how)
        df = self.layout.statuses.describe(df, "s_id", how)
        df = self.layout.fields.describe(df, "field_key", how)
        # Materialize these so Spark can broadcast them if small, or else split skewed roles.
        roles, overrides = materialize_all(
            self._describe(self.access_roles), self._winners()
        )
        return resolve_rules(
            _with_default_rule(
                df.join(roles, "r_id", how).join(overrides, _CELL_INDEX_KEYS, "left")
            )
        )

    def _place(self) -> str:
        return f"s_index * {len(self.layout.fields)} + f_index"

    def _statuses_in(self, scope: str) -> list[int]:
        is_closed = _get_closed_flag(scope)
        return [
            s["s_index"]
            for s in self.layout.statuses
            if is_closed in (None, s["s_closed"])
        ]

    def _describe(self, roles: DataFrame) -> DataFrame:
        restricted_ids = (
            field["f_id"] for field in self.layout.fields if not field["visible"]
        )
        grants = (
            self.field_roles.where(is_in("custom_field_id", restricted_ids))
            .groupBy(F.expr("role_id AS r_id"))
            .agg(F.expr("collect_set(custom_field_id) AS granted_fields"))
        )
        return (
            roles.selectExpr("id AS r_id", "position AS r_pos", "name AS r_name")
            .withColumn("role", sort_label("r_pos", "r_id", "r_name"))
            .join(grants, "r_id", "left")
        )

    def _per_tracker(
        self, roles: DataFrame, entries: DataFrame, map_key: str
    ) -> DataFrame:
        """Return each role and tracker with an ``overrides`` map of at most one entry per cell."""
        overrides = entries.groupBy("r_id", "t_id").agg(
            F.expr(
                f"map_from_entries(collect_list(({map_key}, override))) AS overrides"
            )
        )
        partitioned_df = self._describe(
            roles.repartition(task_count(roles.sparkSession), "id")
        )
        return self.layout.trackers.expand(partitioned_df).join(
            overrides, ["r_id", "t_id"], "left"
        )

    def _placed_rules(self) -> DataFrame:
        """Return the workflow rules for known statuses and fields, adding ``s_index, f_index``."""
        indexes = {
            "s_index": self.layout.statuses.index_of("s_id"),
            "f_index": self.layout.fields.index_of("field_key"),
        }
        return self.rules.withColumns(indexes).where("s_index >= 0 AND f_index >= 0")

    def _winners(self) -> DataFrame:
        override = F.struct(winning_rule().alias("rule")).alias("override")
        return self._placed_rules().groupBy(*_CELL_INDEX_KEYS).agg(override)


def is_non_admin_role(name_col: str, excluded: Sequence[str] = ADMIN_ROLES) -> Column:
    """Check that the role name is non-null and not one of the excluded admin roles."""
    return F.isnotnull(name_col) & ~normalize_text(name_col).isin(
        [role.lower() for role in excluded]
    )


def filter_matrix(
    matrix: DataFrame, scope: str = "all", excluded_roles: Sequence[str] = ADMIN_ROLES
) -> DataFrame:
    """Filter the matrix to non-admin roles and to ``all``, ``open`` or ``closed`` statuses."""
    is_closed = _get_closed_flag(scope)
    matrix = matrix.where(is_non_admin_role("r_name", excluded_roles))
    return matrix if is_closed is None else matrix.where(f"s_closed = {is_closed}")


def _aggregate_workflow_rules(statuses: Sequence[int]) -> Column:
    """Aggregate a field's workflow rules over the given status indexes.

    ``top`` is the maximum precedence among each status's most restrictive rule, and ``everywhere``
    is true if every status has a rule.
    """
    min_exprs = ", ".join(
        f"min(IF(s_index = {index}, rule_precedence, NULL))" for index in statuses
    )
    precedences = f"CAST(array({min_exprs}) AS array<int>)"
    covers_all_statuses = f"size(array_compact({precedences})) = {len(statuses)}"
    return F.expr(
        f"struct(array_max({precedences}) AS top, {covers_all_statuses} AS everywhere)"
    )


def _get_closed_flag(scope: str) -> int | None:
    if scope not in SCOPES:
        raise ValueError(f"unknown scope {scope!r}; choose from {', '.join(SCOPES)}")
    return SCOPES[scope]


def _with_default_rule(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("*", "'optional' AS rule", "'default' AS source")


def _override_rule(
    cells: DataFrame, source: str, condition: str, rule: str
) -> DataFrame:
    return cells.withColumns(
        {
            "rule": F.expr(f"IF({condition}, {rule}, rule)"),
            "source": F.expr(f"IF({condition}, '{source}', source)"),
        }
    )
