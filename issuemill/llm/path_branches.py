"""Array expressions for merging sibling branches of a URL path tree.

:func:`build_subtree_templates` applies the merge rules at every level below a node whose paths fit
in a single row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuemill.llm.columns import array_sum, let

WILDCARD = "*"
RATE_BANDS = 20

_POOLS = "array<struct<bands array<bigint>, bad bigint, labelled bigint, first string, n bigint>>"
_NODES = "array<struct<template string, members array<int>>>"


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for building the path tree and scoring its templates."""

    # A segment with fewer URLs under its node is replaced by the wildcard.
    min_urls: int = 5
    # A branch with fewer labels is never merged.
    min_labelled: int = 5
    # Branches are not merged if the two-proportion z-statistic reaches this value.
    critical_z: float = 2.58
    # Pseudo-count of pages used to smooth a template's bad-page rate towards its host's rate.
    smoothing: float = 5.0
    reject_share: float = 0.8


def bad_rate_band(n_bad: Column, n_labelled: Column, settings: TreeSettings) -> Column:
    """Return the band for a branch's bad-page rate, or null if it has too few labels."""
    bad_rate = F.try_divide(n_bad, n_labelled)
    return F.when(n_labelled >= settings.min_labelled, F.floor(RATE_BANDS * bad_rate))


def sort_name(branch: Column) -> Column:
    """Return a branch's sort key. The wildcard maps to "" and sorts first, as no segment is empty."""
    return F.when(branch != WILDCARD, branch).otherwise("")


def make_pool(
    bands: Column,
    n_bad: Column,
    n_labelled: Column,
    min_name: Column,
    n_branches: Column,
) -> Column:
    """Build a struct for a pool of branches whose smallest :func:`sort_name` is ``min_name``."""
    return _struct(
        bands=bands, bad=n_bad, labelled=n_labelled, first=min_name, n=n_branches
    )


def merge_pools(band_pools: Column, settings: TreeSettings) -> Column:
    """Merge per-band :func:`make_pool` structs and return each result's ``bands`` and ``name``.

    In ascending band order, each pool is merged into the previous one unless their bad-page rates
    differ significantly.
    """

    def merge_or_append(pools: Column, pool: Column) -> Column:
        last = F.try_element_at(pools, F.lit(-1))
        n_bad = last["bad"] + pool["bad"]
        n_labelled = last["labelled"] + pool["labelled"]
        rate_diff = pool["bad"] / pool["labelled"] - last["bad"] / last["labelled"]
        pooled_rate = n_bad / n_labelled
        std_error = F.sqrt(
            pooled_rate
            * (1 - pooled_rate)
            * (1 / last["labelled"] + 1 / pool["labelled"])
        )
        merged = make_pool(
            F.concat(last["bands"], pool["bands"]),
            n_bad,
            n_labelled,
            F.least(last["first"], pool["first"]),
            last["n"] + pool["n"],
        )
        with_merged = F.array_append(F.slice(pools, 1, F.size(pools) - 1), merged)
        should_merge = rate_diff < settings.critical_z * std_error
        return F.when(should_merge, with_merged).otherwise(F.array_append(pools, pool))

    def name_pool(pool: Column) -> Column:
        name = (
            F.when(pool["first"] == "", WILDCARD)
            .when(pool["n"] == 1, pool["first"])
            .otherwise(F.format_string("{%s+%d}", pool["first"], pool["n"] - 1))
        )
        return _struct(bands=pool["bands"], name=name)

    sorted_pools = F.sort_array(band_pools).cast(_POOLS)
    return F.transform(
        F.aggregate(sorted_pools, F.array().cast(_POOLS), merge_or_append), name_pool
    )


def build_subtree_templates(
    shapes: Column, template: Column, level: Column, settings: TreeSettings
) -> Column:
    """Return each final ``template`` under a node, with its ``members`` as indices into ``shapes``.

    ``shapes`` holds each ``shape`` with its ``n_urls``, ``n_labelled`` and ``n_bad``. The node's
    own template covers their first ``level`` segments.
    """

    def expand_level(state: Column, depth: Column) -> Column:
        def filter_nodes(nodes: Column, *, terminal: bool) -> Column:
            def filter_members(node: Column) -> Column:
                members = F.filter(
                    node["members"], lambda i: is_last_segment(i) == terminal
                )
                return node.withField("members", members)

            return F.filter(
                F.transform(nodes, filter_members),
                lambda node: F.size(node["members"]) > 0,
            )

        def is_last_segment(i: Column) -> Column:
            return F.size(shapes[i]["shape"]) == depth + 1

        def build_next_state(children: Column) -> Column:
            done = F.concat(state["done"], filter_nodes(children, terminal=True))
            return _struct(growing=filter_nodes(children, terminal=False), done=done)

        expanded = F.transform(
            state["growing"],
            lambda node: _build_child_nodes(node, shapes, depth, settings),
        )
        return let(F.flatten(expanded), build_next_state)

    root = _struct(template=template, members=F.sequence(F.lit(0), F.size(shapes) - 1))
    initial_state = _struct(
        growing=F.array(root).cast(_NODES), done=F.array().cast(_NODES)
    )
    max_depth = (
        F.array_max(F.transform(shapes, lambda entry: F.size(entry["shape"]))) - 1
    )
    return F.aggregate(F.sequence(level, max_depth), initial_state, expand_level)[
        "done"
    ]


def _build_child_nodes(
    node: Column, shapes: Column, depth: Column, settings: TreeSettings
) -> Column:
    def get_segment(i: Column) -> Column:
        return shapes[i]["shape"][depth]

    def repeat_segment(i: Column) -> Column:
        capped_count = F.least(shapes[i]["n_urls"], F.lit(settings.min_urls))
        return F.array_repeat(get_segment(i), capped_count.cast("int"))

    def find_frequent_segments(names: Column) -> Column:
        runs = F.filter(
            names, lambda name, i: name == F.get(names, i + settings.min_urls - 1)
        )
        return F.array_distinct(runs)

    def group_into_branches(frequent_segments: Column) -> Column:
        def get_branch_name(i: Column) -> Column:
            return F.when(
                F.array_contains(frequent_segments, get_segment(i)), get_segment(i)
            ).otherwise(WILDCARD)

        return _group_array_by(node["members"], get_branch_name, build_branch)

    def build_branch(name: Column, members: Column) -> Column:
        def sum_field(field: str) -> Column:
            return array_sum(F.transform(members, lambda i: shapes[i][field]))

        return _struct(
            name=name,
            members=members,
            bad=sum_field("n_bad"),
            labelled=sum_field("n_labelled"),
        )

    def get_band(branch: Column) -> Column:
        return bad_rate_band(branch["bad"], branch["labelled"], settings)

    def build_band_pool(band: Column, branches: Column) -> Column:
        min_name = F.array_min(F.transform(branches["name"], sort_name))
        totals = array_sum(branches["bad"]), array_sum(branches["labelled"])
        return make_pool(F.array(band), *totals, min_name, F.size(branches))

    def build_child(name: Column, branches: Column) -> Column:
        template = F.concat_ws("/", node["template"], name)
        return _struct(template=template, members=F.flatten(branches["members"]))

    def merge_branches(branches: Column) -> Column:
        def group_into_children(pools: Column) -> Column:
            def get_merged_name(branch: Column) -> Column:
                matching_pools = F.filter(
                    pools,
                    lambda pool: F.array_contains(pool["bands"], get_band(branch)),
                )
                return F.coalesce(F.get(matching_pools, 0)["name"], branch["name"])

            return _group_array_by(branches, get_merged_name, build_child)

        return let(
            merge_pools(_group_array_by(branches, get_band, build_band_pool), settings),
            group_into_children,
        )

    frequent_segments = let(
        F.sort_array(F.flatten(F.transform(node["members"], repeat_segment))),
        find_frequent_segments,
    )
    return let(let(frequent_segments, group_into_branches), merge_branches)


def _group_array_by(
    items: Column,
    key_fn: Callable[[Column], Column],
    agg_fn: Callable[[Column, Column], Column],
) -> Column:
    """Group ``items`` by ``key_fn`` and return ``agg_fn(key, group)`` for each non-null key."""

    def aggregate_groups(keys: Column) -> Column:
        def aggregate_group(key: Column) -> Column:
            group_items = F.filter(items, lambda _, i: keys[i] == key)
            return let(group_items, lambda group: agg_fn(key, group))

        return F.transform(F.array_compact(F.array_distinct(keys)), aggregate_group)

    return let(F.transform(items, key_fn), aggregate_groups)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
