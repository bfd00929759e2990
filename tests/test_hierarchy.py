"""Tests for hierarchy operations on arbitrary forests, validated against depth-first traversal."""

import itertools
import math
import random
from collections import defaultdict

import pytest

from issuemill.operators import nested_sets
from issuemill.operators.cycles import describe_cycles
from issuemill.operators.forest import Forest, find_unreachable_nodes
from issuemill.plans import hierarchy
from issuemill.plans.edits_sql import MERGED_ISSUES
from issuemill.sources.store import TableStore
from issuemill.sources.tables import open_tables
from tests.odd_tracker import make_edge_case_tables
from tests.support import create_df, run_sql, collect_sorted_tuples, write_tables

SAMPLE_PARENTS = {1: None, 2: 1, 3: 2, 10: 1, 5: None, 4: 5, 7: 99, 11: 7, 8: 9, 9: 8}


def create_edges_df(spark, parents):
    return create_df(spark, "id bigint, parent_id bigint", parents.items())


def compute_reference_nested_sets(parents, per_root=False):
    """Return ``(id, parent_id, root_id, lft, rgt)`` per node, with null bounds if unreachable."""
    children = defaultdict(list)
    for node in sorted(parents):
        children[parents[node]].append(node)
    bounds, counter = {}, itertools.count(1)
    for root in children[None]:
        counter = itertools.count(1) if per_root else counter
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in bounds:
                bounds[node] = [root]
                stack += [node, *reversed(children[node])]
            bounds[node].append(next(counter))
    return [
        (node, parents[node], *bounds.get(node, [None] * 3)) for node in sorted(parents)
    ]


def make_parent_chain(ids, parent=None):
    return dict(zip(ids, [parent, *ids], strict=False))


def test_small_forest_matches_hand_computed_results(spark):
    nodes_df = create_edges_df(spark, SAMPLE_PARENTS).selectExpr(
        "*", "-1L AS root_id", "-1L AS lft", "-1L AS rgt"
    )
    assert collect_sorted_tuples(nested_sets.rebuild_nested_set(nodes_df)) == [
        (1, None, 1, 1, 8),
        (2, 1, 1, 2, 5),
        (3, 2, 1, 3, 4),
        (4, 5, 5, 10, 11),
        (5, None, 5, 9, 12),
        (7, 99, -1, -1, -1),
        (8, 9, -1, -1, -1),
        (9, 8, -1, -1, -1),
        (10, 1, 1, 6, 7),
        (11, 7, -1, -1, -1),
    ]
    assert collect_sorted_tuples(find_unreachable_nodes(nodes_df)) == [
        (7, 99, "missing_parent"),
        (8, 9, "unreachable_parent"),
        (9, 8, "unreachable_parent"),
        (11, 7, "unreachable_parent"),
    ]


@pytest.mark.parametrize("per_root", [False, True])
def test_nested_set_of_random_graph_matches_dfs_reference(spark, per_root):
    rng = random.Random(11)
    ids = [rng.randrange(-(2**63), 2**63) for _ in range(3000)]
    parents = {node: rng.choice([*ids, *[None] * 12, 0, 1]) for node in ids}
    parents |= dict.fromkeys(ids[1:1000], ids[0]) | {ids[0]: None}
    rebuilt_df = nested_sets.rebuild_nested_set(
        create_edges_df(spark, parents), per_root=per_root
    )
    assert collect_sorted_tuples(rebuilt_df) == compute_reference_nested_sets(
        parents, per_root
    )


@pytest.mark.parametrize("length", [1, 4, 5, 16, 17, 64, 65])
def test_paths_resolve_for_chain_lengths_at_iteration_boundaries(spark, length):
    cycle = make_parent_chain(range(1000, 1300), parent=1299)
    forest = Forest.of(create_edges_df(spark, make_parent_chain(range(length)) | cycle))
    assert collect_sorted_tuples(forest.paths()) == [
        (n, 0, n, list(range(n + 1))) for n in range(length)
    ]


def test_deep_chain_needs_only_three_tiers(spark):
    ids = random.Random(5).sample(range(10**6), 4200)
    parents = make_parent_chain(ids) | {-node: node for node in ids[::50]}
    forest = Forest.of(create_edges_df(spark, parents))
    nested_set_df = nested_sets.with_bounds(
        create_edges_df(spark, parents), nested_sets.compute_nested_set_bounds(forest)
    )
    assert len(forest.upper_tiers) == 2
    assert collect_sorted_tuples(nested_set_df) == compute_reference_nested_sets(
        parents
    )
    ancestors_df = (
        forest.closure().where(f"id = {ids[-1]}").select("distance", "ancestor_id")
    )
    assert collect_sorted_tuples(ancestors_df) == list(enumerate(reversed(ids)))


def test_detects_cycles_of_any_length_with_long_descendant_chains(spark):
    rng = random.Random(2)
    parents = make_parent_chain(range(-900, -600), parent=-1)
    expected = []
    cases = [(1, 0), (2, 700), (16, 3), (64, 0), (300, 5)]
    for i, (cycle_length, tail_length) in enumerate(cases, start=1):
        cycle_ids = rng.sample(range(i * 10_000, i * 10_000 + 999), cycle_length)
        # Vary the order, since with ascending IDs the minimum ID does not identify the tail's end.
        # Tail IDs are lower than the cycle's IDs but must not be chosen to identify the cycle.
        tail_ids = range(i * 1000, i * 1000 + tail_length)[
            :: -1 if tail_length > 5 else 1
        ]
        parents |= make_parent_chain(
            cycle_ids[::-1], parent=cycle_ids[0]
        ) | make_parent_chain(tail_ids, parent=cycle_ids[0])
        min_index = cycle_ids.index(min(cycle_ids))
        expected.append(
            (
                min(cycle_ids),
                cycle_length,
                cycle_ids[min_index:] + cycle_ids[:min_index],
                tail_length,
            )
        )
    assert (
        collect_sorted_tuples(describe_cycles(create_edges_df(spark, parents)))
        == expected
    )


def test_extreme_hours_affect_only_enclosing_intervals(spark):
    rows = [
        (1, 1, 1, 4, None),
        (2, 1, 2, 3, math.inf),
        (3, 1, 5, 8, 1e300),
        (4, 1, 6, None, 0.1),
    ]
    nodes_df = create_df(
        spark, "id bigint, root_id bigint, lft bigint, rgt bigint, hours double", rows
    )
    totals_df = nested_sets.compute_interval_totals(nodes_df, "hours")
    assert collect_sorted_tuples(totals_df) == [
        (1, 1, math.inf),
        (2, 0, 0.0),
        (3, 1, 0.1),
    ]


def test_in_place_rebuild_changes_only_bounds_and_is_idempotent(spark, tmp_path):
    tables_dir = write_tables(tmp_path, **make_edge_case_tables())
    before_df = open_tables(spark, tables_dir).scan_table("issues")
    hierarchy.rebuild_nested_set_per_root(spark, tables_dir, tables_dir)
    after_df = open_tables(spark, tables_dir).scan_table("issues")

    assert after_df.dtypes == before_df.dtypes
    assert collect_sorted_tuples(
        after_df.drop(*nested_sets.BOUNDS)
    ) == collect_sorted_tuples(before_df.drop(*nested_sets.BOUNDS))
    assert (
        hierarchy.rebuild_nested_set_per_root(spark, tables_dir, tables_dir)
        .where("changed")
        .isEmpty()
    )


def test_reattach_passes_audit_and_records_removed_links(spark, tmp_path):
    issues = [
        {"id": node, "parent_id": parent} for node, parent in SAMPLE_PARENTS.items()
    ]
    tables_dir = write_tables(tmp_path, issues=issues)
    for _ in range(2):
        hierarchy.reattach_unreachable_issues(spark, tables_dir, tables_dir)
        removed_links_df = TableStore(spark, tables_dir).read(
            hierarchy.REMOVED_LINKS_TABLE
        )
        assert collect_sorted_tuples(removed_links_df) == [
            (7, 99, "orphan"),
            (8, 9, "cycle"),
        ]
    assert hierarchy.nested_set_audit(spark, tables_dir).isEmpty()


def test_incremental_renumbering_matches_full_rebuild(spark, odd_dir, tmp_path):
    hierarchy.renumber_after_moves(spark, odd_dir, str(tmp_path))
    updated_parents = {
        row["id"]: row["parent_id"]
        for row in run_sql(odd_dir, MERGED_ISSUES).to_pylist()
    }
    stored_df = TableStore(spark, str(tmp_path)).read(hierarchy.NUMBERING_TABLE)
    assert collect_sorted_tuples(stored_df) == compute_reference_nested_sets(
        updated_parents, per_root=True
    )
    assert hierarchy.renumber_after_moves(spark, odd_dir, str(tmp_path)).isEmpty()


def test_interval_total_is_unaffected_by_hours_outside_interval(spark):
    hours = [
        1e30,
        float("inf"),
        float("nan"),
        2e12,
        1e-15,
        0.1,
        -1.7e308,
        5e-324,
        0.0,
        256.0,
    ]
    nodes = [
        node
        for i, value in enumerate(hours)
        for node in (
            (i, 1, 4 * i, 4 * i + 3, None),
            (100 + i, 1, 4 * i + 1, None, value),
        )
    ]
    nodes_df = create_df(
        spark, "id bigint, root_id bigint, lft bigint, rgt bigint, hours double", nodes
    )
    totals = [
        total
        for *_, total in collect_sorted_tuples(
            nested_sets.compute_interval_totals(nodes_df, "hours")
        )
    ]
    assert repr(totals) == repr(hours)
