"""Tests for permission diffs, checked against a cell-by-cell comparison of the full matrices."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from issuemill.operators.permission_changes import CELL_KEYS, diff_cells, diff_settings
from issuemill.plans.permissions import load_permissions
from issuemill.sources.tables import DataFrameTables, open_tables
from tests.support import get_physical_plan, settings, collect_sorted_tuples
from tests.test_plans import LARGE_DATA_CONF, count_shuffles_above


def make_column_update(**columns):
    return lambda df: df.withColumns(
        {name: F.expr(sql) for name, sql in columns.items()}
    )


def make_row_filter(condition):
    return lambda df: df.where(condition)


# Table transforms for each scenario, as (old configuration, new configuration).
EDITS = {
    "rules and grants": (
        {"custom_fields_roles": make_row_filter("role_id % 2 = 0")},
        {
            "workflows": make_column_update(
                rule="elt(1 + pmod(hash(field_name), 3), rule, NULL, 'readonly')"
            )
        },
    ),
    "roles and masks": (
        {"access_roles": make_row_filter("id % 3 != 0")},
        {
            "access_roles": make_row_filter("id % 3 != 1"),
            "enumerations": make_column_update(fields_bits="5"),
        },
    ),
    "field flags": (
        {},
        {"custom_fields": make_column_update(visible="1 - visible", is_required="1")},
    ),
    "axes of their own": (
        {
            "enumerations": make_row_filter("id != 11"),
            "custom_fields": make_row_filter("id % 4 != 1"),
        },
        {
            "enumerations": make_row_filter("id NOT IN (2, 12)"),
            "custom_fields": make_row_filter("id % 4 != 2"),
        },
    ),
    "from nothing": ({"enumerations": make_row_filter("false")}, {}),
}


def load_edited_permissions(spark, folder, transforms):
    tables = open_tables(spark, folder)
    overrides = {
        name: transform(tables[name]) for name, transform in transforms.items()
    }
    return load_permissions(DataFrameTables(spark, overrides, tables))


def compute_reference_changes(old, new):
    matrices = (
        config.matrix().select(*CELL_KEYS, "rule", "rule_precedence")
        for config in (old, new)
    )
    before, after = (
        {row[:5]: row[5:] for row in matrix.collect()} for matrix in matrices
    )
    for cell in before.keys() | after.keys():
        if cell not in before:
            yield *cell, None, None, *after[cell], "added"
        elif cell not in after:
            yield *cell, *before[cell], None, None, "removed"
        elif before[cell] != after[cell]:
            precedence_delta = after[cell][1] - before[cell][1]
            change = (
                "looser"
                if precedence_delta > 0
                else "tighter" if precedence_delta < 0 else "reworded"
            )
            yield *cell, *before[cell], *after[cell], change


@pytest.mark.parametrize("name", EDITS)
def test_diff_matches_full_matrix_comparison(spark, odd_dir, name):
    old, new = (
        load_edited_permissions(spark, odd_dir, transforms)
        for transforms in EDITS[name]
    )
    expected = sorted(compute_reference_changes(old, new))
    assert expected
    assert collect_sorted_tuples(diff_cells(old, new)) == expected


def test_diff_expands_only_changed_settings_without_shuffling_cells(spark, odd_dir):
    old = load_edited_permissions(spark, odd_dir, {})
    neutral_transforms = {
        "workflows": lambda df: df.union(df).repartition(3),
        "custom_fields_roles": lambda df: df.orderBy(F.desc("custom_field_id")),
        **dict.fromkeys(
            ("access_roles", "enumerations", "custom_fields"),
            make_column_update(name="'x'"),
        ),
    }
    new = load_edited_permissions(spark, odd_dir, neutral_transforms)
    added_rule_df = spark.sql("VALUES (1L, 1L, 11L, 'subject', 'disabled')")
    new = replace(new, rules=new.rules.union(added_rule_df))
    assert collect_sorted_tuples(diff_settings(old, new).select("r_id", "t_id")) == [
        (1, 1)
    ]
    with settings(spark, LARGE_DATA_CONF):
        assert (
            count_shuffles_above(
                get_physical_plan(diff_cells(old, new)), "Generate inline.*old_status"
            )
            == 0
        )
