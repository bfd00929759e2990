"""Tests that splitting or salting skewed groups does not change their aggregates."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from issuemill.operators import groups
from issuemill.operators.groups import OrderedGroups, with_group_totals
from issuemill.plans import (
    compliance,
    compliance_sql,
    edits,
    edits_sql,
    hierarchy,
    hierarchy_sql,
)
from tests.support import assert_matches_sql, create_df, collect_sorted_tuples

SCHEMA = "id bigint, key string, at timestamp_ntz, value bigint"


@pytest.fixture
def events():
    choice = random.Random(3).choice
    start = datetime(2025, 3, 9, 1, 59, 59)
    return [
        (
            i * 2**50,
            choice(["hot", None, f"cold{i % 300}"]),
            start
            + timedelta(microseconds=choice([0, 0, 1, 700, 1_000_001, 4_000_000_000])),
            choice([None, *range(-5, 50)]),
        )
        for i in range(1500)
    ]


@pytest.mark.parametrize("block_rows", [1, 40, 10_000])
def test_running_aggregates_match_python_reference(
    spark, monkeypatch, events, block_rows
):
    monkeypatch.setattr(groups, "MIN_BLOCK_ROWS", block_rows)
    ordered_groups = OrderedGroups.of(
        create_df(spark, SCHEMA, events), ["key"], ["at", "id"]
    )
    result = ordered_groups.before(total=(F.sum, "value"), top=(F.max, "value")).after(
        low=(F.min, "value")
    )

    expected = []
    for key in {event[1] for event in events}:
        group = sorted(
            (timestamp, event_id, value)
            for event_id, k, timestamp, value in events
            if k == key
        )
        for index, (_, event_id, _) in enumerate(group):
            preceding = [value for *_, value in group[:index] if value is not None]
            following = [value for *_, value in group[index + 1 :] if value is not None]
            total = sum(preceding) if preceding else None
            expected.append(
                (
                    event_id,
                    total,
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )
    assert ordered_groups.is_cut == (block_rows < len(events))
    assert collect_sorted_tuples(
        result.rows().select("id", "total", "top", "low")
    ) == sorted(expected)


def test_hot_key_is_split_into_bounded_blocks(spark):
    df = spark.range(3_000_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    blocks = (
        OrderedGroups.of(df, ["key"], ["id"]).blocked.where("key = 0").groupBy("_block")
    )
    block_sizes = [size for _, size in collect_sorted_tuples(blocks.count())]
    assert sum(block_sizes) == 1_000_000
    assert max(block_sizes) < 3 * groups.MIN_BLOCK_ROWS


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            hierarchy.rebuild_nested_set, hierarchy_sql.REBUILD_NESTED_SET, id="rebuild"
        ),
        pytest.param(
            hierarchy.nested_set_audit, hierarchy_sql.NESTED_SET_AUDIT, id="audit"
        ),
        pytest.param(
            hierarchy.descendants_by_interval,
            hierarchy_sql.DESCENDANTS_BY_INTERVAL,
            id="intervals",
        ),
        pytest.param(edits.field_history, edits_sql.FIELD_HISTORY, id="history"),
        pytest.param(
            compliance.forbidden_edits, compliance_sql.FORBIDDEN_EDITS, id="forbidden"
        ),
    ],
)
def test_jobs_match_reference_sql_when_groups_are_split(
    spark, monkeypatch, odd_dir, job, sql
):
    monkeypatch.setattr(groups, "MIN_BLOCK_ROWS", 2)
    monkeypatch.setattr(groups, "SAMPLES_PER_BLOCK", 2)
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_salted_totals_cover_the_whole_group(spark):
    df = spark.range(9_000).selectExpr("id", "IF(id < 8990, 'hot', 'cold') AS key")
    result_df = with_group_totals(
        df, ["key"], "id", first=(F.min, "id"), size=(F.sum, F.lit(1))
    )
    assert collect_sorted_tuples(result_df.groupBy("key", "first", "size").count()) == [
        ("cold", 8990, 10, 10),
        ("hot", 0, 8990, 8990),
    ]
