"""Tests for counting the records that meet each requirement set, against a brute-force reference."""

import random

import pytest

from issuemill.operators import requirements
from issuemill.operators.requirements import (
    CHUNK_BITS,
    bitmask_column_names,
    count_complete_records,
)
from issuemill.sources.scratch import materialize
from tests.support import create_df, collect_sorted_tuples, workers_without_the_package
from tests.test_layout import collect_plan_metrics

FIELD_COUNT = 25


def chunks(fields):
    mask = sum(1 << field for field in fields)
    return [
        (mask >> offset) % (1 << CHUNK_BITS)
        for offset in range(0, FIELD_COUNT, CHUNK_BITS)
    ]


@pytest.fixture
def case(spark):
    """Return requirements, patterns and expected counts. State 2 lacks patterns; state 3 lacks requirements."""
    rng = random.Random(0)
    requirement_rows = [
        (n % 3, n, set(rng.sample(range(FIELD_COUNT), n % 5))) for n in range(900)
    ]
    pattern_rows = [
        (rng.choice([0, 1, 3, None]), rng.choice([1, 1, 6, 2**33 + 1]), set(fields))
        for fields in (
            rng.sample(range(FIELD_COUNT), n % (FIELD_COUNT + 1)) for n in range(2000)
        )
    ]

    def create_bitmask_df(rows, value_column, prefix):
        mask_schema = ", ".join(
            f"{name} int" for name in bitmask_column_names(prefix, FIELD_COUNT)
        )
        encoded_rows = [
            (state, value, *chunks(fields)) for state, value, fields in rows
        ]
        return create_df(
            spark, f"state int, {value_column} bigint, {mask_schema}", encoded_rows
        )

    expected = [
        (
            state,
            key,
            sum(
                count
                for row_state, count, present in pattern_rows
                if row_state == state and required <= present
            ),
        )
        for state, key, required in requirement_rows
    ]
    return (
        create_bitmask_df(requirement_rows, "id", "need"),
        create_bitmask_df(pattern_rows, "records", "has"),
        sorted(expected),
    )


def test_requirement_pattern_pairs_are_not_shuffled(case, monkeypatch):
    requirements_df, patterns_df, expected = case
    shuffle_record_counts = []

    def materialize_with_metrics(df):
        shuffle_record_counts.extend(
            collect_plan_metrics(df, "Exchange", "shuffleRecordsWritten")
        )
        return materialize(df)

    monkeypatch.setattr(requirements, "materialize", materialize_with_metrics)
    assert (
        collect_sorted_tuples(
            count_complete_records(requirements_df, patterns_df, ["state"], FIELD_COUNT)
        )
        == expected
    )
    assert sum(shuffle_record_counts) < 3 * (
        requirements_df.count() + patterns_df.count()
    )


def test_counts_are_summed_across_tiles(case, monkeypatch):
    requirements_df, patterns_df, expected = case
    monkeypatch.setattr(requirements, "TILE_ROWS", 60)
    with workers_without_the_package():
        assert (
            collect_sorted_tuples(
                count_complete_records(
                    requirements_df, patterns_df, ["state"], FIELD_COUNT
                )
            )
            == expected
        )


def test_handles_tiles_missing_requirements_or_patterns(spark, monkeypatch):
    monkeypatch.setattr(requirements, "TILE_ROWS", 1)
    requirements_df = create_df(
        spark, "state int, id int, need_0 int", [(0, mask, mask) for mask in range(8)]
    )
    patterns_df = create_df(
        spark, "state int, records bigint, has_0 int", [(0, 2, 0b011)] * 3
    )
    expected = [(0, mask, 6 if mask < 4 else 0) for mask in range(8)]
    assert (
        collect_sorted_tuples(
            count_complete_records(requirements_df, patterns_df, ["state"], 3)
        )
        == expected
    )
