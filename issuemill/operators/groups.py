"""Skew-resistant window aggregations.

A standard window processes each group in a single task. These operators split large groups into
blocks, aggregate each block, and run the window over the partial aggregates instead.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# ``F.sum``, ``F.min`` or ``F.max``: an aggregate that can be applied to its own partial results.
Aggregate = Callable[[Column | str], Column]
Total = tuple[Aggregate, Column | str]

SALTS = 4096
MIN_BLOCK_ROWS = 10_000
MIN_BLOCKS = 16
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 8


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_column: str, **totals: Total
) -> DataFrame:
    """Add to each row the aggregates over all rows with the same non-null keys.

    ``salt_column`` is hashed to salt the keys and should vary within a group, as an id does.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_column), SALTS))
    bucket_totals = salted.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    group_window = Window.partitionBy(*keys)
    bucket_totals = bucket_totals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted.join(bucket_totals, [*keys, "_salt"]).drop("_salt")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group, for computing running aggregates.

    Large groups are range-partitioned into blocks. The boundaries are sampled, but only affect how
    work is distributed: every row is processed, and any boundaries give the same result.
    """

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    in_cut_group: Column | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> OrderedGroups:
        """Group the rows, triggering a count unless ``row_count`` is provided.

        The input is scanned more than once, so materialize it first if it is expensive to compute.
        """
        position = F.struct(F.xxhash64(*keys).alias("_group"), *order)
        positions = rows.select(position.alias("position"))
        boundaries = _compute_block_boundaries(
            positions, rows.count() if row_count is None else row_count
        )
        if not boundaries:
            return cls(rows.withColumn("_block", F.lit(0)), keys, order)
        block_index = _find_block_index(position, boundaries, positions.dtypes[0][1])
        split_group_hashes = ", ".join(f"{group_hash}L" for group_hash in boundaries)
        in_split_group = F.expr(
            f"xxhash64({', '.join(keys)}) IN ({split_group_hashes})"
        )
        blocked = rows.withColumn("_block", F.when(in_split_group, block_index))
        return cls(blocked, keys, order, in_split_group)

    @property
    def is_cut(self) -> bool:
        """Whether any group was large enough to be split into blocks."""
        return self.in_cut_group is not None

    def before(self, **totals: Total) -> OrderedGroups:
        """Add aggregates over the preceding rows in each group; null for the first row."""
        return self._running(totals, F.asc)

    def after(self, **totals: Total) -> OrderedGroups:
        """Add aggregates over the following rows in each group; null for the last row."""
        return self._running(totals, F.desc)

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows, preserving the partitioning so later aggregates need no extra shuffle."""
        return dataclasses.replace(self, blocked=self.blocked.where(condition))

    def rows(self) -> DataFrame:
        """Return the rows with all aggregates added so far."""
        return self.blocked.drop("_block")

    def _running(
        self, totals: dict[str, Total], direction: Callable[[str], Column]
    ) -> OrderedGroups:
        block_window = _preceding_rows_window(
            [*self.keys, "_block"], [direction(name) for name in self.order]
        )
        rows = self.blocked.withColumns(
            {
                name: agg_func(value).over(block_window)
                for name, (agg_func, value) in totals.items()
            }
        )
        if self.is_cut:
            rows = self._add_earlier_blocks(rows, totals, direction)
        return dataclasses.replace(self, blocked=rows)

    def _add_earlier_blocks(
        self,
        rows: DataFrame,
        totals: dict[str, Total],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        block_keys = [*self.keys, "_block"]
        preceding_window = _preceding_rows_window(self.keys, [direction("_block")])
        prefix_totals = (
            self.blocked.where(self.in_cut_group)
            .groupBy(*block_keys)
            .agg(
                *(
                    agg_func(value).alias(name)
                    for name, (agg_func, value) in totals.items()
                )
            )
            .withColumns(
                {
                    name: agg_func(name)
                    .over(preceding_window)
                    .cast(rows.schema[name].dataType)
                    for name, (agg_func, _) in totals.items()
                }
            )
            .select(F.struct("*").alias("_carried"))
        )
        # Safe to broadcast: one row per block, and at most twice as many blocks as boundaries.
        join_condition = [F.expr(f"{key} <=> _carried.{key}") for key in block_keys]
        merged_totals = {
            name: _MERGE[agg_func](F.col(name), F.col(f"_carried.{name}"))
            for name, (agg_func, _) in totals.items()
        }
        return (
            rows.join(F.broadcast(prefix_totals), join_condition, "left")
            .withColumns(merged_totals)
            .drop("_carried")
        )


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


_MERGE = {F.sum: _add_ignoring_nulls, F.min: F.least, F.max: F.greatest}


def _preceding_rows_window(keys: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_block_boundaries(
    positions: DataFrame, row_count: int
) -> dict[int, list[str]]:
    """Return ascending block boundaries, as JSON, for each group larger than one block."""
    if row_count < MIN_BLOCKS * MIN_BLOCK_ROWS:
        return {}
    rows_per_block = max(MIN_BLOCK_ROWS, row_count / MAX_BLOCKS)
    sample = (
        positions.sample(min(1.0, SAMPLES_PER_BLOCK / rows_per_block), seed=0)
        .orderBy("position")
        .selectExpr("position._group", "to_json(position)")
        .take(2 * MAX_BLOCKS * SAMPLES_PER_BLOCK)
    )
    boundaries = {}
    for group_hash, group_sample in itertools.groupby(sample, key=lambda row: row[0]):
        if group_boundaries := [row[1] for row in group_sample][
            SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK
        ]:
            boundaries[group_hash] = group_boundaries
    return boundaries


def _find_block_index(
    position: Column, boundaries: dict[int, list[str]], position_type: str
) -> Column:
    """Count the boundaries at or before ``position`` using binary search."""
    sorted_boundaries = list(itertools.chain.from_iterable(boundaries.values()))
    boundary_array = F.from_json(
        F.lit(f"[{','.join(sorted_boundaries)}]"), f"array<{position_type}>"
    )
    strides = [2**bit for bit in reversed(range(len(sorted_boundaries).bit_length()))]

    def advance_index(index: Column, stride: Column) -> Column:
        return index + F.when(
            F.get(boundary_array, index + stride - 1) <= position, stride
        ).otherwise(0)

    return F.aggregate(F.lit(strides), F.lit(0), advance_index)
