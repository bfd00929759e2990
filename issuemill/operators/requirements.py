"""Count the records that satisfy each set of required fields, without a pairwise join."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.session import task_count
from issuemill.sources.scratch import materialize

CHUNK_BITS = 10
# Approximate limit on the patterns, and likewise the requirements, that a task holds in memory.
TILE_ROWS = 131_072


def bitmask_column_names(prefix: str, field_count: int) -> list[str]:
    """Return the names of the integer bitmask columns that together hold one bit per field."""
    return [f"{prefix}_{chunk}" for chunk in range(math.ceil(field_count / CHUNK_BITS))]


def build_bitmask_aggregates(index: str, prefix: str, field_count: int) -> list[Column]:
    """Build aggregates that set each non-null field index's bit in :func:`bitmask_column_names`."""
    bit = f"shiftleft(1, {index} % {CHUNK_BITS})"
    return [
        F.expr(f"bit_or(IF({index} DIV {CHUNK_BITS} = {chunk}, {bit}, 0)) AS {name}")
        for chunk, name in enumerate(bitmask_column_names(prefix, field_count))
    ]


def count_complete_records(
    requirements: DataFrame, patterns: DataFrame, keys: Sequence[str], field_count: int
) -> DataFrame:
    """Add ``complete``, the number of records with matching keys that have all required fields.

    Distinct requirements and patterns are partitioned into tiles of bounded size. Each tile builds
    one bitmap over its patterns per field and intersects the bitmaps of each requirement's fields.
    Tasks return only the counts, so requirement-pattern pairs are never materialized as rows.

    Args:
        requirements: the keys and ``need`` bitmasks. Read twice, as is ``patterns``.
        patterns: the keys, ``has`` bitmasks, and the number of ``records`` per combination.
    """
    keys, tile_keys = list(keys), [*keys, "need_tile", "has_tile"]
    need_cols = bitmask_column_names("need", field_count)
    has_cols = bitmask_column_names("has", field_count)
    required_masks = materialize(requirements.select(*keys, *need_cols).distinct())

    def count_tiles(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(keys).agg(
            F.expr(f"ceil(count(*) / {TILE_ROWS}) AS {side}_tiles")
        )

    tile_counts = materialize(
        count_tiles(required_masks, "need").join(count_tiles(patterns, "has"), keys)
    )

    def replicate_to_tiles(
        df: DataFrame, side: str, other: str, mask_cols: Sequence[str]
    ) -> DataFrame:
        return (
            df.join(tile_counts, keys)
            .withColumn(
                f"{side}_tile", F.pmod(F.xxhash64(*mask_cols), F.col(f"{side}_tiles"))
            )
            .withColumn(
                f"{other}_tile", F.expr(f"explode(sequence(0, {other}_tiles - 1))")
            )
            .select(*tile_keys, *mask_cols, "records")
        )

    uncounted_df = required_masks.withColumn("records", F.lit(None).cast("bigint"))
    tiles = replicate_to_tiles(uncounted_df, "need", "has", need_cols).union(
        replicate_to_tiles(patterns, "has", "need", has_cols)
    )
    counts = (
        tiles.repartition(task_count(tiles.sparkSession), *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(_make_tile_counter(need_cols), tiles.schema)
        .groupBy(*keys, *need_cols)
        .agg(F.expr("sum(records) AS records"))
    )
    return (
        requirements.join(materialize(counts), [*keys, *need_cols], "left")
        .withColumn("complete", F.expr("coalesce(records, 0)"))
        .drop("records", *need_cols)
    )


def _make_tile_counter(chunks: Sequence[str]) -> Callable[[pa.Table], pa.Table]:
    """Build an ``applyInArrow`` function that fills the null ``records`` of a tile's requirements."""

    def to_bitmap(flags: np.ndarray) -> int:
        return int.from_bytes(
            np.packbits(flags != 0, bitorder="little").tobytes(), "little"
        )

    def unpack_flags(table: pa.Table) -> np.ndarray:
        columns = (table[name].to_numpy() for name in chunks)
        return np.array(
            [masks & (1 << bit) != 0 for masks in columns for bit in range(CHUNK_BITS)]
        )

    def count_tile_records(tile: pa.Table) -> pa.Table:
        requirements = tile.filter(tile["records"].is_null()).drop_columns("records")
        # Sort frequent patterns first to keep the high-order bit slices of the counts short.
        patterns = tile.filter(tile["records"].is_valid()).sort_by(
            [("records", "descending")]
        )
        counts = patterns["records"].to_numpy()
        bit_width = int(counts.max(initial=0)).bit_length()
        bit_slices = [to_bitmap(counts & (1 << bit)) for bit in range(bit_width)]
        all_patterns = to_bitmap(counts)
        field_bitmaps = [to_bitmap(flags) for flags in unpack_flags(patterns)]

        def count_matches(required: np.ndarray) -> int:
            matches = reduce(
                operator.and_,
                (field_bitmaps[i] for i in np.flatnonzero(required)),
                all_patterns,
            )
            return sum(
                (matches & bitmap).bit_count() << bit
                for bit, bitmap in enumerate(bit_slices)
            )

        totals = pa.array(map(count_matches, unpack_flags(requirements).T), pa.int64())
        return requirements.append_column("records", totals)

    return count_tile_records
