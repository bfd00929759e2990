"""Helpers for running Python functions inside Spark tasks with bounded memory."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from issuemill.session import task_count

Record = dict[str, Any]

SLICE_BYTES = 8 << 20
ROWS_PER_BATCH = 4096


def text_slices(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split batches of non-null texts into slices of about ``slice_bytes``, keeping texts intact.

    Unused Arrow memory is released to the OS after each slice. Workers are reused across tasks and
    would otherwise hold their peak allocation while idle.
    """
    for texts in batches:
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in itertools.pairwise([*starts, len(texts)]):
            yield texts[start:end]
            pa.default_memory_pool().release_unused()


def map_text_slices(
    texts: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Run ``func`` as an Arrow UDF over each task's text slices, yielding one array per slice."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(text_slices(batches, slice_bytes))

    return F.arrow_udf(evaluate, result_type)(texts)


def map_texts(texts: Column, func: Callable[[Any], Any], result_type: str) -> Column:
    """Apply ``func`` to each text, transferring data in Arrow batches. Texts must be non-null."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text_slice in slices:
            yield pa.array([func(text) for text in text_slice.to_pylist()], arrow_type)

    return map_text_slices(texts, process_slices, result_type)


def map_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[Record]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must bound the group size.

    Groups share Arrow batches, which avoids per-group overhead for millions of small groups.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        results = itertools.chain.from_iterable(
            func(list(group))
            for _, group in itertools.groupby(records, itemgetter(*keys))
        )
        while output_rows := list(itertools.islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    partitioned = df.repartition(
        task_count(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return partitioned.mapInArrow(process_partition, schema)


def map_whole_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete, adjacent groups. The caller must bound group size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            combined = pa.concat_batches([*pending, batch])
            if last_group_start := pc.index(combined[key], combined[key][-1]).as_py():
                yield func(combined[:last_group_start])
            pending = [combined[last_group_start:]]
        yield from map(func, pending)

    partitioned = df.repartition(task_count(df.sparkSession), key)
    return partitioned.sortWithinPartitions(key, *order).mapInArrow(
        process_partition, schema
    )
