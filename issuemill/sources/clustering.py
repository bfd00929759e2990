"""Cluster ``custom_values`` by owner type wherever the library writes it.

Nearly all values belong to issues. Clustering lets the project, user and version reports skip
those rows instead of doing a full scan of the largest table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.text import normalize_text
from issuemill.sources.scratch import materialize, scratch_scope

VALUES_TABLE = "custom_values"
# The hyphen prevents a name collision with any tracker column.
OWNER_PARTITION = "owner-type"
# These owner types get their own partition. All others share one, to limit the files per task.
DEDICATED_PARTITIONS = ("issue", "project", "version", "principal")
SHARED_PARTITION = "other"

# Approximate maximum rows sorted per task, and the chunk size in which consecutive rows are shuffled.
ROWS_PER_TASK, ROWS_PER_RUN = 750_000, 1024
_ROW_RUN_COLUMN = "run-of-rows"


def is_values_table(name: str, rows: DataFrame) -> bool:
    """Return whether the table being written is ``custom_values`` and has the owner columns."""
    return name == VALUES_TABLE and {"customized_type", "customized_id"} <= set(
        rows.columns
    )


@contextmanager
def with_owner_partition(values: DataFrame) -> Iterator[DataFrame]:
    """Yield the values with the partition column added, sorted by it and owner id within each task.

    Spark sizes tasks by compressed bytes, which does not bound the number of these narrow rows. The
    data is therefore materialized for the duration of the block and repartitioned by file position.
    Unlike partitioning by key, this splits skewed owners, and it is deterministic on task retry.
    """
    owner_type = normalize_text("customized_type")
    partition = F.when(owner_type.isin(*DEDICATED_PARTITIONS), owner_type).otherwise(
        SHARED_PARTITION
    )
    with scratch_scope(values.sparkSession):
        materialized_df = materialize(values)
        metadata = materialized_df.metadataColumn("_metadata")
        chunk_key = F.xxhash64(
            metadata["file_name"], F.floor(metadata["row_index"] / ROWS_PER_RUN)
        )
        yield (
            materialized_df.withColumn(_ROW_RUN_COLUMN, chunk_key)
            .repartition(materialized_df.count() // ROWS_PER_TASK + 1, _ROW_RUN_COLUMN)
            .drop(_ROW_RUN_COLUMN)
            .withColumn(OWNER_PARTITION, partition)
            .sortWithinPartitions(OWNER_PARTITION, "customized_id")
        )


def owner_partition_filter(owner_types: Iterable[str]) -> Column:
    """Return a predicate that selects the partitions for the given normalized owner types."""
    partitions = {
        name if name in DEDICATED_PARTITIONS else SHARED_PARTITION
        for name in owner_types
    }
    return F.col(OWNER_PARTITION).isin(sorted(partitions))


@contextmanager
def clustered(name: str, rows: DataFrame) -> Iterator[DataFrame]:
    """Sort ``custom_values`` for Parquet min/max pruning without adding a partition column.

    Other tables are yielded unchanged.
    """
    if not is_values_table(name, rows):
        yield rows
        return
    with with_owner_partition(rows) as partitioned_df:
        yield partitioned_df.drop(OWNER_PARTITION)
