"""Intermediate results stored in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from issuemill.session import map_concurrently
from issuemill.sources.files import CATALOG_PREFIX, Location

SCRATCH_VARIABLE = "ISSUEMILL_SCRATCH_DIR"

_current_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_scratch_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then uses the folder that the environment variable
    ``ISSUEMILL_SCRATCH_DIR`` names, or else one in its warehouse.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    return Location(
        spark, os.environ.get(SCRATCH_VARIABLE) or f"{warehouse_dir}/scratch"
    )


def resolve_output_folder(spark: SparkSession, target: str | None) -> Location:
    """Return a job's output folder: ``target`` if given, otherwise a new scratch subfolder."""
    if target is None:
        return get_scratch_folder(spark) / f"output-{uuid.uuid4().hex}"
    if os.fspath(target).startswith(CATALOG_PREFIX):
        raise ValueError(f"this job writes to a folder, not to {target}")
    return Location(spark, target)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope whose intermediate results are deleted on exit.

    DataFrames materialized in the scope must not be used after it exits.
    """
    with get_scratch_folder(spark).new_folder("scratch", keep=False) as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(
    rows: DataFrame,
    reader: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute a DataFrame once, write it to the scratch folder and read it back.

    This truncates the lineage like a checkpoint, but also gives the optimizer accurate size
    statistics and allows column pruning downstream. ``reader`` is the session used to read the
    result, and ``options`` are passed to the Parquet writer.
    """
    spark = reader or rows.sparkSession
    return _write_and_read(spark, rows, _next_step(spark), options)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the DataFrame returned by ``build`` and delete its intermediate files."""
    folder = _next_step(spark)
    with scratch_scope(spark):
        return _write_and_read(spark, build(), folder)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """:func:`materialize` independent DataFrames concurrently."""
    return map_concurrently(tables[0].sparkSession, materialize, tables)


def materialize_and_measure(
    rows: DataFrame, options: Mapping[str, str] | None = None, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` a DataFrame and collect SQL aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = (F.expr(expr).alias(name) for name, expr in metrics.items())
    return (
        materialize(rows.observe(observation, *aggregates), options=options),
        observation.get,
    )


def _next_step(spark: SparkSession) -> Location:
    return (
        _current_scope.get() or get_scratch_folder(spark)
    ) / f"step-{uuid.uuid4().hex}"


def _write_and_read(
    spark: SparkSession,
    rows: DataFrame,
    folder: Location,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)
