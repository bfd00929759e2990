"""Write tables as a SQL dump. INSERT statements are built per partition, without a shuffle."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from issuemill.dumps.outline import ROW_COUNTS_COMMENT, SIGNATURE
from issuemill.functions.identifiers import column_named, quote_name
from issuemill.functions.mysql import database_type, to_literal
from issuemill.sources.files import Location
from issuemill.sources.scripts import SESSION_SETTINGS, write_script

# Well below the server's default max_allowed_packet.
STATEMENT_BYTES = 512 << 10


def write_dump(
    tables: Mapping[str, DataFrame],
    output_dir: Location,
    name: str,
    *,
    compress: bool = True,
) -> dict[str, int]:
    """Write a SQL script that recreates the tables, and return the row count per table.

    The counts are also written in a trailing comment so readers can detect an incomplete dump.
    """
    observations = {table: Observation() for table in tables}
    inserts = (
        _build_insert_statements(table, df, observations[table])
        for table, df in tables.items()
    )
    ddl = "".join(_build_table_ddl(table, df) for table, df in tables.items())

    def get_row_counts() -> dict[str, int]:
        return {table: obs.get.get("rows") or 0 for table, obs in observations.items()}

    write_script(
        output_dir,
        name,
        reduce(DataFrame.union, inserts),
        head=f"{SIGNATURE}\n{SESSION_SETTINGS}{ddl}",
        tail=lambda: f"{ROW_COUNTS_COMMENT}{json.dumps(get_row_counts())}\n",
        compress=compress,
    )
    return get_row_counts()


def _build_table_ddl(table: str, df: DataFrame) -> str:
    columns = ",\n".join(
        f"  {quote_name(name)} {database_type(dtype)}" for name, dtype in df.dtypes
    )
    return (
        f"\n-- Table {json.dumps(table)}\n"
        f"DROP TABLE IF EXISTS {quote_name(table)};\n"
        f"CREATE TABLE {quote_name(table)} (\n{columns}\n) DEFAULT CHARSET=utf8mb4;\n"
    )


def _build_insert_statements(
    table: str, df: DataFrame, observation: Observation
) -> DataFrame:
    def batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statement_ids = (
                np.cumsum(pc.binary_length(batch[0]).to_numpy()) // STATEMENT_BYTES
            )
            offsets = np.append(
                np.flatnonzero(np.diff(statement_ids, prepend=-1)), len(batch)
            )
            packed = pc.binary_join(pa.ListArray.from_arrays(offsets, batch[0]), "),(")
            yield pa.record_batch([packed, np.diff(offsets)], ["packed", "rows"])

    literals = (to_literal(column_named(name), dtype) for name, dtype in df.dtypes)
    return (
        df.select(F.concat_ws(",", *literals).alias("row"))
        .mapInArrow(batch_rows, "packed string, rows bigint")
        .observe(observation, F.sum("rows").alias("rows"))
        .select(
            F.concat(
                F.lit(f"INSERT INTO {quote_name(table)} VALUES ("),
                "packed",
                F.lit(");"),
            )
        )
    )
