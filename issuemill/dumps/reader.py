"""Read tables from a SQL dump using Spark's built-in functions.

Dump tools escape newlines and write one statement or one row per line, so a single pass can
classify lines as data or metadata and materialize them. For a single gzip file, only that pass is
limited to one task; the materialized lines are parsed in parallel without a shuffle. The metadata
(see :mod:`~issuemill.dumps.outline`) is catalog-sized and provides the schemas for parsing rows.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuemill.dumps.outline import NAME, DumpError, DumpMetadata, unquote_name
from issuemill.functions.literals import literal_array
from issuemill.functions.mysql import LITERAL, from_literal, is_missing
from issuemill.sources.files import Location
from issuemill.sources.scratch import materialize, materialize_and_measure
from issuemill.sources.small_tables import collect_configuration

MAX_OUTLINE_BYTES = 32 << 20
# Megabyte-sized lines can follow short ones, so the writer must check the row group size often.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

_INSERT_HEADER = (
    rf"(?i)\A\s*(?:INSERT|REPLACE)(?:\s+(?:DELAYED|IGNORE))*\s+INTO\s+({NAME})\s*"
    r"(?:\(((?:`[^`]*`|[^`)])*)\)\s*)?VALUES\s*"
)
_STANDALONE_ROW = r"(?s)\A\s*\((?:[-+.0-9']|NULL|_binary|[bBxX]').*\)\s*[,;]\s*\z"
# Malformed input matches the last alternative and is extracted as a row with no values.
_ROW = rf"(?s)\s*+\(\s*+((?:{LITERAL})(?:\s*+,\s*+(?:{LITERAL}))*+)\s*+\)\s*+(?:,\s*+|;\s*+\z)|.+"


def read_dump(dump: Location) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Read a dump file or directory and return its tables and expected row counts.

    Files named ``*.gz`` are decompressed. A malformed row fails the job that reads its table.
    Columns omitted from an INSERT are null.
    """
    lines_df, metrics = materialize_and_measure(
        _classify_lines(dump),
        LARGE_ROW_PARQUET_OPTIONS,
        outline_bytes="coalesce(sum(IF(head IS NULL, octet_length(line) + 100, 0)), 0)",
        continued="count_if(head = '' OR head IS NOT NULL AND NOT ends)",
    )
    if metrics["outline_bytes"] > MAX_OUTLINE_BYTES:
        raise DumpError(f"{dump} has too much text besides its rows to be a dump")
    metadata_lines = lines_df.where("head IS NULL").select("at", "line").collect()
    metadata = DumpMetadata.of(
        (pos.asDict(), line) for pos, line in sorted(metadata_lines)
    )

    pos_type = lines_df.schema["at"].dataType.simpleString()
    skip_ranges = literal_array(
        metadata.asides, f"struct<first: {pos_type}, last: {pos_type}>"
    )
    is_skipped = F.exists(
        skip_ranges, lambda r: F.col("at").between(r["first"], r["last"])
    )
    inserts_df = lines_df.where(F.isnotnull("head") & ~is_skipped)
    if metrics["continued"]:
        inserts_df = _forward_fill_headers(inserts_df)

    dfs_by_table = {table: [] for table in metadata.tables}
    for row in collect_configuration(
        inserts_df.select("head").distinct(), "inserts", ["head"]
    ):
        table, columns = _parse_insert_target(row["head"], metadata)
        matching_df = inserts_df.where(F.col("head") == row["head"])
        dfs_by_table[table].append(
            _parse_rows(matching_df, table, metadata.tables[table], columns)
        )
    tables = {
        name: reduce(
            DataFrame.union,
            dfs_by_table[name] or [_parse_rows(inserts_df.limit(0), name, schema, [])],
        )
        for name, schema in metadata.tables.items()
    }
    return tables, metadata.row_counts


def _classify_lines(dump: Location) -> DataFrame:
    """Tag each line with its position and INSERT header (``head``, empty for standalone rows)."""
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("number"),
    )
    line, header = F.col("line"), F.col("head")
    return (
        dump.spark.read.text(dump.pattern, lineSep="\n")
        .where("value != ''")
        .select(position.alias("at"), F.col("value").alias("line"))
        .withColumn("head", F.regexp_extract(line, _INSERT_HEADER, 0))
        .withColumn(
            "head", F.when((header != "") | line.rlike(_STANDALONE_ROW), header)
        )
        .withColumn("ends", F.rtrim(line, F.lit(" \t\r")).endswith(";"))
    )


def _forward_fill_headers(inserts_df: DataFrame) -> DataFrame:
    """Forward-fill the header of each multi-line INSERT onto its continuation lines.

    A table's statements are contiguous within a file, so only their start position is needed.
    """
    is_start = "head != '' AND NOT ends"
    is_end = "head = '' AND ends"
    if inserts_df.selectExpr(f"count_if({is_start}) != count_if({is_end})").first()[0]:
        raise DumpError("an insert statement of the dump breaks off")
    file_window = Window.partitionBy("file").orderBy("first")
    ranges_df, metrics = materialize_and_measure(
        inserts_df.where(is_start)
        .groupBy(F.col("at.file_path").alias("file"), F.col("head").alias("inherited"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumn("until", F.lead("first").over(file_window)),
        mingled="count_if(until < last)",
    )
    if metrics["mingled"]:
        raise DumpError("the dump mingles the multi-line inserts of several tables")
    in_range = "head = '' AND at.file_path = file AND at > first AND (until IS NULL OR at < until)"
    joined_df = inserts_df.join(ranges_df, F.expr(in_range), "left")
    filled_df = joined_df.selectExpr("coalesce(inherited, head) AS head", "line")
    return materialize(filled_df, options=LARGE_ROW_PARQUET_OPTIONS)


def _parse_insert_target(header: str, metadata: DumpMetadata) -> tuple[str, list[str]]:
    """Return an INSERT's target table and its column names in value order."""
    if not (match := re.match(_INSERT_HEADER, header)):
        raise DumpError("the dump has rows outside any insert statement")
    table = unquote_name(match[1])
    if table not in metadata.tables:
        raise DumpError(f"the dump fills table {table} without defining it")
    schema_columns = {name.lower(): name for name in metadata.tables[table]}
    insert_columns = [
        unquote_name(name).lower() for name in re.findall(NAME, match[2] or "")
    ]
    if unknown := set(insert_columns) - set(schema_columns):
        raise DumpError(f"table {table} has no columns {', '.join(sorted(unknown))}")
    return table, [schema_columns[name] for name in insert_columns or schema_columns]


def _parse_rows(
    lines_df: DataFrame, table: str, schema: Mapping[str, str], columns: list[str]
) -> DataFrame:
    line = F.validate_utf8("line")
    charset = "ISO-8859-1" if "binary" in schema.values() else "UTF-8"
    if charset != "UTF-8":
        line = F.decode(F.col("line").cast("binary"), charset)

    def raise_malformed(context: str, text: Column) -> Column:
        return F.raise_error(
            F.concat(F.lit(f"malformed {context}: "), F.left(text, F.lit(100)))
        )

    def parse_column(name: str) -> Column:
        if name not in columns:
            return F.lit(None).cast(schema[name])
        literal = F.col("literals")[columns.index(name)]
        dtype = schema[name]
        parsed = from_literal(literal, dtype, charset)
        value_error = raise_malformed(f"{table}.{name}", literal)
        return F.when(~is_missing(literal, dtype), F.coalesce(parsed, value_error))

    rows = F.regexp_extract_all(
        F.regexp_replace(line, _INSERT_HEADER, ""), F.lit(_ROW), 1
    )
    has_expected_size = F.size("literals") == len(columns)
    row_error = raise_malformed(f"row of {table}", F.col("row"))
    return (
        lines_df.select(F.explode(rows).alias("row"))
        .withColumn("literals", F.regexp_extract_all("row", F.lit(LITERAL), 0))
        .withColumn(
            "literals",
            F.when(has_expected_size, F.col("literals")).otherwise(row_error),
        )
        .select(*map(parse_column, schema))
        .toDF(*schema)
    )
