"""CSV exports that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "lineSep": "\n",
    "nullValue": "\\N",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Values may contain line breaks, so files are not splittable. Large exports use more files.
ROWS_PER_FILE = 2_000_000


def export_csv(
    df: DataFrame, path: str, *, header: bool = False, compress: bool = False
) -> DataFrame:
    """Write a folder of CSV part files and return a DataFrame that reads them back.

    Every value is quoted, quotes and backslashes are escaped with a backslash, and lines end in
    LF. Null is written as ``\\N``; a string of backslashes followed by ``N`` gets an extra backslash
    to distinguish it from null. Arrays, maps and structs are serialized as JSON. If the path exists,
    this fails and leaves it untouched. With ``compress``, the files are gzipped as ``*.csv.gz``.
    """
    serialized_df = df.withColumns(
        {f.name: F.to_json(f"`{f.name}`") for f in _get_nested_fields(df.schema)}
    )
    _replace_in_string_columns(serialized_df, r"\A(\\+N)\z", r"\\$1").write.options(
        **CSV_OPTIONS, quoteAll=True, header=header, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path, mode="errorifexists", compression="gzip" if compress else None)
    return read_csv_export(df.sparkSession, path, df.schema, header=header)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str, *, header: bool = False
) -> DataFrame:
    """Read the output of :func:`export_csv`, failing on any row that does not match the schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nested_fields = _get_nested_fields(fields)
    csv_fields = [
        StructField(f.name, StringType()) if f in nested_fields else f for f in fields
    ]
    reader = spark.read.schema(StructType(csv_fields)).options(
        **CSV_OPTIONS, header=header, multiLine=True, mode="FAILFAST"
    )
    return _replace_in_string_columns(
        reader.csv(path), r"\A\\(\\+N)\z", "$1"
    ).withColumns(
        {
            f.name: F.from_json(f"`{f.name}`", f.dataType, {"mode": "FAILFAST"})
            for f in nested_fields
        }
    )


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [
        f for f in schema if isinstance(f.dataType, ArrayType | MapType | StructType)
    ]


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    """Apply a regex replacement to string values that end with the null marker."""
    string_columns = {
        f.name: F.col(f"`{f.name}`") for f in df.schema if f.dataType == StringType()
    }
    return df.withColumns(
        {
            name: F.when(
                column.endswith(CSV_OPTIONS["nullValue"]),
                F.regexp_replace(column, pattern, replacement),
            ).otherwise(column)
            for name, column in string_columns.items()
        }
    )
