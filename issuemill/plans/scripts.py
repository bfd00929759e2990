"""Exchange data with the tracker's database via SQL dumps and scripts, without a connection."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.dumps.outline import DumpError
from issuemill.dumps.reader import read_dump
from issuemill.dumps.writer import write_dump
from issuemill.functions.identifiers import column_named
from issuemill.operators.changes import diff_rows
from issuemill.operators.comparison import column_checksums, count_rows
from issuemill.plans.backups import DEFAULT_DATABASE, DEFAULT_ENVIRONMENT
from issuemill.session import map_concurrently
from issuemill.sources.backups import BackupFolder, backup_name
from issuemill.sources.files import Location
from issuemill.sources.scratch import materialize, resolve_output_folder, scratch_scope
from issuemill.sources.scripts import SESSION_SETTINGS, write_script
from issuemill.sources.small_tables import create_literal_df
from issuemill.sources.tables import Source, Tables, open_tables, read_raw_table
from issuemill.sources.targets import open_target

CHANGES_SCRIPT = "changes.sql"
# This statement order avoids key conflicts with rows that are about to be removed.
ACTIONS = ("delete", "update", "insert")


def export_sql_dump(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    database: str = DEFAULT_DATABASE,
    environment: str = DEFAULT_ENVIRONMENT,
    compress: bool = True,
) -> DataFrame:
    """Export all source tables as a MySQL dump named ``db_<database>_<environment>.sql``.

    The dump is a folder of part files; an existing dump is rotated to a timestamped name. Id arrays
    are written as text, and NaN and infinite values as null. Returns the row count of each table.
    """
    folder = resolve_output_folder(spark, target)
    name = f"{backup_name(database, environment)}.sql"
    counts = write_dump(
        _scan_all_tables(open_tables(spark, source)), folder, name, compress=compress
    )
    entries = (
        {"table_name": table, "dump": (folder / name).path, "row_count": count}
        for table, count in counts.items()
    )
    return create_literal_df(
        spark, entries, "table_name string, dump string, row_count bigint"
    )


def load_sql_dump(
    spark: SparkSession, dump: str, target: str | None = None
) -> DataFrame:
    """Load a MySQL dump as a source for other jobs, overwriting target tables of the same name.

    The dump is a file or a folder of files, plain or ``*.gz``, and supplies its own table names and
    schemas. Nothing is replaced unless the entire dump can be read. Returns a checksum for each
    loaded column, or a sum for double columns.
    """
    try:
        with scratch_scope(spark):
            tables, expected_counts = read_dump(Location(spark, dump))
            store = open_target(spark, target)
            with store.staged(tables) as staged:
                if (
                    expected_counts
                    and (actual_counts := count_rows(staged)) != expected_counts
                ):
                    raise DumpError(
                        f"{dump} holds {actual_counts} rows instead of {expected_counts}"
                    )
    except (PySparkException, Py4JJavaError) as error:
        raise DumpError(f"cannot load {dump}: {error}") from error
    checksums = (
        column_checksums(store.read(name)).select(F.lit(name).alias("table_name"), "*")
        for name in tables
    )
    return reduce(DataFrame.union, checksums)


def script_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    repaired: Source | None = None,
    backup_folder: str | None = None,
    backup: str = backup_name(DEFAULT_DATABASE, DEFAULT_ENVIRONMENT),
) -> DataFrame:
    """Write ``changes.sql``, a MySQL script that syncs the live source to the desired state.

    The desired state combines the tables of the named ``backup`` in ``backup_folder`` with all
    tables of ``repaired``, such as the output of a hierarchy repair; ``repaired`` takes precedence.
    The script is a single transaction that changes only the rows that differ. Returns the
    generated statements.
    """
    desired = {}
    if backup_folder is not None:
        snapshot = BackupFolder(spark, backup_folder).open(backup)
        desired |= {name: snapshot.read(name) for name in snapshot.tables}
    if repaired is not None:
        desired |= _scan_all_tables(open_tables(spark, repaired))
    if not desired:
        raise ValueError("name repaired tables or a backup folder")
    tables = open_tables(spark, source)
    live = {name: read_raw_table(tables.original(name)) for name in desired}
    desired = {
        name: _align_schema(name, live[name], df) for name, df in desired.items()
    }

    diffs = map_concurrently(
        spark, lambda name: diff_rows(name, live[name], desired[name]), live
    )
    changes = materialize(reduce(DataFrame.union, diffs))
    statements = (
        changes.where(F.col("action") == action).select("statement")
        for action in ACTIONS
    )
    write_script(
        resolve_output_folder(spark, target),
        CHANGES_SCRIPT,
        reduce(DataFrame.union, statements),
        head=f"{SESSION_SETTINGS}START TRANSACTION;\n",
        tail=lambda: "COMMIT;\n",
        compress=False,
    )
    return changes


def _scan_all_tables(tables: Tables) -> Mapping[str, DataFrame]:
    if not (names := tables.names()):
        raise FileNotFoundError("the source holds no tables")
    dfs = map_concurrently(
        tables.spark, lambda name: read_raw_table(tables.original(name)), names
    )
    return dict(zip(names, dfs, strict=True))


def _align_schema(table: str, live: DataFrame, desired: DataFrame) -> DataFrame:
    """Reorder and cast the columns of ``desired`` to match the live table's schema."""
    if mismatched_columns := set(live.columns) ^ set(desired.columns):
        raise ValueError(
            f"only one state of {table} has {', '.join(sorted(mismatched_columns))}"
        )
    return desired.select(
        *(column_named(f.name).cast(f.dataType) for f in live.schema.toNullable())
    )
