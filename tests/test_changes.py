"""Tests for SQL change scripts, using in-memory SQLite to emulate the tracker's collation."""

import random
import re
import sqlite3
import unicodedata
from collections import Counter
from pathlib import Path

import pytest
from issuemill.plans.scripts import script_changes
from issuemill.sources.backups import BackupError
from issuemill.sources.tables import DataFrameTables
from tests.support import create_df, collect_sorted_tuples

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "ne",
    "Ne",
    "ne ",
    "né",
    "it's",
    "a\\nb",
    "a\nb;",
    "🙂\\",
]
SCHEMAS = {
    "keyed": "id bigint, name string, hours double",
    "keyless": "role int, rule string",
}


def loosely(one, other):
    one, other = (
        unicodedata.normalize("NFD", text).replace("\u0301", "").lower().rstrip(" ")
        for text in (one, other)
    )
    return (one > other) - (one < other)


def execute(connection, statement):
    """Translate a MySQL statement to SQLite, execute it and return the affected row count."""
    params = []

    def bind_literal(literal_match):
        params.append(
            re.sub(
                r"\\(.)",
                lambda match: {"n": "\n"}.get(match[1], match[1]),
                literal_match[1],
            )
        )
        return "?"

    statement = re.sub(r"'((?:[^'\\]|\\.)*)'", bind_literal, statement).replace(
        "<=>", "IS"
    )
    statement = re.sub(r"CONVERT\((\S+) USING \w+\)", r"\1", statement).replace(
        "BINARY", "BLOB"
    )
    if dml_match := re.fullmatch(
        r"((?:UPDATE|DELETE FROM) (\S+).*?) (WHERE .*);", statement
    ):
        statement = "{} WHERE rowid IN (SELECT rowid FROM {} {})".format(
            *dml_match.groups()
        )
    return connection.execute(statement, params).rowcount


def create_snapshot_tables(spark, snapshot):
    return DataFrameTables(
        spark,
        {name: create_df(spark, SCHEMAS[name], snapshot[name]) for name in snapshot},
    )


def generate_random_snapshot(seed):
    rng = random.Random(seed)
    ids = rng.sample(range(200), 150)
    return {
        "keyed": [
            (key, rng.choice(TEXTS), rng.choice([None, 0.1, 1e21])) for key in ids
        ],
        "keyless": [(rng.choice([None, 1]), rng.choice(TEXTS)) for _ in range(60)],
    }


@pytest.mark.parametrize("repeated_id", [False, True])
def test_script_syncs_live_tables_to_target_snapshot(spark, tmp_path, repeated_id):
    live = generate_random_snapshot(1)
    target = generate_random_snapshot(2)
    target["keyless"] += [(7, "hot")] * 12_345
    live["keyed"] += live["keyed"][:repeated_id]
    changes_df = script_changes(
        spark,
        create_snapshot_tables(spark, live),
        tmp_path,
        repaired=create_snapshot_tables(spark, target),
    )
    expected_row_counts = dict(changes_df.select("statement", "row_count").collect())
    assert max(map(len, expected_row_counts)) < 2000

    connection = sqlite3.connect(":memory:")
    connection.create_collation("loose", loosely)
    for name, rows in live.items():
        columns = SCHEMAS[name].replace("string", "text COLLATE loose")
        connection.execute(f"CREATE TABLE {name} ({columns})")
        connection.executemany(
            f"INSERT INTO {name} VALUES ({','.join('?' * len(rows[0]))})", rows
        )
    part_files = sorted(Path(tmp_path / "changes.sql").glob("[a-z]*"))
    lines = "".join(part.read_text() for part in part_files).splitlines()
    statements = lines[lines.index("START TRANSACTION;") + 1 : lines.index("COMMIT;")]
    assert re.fullmatch("D+U*I+", "".join(statement[0] for statement in statements))
    assert {
        statement: execute(connection, statement) for statement in statements
    } == expected_row_counts
    for name, rows in target.items():
        assert Counter(connection.execute(f"SELECT * FROM {name}")) == Counter(rows)
    connection.close()


def test_identical_and_empty_tables_produce_no_statements(spark):
    tables = create_snapshot_tables(
        spark, generate_random_snapshot(1) | {"keyless": []}
    )
    assert script_changes(spark, tables, repaired=tables).collect() == []


def test_missing_backup_or_schema_mismatch_writes_no_output(spark, tmp_path):
    live_tables = create_snapshot_tables(spark, generate_random_snapshot(1))
    target = f"{tmp_path}/script"
    with pytest.raises(BackupError, match="no backup weekly"):
        script_changes(
            spark, live_tables, target, backup_folder=str(tmp_path), backup="weekly"
        )
    mismatched_tables = DataFrameTables(
        spark, {"keyed": live_tables.scan_table("keyed").drop("hours")}
    )
    with pytest.raises(ValueError, match="only one state of keyed has hours"):
        script_changes(spark, live_tables, target, repaired=mismatched_tables)
    assert not list(tmp_path.iterdir())
