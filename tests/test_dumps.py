"""Tests for SQL dump round trips and rejection of corrupt dumps. All dumps are synthetic."""

import gzip
import itertools
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from issuemill.dumps import reader
from issuemill.dumps.outline import DumpError
from issuemill.plans.scripts import export_sql_dump, load_sql_dump
from issuemill.sources.files import Location
from issuemill.sources.store import TableStore
from issuemill.sources.tables import DataFrameTables, open_tables
from tests.support import create_df, get_physical_plan, settings, collect_sorted_tuples
from tests.test_parquet_tables import cut_short, lose_the_file

DUMP = rb"""-- MySQL dump 10.13
/*!40101 SET @OLD_CHARACTER_SET_CLIENT=@@CHARACTER_SET_CLIENT */;
SET NAMES utf8mb4; USE `tracker`;
/* it's a comment;
INSERT INTO `notes` VALUES (0,'in a comment',0,0,NULL,NULL);
*/
DROP TABLE IF EXISTS `notes`;
CREATE TABLE `notes` (
  `id` int(10) unsigned NOT NULL AUTO_INCREMENT,
  `te``xt, (a.b)` varchar(30) DEFAULT 'a;b),' COMMENT 'it''s -- fine',
  `key` tinyint(1) NOT NULL DEFAULT '0',
  `price` decimal(6,2) DEFAULT NULL,
  `seen` datetime DEFAULT NULL,
  `raw` blob,
  PRIMARY KEY (`id`),
  KEY `by_seen` (`seen`,`key`),
  CONSTRAINT `positive` CHECK ((`price` > 0))
) ENGINE=InnoDB DEFAULT CHARSET=utf8
/*!50100 PARTITION BY RANGE (`id`)
(PARTITION p0 VALUES LESS THAN (9) ENGINE = InnoDB) */;
LOCK TABLES `notes` WRITE;
/*!40000 ALTER TABLE `notes` DISABLE KEYS */;
INSERT INTO `notes` VALUES (4294967295,'NULL',1,-1.50,'2024-03-10 02:30:00',_binary 'RAW\0'),(2,\
'\"it''s\'),(\\n\n\%',0,NULL,'0000-00-00 00:00:00',0x00FF);
INSERT INTO notes (`KEY`, id) VALUES (1, 3);
UNLOCK TABLES;
CREATE TABLE IF NOT EXISTS days (day date, kind enum('a,b','c)'));
CREATE TABLE `empty` (`hours` double);
CREATE INDEX by_day ON days (day);
INSERT INTO `days` VALUES
('2024-02-29','a,b'),
(NULL,'');
DELIMITER ;;
CREATE DEFINER=`root`@`localhost` PROCEDURE `tidy`()
BEGIN
CREATE TABLE scratch (id int);
INSERT INTO scratch VALUES (1);
INSERT INTO `days` VALUES
('2000-01-01','in a routine');
END ;;
DELIMITER ;
# Dump completed
""".replace(b"\\\n", b"").replace(b"RAW", b"\xff\xf0")


def read_stored_tables(spark, target):
    tables = open_tables(spark, str(target))
    return {name: tables.scan_table(name) for name in tables.names()}


def round_trip(spark, tmp_path, source, **options):
    dump_path = (
        export_sql_dump(spark, source, f"{tmp_path}/dumps", **options).first().dump
    )
    return Path(dump_path), load_sql_dump(spark, dump_path, f"{tmp_path}/loaded")


@pytest.mark.parametrize("name", ["dump.sql", "dump[1].sql.gz"])
def test_loads_single_file_mysql_dump(spark, tmp_path, name):
    content = (
        gzip.compress(DUMP) if name.endswith("gz") else DUMP.replace(b"\n", b"\r\n")
    )
    (tmp_path / name).write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        load_sql_dump(spark, str(tmp_path / name), f"{tmp_path}/loaded")
    tables = read_stored_tables(spark, tmp_path / "loaded")
    assert {name: [dtype for _, dtype in df.dtypes] for name, df in tables.items()} == {
        "days": ["date", "string"],
        "empty": ["double"],
        "notes": ["bigint", "string", "int", "decimal(6,2)", "timestamp_ntz", "binary"],
    }
    assert tables["notes"].columns[:3] == ["id", "te`xt, (a.b)", "key"]
    assert collect_sorted_tuples(tables["notes"]) == [
        (2, "\"it's'),(\\n\n\\%", 0, None, None, b"\0\xff"),
        (3, None, 1, None, None, None),
        (
            2**32 - 1,
            "NULL",
            1,
            Decimal("-1.5"),
            datetime(2024, 3, 10, 2, 30),
            b"\xff\xf0\0",
        ),
    ]
    assert collect_sorted_tuples(tables["days"]) == [
        (None, ""),
        (date(2024, 2, 29), "a,b"),
    ]
    assert tables["empty"].isEmpty()
    assert (tmp_path / name).read_bytes() == content


def test_round_trips_edge_case_strings_and_numbers(spark, tmp_path):
    tokens = [
        "\\",
        "'",
        '"',
        "),(",
        "\n",
        "\r",
        " ",
        "n",
        "0",
        "\0",
        "\x1a",
        "%",
        "🙂",
        "NULL",
    ]
    texts = [
        "".join(combination)
        for size in range(4)
        for combination in itertools.product(tokens, repeat=size)
    ]
    numbers = [0.1, -1e300, 5e-324, None, math.nan, -math.inf]
    source_tables = {
        "texts": create_df(
            spark, "text string", [(t,) for t in [None, "\\'\u2028" * 300_000, *texts]]
        ),
        "numbers": create_df(
            spark, "id bigint, hours double", [(-(2**63), n) for n in numbers]
        ),
        "lists": create_df(
            spark, "ids array<bigint>", [([2, None, 1],), ([],), (None,)]
        ),
        "_none": create_df(spark, "day date, moment timestamp_ntz", []),
    }
    dump_path, stats_df = round_trip(
        spark, tmp_path, DataFrameTables(spark, source_tables)
    )
    loaded_tables = read_stored_tables(spark, tmp_path / "loaded")
    assert collect_sorted_tuples(loaded_tables["texts"]) == collect_sorted_tuples(
        source_tables["texts"]
    )
    assert [hours for _, hours in collect_sorted_tuples(loaded_tables["numbers"])] == [
        None
    ] * 3 + [-1e300, 5e-324, 0.1]
    assert collect_sorted_tuples(loaded_tables["lists"]) == [(None,), ("",), ("2,1",)]
    assert collect_sorted_tuples(stats_df)[:4] == [
        ("_none", "day", "date", 0, 0, 0, None),
        ("_none", "moment", "timestamp_ntz", 0, 0, 0, None),
        ("lists", "ids", "string", 3, 1, gzip.zlib.crc32(b"2,1"), None),
        ("numbers", "hours", "double", 6, 3, None, -1e300),
    ]
    script = b"".join(
        gzip.decompress(part.read_bytes()) for part in sorted(dump_path.glob("[a-z]*"))
    )
    assert script.rindex(b"CREATE TABLE") < script.index(b"INSERT INTO")
    assert script.count(b"\nINSERT INTO") < len(texts) / 50


def test_parses_single_gzip_file_in_parallel_without_python_udfs_or_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(reader.LARGE_ROW_PARQUET_OPTIONS, "parquet.block.size", "20000")
    batches = (
        ",".join(f"({n * 7919})" for n in range(offset, 80_000, 40))
        for offset in range(40)
    )
    sql = "CREATE TABLE t (n bigint);\n" + "".join(
        f"INSERT INTO t VALUES {batch};\n" for batch in batches
    )
    (tmp_path / "dump.sql.gz").write_bytes(gzip.compress(sql.encode()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        tables, _ = reader.read_dump(Location(spark, tmp_path / "dump.sql.gz"))
        partition_counts_df = (
            tables["t"]
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 80_000 and max(counts) < 20_000
    assert not {"Python", "Exchange"} & set(
        get_physical_plan(tables["t"]).replace("Eval", " ").split()
    )


# Deliberately corrupted dumps, each paired with its expected error message.
INVALID_DUMP_CASES = [
    (None, "PATH_NOT_FOUND"),
    (b"", "defines no table"),
    (b"id,name\n1,ann\n", "breaks off"),
    (DUMP[: DUMP.index(b",0x00FF")], "insert statement of the dump breaks off"),
    (DUMP[: DUMP.index(b"(NULL,'');")], "insert statement of the dump breaks off"),
    (DUMP[: DUMP.index(b"END ;;")], "the dump breaks off"),
    (DUMP.replace(b"(1, 3)", b"(1)"), "malformed row of notes"),
    (DUMP.replace(b"(1, 3)", b"(1, 3) (1, 4)"), "malformed row of notes"),
    (DUMP.replace(b"(1, 3)", b"(1, 'x')"), "malformed notes.id"),
    (DUMP.replace(b"02-29", b"02-30"), "malformed days.day"),
    (DUMP.replace(b"INTO notes", b"INTO others"), "fills table others"),
    (DUMP.replace(b"'a,b')", b"'caf\xe9 noir')"), "INVALID_UTF8_STRING"),
    (DUMP + b"DELETE FROM notes;\n", "cannot hold the statement"),
]


@pytest.mark.parametrize(
    ("content", "complaint"),
    INVALID_DUMP_CASES,
    ids=[message for _, message in INVALID_DUMP_CASES],
)
def test_corrupt_dump_does_not_replace_tables(spark, tmp_path, content, complaint):
    store = TableStore(spark, f"{tmp_path}/loaded")
    store.create("notes", "old int")
    if content is not None:
        (tmp_path / "dump.sql").write_bytes(content)
    with pytest.raises(DumpError, match=complaint):
        load_sql_dump(spark, f"{tmp_path}/dump.sql", store.root.path)
    assert [df.columns for df in read_stored_tables(spark, store.root).values()] == [
        ["old"]
    ]


def test_detects_missing_or_truncated_parts_and_retains_previous_dumps(spark, tmp_path):
    source = DataFrameTables(spark, {"t": spark.range(2000, numPartitions=2)})
    for pattern, corrupt_file, expected_error in (
        ("part-00001*", lose_the_file, "rows instead of"),
        ("tail*", lose_the_file, "breaks off"),
        ("part-00001*", cut_short, "FAILED_READ_FILE"),
    ):
        dump_path = export_sql_dump(spark, source, str(tmp_path)).first().dump
        corrupt_file(next(Path(dump_path).glob(pattern)))
        with pytest.raises(DumpError, match=expected_error):
            load_sql_dump(spark, dump_path)
    assert len(list(tmp_path.glob("db_tracker_production.sql-2*"))) == 2


def test_rejects_path_traversal_in_table_name(spark, tmp_path):
    (tmp_path / "dump.sql").write_text("CREATE TABLE `../outside` (id int);\n")
    with pytest.raises(ValueError, match="cannot name a file"):
        load_sql_dump(spark, f"{tmp_path}/dump.sql", f"{tmp_path}/loaded")
