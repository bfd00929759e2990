"""Tables are detected by content and preserve their Parquet types through a backup."""

import logging
import random
import uuid
from datetime import datetime, time, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from issuemill.plans import reports
from issuemill.sources import parquet_files
from issuemill.sources.backups import BackupFolder
from issuemill.sources.tables import open_tables
from tests.small_tracker import make_small_tables
from tests.support import collect_sorted_tuples, write_tables
from tests.test_backups import codec, get_backup_path

CURRENT_BACKUP = "db_tracker_production"
NOTES = pa.table({"id": [1, 2, 2], "text": ["é ", None, None]})
SAMPLE_TIMESTAMP = datetime(2024, 11, 3, 5, 30, 0, 123456)
NON_SPARK_TYPES_TABLE = pa.table(
    {
        "unsigned": pa.array([2**64 - 1, None], pa.uint64()),
        "zoned": pa.array(
            [SAMPLE_TIMESTAMP, None], pa.timestamp("us", "Europe/Lisbon")
        ),
        "nanos": pa.array([-1, 1_700_000_000_123_456_789], pa.timestamp("ns")),
        "zoned.nanos": pa.array([1999, None], pa.timestamp("ns", "UTC")),
        "nested": pa.array(
            [[{"at": 7}], None], pa.list_(pa.struct({"at": pa.timestamp("ns")}))
        ),
        "clock": pa.array([time(1, 2, 3), None], pa.time64("us")),
        "waited": pa.array([timedelta(days=1), None]),
        "token": pa.array([uuid.UUID(int=7).bytes, None], pa.uuid()),
        "label": pa.array(["ab", "ab"]).dictionary_encode(),
        "long": pa.array(["😀", ""], pa.large_string()),
        "price": pa.array([Decimal("1.50"), None], pa.decimal128(5, 2)),
        "pairs": pa.array([[("k", 255)], []], pa.map_(pa.string(), pa.uint8())),
    }
)


@pytest.fixture
def source(tmp_path):
    (tmp_path / "so urce%20[0]").mkdir()
    return tmp_path / "so urce%20[0]"


def get_table_backup_path(spark, source, table):
    return (
        get_backup_path(
            BackupFolder(spark, str(source.parent / "target/backups")), CURRENT_BACKUP
        )
        / table
    )


def test_jobs_read_an_extract_with_nanosecond_timestamps(spark, tmp_path):
    folder = write_tables(tmp_path, **make_small_tables())
    expected = collect_sorted_tuples(reports.issues_report(spark, folder))
    issues = pq.read_table(tmp_path / "issues.parquet")
    created_on_ns = issues["created_on"].cast(pa.timestamp("ns"))
    issues_ns = issues.drop_columns("created_on").append_column(
        "created_on", created_on_ns
    )
    pq.write_table(issues_ns, tmp_path / "issues.parquet")
    assert collect_sorted_tuples(reports.issues_report(spark, folder)) == expected
    assert (
        collect_sorted_tuples(
            open_tables(spark, folder)["issues"].select("created_on")
        )[0][0].month
        == 3
    )


def test_transfer_streams_large_row_group_and_is_idempotent(tmp_path, monkeypatch):
    monkeypatch.setattr(parquet_files, "ROW_GROUP_BYTES", 500_000)
    timestamps = pa.array(range(200_000), pa.timestamp("ms", timezone.utc))
    pq.write_table(pa.table({"at": timestamps}), tmp_path / "one.parquet")
    target = tmp_path / "copy" / "part.parquet"
    for _ in range(2):
        parquet_files.transfer_file_part(
            (tmp_path / "one.parquet").as_uri(), target.as_uri(), "gzip", 0, 1
        )
    assert list(target.parent.iterdir()) == [target]
    assert pq.read_metadata(target).num_row_groups == 4
    assert pq.read_table(target)["at"].combine_chunks() == timestamps


def test_transfer_splits_large_row_group_to_bound_memory(tmp_path):
    table = pa.table({"text": [f"{i:0500d}" for i in range(100_000)]})
    source = tmp_path / "one.parquet"
    target = tmp_path / "copy" / "part.parquet"
    pq.write_table(table, source)
    parquet_files.transfer_file_part(source.as_uri(), target.as_uri(), "gzip", 0, 1)
    with pq.ParquetFile(target) as file:
        row_groups = [file.read_row_group(i) for i in range(file.num_row_groups)]
    assert max(group.nbytes for group in row_groups) < 16 << 20
    assert pa.concat_tables(row_groups) == table


def corrupt_file(file):
    content = bytearray(file.read_bytes())
    content[30] ^= 1
    file.write_bytes(content)


def cut_short(file):
    file.write_bytes(file.read_bytes()[:-9])


def duplicate_part_file(file):
    file.with_name("part-extra.parquet").write_bytes(file.read_bytes())


def lose_the_file(file):
    file.rename(file.with_name("_misplaced"))
