"""Tests for backup round trips, lossless rotation and rejection of corrupt backups."""

import os
import shutil
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from issuemill.sources.backups import MANIFEST_FILE, BackupError, BackupFolder
from issuemill.sources.files import Location
from issuemill.sources.store import TableStore
from tests.support import Interrupted, stop_before, collect_sorted_tuples


@pytest.fixture
def folder(spark, tmp_path):
    return BackupFolder(spark, str(tmp_path))


def get_backup_path(folder, name):
    return Path(folder.open(name).folder.path)


def codec(table_dir):
    footers = (pq.read_metadata(file) for file in table_dir.glob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_rotation_keeps_backups_made_in_the_same_second(spark, folder, tmp_path):
    timestamp = datetime(2024, 12, 31, 23, 59, 59, tzinfo=timezone.utc).timestamp()
    for row_count in (1, 2, 3):
        folder.snapshot_tables({"t": spark.range(row_count)}, "daily", compress=False)
        os.utime(tmp_path / "daily" / MANIFEST_FILE, (timestamp, timestamp))
    names = [*folder.earlier_names("daily"), "daily"]
    assert names == ["daily-20241231-235959", "daily-20250101-000000", "daily"]
    assert [folder.open(name).read("t").count() for name in names] == [1, 2, 3]
    assert codec(get_backup_path(folder, "daily") / "t") == {"UNCOMPRESSED"}


@pytest.mark.parametrize(
    ("method", "call", "surviving_rows"),
    [("write_json", 1, 1), ("rename_to", 2, 1), ("rename_to", 3, 2)],
    ids=["before the manifest", "before rotating", "between the renames"],
)
def test_interrupted_snapshot_leaves_complete_backup(
    spark, folder, method, call, surviving_rows
):
    folder.snapshot_tables({"t": spark.range(1)}, "daily")
    with stop_before(Location, method, call), pytest.raises(Interrupted):
        folder.snapshot_tables({"t": spark.range(2)}, "daily")
    assert (
        folder.open("daily").restore(TableStore(spark))["t"].count() == surviving_rows
    )

    folder.snapshot_tables({"t": spark.range(3)}, "daily")
    assert folder.open("daily").read("t").count() == 3
    assert folder.open(folder.earlier_names("daily")[0]).read("t").count() == 1


def test_rotation_does_not_move_data_files(spark, folder):
    first_backup = folder.snapshot_tables({"t": spark.range(1)}, "daily")
    df = first_backup.read("t")
    folder.snapshot_tables({"t": spark.range(2)}, "daily")
    assert get_backup_path(folder, folder.earlier_names("daily")[0]) == Path(
        first_backup.folder.path
    )
    assert df.count() == 1


def lose_table(table):
    shutil.move(table, table.with_name("misplaced"))


def add_rows(table):
    pq.write_table(pa.table({"id": [7]}), table / "part-extra.parquet")


def change_schema(table):
    for file in table.glob("*.parquet"):
        pq.write_table(pq.read_table(file).rename_columns(["key"]), file)
        file.with_name(f".{file.name}.crc").unlink()


def garble_manifest(table):
    # Deliberately overwrite the manifest with invalid JSON.
    (table.parents[2] / "daily" / MANIFEST_FILE).write_text("{ not json")


@pytest.mark.parametrize(
    "damage", [lose_table, add_rows, change_schema, garble_manifest]
)
def test_corrupt_backup_does_not_replace_tables(spark, folder, damage):
    folder.snapshot_tables({"a": spark.range(2), "b": spark.range(2)}, "daily")
    live_store = TableStore(spark)
    live_store.replace_table("a", spark.range(5))
    damage(get_backup_path(folder, "daily") / "b")
    with pytest.raises(BackupError):
        folder.open("daily").restore(live_store)
    assert live_store.read("a").count() == 5


def test_rejects_invalid_backup_names_and_folders(spark, folder, tmp_path):
    with pytest.raises(BackupError, match="no backup daily"):
        folder.open("daily")
    with pytest.raises(ValueError, match="backup name"):
        folder.snapshot_tables({}, "../elsewhere")
    (tmp_path / "file").touch()
    with pytest.raises(PermissionError):
        BackupFolder(spark, str(tmp_path / "file")).snapshot_tables(
            {"t": spark.range(1)}, "daily"
        )
