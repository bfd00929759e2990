"""Tests for the table store, scratch space, CSV exports and source types."""

import itertools
from pathlib import Path
from unittest import mock

import pytest

from issuemill.sources import small_tables, store
from issuemill.sources.exports import export_csv
from issuemill.sources.files import Location
from issuemill.sources.schemas import column_types
from issuemill.sources.scratch import materialize, scratch_scope, get_scratch_folder
from issuemill.sources.store import TableStore
from issuemill.sources.tables import open_tables
from tests.support import Interrupted, create_df, stop_before, collect_sorted_tuples

ID_NAME_SCHEMA = "id bigint, name string"


@pytest.fixture
def tables(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_a_table_can_be_replaced_by_a_query_over_itself(spark, tables):
    original_df = tables.replace_table(
        "_t", create_df(spark, ID_NAME_SCHEMA, [(1, "a")])
    )
    tables.replace_table("_t", tables.read("_t").selectExpr("id + 1 AS next"))
    assert tables.read("_t").collect()[0].asDict() == {"next": 2}
    assert collect_sorted_tuples(original_df) == [(1, "a")]
    assert len(tables.unused_folders("_t")) == 1


def test_interruption_before_publish_preserves_previous_version(spark, tables):
    tables.replace_table("t", spark.range(1), mark=1)
    with stop_before(Location, "rename_to"), pytest.raises(Interrupted):
        tables.replace_table("t", spark.range(2), mark=2)
    assert (tables.read("t").count(), tables.version("t").mark) == (1, 1)
    tables.replace_table("t", spark.range(2), mark=2)
    assert (tables.read("t").count(), tables.version("t").mark) == (2, 2)


def test_failed_validation_discards_staged_tables(spark, tables, tmp_path):
    with pytest.raises(Interrupted), tables.staged(
        {"a": spark.range(1), "b": spark.range(1)}
    ):
        raise Interrupted
    assert not list(tmp_path.glob("*/*"))
    with pytest.raises(FileNotFoundError):
        tables.read("a")


@pytest.mark.parametrize(("tolerated_share", "change_sets_left"), [(0.1, 1), (1000, 2)])
def test_upserts_match_reference_dict_across_compaction(
    spark, tables, monkeypatch, tolerated_share, change_sets_left
):
    monkeypatch.setattr(store, "MAX_CHANGE_SETS", 3)
    monkeypatch.setattr(store, "MAX_CHANGED_SHARE", tolerated_share)
    tables.create("t", ID_NAME_SCHEMA)
    expected = {}
    batches = [
        ({1: "a", 2: "b", 3: "c"}, []),
        ({2: None, 4: "d"}, [1, 2]),
        ({1: "again"}, [4, 9]),
        ({}, [3]),
        ({3: "back"}, []),
    ]
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        deletes_df = create_df(spark, "id bigint", [(key,) for key in deleted_keys])
        tables.upsert(
            "t",
            create_df(spark, ID_NAME_SCHEMA, upserts.items()),
            ["id"],
            delete=deletes_df,
            mark=batch_id,
        )
        expected = {
            key: name for key, name in expected.items() if key not in deleted_keys
        } | upserts
        assert collect_sorted_tuples(tables.read("t")) == sorted(expected.items())
        assert tables.version("t").mark == batch_id
    assert len(tables.version("t").changes) == change_sets_left


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert file.exists()
    assert not file.exists()
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(cluster_spark)


def test_oversized_configuration_is_rejected_instead_of_truncated(spark):
    with pytest.raises(ValueError, match="at most"):
        small_tables.collect_configuration(
            spark.range(small_tables.MAX_CONFIGURATION_ROWS + 1), "fields", ["id"]
        )


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, header):
    chars = ["\\", '"', ",", "\n", "\r", " ", "N", "\0", "🙂", "#"]
    texts = [
        "".join(text)
        for size in range(5)
        for text in itertools.product(chars, repeat=size)
    ]
    rows = [(text, i or None, text) for i, text in enumerate([None, *texts])]
    original_df = create_df(spark, "first string, number int, last string", rows)
    assert collect_sorted_tuples(
        export_csv(original_df, str(tmp_path / "out"), header=header)
    ) == collect_sorted_tuples(original_df)


def test_catalog_tables_are_cast_to_the_declared_types(spark):
    spark.sql(
        "SELECT 1 AS id, 'Dev' AS name, 2Y AS position, 0 AS extra"
    ).createGlobalTempView("access_roles")
    catalog_tables = open_tables(spark, "catalog:global_temp")
    assert catalog_tables["access_roles"].dtypes == list(
        column_types("access_roles").items()
    )
    assert "extra" in catalog_tables.scan_table("access_roles").columns
    spark.catalog.dropGlobalTempView("access_roles")


def test_csv_round_trip_preserves_arrays(spark, tmp_path):
    df = create_df(
        spark, "id bigint, ids array<bigint>", [(1, [2, None, 2]), (2, []), (3, None)]
    )
    assert collect_sorted_tuples(
        export_csv(df, str(tmp_path / "lists"), header=True)
    ) == collect_sorted_tuples(df)
