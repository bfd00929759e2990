"""Tests for replacing whole catalog tables and querying them by name in SQL."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from issuemill.plans.permissions_sql import EXPORT_PERMISSION_MATRIX
from issuemill.plans.publishing import publish_reporting_database
from issuemill.plans.publishing_sql import ENRICHED_ISSUES
from issuemill.sources.catalog import CatalogStore
from tests.small_tracker import make_small_tables
from tests.support import (
    Interrupted,
    assert_matches_sql,
    stop_before,
    collect_sorted_tuples,
    write_tables,
)

PUBLISHED_TABLES = (
    "_issues _projects _standard_fields _users _versions _workflow_permissions".split()
)


@pytest.fixture
def database(tmp_path):
    return tmp_path.name.lower()


def list_table_names(spark, database):
    return sorted(
        row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()
    )


def test_reporting_database_is_visible_to_other_sessions(
    spark, odd_dir, database, tmp_path
):
    CatalogStore(spark, database).replace_table("budget", spark.range(2))
    small_dir = write_tables(tmp_path, **make_small_tables())
    # All three roles can assign issues. The project has no custom values, so it has no report row.
    assert collect_sorted_tuples(
        publish_reporting_database(spark, small_dir, database=database)
    ) == [
        (1, ["Area=db,ui,ui", "Cost=5"], None, ["Owner=Team", "Owner_id=2"], None, 3),
        (2, ["Area= ", "Watchers=+2,2,9"], None, ["Owner=Team", "Owner_id=2"], None, 3),
        (3, ["Cost=7"], None, None, [f"Room={'r' * 255}"], 3),
    ]
    republished_df = publish_reporting_database(spark, odd_dir, database=database)
    assert_matches_sql(republished_df, odd_dir, ENRICHED_ISSUES)
    other_session = spark.newSession()
    assert list_table_names(other_session, database) == [*PUBLISHED_TABLES, "budget"]
    matrix_df = other_session.sql(f"SELECT * FROM {database}._workflow_permissions")
    assert_matches_sql(matrix_df, odd_dir, EXPORT_PERMISSION_MATRIX)


def test_publishes_empty_tables(spark, database, tmp_path):
    assert publish_reporting_database(
        spark, write_tables(tmp_path), database=database
    ).isEmpty()
    counts = [spark.table(f"{database}.{name}").count() for name in PUBLISHED_TABLES]
    assert counts == [0, 0, 14, 0, 0, 0]


def test_replace_with_same_schema_keeps_table_available(spark, database):
    store = CatalogStore(spark, database)
    original_df = store.replace_table("users", spark.range(3))
    with stop_before(CatalogStore, "_rename"):
        store.replace_table("users", store.read("users").selectExpr("id + 1 AS id"))
    assert collect_sorted_tuples(spark.newSession().table(f"{database}.users")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(original_df) == [(0,), (1,), (2,)]
    [unused_dir] = store.unused_folders("users")
    assert Path(unused_dir).name == Path(original_df.inputFiles()[0]).parent.name


def test_failed_write_preserves_tables_and_leaves_no_partial_output(spark, database):
    store = CatalogStore(spark, database)
    original_df = store.replace_table("a", spark.range(1))
    failing_df = spark.range(1).select(
        F.raise_error("bad disk").cast("string").alias("text")
    )
    with pytest.raises(PySparkException, match="bad disk"):
        store.replace_tables({"a": spark.range(2), "b": failing_df})
    assert (list_table_names(spark, database), store.read("a").count()) == (["a"], 1)
    root = Path(original_df.inputFiles()[0].removeprefix("file://")).parents[2]
    assert len(list(root.glob("*/rows-*"))) == 1


def test_swap_rolls_back_on_failure_and_recovers_after_crash(spark, database):
    store = CatalogStore(spark, database)
    new_schema_df = spark.range(2).withColumn("name", F.lit("x"))
    store.replace_table("t", spark.range(1))
    with stop_before(CatalogStore, "_rename", call=2), pytest.raises(Interrupted):
        store.replace_table("t", new_schema_df)
    assert (
        list_table_names(spark, database),
        collect_sorted_tuples(store.read("t")),
    ) == (["t"], [(0,)])

    with (
        stop_before(CatalogStore, "_rename", call=2),
        stop_before(CatalogStore, "_settle", call=2),
        pytest.raises(Interrupted),
    ):
        store.replace_table("t", new_schema_df)
    assert "t" not in list_table_names(spark, database)
    store.replace_table("t", new_schema_df)
    assert (
        list_table_names(spark, database),
        collect_sorted_tuples(store.read("t")),
    ) == (["t"], [(0, "x"), (1, "x")])


def test_replaces_views_and_managed_tables_without_data_loss(spark, database):
    spark.sql(f"CREATE DATABASE {database}")
    spark.sql(f"CREATE VIEW {database}.a AS SELECT 1 AS one")
    spark.range(7).write.saveAsTable(f"{database}.b")
    replaced_tables = CatalogStore(spark, database).replace_tables(
        dict.fromkeys("ab", spark.range(2))
    )
    assert [df.count() for df in replaced_tables.values()] == [2, 2]
    *current_names, retained_name = list_table_names(spark, database)
    assert (current_names, spark.table(f"{database}.{retained_name}").count()) == (
        ["a", "b"],
        7,
    )
