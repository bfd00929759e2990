"""Streams reach the same result whatever the order, the batching and the stops."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from issuemill.sources.schemas import column_types
from issuemill.sources.store import TableStore
from issuemill.streaming import edits, permissions, reports, results_sql
from tests.odd_tracker import make_edge_case_tables
from tests.support import (
    Interrupted,
    create_arrow_table,
    assert_matches_sql,
    write_tables,
)

STREAM_SOURCE_TABLES = {
    reports.stream_issue_names: "issues",
    reports.stream_attribute_cells: "custom_values",
    edits.stream_latest_edits: "issue_edits",
    edits.stream_edit_counts: "issue_edits",
    edits.stream_validate_edits: "issue_edits",
    permissions.stream_permission_summary: "workflows",
}


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_stream_survives_a_stop_after_a_write_and_takes_in_new_files(
    spark, tmp_path, job
):
    rows = make_edge_case_tables()
    streamed = STREAM_SOURCE_TABLES[job]
    source = write_tables(tmp_path / "source", **rows)
    target = str(tmp_path / "target")
    inbox = tmp_path / "source" / f"{streamed}.parquet"
    inbox.unlink()
    inbox.mkdir()
    shuffled = random.Random(1).sample(rows[streamed], len(rows[streamed]))

    def deliver(part):
        table = create_arrow_table(column_types(streamed), shuffled[part::3])
        pq.write_table(table, inbox / f"part-{part}.parquet")

    publish = TableStore._publish

    def publish_then_stop_in_second_batch(store, name, version):
        publish(store, name, version)
        if version.mark == 1:
            raise Interrupted

    deliver(0)
    deliver(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "_publish", publish_then_stop_in_second_batch)
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            job(spark, source, target, files_per_batch=1)

    deliver(2)
    result = job(spark, source, target, files_per_batch=1)
    assert_matches_sql(result, source, getattr(results_sql, job.__name__.upper()))


def test_a_missing_input_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="issue_edits"):
        edits.stream_latest_edits(spark, str(tmp_path))
