"""Tests for CLI options generated from job signatures and for checkpoint cleanup."""

from pathlib import Path

import pytest

from issuemill import cli
from issuemill.plans.hierarchy_sql import UNREACHABLE_ISSUES
from tests.support import assert_matches_sql


def parse(command_line):
    return cli.build_parser().parse_args(command_line.split())


def test_keyword_arguments_become_typed_options():
    args = parse("backup_tables --source a --target b --no-compress --conf spark.x=y=z")
    assert (args.compress, args.environment, args.name) == (False, "production", None)
    assert args.conf == [("spark.x", "y=z")]
    assert (
        parse("issues_report_for_role --source a --target b --role-id 7").role_id == 7
    )
    assert parse("similar_roles --source a --threshold 0.9").threshold == 0.9


@pytest.mark.parametrize(
    "line",
    [
        "no_such_job",
        "refresh_reports --source a",
        "compare_backups --backups a --before b",
        "issue_roots --source a --conf nonsense",
    ],
)
def test_rejects_invalid_commands(line):
    with pytest.raises(SystemExit):
        parse(line)


def test_missing_column_raises_error(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/users.parquet")
    with pytest.raises(ValueError, match="users lacks the columns login"):
        cli.run(spark, parse(f"display_name --source {tmp_path}"))


def test_run_writes_output_and_cleans_up_checkpoints(spark, odd_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    cli.run(
        spark, parse(f"unreachable_issues --source {odd_dir} --output {tmp_path}/out")
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), odd_dir, UNREACHABLE_ISSUES
    )
    assert set(checkpoint_dir.iterdir()) == initial_paths
