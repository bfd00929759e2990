"""Run a job from the command line. Each job's keyword arguments become its options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from issuemill import __version__
from issuemill.plans import (
    analytics,
    attributes,
    backups,
    compliance,
    edits,
    hierarchy,
    maintenance,
    names,
    permissions,
    predictions,
    publishing,
    reports,
    roles,
    rollups,
    scripts,
    steps,
    workflows,
)
from issuemill.session import build_session
from issuemill.sources.database import DatabaseTables
from issuemill.sources.native import NativeTables
from issuemill.sources.scratch import scratch_scope
from issuemill.sources.tables import Tables, open_tables
from issuemill.streaming import edits as edit_streams
from issuemill.streaming import permissions as permission_streams
from issuemill.streaming import reports as report_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    *(reports, publishing, attributes, names, analytics, predictions),
    *(hierarchy, rollups),
    *(permissions, workflows, roles, compliance),
    *(edits, backups, scripts, maintenance),
    *(report_streams, edit_streams, permission_streams),
    steps,
)

_FOLDER_OPTIONS = {
    "source": "a folder of Parquet tables, catalog:<database>, or a jdbc: URL",
    "backups": "the folder that holds the backups",
    "target": "the folder to write to; catalog:<database> for a job that replaces tables",
}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``JOB_MODULES`` that take ``spark``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="issuemill", description=__doc__)
    parser.add_argument("-V", "--version", action="version", version=__version__)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", help="a new folder for the returned rows; else some are shown"
    )
    common.add_argument(
        "--jdbc-options", type=Path, help="a JSON file with the user and password"
    )
    common.add_argument(
        "--native", action="store_true", help="the source has the native layout"
    )
    common.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    common.add_argument(
        "-v", "--verbose", action="store_true", help="log each table and backup"
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, write or show its result, and clean up intermediate data."""
    job_kwargs = {name: getattr(args, name) for name in _get_job_parameters(args.job)}
    if "source" in job_kwargs:
        tables = _open_source(spark, args)
        job_kwargs["source"] = NativeTables(tables) if args.native else tables
    with scratch_scope(spark):
        result_df = args.job(spark, **job_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for ``python -m issuemill``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("issuemill").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    with build_session(f"issuemill {args.job.__name__}", dict(args.conf)) as spark:
        run(spark, args)


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: p
        for name, p in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in _get_job_parameters(job).items():
        flag = f"--{name.replace('_', '-')}"
        if name in _FOLDER_OPTIONS or parameter.default is parameter.empty:
            parser.add_argument(flag, required=True, help=_FOLDER_OPTIONS.get(name))
            continue
        arg_type = next(iter(typing.get_args(hints[name])), hints[name])
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": arg_type}
        )
        default = parameter.default
        parser.add_argument(flag, default=default, help=f"default: {default}", **kwargs)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if not args.source.startswith("jdbc:"):
        return open_tables(spark, args.source)
    jdbc_options = (
        json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    )
    return DatabaseTables(spark, args.source, options=jdbc_options)
