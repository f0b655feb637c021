"""Command-line interface: `snapwake <configuration.yaml> <extract.csv>`."""

from __future__ import annotations

import argparse
import json
import sys
import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict

from pyspark.sql import SparkSession

from snapwake.config import Feed, load_feed
from snapwake.errors import ConfigError, DuplicateKeyError, SnapwakeError
from snapwake.plans.capture import Capture, open_store
from snapwake.plans.rollback import roll_back
from snapwake.sources.file_store import FileStore
from snapwake.sources.journal import interrupt_at
from snapwake.sources.store import PUBLICATION_STEPS

EXIT_REFUSED = 1
EXIT_USAGE = 2
EXIT_STOPPED = 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one feed, print a single-line JSON summary, and return the exit status.

    If `spark` is not given, a Spark session named after the feed is started and then stopped.
    """
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.config is None or (arguments.extract is None) == (
        arguments.command is _run
    ):
        parser.print_usage()
        return EXIT_USAGE
    try:
        feed = load_feed(arguments.config, arguments.base_dir)
        session_context = (
            nullcontext(spark)
            if spark
            else SparkSession.builder.appName(feed.name).getOrCreate()
        )
        with session_context as session:
            report = arguments.command(session, feed, arguments)
    except SnapwakeError as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return EXIT_REFUSED
    except InterruptedError:
        return EXIT_STOPPED
    if not arguments.quiet:
        print(json.dumps({"feed": feed.name, **report}))
    return 0


def _run(spark: SparkSession, feed: Feed, arguments: argparse.Namespace) -> dict:
    store = open_store(spark, feed, interrupt_at(arguments.stop_at))
    try:
        run_record = Capture(spark, feed, store).run(
            arguments.extract, force=arguments.force
        )
    except DuplicateKeyError as error:
        report_dir = f"{feed.paths.reports}/repeated-keys-{uuid.uuid4().hex}"
        error.report.write.parquet(report_dir)
        raise SnapwakeError(
            f"{error}; all such keys are listed in {report_dir}"
        ) from error
    quarantine = {"quarantine": run_record.quarantine} if run_record.quarantine else {}
    return {"run": run_record.run_no, **asdict(run_record.counts), **quarantine}


def _roll_back(spark: SparkSession, feed: Feed, _arguments: argparse.Namespace) -> dict:
    if feed.state_table:
        raise ConfigError("a feed with a stateTable cannot be rolled back")
    return {"undone": roll_back(feed, FileStore(spark, feed)).count()}


def _list_expired(
    spark: SparkSession, feed: Feed, _arguments: argparse.Namespace
) -> dict:
    if feed.keep_runs is None:
        raise ConfigError("nothing expires unless keepRuns is set")
    return {"expired": open_store(spark, feed).expired(feed.keep_runs)}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="snapwake",
        usage="%(prog)s [options] <configuration.yaml> (<extract.csv> | --roll-back | --expired)",
        description="Compare a full CSV extract with the stored state and write what changed.",
    )
    parser.add_argument(
        "config", nargs="?", help="the feed's YAML configuration, a local file"
    )
    parser.add_argument(
        "extract", nargs="?", help="a CSV file, a folder of them, or a pattern"
    )
    command_group = parser.add_mutually_exclusive_group()
    for flag, command, help_text in (
        ("--roll-back", _roll_back, "undo the last run instead"),
        (
            "--expired",
            _list_expired,
            "instead list the folders that are safe to clear away",
        ),
    ):
        command_group.add_argument(
            flag, dest="command", action="store_const", const=command, help=help_text
        )
    parser.set_defaults(command=_run)
    parser.add_argument(
        "--base-dir", metavar="FOLDER", help="where relative paths in it start"
    )
    parser.add_argument(
        "--force", action="store_true", help="run the last run's extract again"
    )
    parser.add_argument(
        "--stop-at", choices=PUBLICATION_STEPS, help="stop there, as a drill"
    )
    parser.add_argument("--quiet", action="store_true", help="print nothing on success")
    return parser
