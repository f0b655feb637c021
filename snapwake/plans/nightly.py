"""Run multiple feeds in one Spark application."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from snapwake.changes import CHANGE_TYPE_NAMES
from snapwake.config import Feed
from snapwake.plans.capture import Capture, Source
from snapwake.sources.scratch import create_local_table
from snapwake.sources.store import RunRecord

log = logging.getLogger(__name__)

DEFAULT_CONCURRENCY = 4

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


@dataclass
class FeedResult:
    """A feed's completed runs and the error that stopped it, if any."""

    feed: Feed
    runs: list[RunRecord] = field(default_factory=list)
    error: Exception | None = None


def run_concurrently(
    spark: SparkSession,
    func: Callable[[_Item], _Result],
    items: Iterable[_Item],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[_Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(concurrency) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_feeds(
    spark: SparkSession,
    feed_inputs: Iterable[tuple[Feed, Iterable[Source]]],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[FeedResult]:
    """Process each feed's extracts in order. A failure in one feed does not affect the others."""

    def run_feed(feed_input: tuple[Feed, Iterable[Source]]) -> FeedResult:
        feed, sources = feed_input
        result = FeedResult(feed)
        spark.sparkContext.setJobDescription(feed.name)
        try:
            capture = Capture(spark, feed)
            for source in sources:
                result.runs.append(capture.run(source))
        except Exception as error:
            log.exception("the feed %s failed", feed.name)
            result.error = error
        return result

    return run_concurrently(spark, run_feed, feed_inputs, concurrency)


def summarize(spark: SparkSession, results: Iterable[FeedResult]) -> DataFrame:
    """Return one row per feed with its last run's counts, or null counts and its `error`."""
    rows = []
    for result in results:
        last_run = result.runs[-1] if result.runs and result.error is None else None
        counts = [
            last_run.counts.of(change_type) if last_run else None
            for change_type in CHANGE_TYPE_NAMES
        ]
        rows.append(
            (result.feed.name, *counts, repr(result.error) if result.error else None)
        )
    counts_schema = ", ".join(f"{name} bigint" for name in CHANGE_TYPE_NAMES.values())
    return create_local_table(
        spark, rows, f"feed_name string, {counts_schema}, error string"
    )
