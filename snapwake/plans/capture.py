"""The main CDC job: compare a full extract with the stored state and publish the changes."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snapwake.changes import CHANGE_TYPE, INSERT, UNCHANGED
from snapwake.config import DuplicateKeys, Feed
from snapwake.errors import DuplicateKeyError, StateError
from snapwake.operators.keys import find_duplicate_keys
from snapwake.operators.outcome import Baseline, DeleteScope, compare_with_baseline
from snapwake.plans.damage import protect_bad_line_keys, quarantine_corrupt_input
from snapwake.sources.csv_files import select_configured
from snapwake.sources.file_store import FileStore
from snapwake.sources.journal import StepListener
from snapwake.sources.scratch import materialize, scratch_scope
from snapwake.sources.store import Extract, RunRecord, State, Store
from snapwake.sources.stored_format import (
    configured_columns,
    outcome_to_changes,
    to_stored_format,
)
from snapwake.sources.table_store import CsvTableStore

log = logging.getLogger(__name__)

Source = str | DataFrame | Extract


def open_store(
    spark: SparkSession, feed: Feed, on_step: StepListener | None = None
) -> FileStore | CsvTableStore:
    """Return the storage backend configured for the feed."""
    return (CsvTableStore if feed.state_table else FileStore)(
        spark, feed, on_step=on_step
    )


class Capture:
    """Runs CDC for one feed in the caller's session, using the feed's own store by default."""

    def __init__(self, spark: SparkSession, feed: Feed, store: Store | None = None):
        self.feed = feed
        self.store = store or open_store(spark, feed)

    def run(
        self,
        source: Source,
        delete_scope: DeleteScope | None = None,
        force: bool = False,
    ) -> RunRecord:
        """Capture the changes in one extract, given as a name the store can read or as data.

        Any interrupted publish is completed first. If the state was already built from this
        extract, the run is a no-op unless `force` is set.
        """
        self.store.recover()
        with scratch_scope(keep_after=DuplicateKeyError):
            extract = self.open(source)
            state = self.store.read_state()
            last_run = (
                state.record if state and extract.identity and not force else None
            )
            idempotency_key = extract.identity, self.feed.layout
            if (
                last_run
                and (last_run.extract_identity, last_run.layout) == idempotency_key
            ):
                return last_run
            record = self._compare_and_publish(extract, state, delete_scope)
        log.info(
            "%s: run %d published, %s", self.feed.name, record.run_no, record.counts
        )
        return record

    def seed(self, source: Source) -> RunRecord:
        """Initialize the state from rows that consumers already have, without emitting changes."""
        self.store.recover()
        if self.store.read_state() is not None:
            raise StateError(f"the feed {self.feed.name!r} already has a state")
        extract = self.open(source)
        layout = self.feed.layout
        quarantine = extract.damage and quarantine_corrupt_input(
            extract.damage, self.feed
        )
        outcome = to_stored_format(extract.rows, layout).withColumn(
            CHANGE_TYPE, lit(UNCHANGED)
        )
        return self.store.publish(
            outcome, RunRecord(layout, False, quarantine=quarantine)
        )

    def open(self, source: Source) -> Extract:
        """Load an extract with exactly the configured columns; raise if any is missing."""
        if isinstance(source, str):
            source = self.store.read_extract(source)
        elif isinstance(source, DataFrame):
            source = Extract(source)
        return replace(
            source, rows=select_configured(source.rows, self.feed.layout.columns)
        )

    def state(self) -> DataFrame | None:
        """Return the current state with configured column names, or None before the first run."""
        state = self.store.read_state()
        return (
            None
            if state is None
            else state.rows.select(configured_columns(self.feed.layout))
        )

    def outcome(self) -> DataFrame:
        """Return all rows of the last run with `change_type` and the configured column names."""
        return outcome_to_changes(self.store.read_outcome(), self.feed.layout)

    def _compare_and_publish(
        self, extract: Extract, state: State | None, delete_scope: DeleteScope | None
    ) -> RunRecord:
        feed, rows = self.feed, extract.rows
        run = RunRecord(
            feed.layout, state is None or state.is_empty(), extract.identity
        )
        scopes = [delete_scope] if delete_scope else []
        if extract.damage:
            run = replace(
                run, quarantine=quarantine_corrupt_input(extract.damage, feed)
            )
            scopes.append(protect_bad_line_keys(extract.damage, feed))

        reject_duplicates = feed.duplicate_keys is DuplicateKeys.REFUSE
        pair_duplicates = (
            feed.duplicate_keys is DuplicateKeys.PAIR and not run.initial_load
        )
        # Both modes scan the keys in a separate pass, so materialize to avoid parsing twice.
        if extract.needs_parsing and (reject_duplicates or pair_duplicates):
            rows = materialize(rows, "extract").rows
        incoming = to_stored_format(rows, feed.layout)
        baseline = (
            None if run.initial_load else Baseline.of(state, feed, incoming.schema)
        )
        if reject_duplicates:
            self._refuse_repeated_keys(rows, baseline)
        if baseline is None:
            return self.store.publish(
                incoming.withColumn(CHANGE_TYPE, lit(INSERT)), run
            )
        return self.store.publish(
            compare_with_baseline(incoming, baseline, feed, scopes), run
        )

    def _refuse_repeated_keys(self, rows: DataFrame, baseline: Baseline | None) -> None:
        layout = self.feed.layout
        if baseline is None:
            state_rows = rows.filter(lit(False))
        else:
            state_rows = baseline.rows.select(configured_columns(layout))
        duplicates = find_duplicate_keys(state_rows, rows, layout)
        if not duplicates.isEmpty():
            raise DuplicateKeyError(
                f"{self.feed.name}: extract or state repeats a key", duplicates
            )
