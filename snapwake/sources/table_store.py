"""Feed storage backed by bucketed catalog tables. It does not require atomic renames."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapwake.changes import CHANGE_TYPE, DELETE, REPORTED_CHANGE_TYPES, has_change_type
from snapwake.config import Feed
from snapwake.errors import ConfigError, StateError
from snapwake.functions.columns import quoted
from snapwake.layout import STORED_KEY_HASH
from snapwake.sources import csv_extracts
from snapwake.sources.csv_files import ChangeFiles
from snapwake.sources.files import HadoopFileSystems
from snapwake.sources.journal import Commit, Journal, StepListener
from snapwake.sources.store import (
    PUBLICATION_STEPS,
    Extract,
    RunRecord,
    State,
    write_with_counts,
)
from snapwake.sources.tables import read_manifest, write_manifest

# The table property that records which commit the state view points to.
_PUBLISHED_COMMIT_KEY = "snapwake.commit"


class TableStore:
    """Stores each run's outcome as a table whose files are never moved.

    A run is committed by a single small file, its entry in the commit log under `location`. The
    views `<name>_state` and `<name>_changes` point to the latest run. Tables and views missing from
    the catalog are re-registered, so the state persists across sessions without a metastore.

    Tables are bucketed by key hash: the next run shuffles only the incoming extract, and writes
    its outcome to the same buckets without another shuffle. Choose `buckets` so that each holds a
    few hundred megabytes. `on_step` is called at each of `PUBLICATION_STEPS`.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
        on_step: StepListener | None = None,
    ):
        if not re.fullmatch("[a-z0-9_]+", name):
            raise ConfigError(
                f"a table name holds only a-z, 0-9 and _, unlike {name!r}"
            )
        self._spark = spark
        self._name = name
        self._files = HadoopFileSystems(spark)
        self._journal = Journal(
            self._files, self._files.qualified(f"{location}/{name}"), on_step
        )
        self._database = quoted(database or spark.catalog.currentDatabase())
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.state_view = self._full_name("state")
        self.changes_view = self._full_name("changes")

    def read_extract(self, source: str) -> Extract:
        """Read the table or view named `source` as an extract."""
        return Extract(self._spark.table(source))

    def recover(self) -> None:
        """Complete any interrupted publish and update the views."""
        self._journal.recover()
        if commit := self._last_commit():
            self._show(commit)

    def read_state(self) -> State | None:
        """Return the current state, or None before the first run. Safe to call during a publish."""
        commit = self._last_commit()
        if commit is None:
            return None
        state_df = self._spark.table(self._registered(commit)).filter(
            ~has_change_type(DELETE)
        )
        record = RunRecord.from_json(self._notes(commit)["record"])
        return State(state_df.drop(CHANGE_TYPE), record, is_bucketed=True)

    def read_outcome(self) -> DataFrame:
        """Return the outcome of the latest run."""
        commit = self._last_commit()
        if commit is None:
            raise StateError(f"no run has published {self.state_view}")
        return self._spark.table(self._registered(commit))

    def publish(self, outcome: DataFrame, run: RunRecord) -> RunRecord:
        """Write the outcome to a new table, then record it in the commit log."""
        if not self._is_in_buckets(outcome, run):
            outcome = outcome.hint("rebalance", self._buckets, STORED_KEY_HASH)
        with self._journal.commit() as commit:

            def write(df: DataFrame) -> None:
                writer = df.write.bucketBy(self._buckets, STORED_KEY_HASH).sortBy(
                    STORED_KEY_HASH
                )
                writer.saveAsTable(
                    self._table(commit), format="parquet", path=_outcome_folder(commit)
                )

            record = replace(
                run, run_no=commit.number, counts=write_with_counts(outcome, write)
            )
            metadata = {"record": record.to_json(), "buckets": self._buckets}
            written_df = self._spark.table(self._table(commit))
            write_manifest(
                self._files, commit.folder, commit, written_df.schema, metadata
            )
            self._prepare_outputs(commit, written_df, record)
            for step in PUBLICATION_STEPS:
                commit.mark(step)
        self._show(commit)
        return record

    def expired(self, keep: int) -> list[str]:
        """List the folders of all states except the current one and the previous `keep`."""
        last_expired = self._journal.last_number() - keep - 1
        expired_commits = (
            commit
            for commit in self._journal.remaining()
            if commit.number <= last_expired
        )
        return [
            folder
            for folder in map(_outcome_folder, expired_commits)
            if self._files.exists(folder)
        ]

    def _prepare_outputs(
        self, commit: Commit, outcome: DataFrame, record: RunRecord
    ) -> None:
        """Hook for subclasses to add outputs besides the views to a commit. No-op by default."""

    def _is_in_buckets(self, outcome: DataFrame, run: RunRecord) -> bool:
        """Return whether the outcome was produced by a bucketed join."""
        previous = self._last_commit()
        if (
            previous is None
            or run.initial_load
            or self.read_state().record.layout != run.layout
        ):
            return False
        same_types = self.read_outcome().dtypes == outcome.dtypes
        return same_types and self._notes(previous)["buckets"] == self._buckets

    def _show(self, commit: Commit) -> None:
        sql = self._spark.sql
        exists = self._spark.catalog.tableExists
        if exists(self.state_view):
            properties = dict(sql(f"SHOW TBLPROPERTIES {self.state_view}").collect())
            if properties.get(_PUBLISHED_COMMIT_KEY) == commit.name:
                return
        conditions = {
            self.changes_view: f"{CHANGE_TYPE} IN {REPORTED_CHANGE_TYPES}",
            self.state_view: f"{CHANGE_TYPE} <> '{DELETE}'",
        }
        for view, condition in conditions.items():
            # CREATE OR REPLACE drops the view first, so a concurrent reader could find it missing.
            command = "ALTER" if exists(view) else "CREATE"
            sql(
                f"{command} VIEW {view} AS SELECT * FROM {self._registered(commit)} WHERE {condition}"
            )
        sql(
            f"ALTER VIEW {self.state_view} SET TBLPROPERTIES ('{_PUBLISHED_COMMIT_KEY}' = '{commit.name}')"
        )

    def _registered(self, commit: Commit) -> str:
        """Return a commit's table name, registering the table in the catalog if it is missing."""
        table = self._table(commit)
        if not self._spark.catalog.tableExists(table):
            manifest = read_manifest(self._files, commit.folder)
            escaped_path = re.sub(r"['\\]", r"\\\g<0>", _outcome_folder(commit))
            self._spark.sql(
                f"CREATE TABLE {table} ({StructType.fromJson(manifest['schema']).toDDL()}) "
                f"USING parquet CLUSTERED BY ({STORED_KEY_HASH}) SORTED BY ({STORED_KEY_HASH}) "
                f"INTO {manifest['notes']['buckets']} BUCKETS LOCATION '{escaped_path}'"
            )
        return table

    def _last_commit(self) -> Commit | None:
        number = self._journal.last_number()
        return self._journal.finished(number) if number else None

    def _notes(self, commit: Commit) -> dict:
        return read_manifest(self._files, commit.folder)["notes"]

    def _table(self, commit: Commit) -> str:
        return self._full_name(f"run_{commit.name.replace('-', '_')}")

    def _full_name(self, suffix: str) -> str:
        return f"{self._database}.{self._name}_{suffix}"


class CsvTableStore(TableStore):
    """A `TableStore` for feeds with a `state_table`. Reads CSV extracts and writes change files."""

    def __init__(
        self, spark: SparkSession, feed: Feed, on_step: StepListener | None = None
    ):
        if feed.paths is None or feed.state_table is None:
            raise ConfigError(f"the feed {feed.name!r} needs paths and a state table")
        name = feed.state_table
        location = feed.paths.current
        super().__init__(
            spark, name, location, buckets=feed.state_buckets, on_step=on_step
        )
        self._feed = feed

    def read_extract(self, source: str) -> Extract:
        """Read the CSV extract at a path or glob pattern."""
        return csv_extracts.read_extract(self._spark, source, self._feed)

    def change_files(self, run_no: int | None = None) -> ChangeFiles:
        """Return the CSV change files of a run, defaulting to the latest."""
        return ChangeFiles.of_run(
            self._spark, self._feed, run_no or self._journal.last_number()
        )

    def _prepare_outputs(
        self, commit: Commit, outcome: DataFrame, record: RunRecord
    ) -> None:
        outputs = self.change_files(commit.number)
        outputs.require_absent()
        reported = record.counts.reported(record.initial_load)
        for staged_path, final_path in outputs.prepare(
            commit.name, outcome, reported
        ).items():
            if self._feed.csv.single_file:
                commit.release(staged_path, final_path)
            else:
                for name in self._files.names(staged_path):
                    commit.release(f"{staged_path}/{name}", f"{final_path}/{name}")


def _outcome_folder(commit: Commit) -> str:
    return f"{commit.folder}/outcome"
