"""File-based storage for a feed: CSV extracts, CSV change files and Parquet state."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring

from snapwake.changes import CHANGE_TYPE, CHANGE_TYPE_NAMES, DELETE, Counts
from snapwake.config import Feed
from snapwake.errors import ConfigError, StateError
from snapwake.sources import csv_extracts
from snapwake.sources.csv_files import ChangeFiles
from snapwake.sources.files import TempFolder
from snapwake.sources.journal import Commit, StepListener
from snapwake.sources.store import (
    AFTER_CHANGES,
    Extract,
    RunRecord,
    State,
    write_with_counts,
)
from snapwake.sources.tables import (
    REPLACED,
    PublishedTable,
    read_manifest,
    read_parquet,
    write_manifest,
)

_UNDO = "undo"


class FileStore:
    """Stores a feed at its configured paths.

    A run's outcome is computed and written once, partitioned by change type. The files of the
    non-delete partitions are renamed to form the new state, and only changed rows are re-read to
    produce the CSV outputs. Nothing is cached, and changes and state are always consistent.

    `inherited_state` is a read-only external state used to bootstrap the feed until it has its
    own. `on_step` is called at each of `PUBLICATION_STEPS`.

    If the feed sets `keep_runs`, older states expire. The store deletes only those it wrote itself.
    Those from earlier applications are listed by `expired` for their owner to clean up.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        inherited_state: DataFrame | None = None,
        on_step: StepListener | None = None,
    ):
        if feed.paths is None:
            raise ConfigError(f"the feed {feed.name!r} needs paths to be kept in files")
        self._spark = spark
        self._feed = feed
        self._inherited_state = inherited_state
        self._table = PublishedTable(
            spark, feed.paths.current, feed.paths.staging, on_step
        )
        self._files = self._table.files
        self._journal = self._table.journal

    def read_extract(self, source: str) -> Extract:
        """Read the CSV extract at a path or glob pattern."""
        return csv_extracts.read_extract(self._spark, source, self._feed)

    def recover(self) -> None:
        """Complete any interrupted commit."""
        self._table.recover()

    def read_state(self) -> State | None:
        """Return the current state, falling back to the inherited one, or None if neither exists."""
        self._journal.require_settled()
        return self._state_at(self._table.path)

    def read_previous_state(self) -> State | None:
        """Return the state that the last run started from."""
        return self._state_at(self._archived_state())

    def stored_states(self) -> list[State]:
        """Return the retained archived states, oldest first, followed by the current state."""
        archive_paths = (
            f"{commit.folder}/{REPLACED}" for commit in self._journal.remaining()
        )
        paths = filter(self._files.exists, (*archive_paths, self._table.path))
        return [state for state in map(self._state_at, paths) if state]

    def expired(self, keep_runs: int) -> list[str]:
        """List the archive folders that are not needed to roll back `keep_runs` runs."""
        return [
            f"{commit.folder}/{subfolder}"
            for commit, subfolder in self._expired_parts(keep_runs)
        ]

    def read_outcome(self) -> DataFrame:
        """Read the outcome of the run that wrote the current state, with exact types and values."""
        deleted_path = f"{self._last_commit().folder}/{CHANGE_TYPE_NAMES[DELETE]}"
        manifest = self._table.manifest()
        state_df = read_parquet(self._spark, self._table.path, manifest)
        outcome_df = state_df.withColumn(
            CHANGE_TYPE, substring("_metadata.file_name", 1, 1)
        )
        if not RunRecord.from_json(manifest["notes"]).counts.deleted:
            return outcome_df
        deleted_df = read_parquet(
            self._spark, self._still_there(deleted_path), manifest
        )
        return outcome_df.unionByName(deleted_df.withColumn(CHANGE_TYPE, lit(DELETE)))

    def change_files(self, run_no: int | None = None) -> ChangeFiles:
        """Return the CSV outputs of a run, defaulting to the last run."""
        return ChangeFiles.of_run(
            self._spark, self._feed, run_no or self._journal.last_number()
        )

    def publish(self, outcome_df: DataFrame, run: RunRecord) -> RunRecord:
        """Publish the change files, stage the next state and make it current, in that order."""
        with self._journal.commit() as commit:
            state_path = f"{commit.folder}/prepared"
            with TempFolder(self._files, commit.folder, "outcome") as temp_path:
                counts = self._write_classes(
                    commit, outcome_df, f"{temp_path}/rows", run.initial_load
                )
                self._gather_state(commit, f"{temp_path}/rows", state_path)
            record = replace(run, run_no=commit.number, counts=counts)
            schema = outcome_df.drop(CHANGE_TYPE).schema
            if not counts.state_rows:
                outcome_df.drop(CHANGE_TYPE).filter(lit(False)).write.parquet(
                    state_path
                )
            self._table.plan_publication(commit, state_path, schema, record.to_json())
        if self._feed.keep_runs is not None:
            self._release_own_archives(self._feed.keep_runs)
        return record

    def restore_previous_state(self, undo_df: DataFrame) -> DataFrame:
        """Publish `undo_df` as change files and restore the archived state.

        Returns the stored copy of `undo_df`, since its source files have moved.
        """
        archive_path = self._archived_state()
        with self._journal.commit() as commit:
            self._write_classes(
                commit, undo_df, f"{commit.folder}/{_UNDO}", initial_load=False
            )
            write_manifest(
                self._files, f"{commit.folder}/{_UNDO}", commit, undo_df.schema, {}
            )
            self._table.plan_swap(commit, archive_path)
        return self._undo_of(commit)

    def recover_restore(self) -> DataFrame | None:
        """Complete any interrupted commit and, if it was a restore, return its undo changes."""
        commit = self._table.recover()
        return self._undo_of(commit) if commit else None

    def _expired_parts(self, keep_runs: int) -> list[tuple[Commit, str]]:
        # Trace the commits that wrote the current state and the states reachable by rollback.
        lineage, run_metadata = [], self._table.notes()
        while run_metadata and len(lineage) <= keep_runs:
            lineage.append(self._journal.finished(run_metadata["run_no"]))
            run_metadata = read_manifest(
                self._files, f"{lineage[-1].folder}/{REPLACED}"
            ).get("notes")
        retained_by_subfolder = {
            REPLACED: lineage[:keep_runs],
            CHANGE_TYPE_NAMES[DELETE]: lineage,
        }
        return [
            (commit, subfolder)
            for commit in self._journal.remaining()
            for subfolder, retained_commits in retained_by_subfolder.items()
            if commit not in retained_commits
            and self._files.exists(f"{commit.folder}/{subfolder}")
        ]

    def _release_own_archives(self, keep_runs: int) -> None:
        """Delete the expired archives that this store instance both wrote and archived."""
        for commit, subfolder in self._expired_parts(keep_runs):
            folder = self._journal.own_folder(commit.name)
            source_commit_name = commit.name
            if subfolder == REPLACED:
                source_commit_name = read_manifest(
                    self._files, f"{commit.folder}/{subfolder}"
                ).get("commit")
            if folder and self._journal.own_folder(source_commit_name):
                folder.remove_part(subfolder)

    def _undo_of(self, commit: Commit) -> DataFrame | None:
        folder = f"{commit.folder}/{_UNDO}"
        manifest = read_manifest(self._files, folder)
        return read_parquet(self._spark, folder, manifest) if manifest else None

    def _state_at(self, path: str | None) -> State | None:
        if path is None or not self._files.exists(path) or not self._files.size(path):
            return (
                None if self._inherited_state is None else State(self._inherited_state)
            )
        manifest = read_manifest(self._files, path)
        run_metadata = manifest.get("notes")
        record = RunRecord.from_json(run_metadata) if run_metadata else None
        return State(read_parquet(self._spark, path, manifest), record)

    def _last_commit(self) -> Commit:
        """Return the commit of the run that wrote the current state."""
        run_metadata = self._table.notes()
        if not run_metadata:
            raise StateError(f"no run has published a state at {self._table.path}")
        return self._journal.finished(RunRecord.from_json(run_metadata).run_no)

    def _archived_state(self) -> str | None:
        """Return the archive path of the state the last run replaced, or None if there was none."""
        commit = self._last_commit()
        if not commit.archives(REPLACED):
            return None
        return self._still_there(f"{commit.folder}/{REPLACED}")

    def _still_there(self, archive_path: str) -> str:
        if not self._files.exists(archive_path):
            raise StateError(
                f"what the last run archived has been cleared away: {archive_path}"
            )
        return archive_path

    def _write_classes(
        self, commit: Commit, outcome_df: DataFrame, folder: str, initial_load: bool
    ) -> Counts:
        """Write the outcome partitioned by change type and stage the change files from that data."""
        outputs = self.change_files(commit.number)
        outputs.require_absent()
        counts = write_with_counts(
            outcome_df, lambda df: df.write.partitionBy(CHANGE_TYPE).parquet(folder)
        )
        written_df = self._spark.read.schema(outcome_df.schema).parquet(folder)
        staged_outputs = outputs.prepare(
            commit.name, written_df, counts.reported(initial_load)
        )
        for staging_path, final_path in staged_outputs.items():
            commit.place(staging_path, final_path)
        commit.mark(AFTER_CHANGES)
        return counts

    def _gather_state(self, commit: Commit, outcome_path: str, state_path: str) -> None:
        """Move non-delete files into one unpartitioned folder, prefixed with their change type."""
        for change_type, change_type_name in CHANGE_TYPE_NAMES.items():
            partition_path = f"{outcome_path}/{CHANGE_TYPE}={change_type}"
            if change_type != DELETE:
                self._files.move_contents(
                    partition_path, state_path, prefix=f"{change_type}-"
                )
            elif self._files.exists(partition_path):
                self._files.move(partition_path, f"{commit.folder}/{change_type_name}")
