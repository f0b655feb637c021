"""Roll back the last run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from snapwake.changes import CHANGE_TYPE, DELETE, INSERT, UPDATE, has_change_type
from snapwake.config import Feed
from snapwake.layout import STORED_KEY_HASH
from snapwake.operators.outcome import Baseline
from snapwake.operators.skew import size_aware_lookup
from snapwake.sources.file_store import FileStore
from snapwake.sources.scratch import scratch_scope
from snapwake.sources.stored_format import outcome_to_changes


def roll_back(feed: Feed, store: FileStore) -> DataFrame:
    """Restore the state from before the last run and return the compensating changes.

    The archived state is restored by a rename, without diffing the snapshots again: inserts and
    deletes are swapped, and only updated keys are looked up in the archive. The compensating
    changes get their own change files and run number. Calling this again rolls back the preceding
    run, unless there is an interrupted rollback to complete.
    """
    rollback_df = store.recover_restore()
    if rollback_df is None:
        with scratch_scope():
            rollback_df = store.restore_previous_state(
                _build_rollback_changes(feed, store)
            )
    return outcome_to_changes(rollback_df, feed.layout)


def _build_rollback_changes(feed: Feed, store: FileStore) -> DataFrame:
    outcome_df = store.read_outcome()
    inverse_type = when(has_change_type(INSERT), DELETE).otherwise(INSERT)
    rollback_df = outcome_df.filter(has_change_type(INSERT, DELETE)).withColumn(
        CHANGE_TYPE, inverse_type
    )
    if not store.read_state().record.counts.updated:
        return rollback_df

    baseline = Baseline.of(
        store.read_previous_state(), feed, outcome_df.drop(CHANGE_TYPE).schema
    )
    updated_keys_df = (
        outcome_df.filter(has_change_type(UPDATE)).select(STORED_KEY_HASH).distinct()
    )
    previous_df = size_aware_lookup(
        baseline.rows, updated_keys_df, [STORED_KEY_HASH], "left_semi"
    )
    return rollback_df.unionByName(previous_df.withColumn(CHANGE_TYPE, lit(UPDATE)))
