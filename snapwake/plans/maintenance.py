"""Table maintenance: replica sync, snapshot patching and state deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from snapwake.errors import ReplicaMismatchError, StateError
from snapwake.functions.columns import get_columns
from snapwake.layout import STORED_KEY_HASH, Layout
from snapwake.operators.diff import multiset_diff, have_same_rows
from snapwake.operators.patches import PatchFormat, apply_changes
from snapwake.operators.skew import HotKeys, with_group_totals
from snapwake.sources.csv_files import ChangeFiles
from snapwake.sources.scratch import materialize, scratch_scope
from snapwake.sources.tables import PublishedTable


def sync_replica(
    replica: PublishedTable, change_files: ChangeFiles, layout: Layout
) -> None:
    """Merge a run's change files into a downstream replica. The merge is idempotent."""
    replica.recover()
    replica_df = replica.read()
    if replica_df is None:
        raise StateError(f"there is no replica at {replica.path}")
    string_cols = zip(layout.columns, get_columns(layout.columns))
    typed_cols = {
        name: col.cast(replica_df.schema[name].dataType) for name, col in string_cols
    }
    with scratch_scope():
        replica.publish(
            apply_changes(
                replica_df, change_files.read().withColumns(typed_cols), layout.keys
            )
        )


def verify_replica(
    replica_df: DataFrame, extract_df: DataFrame, layout: Layout
) -> None:
    """Raise an error unless the replica matches the extract on all key and tracked columns."""
    compared_columns = [*layout.keys, *layout.tracked]
    if not have_same_rows(replica_df, extract_df, compared_columns):
        diff_df = multiset_diff(replica_df, extract_df, compared_columns)
        raise ReplicaMismatchError("the replica differs from the extract", diff_df)


def merge_patches(
    snapshot_df: DataFrame,
    patches_df: DataFrame,
    patch_format: PatchFormat,
    target: PublishedTable,
    quarantine: PublishedTable,
) -> None:
    """Publish the snapshot with each key's latest patch applied, and quarantine invalid patches.

    Each merged row includes the ID of the patch it came from, or null if it was not patched.
    """
    quarantine.recover()
    quarantine.publish(patches_df.filter(~patch_format.is_valid()).distinct())

    patch_columns = [
        *patch_format.layout.columns,
        patch_format.id_column,
        patch_format.code_column,
    ]
    target.recover()
    with scratch_scope():
        latest_patches_df = materialize(
            patch_format.winners(patches_df).select(get_columns(patch_columns)),
            "winning-patches",
        ).rows
        target.publish(
            apply_changes(
                snapshot_df,
                latest_patches_df,
                patch_format.layout.keys,
                patch_format.code_column,
            )
        )


def deduplicate_state(state_df: DataFrame, target: PublishedTable) -> DataFrame:
    """Publish the state without the exact duplicate rows accumulated from repeated keys.

    All distinct rows are kept. Returns them with `copies`, each row's original occurrence count,
    and `key_variants`, the number of distinct rows that share its key hash.
    """
    keys = [STORED_KEY_HASH]
    hot_keys = HotKeys.of(state_df, keys)
    columns = get_columns(state_df.columns)
    variants_df = (
        hot_keys.gather(state_df, keys).groupBy(columns).agg(count("*").alias("copies"))
    )
    counts_df = with_group_totals(
        variants_df, keys, {"key_variants": count("*")}, hot_keys
    )
    deduplicated_df = materialize(counts_df, "repaired-state").rows
    target.recover()
    target.publish(deduplicated_df.select(columns))
    return deduplicated_df
