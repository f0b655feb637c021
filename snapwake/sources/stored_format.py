"""Convert between a feed's columns and the stored state format: prefixed names and two hashes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from snapwake.changes import CHANGE_TYPE
from snapwake.functions.columns import get_columns
from snapwake.functions.hashing import hash_columns
from snapwake.layout import (
    STORED_KEY_HASH,
    STORED_NONKEY_HASH,
    Layout,
    fold_case,
    stored_name,
)


def to_stored_format(df: DataFrame, layout: Layout) -> DataFrame:
    """Select the configured columns under their stored names, then the key and non-key hashes."""
    named_columns = zip(layout.columns, get_columns(layout.columns))
    return df.select(
        *(column.alias(stored_name(name)) for name, column in named_columns),
        hash_columns(df, layout.keys, layout.hash_mode).alias(STORED_KEY_HASH),
        hash_columns(df, layout.tracked, layout.hash_mode).alias(STORED_NONKEY_HASH),
    )


def configured_columns(layout: Layout) -> list[Column]:
    """Return the stored data columns, aliased to their configured names."""
    stored_columns = get_columns(map(stored_name, layout.columns))
    return [column.alias(name) for name, column in zip(layout.columns, stored_columns)]


def outcome_to_changes(outcome: DataFrame, layout: Layout) -> DataFrame:
    """Select `change_type` and the feed's configured columns from an outcome."""
    return outcome.select(CHANGE_TYPE, *configured_columns(layout))


def compute_hash_columns(stored_df: DataFrame, layout: Layout) -> dict[str, Column]:
    """Return the key and non-key hash expressions for stored rows under `layout`, keyed by name."""
    # Resolve names case-insensitively, since a catalog may have lowercased the state's columns.
    actual_names = {fold_case(name): name for name in stored_df.columns}

    def compute_hash(names: Sequence[str]) -> Column:
        resolved = [
            actual_names.get(fold_case(name), name) for name in map(stored_name, names)
        ]
        return hash_columns(stored_df, resolved, layout.hash_mode)

    return {
        STORED_KEY_HASH: compute_hash(layout.keys),
        STORED_NONKEY_HASH: compute_hash(layout.tracked),
    }
