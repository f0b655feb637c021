"""Audit a feed's change detection for misclassified rows and stale values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, lit, md5, when

from snapwake.changes import NEW, OLD
from snapwake.functions.columns import (
    get_columns,
    pack_struct,
    select_struct_fields,
    unpack_struct,
)
from snapwake.functions.hashing import hash_columns, build_hash_input
from snapwake.layout import STORED_KEY_HASH, STORED_NONKEY_HASH, HashMode, Layout
from snapwake.operators.skew import (
    HotKeys,
    hot_key_join_threshold,
    pair_join,
    repeat_rows,
)
from snapwake.sources.stored_format import compute_hash_columns


def find_key_collisions(df: DataFrame, layout: Layout) -> DataFrame:
    """Find distinct keys that share a `key_text`, which a run would treat as the same key.

    Returns each colliding key with its `row_count` and, in `keys_sharing`, the number of keys that
    have the same text.
    """
    key_counts_df = df.groupBy(*get_columns(layout.keys)).agg(
        count("*").alias("row_count")
    )
    # A window partition holds only distinct keys, so its size is bounded by the number of ways to
    # split one key text into column values.
    keys_sharing = count("*").over(Window.partitionBy("key_text"))
    return (
        key_counts_df.withColumn(
            "key_text", build_hash_input(key_counts_df, layout.keys, layout.hash_mode)
        )
        .select(
            "key_text",
            *get_columns(layout.keys),
            keys_sharing.alias("keys_sharing"),
            "row_count",
        )
        .filter(col("keys_sharing") > 1)
    )


def find_missed_updates(
    old_df: DataFrame, new_df: DataFrame, layout: Layout
) -> DataFrame:
    """Find row pairs classified as unchanged even though a tracked value differs.

    Returns the new row's key, the `cause`, and the tracked values prefixed with `old_` and `new_`.
    The cause is 'null_text' if the only differences are between nulls and the string "null", and
    'boundary_shift' otherwise.
    """
    tracked = layout.tracked
    pairs_df = _find_undetected_differences(old_df, new_df, layout, tracked)
    old_hash_inputs, new_hash_inputs = (
        array(
            *(
                build_hash_input(pairs_df, [name], layout.hash_mode, side)
                for name in tracked
            )
        )
        for side in (OLD, NEW)
    )
    return pairs_df.select(
        *unpack_struct(NEW, layout.keys),
        when(old_hash_inputs == new_hash_inputs, "null_text")
        .otherwise("boundary_shift")
        .alias("cause"),
        *unpack_struct(OLD, tracked, "old_"),
        *unpack_struct(NEW, tracked, "new_"),
    )


def find_ignored_column_drift(
    old_df: DataFrame, new_df: DataFrame, layout: Layout
) -> DataFrame:
    """Find unchanged row pairs whose ignored columns differ, leaving stale values in the state.

    Returns the new row's key and each ignored column twice, prefixed with `stored_` and `latest_`.
    """
    pairs_df = _find_undetected_differences(old_df, new_df, layout, layout.ignored)
    column_pairs = zip(
        unpack_struct(OLD, layout.ignored, "stored_"),
        unpack_struct(NEW, layout.ignored, "latest_"),
    )
    return pairs_df.select(
        *unpack_struct(NEW, layout.keys),
        *(column for pair in column_pairs for column in pair),
    )


def find_stale_hashes(state_df: DataFrame, layout: Layout) -> DataFrame:
    """Find state rows with a stored hash that no longer matches their values.

    The hash columns are replaced by the flags `key_hash_ok` and `nonkey_hash_ok`.
    """
    expected_hashes = compute_hash_columns(state_df, layout)
    flags = {
        "key_hash_ok": col(STORED_KEY_HASH).eqNullSafe(
            expected_hashes[STORED_KEY_HASH]
        ),
        "nonkey_hash_ok": col(STORED_NONKEY_HASH).eqNullSafe(
            expected_hashes[STORED_NONKEY_HASH]
        ),
    }
    checked_df = state_df.withColumns(flags).drop(*expected_hashes)
    return checked_df.filter(~(col("key_hash_ok") & col("nonkey_hash_ok")))


def find_unreliable_timestamps(
    old_df: DataFrame, new_df: DataFrame, layout: Layout, timestamp_column: str
) -> DataFrame:
    """Find keys in both snapshots whose modification timestamp disagrees with their changes.

    Keys must be unique in each snapshot. Returns the key, the `finding`, and the timestamps
    prefixed with `old_` and `new_`. The finding is 'silent_change' if a tracked value changed but
    the timestamp did not advance, and 'empty_touch' if it advanced without a change. Only a hash
    of the tracked values is shuffled.
    """
    old_time, new_time = get_columns(
        f"{side}_{timestamp_column}" for side in (OLD, NEW)
    )
    old_hashed_df, new_hashed_df = (
        df.select(
            *get_columns([*layout.keys, timestamp_column]),
            hash_columns(df, layout.tracked, HashMode.FRAMED).alias(f"_{side}_hash"),
        ).withColumnRenamed(timestamp_column, f"{side}_{timestamp_column}")
        for side, df in ((OLD, old_df), (NEW, new_df))
    )
    values_changed = col("_old_hash") != col("_new_hash")
    time_advanced = coalesce(new_time > old_time, new_time.isNotNull())
    finding = (
        when(values_changed, "silent_change").otherwise("empty_touch").alias("finding")
    )
    mismatched_df = old_hashed_df.join(new_hashed_df, list(layout.keys)).filter(
        values_changed != time_advanced
    )
    return mismatched_df.select(*get_columns(layout.keys), finding, old_time, new_time)


def _find_undetected_differences(
    old_df: DataFrame, new_df: DataFrame, layout: Layout, columns: Sequence[str]
) -> DataFrame:
    """Find row pairs classified as unchanged that differ in `columns`.

    Returns the old and new images, projected to the key and `columns`. The join key includes both
    the key hash and the tracked hash, so updated rows are never paired. Duplicate rows of a hot
    key are joined once and expanded again only if they appear in the result.
    """
    mode = layout.hash_mode

    def prepare_join_input(df: DataFrame) -> DataFrame:
        hashes = (
            md5(build_hash_input(df, names, mode))
            for names in (layout.keys, layout.tracked)
        )
        return df.select(
            concat(*hashes).alias("hashes"),
            pack_struct([*layout.keys, *columns]).alias("image"),
            lit(1).cast("bigint").alias("copies"),
        )

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy("hashes", "image").agg(F.sum("copies").alias("copies"))

    old_hashed_df = prepare_join_input(old_df)
    new_hashed_df = prepare_join_input(new_df)
    hot_keys = HotKeys.sample(
        [old_hashed_df, new_hashed_df],
        col("hashes"),
        hot_key_join_threshold(old_df.sparkSession),
    )
    pairs_df = pair_join(
        hot_keys.condense(old_hashed_df, count_duplicates).toDF(
            "hashes", OLD, "old_copies"
        ),
        hot_keys.condense(new_hashed_df, count_duplicates).toDF(
            "hashes", NEW, "new_copies"
        ),
        "hashes",
        "inner",
        hot_keys,
    )
    mismatched_df = pairs_df.filter(
        select_struct_fields(OLD, columns) != select_struct_fields(NEW, columns)
    )
    pair_count = col("old_copies") * col("new_copies")
    return (
        repeat_rows(mismatched_df, pair_count, spread=True)
        if hot_keys
        else mismatched_df
    ).select(OLD, NEW)
