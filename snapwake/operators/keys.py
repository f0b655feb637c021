"""Detect and handle missing, malformed and duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    length,
    max_by,
    try_multiply,
    when,
)

from snapwake.changes import CHANGE_TYPE, NEW, OLD, classify_change
from snapwake.functions.columns import (
    get_columns,
    pack_struct,
    select_struct_fields,
    unpack_struct,
)
from snapwake.functions.hashing import build_hash_input
from snapwake.layout import Layout
from snapwake.operators.skew import HotKeys, with_group_totals

REASON = "reason"


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all of the given columns are non-null."""
    return reduce(and_, (column.isNotNull() for column in get_columns(columns)))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, using partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*get_columns(keys)).agg(
        max_by(pack_struct(value_columns), pack_struct(order_by)).alias("_latest")
    )
    return latest.select(
        *get_columns(keys), *unpack_struct("_latest", value_columns)
    ).select(get_columns(df.columns))


def find_duplicate_keys(old: DataFrame, new: DataFrame, layout: Layout) -> DataFrame:
    """Find keys with multiple rows on either side, and the join fan-out they would cause in a run.

    Returns `key_text`, `old_rows`, `new_rows`, their product `paired_rows`, and `new_variants`: the
    number of distinct combinations of tracked values among the new rows.
    """
    old_key, new_key = (
        build_hash_input(df, layout.keys, layout.hash_mode) for df in (old, new)
    )
    combined = old.select(old_key.alias("key_text")).unionByName(
        new.select(
            new_key.alias("key_text"), pack_struct(layout.tracked).alias("variant")
        ),
        allowMissingColumns=True,
    )
    old_count = count_if(col("variant").isNull())
    new_count = count("variant")
    key_counts = combined.groupBy("key_text").agg(
        old_count.alias("old_rows"),
        new_count.alias("new_rows"),
        try_multiply(old_count, new_count).alias("paired_rows"),
        count_distinct("variant").alias("new_variants"),
    )
    return key_counts.filter(greatest("old_rows", "new_rows") > 1)


def pair_unambiguous_rows(
    old: DataFrame, new: DataFrame, layout: Layout, copies_count_once: bool = True
) -> DataFrame:
    """Compare, column by column, only the keys that have at most one row on each side.

    A key that is null, or ambiguous on either side, is excluded from both so that it is not
    mistaken for an insert or a delete. Returns the key columns, the `old` and `new` row images, and
    `change_type`. Uses a single aggregation with constant memory per key, regardless of duplicates.
    Partial aggregation before the shuffle costs a second sort, so it is only used if a key is hot.
    """
    keys = get_columns(layout.keys)
    combined = old.select(*keys, pack_struct(layout.columns).alias(OLD)).unionByName(
        new.select(*keys, pack_struct(layout.columns).alias(NEW)),
        allowMissingColumns=True,
    )

    def is_unambiguous(side: str) -> Column:
        return (
            F.min(side).eqNullSafe(F.max(side))
            if copies_count_once
            else count(side) <= 1
        )

    keyed_rows = combined.filter(all_not_null(layout.keys))
    grouped = (
        HotKeys.of(keyed_rows, layout.keys)
        .gather(keyed_rows, layout.keys)
        .groupBy(*keys)
        .agg(
            F.max(OLD).alias(OLD),
            F.max(NEW).alias(NEW),
            (is_unambiguous(OLD) & is_unambiguous(NEW)).alias("_single"),
        )
    )
    is_changed = select_struct_fields(OLD, layout.tracked) != select_struct_fields(
        NEW, layout.tracked
    )
    pairs = grouped.filter("_single").drop("_single")
    return pairs.withColumn(
        CHANGE_TYPE, classify_change(col(OLD), col(NEW), is_changed)
    )


def select_side(pairs: DataFrame, side: str) -> DataFrame:
    """Return the rows on the `old` or `new` side of `pairs`."""
    return pairs.filter(col(side).isNotNull()).select(f"{side}.*")


def validate_keys(
    df: DataFrame, keys: Sequence[str], is_well_formed: Column
) -> DataFrame:
    """Deduplicate rows and add the `reason` each key is invalid, or null if it is valid.

    The reason is the first that applies of 'missing_key' (a key column is null or empty),
    'bad_key' (fails `is_well_formed`) and 'duplicate_key' (a different row has the same key).
    """
    has_key = reduce(
        and_, (length(key.cast("string")) > 0 for key in get_columns(keys))
    )
    hot = HotKeys.of(df, keys)
    distinct_rows = hot.gather(df, keys).distinct()
    with_counts = with_group_totals(distinct_rows, keys, {"_variants": count("*")}, hot)
    reason = (
        when(~has_key.eqNullSafe(True), "missing_key")
        .when(~is_well_formed.eqNullSafe(True), "bad_key")
        .when(col("_variants") > 1, "duplicate_key")
    )
    return with_counts.withColumn(REASON, reason).drop("_variants")
