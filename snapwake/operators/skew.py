"""Skew-aware joins and windows that stay parallel when one key holds a large share of the rows.

Adaptive query execution splits skewed partitions only for some joins. It cannot do so for full
outer joins, joins against an aggregate on the same key, or windows, all of which snapshot
comparison relies on. These operators first detect hot keys from a small sample. If there are none,
they use a plain join or window. Otherwise only the hot key rows are handled separately.
Which keys are classified as hot affects how the work is distributed, never the result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from snapwake.functions.columns import get_columns, pack_struct
from snapwake.sources.scratch import create_local_table, materialize

log = logging.getLogger(__name__)

# Session config: minimum row count of a hot key. If unset, a key must also fill half an average
# shuffle partition, since a smaller one cannot cause a straggler task.
HOT_ROWS_SETTING = "spark.snapwake.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000

# Session config: maximum measured size, in uncompressed bytes, of a table to broadcast.
BROADCAST_BYTES_SETTING = "spark.snapwake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Maximum number of hot keys to broadcast, largest first. The rest go in a materialized table: each
# has less than a ten-thousandth of the rows, so a plain join with that table is not skewed.
BROADCAST_HOT_KEYS = 10_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLED_PER_HOT_KEY = 40

# Approximate per-row overhead in a broadcast hash table.
_ROW_OVERHEAD_BYTES = 64

_COPIES_PER_BATCH = 10_000
_HOT_KEY = "_hot_key"


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered too large for a single task."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def hot_key_join_threshold(spark: SparkSession) -> int:
    """Return the hot key threshold for many-to-many joins, where the cost per key is quadratic."""
    return max(2, hot_key_threshold(spark) // 10)


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of the expression `key`; falsy if there are none.

    `table` has one row for each of the largest keys: its value and the number of salt buckets for
    each sampled side (`_slices_0`, `_slices_1`, ...). If there are more than
    `BROADCAST_HOT_KEYS`, `further` holds the overflow with the same schema.
    """

    key: Column | None = None
    table: DataFrame | None = None
    further: DataFrame | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> HotKeys:
        """Detect hot values of `keys`. Skips sampling if `row_count` is below the threshold."""
        spark = rows.sparkSession
        threshold = hot_key_threshold(spark)
        if row_count is not None and row_count < threshold:
            return cls()
        min_share = (
            0.0
            if spark.conf.get(HOT_ROWS_SETTING, None)
            else 0.5 / _shuffle_partitions(spark)
        )
        return cls.sample([rows], xxhash64(*get_columns(keys)), threshold, min_share)

    @classmethod
    def sample(
        cls,
        sides: Sequence[DataFrame],
        key: Column,
        threshold: int,
        min_share: float = 0.0,
    ) -> HotKeys:
        """Sample for values of a non-null `key` with roughly `threshold` rows or more on any side,
        and at least `min_share` of the largest side's row count."""
        spark = sides[0].sparkSession
        fraction = min(1.0, _SAMPLED_PER_HOT_KEY / threshold)
        sample_threshold = threshold * fraction
        samples = [
            side.select(key.alias(_HOT_KEY), lit(index).alias("side")).sample(
                fraction, seed=0
            )
            for index, side in enumerate(sides)
        ]
        columns = [f"_slices_{index}" for index in range(len(sides))]
        count_exprs = [
            count_if(col("side") == n).alias(name) for n, name in enumerate(columns)
        ]
        max_count = array_max(array(*columns))
        key_counts = reduce(DataFrame.union, samples).rollup(_HOT_KEY).agg(*count_exprs)
        frequent_keys = key_counts.filter(max_count >= sample_threshold)
        # The rollup's grand total row sorts first.
        top_counts = frequent_keys.orderBy(max_count.desc(), _HOT_KEY).take(
            1 + BROADCAST_HOT_KEYS
        )
        min_count = min_share * max(top_counts[0][1:]) if top_counts else 0
        top_hot_keys = [row for row in top_counts[1:] if max(row[1:]) >= min_count]
        if not top_hot_keys:
            return cls()
        estimated_counts = [int(count / fraction) for count in top_hot_keys[0][1:]]
        log.info("spreading hot keys; the largest has about %s rows", estimated_counts)
        max_salts = lit(_shuffle_partitions(spark))
        salt_counts = {
            name: greatest(lit(1), least(max_salts, ceil(col(name) / sample_threshold)))
            for name in columns
        }
        table = create_local_table(
            spark, top_hot_keys, frequent_keys.schema
        ).withColumns(salt_counts)
        if len(top_hot_keys) < BROADCAST_HOT_KEYS:
            return cls(key, table)
        hot_keys = frequent_keys.filter(
            col(_HOT_KEY).isNotNull() & (max_count >= min_count)
        )
        overflow = hot_keys.join(broadcast(table), _HOT_KEY, "left_anti").withColumns(
            salt_counts
        )
        return cls(key, table, materialize(overflow, "hot-keys").rows)

    def __bool__(self) -> bool:
        return self.table is not None

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._join(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows without a hot key, preserving their partitioning."""
        return self._join(rows, "left_anti") if self else rows

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a hot key, along with that key's salt bucket counts."""
        return self._join(rows, "inner").drop(_HOT_KEY)

    def condense(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return `rows` with hot keys pre-aggregated. `aggregate` must preserve the columns."""
        return (
            self.outside(rows).unionByName(aggregate(self.inside(rows)))
            if self
            else rows
        )

    def gather(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition `rows` by `keys` so later steps share one shuffle, unless any key is hot."""
        return rows if self else rows.repartition(*get_columns(keys))

    def for_joining(self, per_key: DataFrame) -> DataFrame:
        """Broadcast a table with one row per hot key, or materialize it if there are too many."""
        return (
            broadcast(per_key)
            if self.further is None
            else materialize(per_key, "hot").rows
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        condition = self.key == col(_HOT_KEY)
        top_keys = broadcast(self.table)
        if self.further is None:
            return rows.join(top_keys, condition, how)
        overflow = rows.join(top_keys, condition, "left_anti").join(
            self.further, condition, how
        )
        return (
            overflow
            if how == "left_anti"
            else rows.join(top_keys, condition, how).union(overflow)
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` with a lookup `table` of any size that has one row per key.

    Hot key rows are not shuffled: their matching lookup rows, one per hot key, are broadcast.
    `how` is left, inner, left_semi or left_anti.
    """
    hot = HotKeys.of(rows, keys) if hot is None else hot
    joined = hot.outside(rows).join(table, list(keys), how)
    if not hot:
        return joined
    return joined.union(
        hot.inside(rows).join(hot.for_joining(hot.inside(table)), list(keys), how)
    )


def size_aware_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup` against a table that is usually small, such as the changed keys.

    Spark would learn its size only after shuffling `rows`, so the table is materialized and
    measured first. If it is small enough, a broadcast join avoids that shuffle.
    """
    row_bytes = (
        octet_length(pack_struct(table.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    )
    materialized = materialize(table, "lookup", size=F.sum(row_bytes))
    max_bytes = rows.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    if (materialized.measures["size"] or 0) <= int(max_bytes):
        return rows.join(broadcast(materialized.rows), list(keys), how)
    return lookup(rows, materialized.rows, keys, how)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    totals: dict[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row. Null is treated as a regular key value.

    Regular groups use a window. Hot groups use `groupBy` with map-side partial aggregation, and
    the result, one row per hot key, is broadcast back.
    """
    hot = HotKeys.of(rows, keys) if hot is None else hot
    window = Window.partitionBy(*get_columns(keys))
    windowed = hot.outside(rows).withColumns(
        {n: total.over(window) for n, total in totals.items()}
    )
    if not hot:
        return windowed
    hot_rows = hot.inside(rows).withColumn("_group", struct(*get_columns(keys)))
    hot_totals = hot_rows.groupBy("_group").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return windowed.unionByName(
        hot_rows.join(hot.for_joining(hot_totals), "_group").drop("_group")
    )


def pair_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "full",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a many-to-many join on a non-null column; `how` is full or inner.

    Hot keys are salted on both sides, and each pair of left and right salt buckets is joined
    independently, which spreads the key across partitions.
    """
    spark = left.sparkSession
    if hot is None:
        hot = HotKeys.sample([left, right], col(key), hot_key_join_threshold(spark))
    joined = hot.outside(left).join(hot.outside(right), key, how)
    if not hot:
        return joined
    salted_keys = [key, "_slice_0", "_slice_1"]
    # Each bucket pair is small but costly to join, so fix the partition count to stop coalescing.
    salted = [
        _salt_hot_rows(rows, hot, side).repartition(
            _shuffle_partitions(spark), *salted_keys
        )
        for side, rows in enumerate((left, right))
    ]
    hot_joined = salted[0].join(salted[1], salted_keys, how)
    # A row is replicated only if the other side has its key. An unmatched replica just hit an
    # empty salt bucket, so drop it.
    is_matched = col("_copied_0").isNotNull() & col("_copied_1").isNotNull()
    valid_rows = hot_joined.filter(is_matched | ~coalesce("_copied_0", "_copied_1"))
    return joined.union(valid_rows.select(get_columns(joined.columns)))


def _salt_hot_rows(rows: DataFrame, hot: HotKeys, side: int) -> DataFrame:
    """Salt each hot row for its own side and replicate it across all salts of the other side."""
    num_salts = col(f"_slices_{side}")
    num_other_salts = col(f"_slices_{1 - side}")
    values = get_columns(rows.columns)
    # The salt depends on a partition's contents but not on row order, so it is stable across task
    # retries. Including the partition ID spreads exact duplicates across buckets.
    salt = xxhash64(spark_partition_id(), struct(*values).cast("string"))
    return hot.with_slices(rows).select(
        *values,
        pmod(salt, num_salts).alias(f"_slice_{side}"),
        explode(sequence(lit(0), num_other_salts - 1)).alias(f"_slice_{1 - side}"),
        (num_other_salts > 1).alias(f"_copied_{side}"),
    )


def repeat_rows(rows: DataFrame, num_copies: Column, spread: bool = False) -> DataFrame:
    """Emit `num_copies` copies of each row. `spread` distributes a row's copies across tasks."""
    batch_size = lit(_COPIES_PER_BATCH)
    batches = (
        rows.withColumn("_times", num_copies)
        .filter(col("_times") > 0)
        .withColumn("_first", explode(sequence(lit(1), "_times", batch_size)))
    )
    if spread:
        batches = batches.repartition(_shuffle_partitions(rows.sparkSession))
    copy_indices = sequence("_first", least("_times", col("_first") + batch_size - 1))
    return batches.withColumn("_copy", explode(copy_indices)).drop(
        "_times", "_first", "_copy"
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
