"""Streaming jobs for change records (patches) that may be out of order, late or duplicated.

Late records are always accepted, so none of these jobs sets a watermark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count_if,
    every,
    floor,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from snapwake.changes import DELETE, INSERT, UPDATE
from snapwake.functions.columns import get_columns
from snapwake.functions.times import utc_hour
from snapwake.operators.patches import FACT, PatchFormat, classify_patch_effects
from snapwake.operators.skew import size_aware_lookup
from snapwake.sources.batch_tables import AppendTable, UpsertTable
from snapwake.sources.scratch import ScratchTable, materialize, scratch_scope
from snapwake.sources.tables import PartitionedTable, PublishedTable
from snapwake.streaming.job import StreamJob

_CHANGE_TYPE_BY_METRIC = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}
_SECONDS_PER_DAY = 86_400


class PatchUpsert(StreamJob):
    """Keeps the latest valid patch for each key.

    Deletes are kept as tombstones, so a late-arriving older patch cannot restore a deleted key.
    """

    def __init__(self, patches: DataFrame, folder: str, patch_format: PatchFormat):
        value_cols = patch_format.layout.values
        valid_df = patches.filter(patch_format.is_valid()).select(
            *get_columns(patch_format.layout.keys),
            *(
                when(~patch_format.is_delete(), col).alias(name)
                for name, col in zip(value_cols, get_columns(value_cols))
            ),
            patch_format.is_delete().alias("is_deleted"),
            patch_format.id_column,
            patch_format.time_column,
        )
        super().__init__(valid_df, folder)
        spark = patches.sparkSession
        self._table = UpsertTable(
            spark, f"{folder}/current", patch_format.layout.keys, patch_format.order
        )

    def read(self) -> DataFrame | None:
        """Return each key's latest values (null if `is_deleted`) with the patch ID and time."""
        return self._table.read()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch."""
        self._table.add(batch_df)


class SnapshotLookup:
    """A hash-partitioned table of a static snapshot's facts, written once for patch lookups."""

    facts_per_partition = 1_000_000

    def __init__(self, snapshot: DataFrame, path: str, patch_format: PatchFormat):
        self._table = PartitionedTable(snapshot.sparkSession, path, ["part"])
        self._table.recover()
        if not self._table.manifest():
            num_partitions = max(
                1, math.ceil(2 * snapshot.count() / self.facts_per_partition)
            )
            facts_df = patch_format.distinct_facts(snapshot).withColumn(
                "part", _fact_partition_id(num_partitions)
            )
            self._table.replace(
                facts_df.hint("rebalance", "part"), notes={"parts": num_partitions}
            )
        self._form = patch_format

    def asked_by(self, patches: DataFrame) -> DataFrame:
        """Return the snapshot facts that match `patches`, reading only the relevant partitions."""
        partition_id = _fact_partition_id(self._table.notes()["parts"])
        lookup_keys = materialize(
            self._form.distinct_facts(patches), "facts", parts=collect_set(partition_id)
        )
        stored_df = self._table.read_partitions(lookup_keys.measures["parts"])
        return stored_df.join(lookup_keys.rows, FACT, "left_semi")


class PatchClassifier(StreamJob):
    """Appends each patch exactly once, with the effect it would have on a static snapshot.

    Patch IDs are deduplicated against the output table, which avoids unbounded streaming state.
    Unlike Spark's streaming deduplication, this also drops duplicates before the shuffle.
    """

    def __init__(
        self,
        patches: DataFrame,
        folder: str,
        patch_format: PatchFormat,
        snapshot: DataFrame,
    ):
        super().__init__(patches.drop(*patch_format.layout.ignored), folder)
        self._table = AppendTable(patches.sparkSession, f"{folder}/effects")
        self._facts = SnapshotLookup(snapshot, f"{folder}/facts", patch_format)
        self._form = patch_format

    def read(self) -> DataFrame | None:
        """Return the ID, key and `effect` of every patch processed so far."""
        return self._table.read()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the effects of patches that are not already in the output."""
        self._table.recover()
        id_cols = [self._form.id_column]
        stored_df = self._table.read()
        with scratch_scope():
            incoming = materialize(
                batch_df.distinct(), "batch", low=F.min(*id_cols), high=F.max(*id_cols)
            )
            effects_df = classify_patch_effects(
                incoming.rows, self._facts.asked_by(incoming.rows), self._form
            )
            if stored_df is not None:
                # IDs mostly increase, so Parquet statistics let this range filter skip older files.
                in_id_range = F.col(*id_cols).between(
                    incoming.measures["low"], incoming.measures["high"]
                )
                seen_df = _filter_matching_rows(
                    stored_df.filter(in_id_range), incoming, id_cols
                )
                effects_df = effects_df.join(seen_df, id_cols, "left_anti")
            self._table.add(effects_df)


class HourlyPatchCounts(StreamJob):
    """Counts valid patches and their distinct keys per UTC hour of event time.

    Distinct counts are not additive, so patch IDs and keys are stored, partitioned by day. Each
    batch reads only the hours it covers and increments the counts for new patches and keys.
    """

    def __init__(self, patches: DataFrame, folder: str, patch_format: PatchFormat):
        valid_df = patches.filter(patch_format.is_valid()).select(
            unix_seconds(utc_hour(F.col(patch_format.time_column))).alias("hour"),
            struct(*get_columns(patch_format.layout.keys)).alias("key"),
            F.col(patch_format.id_column).alias("id"),
            F.col(patch_format.code_column).alias("code"),
        )
        super().__init__(valid_df, folder)
        self._seen = AppendTable(
            patches.sparkSession, f"{folder}/seen", split_by=["day"]
        )
        self._counts = PublishedTable(patches.sparkSession, f"{folder}/counts")

    def read(self) -> DataFrame | None:
        """Return `inserts`, `updates`, `deletes` and `keys_touched` for each `hour_start`."""
        return self._counts.read()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch to the counts unless already applied, and only then record it as seen."""
        self._seen.recover()
        self._counts.recover()
        with scratch_scope():
            incoming = materialize(
                batch_df.distinct(), "batch", hours=collect_set("hour")
            )
            if self._counts.notes().get("batch_id") != batch_id:
                self._counts.publish(
                    self._counts_with(incoming), {"batch_id": batch_id}
                )
            day = floor(F.col("hour") / _SECONDS_PER_DAY)
            self._seen.add(incoming.rows.withColumn("day", day))

    def seen_in(self, hours: Sequence[int]) -> DataFrame | None:
        """Return patches seen in `hours` (start times in epoch seconds); None before any batch."""
        seen_df = self._seen.read()
        days = {hour // _SECONDS_PER_DAY for hour in hours}
        if seen_df is None:
            return None
        return seen_df.filter(
            F.col("day").isin(days) & F.col("hour").isin(list(hours))
        ).drop("day")

    def _counts_with(self, incoming: ScratchTable) -> DataFrame:
        seen_df = self.seen_in(incoming.measures["hours"])
        counts_df = self._counts.read()
        is_new = F.col("is_new")
        patches = incoming.rows.withColumn("is_new", lit(True))
        if seen_df is not None:
            previous_df = _filter_matching_rows(seen_df, incoming, ["hour", "key"])
            patches = (
                patches.unionByName(previous_df.withColumn("is_new", lit(False)))
                .groupBy(incoming.rows.columns)
                .agg(every(is_new).alias("is_new"))
            )
        new_code = when(is_new, F.col("code"))
        increments_df = patches.groupBy(
            timestamp_seconds("hour").alias("hour_start"), "key"
        ).agg(
            *(
                count_if(new_code == code).alias(name)
                for name, code in _CHANGE_TYPE_BY_METRIC.items()
            ),
            every(is_new).cast("bigint").alias("keys_touched"),
        )
        combined_df = (
            increments_df
            if counts_df is None
            else counts_df.unionByName(increments_df.drop("key"))
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in (*_CHANGE_TYPE_BY_METRIC, "keys_touched")
        ]
        return combined_df.groupBy("hour_start").agg(*sum_exprs)


def _fact_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64(FACT), lit(num_partitions))


def _filter_matching_rows(
    stored_df: DataFrame, incoming: ScratchTable, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join stored rows to the batch on `join_keys`, without shuffling them if it is small."""
    keys_df = incoming.rows.select(get_columns(join_keys)).distinct()
    return size_aware_lookup(stored_df, keys_df, join_keys, "left_semi")
