"""A state table that retains deleted keys as tombstones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, when

from snapwake.changes import DELETE, INSERT, has_change_type, get_latest_image
from snapwake.functions.columns import get_columns, pack_struct, unpack_struct
from snapwake.operators.series import RUN, ExtractSeries
from snapwake.plans.following import IncrementalTable
from snapwake.sources.tables import PublishedTable

_LIFECYCLE_COLUMNS = ("first_seen", "last_seen", "deleted_on", "comebacks")


class TombstoneState(IncrementalTable):
    """Stores one row for every key seen in any run, with its last known values."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(PublishedTable(spark, path))

    def read(self) -> DataFrame | None:
        """Return each key with `first_seen`, `last_seen`, `is_deleted`, `deleted_on` (the first run
        without it), `comebacks` (the number of reinserts after a delete) and its values.
        """
        return self._table.read()

    def _advance(
        self, series: ExtractSeries, last_run: date | None, notes: dict
    ) -> None:
        keys, run = series.layout.keys, col(RUN)
        lifecycle_df = (
            series.classified()
            .groupBy(*get_columns(keys))
            .agg(
                F.min(run).alias("first_seen"),
                F.max(when(~has_change_type(DELETE), run)).alias("last_seen"),
                max_by(when(has_change_type(DELETE), run), run).alias("deleted_on"),
                (count_if(has_change_type(INSERT)) - 1).alias("comebacks"),
                max_by(get_latest_image(), run).alias("image"),
            )
        )
        if last_run:
            lifecycle_df = self._continued(lifecycle_df, series)
        state_df = lifecycle_df.select(
            *get_columns(keys),
            "first_seen",
            "last_seen",
            col("deleted_on").isNotNull().alias("is_deleted"),
            "deleted_on",
            "comebacks",
            *unpack_struct("image", series.layout.values),
        )
        self._table.publish(state_df, notes)

    def _continued(self, lifecycle_df: DataFrame, series: ExtractSeries) -> DataFrame:
        """Merge each key's lifecycle in `series` with its stored lifecycle."""
        keys = series.layout.keys
        first_run = lit(series.runs[0])
        lifecycle = pack_struct([*_LIFECYCLE_COLUMNS, "image"])
        stored_df = self.read().withColumn("image", pack_struct(series.layout.values))
        joined_df = stored_df.select(
            *get_columns(keys), lifecycle.alias("before")
        ).join(
            lifecycle_df.select(*get_columns(keys), lifecycle.alias("since")),
            list(keys),
            "full",
        )
        stored, incoming = col("before"), col("since")
        had_gap = stored["deleted_on"].isNotNull() | (
            incoming["first_seen"] > first_run
        )
        reinsert_count = (
            stored["comebacks"] + incoming["comebacks"] + had_gap.cast("bigint")
        )
        updated = incoming.withField("first_seen", stored["first_seen"])
        tombstone = stored.withField(
            "deleted_on", coalesce(stored["deleted_on"], first_run)
        )
        merged = (
            when(stored.isNull(), incoming)
            .when(incoming.isNull(), tombstone)
            .otherwise(updated.withField("comebacks", reinsert_count))
        )
        return joined_df.select(
            *get_columns(keys), *unpack_struct(merged, [*_LIFECYCLE_COLUMNS, "image"])
        )
