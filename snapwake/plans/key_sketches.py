"""Estimate inserted and deleted key counts from per-run theta sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    theta_difference,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from snapwake.functions.hashing import build_hash_input
from snapwake.layout import HashMode
from snapwake.operators.series import NEXT_RUN, RUN, ExtractSeries, build_run_calendar
from snapwake.plans.following import IncrementalTable
from snapwake.sources.scratch import create_local_table
from snapwake.sources.tables import PartitionedTable

# Pre-merge a run's partial sketches in this many groups to avoid merging them all in one task.
_MERGE_GROUPS = 256


class KeySketches(IncrementalTable):
    """Stores one theta sketch of the keys in each run.

    With the default `precision` a sketch takes at most 4 MB, is exact up to about 260,000 keys,
    and beyond that has a standard error of 0.2% of the keys involved.
    """

    def __init__(self, spark: SparkSession, path: str, precision: int = 18):
        super().__init__(PartitionedTable(spark, path, [RUN]))
        self._precision = precision

    def turnover(self) -> DataFrame:
        """Return `keys_estimate`, `inserted_estimate` and `deleted_estimate` per run.

        Reads only the sketches, not the keys.
        """
        sketches_df = self._table.read()
        runs = sorted(map(date.fromisoformat, self._table.partitions()))
        previous_df = sketches_df.join(
            build_run_calendar(sketches_df.sparkSession, runs), RUN
        ).select(col(NEXT_RUN).alias(RUN), col("sketch").alias("previous"))
        key_count = _estimate_cardinality(col("sketch"))
        insert_count = _estimate_cardinality(theta_difference("sketch", "previous"))
        delete_count = _estimate_cardinality(theta_difference("previous", "sketch"))
        return sketches_df.join(previous_df, RUN, "left").select(
            RUN,
            key_count.alias("keys_estimate"),
            coalesce(insert_count, key_count).alias("inserted_estimate"),
            coalesce(delete_count, lit(0)).alias("deleted_estimate"),
        )

    def _advance(
        self, series: ExtractSeries, last_run: date | None, notes: dict
    ) -> None:
        key = build_hash_input(series.rows, series.layout.keys, HashMode.FRAMED)
        # A null key is not counted, but ensures that a run with no keys gets an empty sketch.
        runs_df = create_local_table(
            series.rows.sparkSession, [(run,) for run in series.runs], f"{RUN} date"
        )
        keys_df = series.rows.select(RUN, key.alias("key")).unionByName(
            runs_df, allowMissingColumns=True
        )
        sketches_df = (
            keys_df.withColumn("part", spark_partition_id() % _MERGE_GROUPS)
            .groupBy(RUN, "part")
            .agg(theta_sketch_agg("key", self._precision).alias("sketch"))
            .groupBy(RUN)
            .agg(theta_union_agg("sketch", self._precision).alias("sketch"))
        )
        self._table.replace(sketches_df, notes=notes)


def _estimate_cardinality(sketch: Column) -> Column:
    return theta_sketch_estimate(sketch).cast("bigint")
