"""Streaming jobs. Each processes all available input and resumes if given the same `work_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from snapwake.booktrade.tables import (
    CATALOG_PATCH_FORMAT,
    OFFERS_LAYOUT,
    SCHEMAS,
    job_folder,
    load_table,
    table_path,
)
from snapwake.changes import CHANGE_TYPE, DELETE, has_change_type
from snapwake.operators.series import RUN
from snapwake.streaming.extracts import ExtractStream, LandingZone
from snapwake.streaming.job import read_parquet_stream
from snapwake.streaming.patches import HourlyPatchCounts, PatchClassifier, PatchUpsert


def stream_extract_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land the daily offers, process each day once it is complete, and return the change log."""
    folder = job_folder(spark, work_dir)
    landing_zone = LandingZone(
        spark, f"{folder}/landing", SCHEMAS["offer_extracts"], "load_seq"
    )
    landing_zone.deliver(load_table(spark, data_dir, "offer_extracts"))
    job = ExtractStream(landing_zone, folder, OFFERS_LAYOUT)
    job.drain()
    return job.state.log.read().select(
        RUN,
        *OFFERS_LAYOUT.keys,
        CHANGE_TYPE,
        col("previous_price").alias("old_price"),
        when(~has_change_type(DELETE), col("price")).alias("new_price"),
        col("previous_qty_in_stock").alias("old_qty"),
        when(~has_change_type(DELETE), col("qty_in_stock")).alias("new_qty"),
    )


def stream_patch_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each book's latest patch, keeping deletes as tombstones, and return the table."""
    job = PatchUpsert(
        _read_patch_stream(spark, data_dir),
        job_folder(spark, work_dir),
        CATALOG_PATCH_FORMAT,
    )
    job.drain()
    return job.read()


def stream_patch_classify(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify each patch by the effect it would have on the old catalog."""
    snapshot = load_table(spark, data_dir, "catalog_old")
    folder = job_folder(spark, work_dir)
    job = PatchClassifier(
        _read_patch_stream(spark, data_dir), folder, CATALOG_PATCH_FORMAT, snapshot
    )
    job.drain()
    return job.read()


def stream_hourly_change_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count patches and distinct affected books per hourly event-time window."""
    job = HourlyPatchCounts(
        _read_patch_stream(spark, data_dir),
        job_folder(spark, work_dir),
        CATALOG_PATCH_FORMAT,
    )
    job.drain()
    return job.read()


def _read_patch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table_name = "catalog_patches"
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )
