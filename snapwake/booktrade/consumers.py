"""Downstream consumer jobs: change events, replica sync and patches from a second system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapwake.booktrade.safeguards import build_exact_comparison_feed
from snapwake.booktrade.tables import (
    CATALOG_LAYOUT,
    CATALOG_PATCH_FORMAT,
    load_book_pairs,
    load_catalogs,
    job_folder,
    load_table,
)
from snapwake.changes import NEW, OLD
from snapwake.operators.cells import three_way_merge
from snapwake.operators.keys import select_side, pair_unambiguous_rows
from snapwake.plans.capture import Capture
from snapwake.plans.maintenance import merge_patches, sync_replica, verify_replica
from snapwake.sources.csv_files import as_csv_values
from snapwake.sources.events import read_events, write_events
from snapwake.sources.scratch import materialize
from snapwake.sources.tables import PublishedTable


def change_events_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each catalog change as a JSON event, then read the events back and return them."""
    path = f"{job_folder(spark, work_dir)}/events"
    write_events(load_book_pairs(spark, data_dir), CATALOG_LAYOUT, path)
    return read_events(spark, path).withColumnRenamed("key", "isbn_10")


def replica_sync(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync a replica of the old catalog using only change files, then verify and return it."""
    job_dir = job_folder(spark, work_dir)
    extracts = map(as_csv_values, load_catalogs(spark, data_dir))
    pairs_df = materialize(
        pair_unambiguous_rows(*extracts, CATALOG_LAYOUT), "books"
    ).rows
    old_df = select_side(pairs_df, OLD)
    new_df = select_side(pairs_df, NEW)

    capture = Capture(
        spark, build_exact_comparison_feed(job_dir, "catalog", CATALOG_LAYOUT)
    )
    capture.seed(old_df)
    capture.run(new_df)

    replica = PublishedTable(spark, f"{job_dir}/replica")
    replica.publish(old_df)
    sync_replica(replica, capture.store.change_files(), CATALOG_LAYOUT)
    verify_replica(replica.read(), new_df, CATALOG_LAYOUT)
    return replica.read()


def patch_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply each book's latest patch to the old catalog; invalid patches go to `quarantine`."""
    job_dir = job_folder(spark, work_dir)
    merged_table = PublishedTable(spark, f"{job_dir}/merged")
    merge_patches(
        load_table(spark, data_dir, "catalog_old"),
        load_table(spark, data_dir, "catalog_patches"),
        CATALOG_PATCH_FORMAT,
        merged_table,
        PublishedTable(spark, f"{job_dir}/quarantine"),
    )
    return merged_table.read()


def three_way_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way merge the new catalog and patches per cell, using the old catalog as the base."""
    latest_patches_df = CATALOG_PATCH_FORMAT.winners(
        load_table(spark, data_dir, "catalog_patches")
    )
    upserts_df = latest_patches_df.filter(~CATALOG_PATCH_FORMAT.is_delete())
    return three_way_merge(load_book_pairs(spark, data_dir), upserts_df, CATALOG_LAYOUT)
