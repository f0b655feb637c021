"""Audits for issues masked by hashing, ignored columns and unreliable source timestamps."""

from pyspark.sql import DataFrame, SparkSession

from snapwake.booktrade.tables import (
    CATALOG_LAYOUT,
    EDITION_CONTENT_LAYOUT,
    LEGACY_CATALOG_LAYOUT,
    OFFERS_LAYOUT,
    load_catalogs,
    load_table,
    load_offer_series,
)
from snapwake.operators import audits
from snapwake.operators.history import compute_column_activity
from snapwake.operators.series import get_first_and_last_extracts


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct offer keys that collide when `seller_id` and `sku` are concatenated."""
    return audits.find_key_collisions(
        load_table(spark, data_dir, "offer_extracts"), OFFERS_LAYOUT
    )


def missed_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog updates that go undetected when values are hashed without separators."""
    return audits.find_missed_updates(*load_catalogs(spark, data_dir), CATALOG_LAYOUT)


def ignored_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books classified as unchanged whose stored title or author is stale."""
    return audits.find_ignored_column_drift(
        *load_catalogs(spark, data_dir), CATALOG_LAYOUT
    )


def column_role_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offer updates that ignoring each column would remove, or tracking it would add."""
    return compute_column_activity(load_offer_series(spark, data_dir))


def state_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy state rows that were modified after their hashes were computed."""
    return audits.find_stale_hashes(
        load_table(spark, data_dir, "legacy_state"), LEGACY_CATALOG_LAYOUT
    )


def silent_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find editions whose content changed without `modified_at` advancing, or vice versa."""
    snapshots = get_first_and_last_extracts(
        load_table(spark, data_dir, "edition_extracts")
    )
    return audits.find_unreliable_timestamps(
        *snapshots, EDITION_CONTENT_LAYOUT, "modified_at"
    )
