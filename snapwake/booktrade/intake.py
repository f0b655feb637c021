"""Pre-run validation and profiling of raw files, configurations and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from snapwake.booktrade.tables import (
    CATALOG_LAYOUT,
    SELLER_KEY_COLUMNS,
    load_catalogs,
    job_folder,
    load_table,
    load_offer_series,
)
from snapwake.operators.config_checks import find_problems, resolve_columns
from snapwake.operators.history import compute_group_checksums
from snapwake.operators.profiles import (
    compare_profiles,
    profile_candidate_keys,
    reconcile_deliveries,
)
from snapwake.sources import raw_lines
from snapwake.sources.tables import PublishedTable

# Header names used in the source CSV files, in catalog column order.
HEADER_NAMES = ("ISBN-10", "Title", "Author", "Publisher", "Price", "Qty in Stock")


def csv_header_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse raw files with a header by column name. Report invalid files in `rejected_files`."""
    lines_df = load_table(spark, data_dir, "catalog_lines")
    rejected_table = PublishedTable(
        spark, f"{job_folder(spark, work_dir)}/rejected_files"
    )
    rejected_table.publish(raw_lines.rejected_files(lines_df, HEADER_NAMES))
    records_df = raw_lines.read_by_header(lines_df, HEADER_NAMES)
    return records_df.toDF("file_id", "line_no", *CATALOG_LAYOUT.columns)


def csv_positional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse headerless raw files, mapping fields to catalog columns by position."""
    return raw_lines.read_by_position(
        load_table(spark, data_dir, "catalog_lines"), CATALOG_LAYOUT.columns
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file's header against the expected names. Name lists are pipe-delimited."""
    checked_df = raw_lines.check_headers(
        load_table(spark, data_dir, "catalog_lines"), HEADER_NAMES
    )
    array_columns = ("missing_columns", "repeated_columns")
    return checked_df.withColumns(
        {name: array_join(name, "|") for name in array_columns}
    )


def csv_bad_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine and return raw lines that are blank, malformed or have the wrong field count."""
    quarantine_table = PublishedTable(
        spark, f"{job_folder(spark, work_dir)}/quarantine"
    )
    quarantine_table.publish(
        raw_lines.bad_lines(load_table(spark, data_dir, "catalog_lines"), HEADER_NAMES)
    )
    return quarantine_table.read()


def config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each registered configuration, or 'ok' if it has none."""
    return find_problems(load_table(spark, data_dir, "job_configs"))


def stored_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each configured column with its role and its name in the stored state."""
    return resolve_columns(load_table(spark, data_dir, "job_configs"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded and declared row counts for each offer delivery, and report days late."""
    offers_df = load_table(spark, data_dir, "offer_extracts")
    return reconcile_deliveries(
        offers_df, load_table(spark, data_dir, "offer_deliveries")
    )


def seller_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum each seller's daily extract and flag extracts that match the previous one."""
    checksums_df = compute_group_checksums(
        load_offer_series(spark, data_dir), SELLER_KEY_COLUMNS
    )
    return checksums_df.withColumnRenamed("row_count", "offer_count")


def extract_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare column profiles of the old and new catalogs to help detect broken exports."""
    return compare_profiles(*load_catalogs(spark, data_dir), CATALOG_LAYOUT.columns)


def key_candidate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each combination of four offer columns as a candidate key for a daily extract."""
    offers_df = load_table(spark, data_dir, "offer_extracts")
    return profile_candidate_keys(offers_df, ["seller_id", "sku", "isbn_10", "price"])
