"""Stateless diffs between two snapshots."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lower, regexp_replace

from snapwake.booktrade.tables import (
    CATALOG_LAYOUT,
    EDITION_CONTENT_LAYOUT,
    OFFERS_LAYOUT,
    load_book_pairs,
    load_catalogs,
    load_table,
    normalize_isbn,
)
from snapwake.changes import CHANGE_TYPE, REPORTED_CHANGE_TYPES, has_change_type
from snapwake.functions import equality
from snapwake.functions.hashing import with_hashes
from snapwake.functions.text import collapse_spaces, strip_leading_zeros, unicode_nfc
from snapwake.layout import KEY_HASH, NONKEY_HASH, Layout
from snapwake.operators import diff
from snapwake.operators.cells import changed_cells, mark_cosmetic
from snapwake.operators.keys import all_not_null, pair_unambiguous_rows
from snapwake.operators.series import get_first_and_last_extracts

EDITION_RULES = {
    "list_price": equality.exactly,
    "page_count": equality.exactly,
    "weight_kg": equality.within_tolerance(0.000001),
    "in_print": equality.exactly,
    "subjects": equality.in_any_order,
    "trim_size": equality.exactly,
}
NORMAL_FORM_RULES = {
    "publisher": equality.after(lambda name: collapse_spaces(lower(unicode_nfc(name)))),
    "price": equality.after(lambda price: regexp_replace(price, r"\A\$", "")),
    "qty_in_stock": equality.after(strip_leading_zeros),
}


def row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each offer row's key and tracked columns in the format used by stored state."""
    hashed_df = with_hashes(
        load_table(spark, data_dir, "offer_extracts"), OFFERS_LAYOUT
    )
    return hashed_df.select("load_seq", KEY_HASH, NONKEY_HASH)


def framed_row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash all columns of the new catalog, using framing to avoid concatenation collisions."""
    return with_hashes(
        load_table(spark, data_dir, "catalog_new"),
        replace(CATALOG_LAYOUT.framed(), ignored=()),
    )


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change type and the old and new values for every book in either catalog."""
    return diff.build_change_feed(*load_catalogs(spark, data_dir), CATALOG_LAYOUT)


def inserted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books that exist only in the new catalog."""
    return diff.inserted_rows(*load_catalogs(spark, data_dir), CATALOG_LAYOUT)


def updated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new values of books whose publisher, price or quantity changed."""
    return diff.updated_rows(*load_catalogs(spark, data_dir), CATALOG_LAYOUT)


def deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known values of books that exist only in the old catalog."""
    return diff.deleted_rows(*load_catalogs(spark, data_dir), CATALOG_LAYOUT)


def unchanged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old values of books whose tracked columns are unchanged."""
    return diff.unchanged_rows(*load_catalogs(spark, data_dir), CATALOG_LAYOUT)


def next_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog snapshot a run would store. Unchanged books keep their old titles."""
    return diff.build_next_snapshot(*load_catalogs(spark, data_dir), CATALOG_LAYOUT)


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts per change type in a dry run that shuffles only keys and hashes."""
    return diff.count_changes(*load_catalogs(spark, data_dir), CATALOG_LAYOUT)


def wide_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed editions, including full blurbs, without shuffling unchanged rows."""
    snapshots = get_first_and_last_extracts(
        load_table(spark, data_dir, "edition_extracts")
    )
    return diff.diff_by_hash(*snapshots, EDITION_CONTENT_LAYOUT)


def publisher_change_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog changes per publisher and in total."""
    return diff.count_changes_by(
        *load_catalogs(spark, data_dir), CATALOG_LAYOUT, "publisher"
    )


def keyless_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalogs as multisets of full rows, without relying on a key."""
    return diff.multiset_diff(*load_catalogs(spark, data_dir), CATALOG_LAYOUT.columns)


def key_only_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books each seller listed or delisted between the first and last extracts."""
    key_columns = ["seller_id", "isbn_10"]
    snapshots = get_first_and_last_extracts(
        load_table(spark, data_dir, "offer_extracts")
    )
    return diff.membership_diff(
        *(df.filter(all_not_null(key_columns)) for df in snapshots), key_columns
    )


def typed_nested_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff editions by column, ignoring array order and weight differences within tolerance."""
    layout = Layout(["edition_id", *EDITION_RULES], keys=["edition_id"])
    snapshots = get_first_and_last_extracts(
        load_table(spark, data_dir, "edition_extracts")
    )
    classified_df = diff.classify_by_rules(
        diff.pair_rows(*snapshots, layout, unique=True), EDITION_RULES
    )
    return classified_df.filter(has_change_type(*REPORTED_CHANGE_TYPES)).select(
        coalesce("new.edition_id", "old.edition_id").alias("edition_id"),
        CHANGE_TYPE,
        array_join("changed_columns", ",").alias("changed_columns"),
    )


def normalized_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalogs on normalized values. Change type C marks formatting-only changes."""
    layout = Layout(
        ["norm_key", *CATALOG_LAYOUT.columns],
        keys=["norm_key"],
        ignored=CATALOG_LAYOUT.ignored,
    )
    normalized_key = normalize_isbn(col("isbn_10"))
    catalogs = (
        df.withColumn("norm_key", normalized_key)
        for df in load_catalogs(spark, data_dir)
    )
    return mark_cosmetic(
        pair_unambiguous_rows(*catalogs, layout), NORMAL_FORM_RULES
    ).select(
        "norm_key",
        CHANGE_TYPE,
        col("old.isbn_10").alias("old_isbn"),
        col("new.isbn_10").alias("new_isbn"),
    )


def cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cell-level audit trail of the differences between the catalogs."""
    return changed_cells(load_book_pairs(spark, data_dir), CATALOG_LAYOUT)
