"""Jobs covering edge cases: legacy state, schema changes, invalid keys and missing files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snapwake.booktrade.intake import HEADER_NAMES
from snapwake.booktrade.tables import (
    CATALOG_LAYOUT,
    LEGACY_CATALOG_LAYOUT,
    OFFERS_LAYOUT,
    SELLER_KEY_COLUMNS,
    load_book_pairs,
    load_catalogs,
    build_feed,
    job_folder,
    load_table,
    load_offer_series,
)
from snapwake.changes import (
    CHANGE_TYPE,
    CHANGE_TYPE_NAMES,
    HELD,
    NEW,
    OLD,
    REPORTED_CHANGE_TYPES,
    UNCHANGED,
    has_change_type,
)
from snapwake.config import CsvFormat, DuplicateKeys, Feed, MalformedRecords
from snapwake.errors import DuplicateKeyError
from snapwake.layout import STORED_KEY_HASH, STORED_NONKEY_HASH, Layout
from snapwake.operators.keys import (
    REASON,
    find_duplicate_keys,
    validate_keys,
    select_side,
    pair_unambiguous_rows,
)
from snapwake.operators.outcome import DeleteScope
from snapwake.operators.series import get_first_and_last_extracts, in_runs
from snapwake.plans.capture import Capture
from snapwake.plans.delete_guard import GuardedState
from snapwake.plans.maintenance import deduplicate_state
from snapwake.plans.quarantine import run_with_quarantine
from snapwake.plans.rollback import roll_back
from snapwake.sources.csv_files import as_csv_values, text_schema
from snapwake.sources.file_store import FileStore
from snapwake.sources.raw_lines import write_files
from snapwake.sources.scratch import create_local_table, materialize
from snapwake.sources.stored_format import configured_columns
from snapwake.sources.tables import PublishedTable

_VALID_ISBN_PATTERN = r"\A[0-9]{9}[0-9X]\z"


def build_exact_comparison_feed(
    folder: str, name: str, layout: Layout, **options
) -> Feed:
    """Build a feed that assumes unique keys and compares rows column by column."""
    duplicate_key_policy = DuplicateKeys.TRUST_UNIQUE
    return build_feed(
        folder, name, layout.framed(), duplicate_keys=duplicate_key_policy, **options
    )


def stored_state_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume from the legacy state, using the legacy layout and the stored hashes.

    Returns the change file records from running the old catalog against that state.
    """
    feed = build_feed(
        job_folder(spark, work_dir),
        "catalog",
        LEGACY_CATALOG_LAYOUT,
        trust_stored_hashes=True,
    )
    store = FileStore(
        spark, feed, inherited_state=load_table(spark, data_dir, "legacy_state")
    )
    Capture(spark, feed, store).run(
        as_csv_values(load_table(spark, data_dir, "catalog_old"))
    )
    return store.change_files().read()


def role_change_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume from the legacy state with the current column roles, which forces a rehash.

    Returns the change file records from running the new catalog against that state.
    """
    feed = build_feed(job_folder(spark, work_dir), "catalog", CATALOG_LAYOUT)
    store = FileStore(
        spark, feed, as_csv_values(load_table(spark, data_dir, "legacy_state"))
    )
    Capture(spark, feed, store).run(
        as_csv_values(load_table(spark, data_dir, "catalog_new"))
    )
    return store.change_files().read()


def hash_mode_migration_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run both catalogs with undelimited hashes, then rerun the new one with framed hashes.
    Returns the resulting state, whose updates are those that the undelimited hashes missed.
    """
    folder = job_folder(spark, work_dir)
    unique_pairs = pair_unambiguous_rows(
        *map(as_csv_values, load_catalogs(spark, data_dir)), CATALOG_LAYOUT
    )
    books = materialize(unique_pairs, "books").rows
    unframed_feed = build_feed(
        folder, "catalog", CATALOG_LAYOUT, duplicate_keys=DuplicateKeys.TRUST_UNIQUE
    )
    for side in (OLD, NEW):
        Capture(spark, unframed_feed).run(select_side(books, side))
    framed_capture = Capture(
        spark, build_exact_comparison_feed(folder, "catalog", CATALOG_LAYOUT)
    )
    framed_capture.run(select_side(books, NEW))
    return framed_capture.store.read_outcome().select(
        *configured_columns(CATALOG_LAYOUT),
        CHANGE_TYPE,
        STORED_KEY_HASH,
        STORED_NONKEY_HASH,
    )


def added_column_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Seed the old catalog without `qty_in_stock`, then run the new one with it but without
    `author`. Returns every book with a unique ISBN; adding the column alone causes no updates.
    """
    folder = job_folder(spark, work_dir)
    unique_pairs = pair_unambiguous_rows(
        *load_catalogs(spark, data_dir), CATALOG_LAYOUT, copies_count_once=False
    )
    books = materialize(unique_pairs, "books").rows
    old_capture = Capture(
        spark,
        build_exact_comparison_feed(
            folder, "catalog", CATALOG_LAYOUT.without(["qty_in_stock"])
        ),
    )
    old_capture.seed(select_side(books, OLD))
    new_capture = Capture(
        spark,
        build_exact_comparison_feed(
            folder, "catalog", CATALOG_LAYOUT.without(["author"])
        ),
    )
    new_capture.run(select_side(books, NEW))
    return new_capture.outcome().select(
        "isbn_10", CHANGE_TYPE, *new_capture.feed.layout.values
    )


def duplicate_key_gate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the new catalog on a feed that rejects duplicate ISBNs and return any offending keys."""
    folder = job_folder(spark, work_dir)
    feed = build_feed(
        folder, "catalog", CATALOG_LAYOUT, duplicate_keys=DuplicateKeys.REFUSE
    )
    capture = Capture(spark, feed)
    old_df, new_df = load_catalogs(spark, data_dir)
    capture.seed(old_df)
    try:
        capture.run(new_df)
    except DuplicateKeyError as error:
        return error.report
    return find_duplicate_keys(old_df, new_df, CATALOG_LAYOUT).filter(lit(False))


def quarantine_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the new catalog, quarantining missing, malformed or duplicate ISBNs. Returns the changes
    and the quarantined rows; `outcome` holds the change type or the quarantine reason.
    """
    folder = job_folder(spark, work_dir)
    capture = Capture(
        spark, build_exact_comparison_feed(folder, "catalog", CATALOG_LAYOUT)
    )
    quarantine = PublishedTable(spark, f"{folder}/quarantine")
    old_df, new_df = load_catalogs(spark, data_dir)
    is_valid_isbn = col("isbn_10").rlike(_VALID_ISBN_PATTERN)

    capture.seed(
        validate_keys(old_df, CATALOG_LAYOUT.keys, is_valid_isbn).filter(
            col(REASON).isNull()
        )
    )
    run_with_quarantine(capture, new_df, is_valid_isbn, quarantine)
    quarantined_df = quarantine.read().select(
        col(REASON).alias("outcome"), *CATALOG_LAYOUT.columns
    )
    return quarantined_df.union(
        capture.outcome().filter(has_change_type(*REPORTED_CHANGE_TYPES))
    )


def damaged_files_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the first and last day of the raw CSV files with headers as delivered, quarantining
    malformed records. Returns the last day's changes and, as H, the missing books that are held
    because their ISBN appears in a malformed line."""
    folder = job_folder(spark, work_dir)
    layout = Layout(HEADER_NAMES, keys=["ISBN-10"], ignored=["Title", "Author"])
    csv_format = CsvFormat(line_separator="\n", malformed=MalformedRecords.QUARANTINE)
    capture = Capture(spark, build_feed(folder, "raw catalog", layout, csv=csv_format))
    empty_df = create_local_table(spark, [], text_schema(HEADER_NAMES))
    for lines in get_first_and_last_extracts(
        load_table(spark, data_dir, "catalog_lines").filter("has_header")
    ):
        landing_dir = f"{folder}/inbox/{uuid.uuid4().hex}"
        capture.run(empty_df if lines.isEmpty() else write_files(lines, landing_dir))
    return (
        capture.outcome()
        .filter(~has_change_type(UNCHANGED))
        .toDF(CHANGE_TYPE, *CATALOG_LAYOUT.columns)
    )


def partial_extract_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the new catalog into the old one as a partial extract. Returns the new state, with
    the `outcome` of each book: 'inserted', 'updated', 'unchanged' or 'kept'."""
    feed = build_exact_comparison_feed(
        job_folder(spark, work_dir), "catalog", CATALOG_LAYOUT, partial_extracts=True
    )
    capture = Capture(spark, feed)
    books = materialize(load_book_pairs(spark, data_dir), "books").rows
    capture.seed(select_side(books, OLD))
    capture.run(select_side(books, NEW))
    state = capture.outcome().select(
        *CATALOG_LAYOUT.columns, col(CHANGE_TYPE).alias("outcome")
    )
    return state.replace(CHANGE_TYPE_NAMES | {HELD: "kept"}, subset=["outcome"])


def scoped_delete_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the last day of offers, limiting deletes to sellers that delivered a file that day.

    Returns the changes and, as H, the missing offers that are held instead of deleted.
    """
    offers = load_offer_series(spark, data_dir)
    previous_run = offers.runs[-2:-1]
    last_run = offers.runs[-1:]
    sellers_in_scope = (
        load_table(spark, data_dir, "offer_deliveries")
        .filter(in_runs(last_run))
        .select(*SELLER_KEY_COLUMNS)
    )
    capture = Capture(
        spark,
        build_exact_comparison_feed(
            job_folder(spark, work_dir), "offers", OFFERS_LAYOUT
        ),
    )
    capture.seed(offers.only(previous_run).snapshots())
    capture.run(offers.only(last_run).snapshots(), DeleteScope.only(sellers_in_scope))
    affected_df = capture.outcome().filter(~has_change_type(UNCHANGED))
    return affected_df.select(*OFFERS_LAYOUT.keys, CHANGE_TYPE, *OFFERS_LAYOUT.tracked)


def guarded_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reject any seller's extract that would delete over 30% of a baseline of ten or more offers.
    Returns the accept/reject decision for each seller and day."""
    guarded_state = GuardedState(spark, job_folder(spark, work_dir), SELLER_KEY_COLUMNS)
    guarded_state.catch_up(load_offer_series(spark, data_dir))
    return guarded_state.verdicts().withColumnRenamed(
        "baseline_rows", "baseline_offers"
    )


def state_rollback(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the last two days of offers, roll back the last, and return compensating changes."""
    offers = load_offer_series(spark, data_dir)
    capture = Capture(
        spark,
        build_exact_comparison_feed(
            job_folder(spark, work_dir), "offers", OFFERS_LAYOUT
        ),
    )
    for day in (offers.runs[-2:-1], offers.runs[-1:]):
        capture.run(offers.only(day).snapshots())
    rollback_df = roll_back(capture.feed, capture.store)
    return rollback_df.select(
        *OFFERS_LAYOUT.keys, col(CHANGE_TYPE).alias("undo_type"), *OFFERS_LAYOUT.tracked
    )


def state_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate and publish the legacy state, reporting any remaining key conflicts."""
    target = PublishedTable(spark, f"{job_folder(spark, work_dir)}/current")
    return deduplicate_state(load_table(spark, data_dir, "legacy_state"), target)
