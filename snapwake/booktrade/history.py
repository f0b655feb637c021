"""Change history of seller offers across all daily extracts."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snapwake.booktrade.tables import (
    OFFERS_LAYOUT,
    SELLER_KEY_COLUMNS,
    job_folder,
    load_table,
    load_offer_series,
)
from snapwake.changes import CHANGE_TYPE
from snapwake.functions.text import dollars_as_cents, parse_unsigned_int
from snapwake.functions.times import utc_date
from snapwake.operators import history
from snapwake.operators.series import RUN, count_rows_per_run
from snapwake.operators.skew import size_aware_lookup
from snapwake.plans.change_log import ChangeLog, LoggedState
from snapwake.plans.running_totals import RunningTotals
from snapwake.plans.tombstones import TombstoneState
from snapwake.plans.versions import VersionHistory
from snapwake.sources.scratch import materialize, scratch_scope

AS_OF_DAYS_AFTER_FIRST_RUN = (2, 6, 9)
SIGNIFICANT_PERCENT = 5
TOP_N_OFFERS = 3


def run_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily control totals: input rows, offers per change type and updates per column."""
    row_counts = count_rows_per_run(load_table(spark, data_dir, "offer_extracts"))
    totals_df = history.compute_control_totals(
        load_offer_series(spark, data_dir, runs=row_counts), row_counts
    )
    return totals_df.withColumnRenamed("qty_in_stock_updates", "qty_updates")


def backfill_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill unprocessed days, logging each day's changes, and return the final state."""
    state = LoggedState(spark, job_folder(spark, work_dir), OFFERS_LAYOUT)
    state.catch_up(load_offer_series(spark, data_dir))
    return state.read()


def partitioned_change_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Log price and quantity changes partitioned by date and change type, then read them back."""
    offers = load_offer_series(spark, data_dir).tracked_only()
    change_log = ChangeLog(
        spark, f"{job_folder(spark, work_dir)}/changes", offers.layout
    )
    change_log.write(offers.changes(), offers.runs)
    return change_log.read().select(
        RUN, *OFFERS_LAYOUT.keys, CHANGE_TYPE, *OFFERS_LAYOUT.tracked
    )


def state_as_of(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the change log and use it to reconstruct the offers as of three past calendar dates."""
    offers = load_offer_series(spark, data_dir).keeping(
        [*OFFERS_LAYOUT.tracked, "seller_note"]
    )
    change_log = ChangeLog(
        spark, f"{job_folder(spark, work_dir)}/changes", offers.layout
    )
    change_log.write(offers.changes(), offers.runs)
    offsets = [timedelta(days) for days in AS_OF_DAYS_AFTER_FIRST_RUN]
    return change_log.state_as_of(
        [first_run + offset for first_run in offers.runs[:1] for offset in offsets]
    )


def version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and return the SCD Type 2 history, merging the last day in incrementally."""
    offers = load_offer_series(spark, data_dir).keeping(
        ["isbn_10", *OFFERS_LAYOUT.tracked]
    )
    versions = VersionHistory(spark, f"{job_folder(spark, work_dir)}/versions")
    versions.catch_up(offers.only(offers.runs[:-1]))
    versions.catch_up(offers)
    return versions.read()


def soft_delete_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish and return every offer ever seen, with tombstones for deleted offers."""
    state = TombstoneState(spark, f"{job_folder(spark, work_dir)}/state")
    state.catch_up(load_offer_series(spark, data_dir).tracked_only())
    return state.read()


def stock_value_maintenance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain each seller's offer count and stock value. Backfill earlier days,
    apply the last day to the stored totals, and return the totals for each day with changes.
    """
    offers = load_offer_series(spark, data_dir).tracked_only()
    totals = RunningTotals(
        spark, job_folder(spark, work_dir), SELLER_KEY_COLUMNS, _stock_value
    )
    with scratch_scope():
        changes_df = materialize(offers.changes(), "offer-changes").rows
        totals.apply(changes_df, offers.runs[:-1])
        totals.apply(changes_df, offers.runs)
    column_mapping = {
        "row_count": "offer_count",
        "delta": "value_delta",
        "total": "stock_value",
    }
    return totals.ledger().withColumnsRenamed(column_mapping)


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's net change for a consumer that has processed only the first day."""
    return history.compute_net_changes(load_offer_series(spark, data_dir))


def transient_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that were deleted and reinserted, or had an update reverted by the next one."""
    return history.find_reverted_changes(load_offer_series(spark, data_dir))


def top_changing_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's three most frequently updated offers."""
    return history.rank_most_updated_keys(
        load_offer_series(spark, data_dir), SELLER_KEY_COLUMNS, TOP_N_OFFERS
    )


def significant_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an offer's price whenever it differs from the last reported price by at least 5%."""
    prices = load_offer_series(spark, data_dir).keeping(["price"])
    changes_df = history.find_significant_changes(
        prices, dollars_as_cents(col("price")), SIGNIFICANT_PERCENT
    )
    return changes_df.withColumnsRenamed(
        {"amount": "price_cents", "previous_amount": "previous_cents"}
    )


def late_delivery_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that were misreported or missed because of late-arriving files."""
    offers = load_offer_series(spark, data_dir)
    join_keys = ["delivery_id", RUN]
    deliveries_df = load_table(spark, data_dir, "offer_deliveries").select(
        "delivery_id", "received_at"
    )
    late_deliveries_df = (
        offers.rows.select(join_keys)
        .distinct()
        .join(deliveries_df, "delivery_id")
        .filter(utc_date(col("received_at")) > col(RUN))
        .select(*join_keys, lit(True).alias("is_late"))
    )
    flagged_offers = replace(
        offers, rows=size_aware_lookup(offers.rows, late_deliveries_df, join_keys)
    )
    return history.find_restatements(flagged_offers, col("is_late"))


def _stock_value(offer: Column) -> Column:
    """Return price times quantity in dollars, or null if either cannot be parsed."""
    cents = dollars_as_cents(offer["price"]) * parse_unsigned_int(offer["qty_in_stock"])
    return cents.cast("decimal(19,0)") / 100
