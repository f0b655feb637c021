"""Previews, approximations and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapwake.booktrade.tables import (
    CATALOG_LAYOUT,
    SELLER_KEY_COLUMNS,
    load_catalogs,
    job_folder,
    load_table,
    load_offer_series,
)
from snapwake.functions.text import dollars_as_cents
from snapwake.models.change_forecast import fit_forecast, forecast
from snapwake.models.delivery_anomalies import score_deliveries
from snapwake.operators.diff import estimate_changes
from snapwake.operators.history import compute_delta_quantiles
from snapwake.plans.key_sketches import KeySketches

PRICE_MOVE_PERCENTILES = (1, 25, 50, 75, 99)


def sampled_change_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate catalog change counts from a deterministic 1/16 sample of the keys."""
    return estimate_changes(*load_catalogs(spark, data_dir), CATALOG_LAYOUT)


def approx_key_turnover(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store daily sketches of the offer keys and estimate how many keys were added and removed."""
    sketches = KeySketches(spark, f"{job_folder(spark, work_dir)}/sketches")
    sketches.catch_up(load_offer_series(spark, data_dir))
    return sketches.turnover()


def approx_price_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of daily price changes in cents to help detect bulk repricing."""
    prices = load_offer_series(spark, data_dir).keeping(["price"])
    quantiles_df = compute_delta_quantiles(
        prices, lambda offer: dollars_as_cents(offer["price"]), PRICE_MOVE_PERCENTILES
    )
    return quantiles_df.withColumnRenamed("move", "move_cents")


def offer_change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier days and return predicted and actual offer changes for the last day."""
    offers = load_offer_series(spark, data_dir)
    model = fit_forecast(offers.only(offers.runs[:-1]))
    return forecast(offers, model, runs_back=1)


def abnormal_delivery_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily delivery for anomalies against its seller's baseline, with a reason."""
    extracts_df = load_table(spark, data_dir, "offer_extracts")
    deliveries_df = load_table(spark, data_dir, "offer_deliveries")
    return score_deliveries(
        load_offer_series(spark, data_dir),
        extracts_df,
        deliveries_df,
        SELLER_KEY_COLUMNS,
    )
