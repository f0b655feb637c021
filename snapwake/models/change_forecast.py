"""Forecast which keys will change in the next run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, lead, log, log1p

from snapwake.changes import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    has_change_type,
)
from snapwake.functions.columns import get_columns
from snapwake.models.logistic import LogisticModel, fit_logistic
from snapwake.operators.series import ExtractSeries, run_order_window, in_runs

# Smoothing pseudo-counts, so that a key with a short history does not get an extreme update rate.
_PRIOR_UPDATES = 0.5
_PRIOR_UNCHANGED_RUNS = 4.0


def fit_forecast(series: ExtractSeries) -> LogisticModel:
    """Fit the model on every key and run of `series` except the last run, which has no label."""
    training_df = _build_key_history(series).filter(in_runs(series.runs[:-1]))
    return fit_logistic(training_df, _features(), col("changed"), _update_log_odds())


def forecast(
    series: ExtractSeries, model: LogisticModel, runs_back: int = 0
) -> DataFrame:
    """Predict the `probability` that each key in a run is updated or deleted in the next run.

    Scores the latest run, or the one `runs_back` before it; later data does not leak into the
    prediction. `changed` holds the actual outcome and is null for the latest run.
    """
    scored_run = series.runs[::-1][runs_back : runs_back + 1]
    probability = model.probability(_features(), _update_log_odds())
    history_df = _build_key_history(series).filter(in_runs(scored_run))
    return history_df.select(
        *get_columns(series.layout.keys), probability.alias("probability"), "changed"
    )


def _build_key_history(series: ExtractSeries) -> DataFrame:
    """Compute running change counts and the next-run `changed` label for each run's keys."""
    key_window = run_order_window(series.layout.keys)
    history_columns = {
        "updates": count_if(has_change_type(UPDATE)).over(key_window),
        "quiet_runs": count_if(has_change_type(UNCHANGED)).over(key_window),
        "gaps": count_if(has_change_type(DELETE)).over(key_window),
        "changed": lead(CHANGE_TYPE).over(key_window).isin(UPDATE, DELETE),
    }
    return (
        series.tracked_only()
        .classified()
        .withColumns(history_columns)
        .filter(~has_change_type(DELETE))
    )


def _update_log_odds() -> Column:
    return log(
        (col("updates") + _PRIOR_UPDATES) / (col("quiet_runs") + _PRIOR_UNCHANGED_RUNS)
    )


def _features() -> dict[str, Column]:
    return {
        "update_odds": _update_log_odds(),
        "update_rate": 1 / (1 + exp(-_update_log_odds())),
        "just_updated": has_change_type(UPDATE),
        "just_returned": has_change_type(INSERT) & (col("gaps") > 0),
        "gaps": log1p("gaps"),
    }
