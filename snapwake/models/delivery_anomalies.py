"""Detect extracts that are anomalous compared with their sender's baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count_if,
    every,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    median,
    sqrt,
    struct,
    try_divide,
    try_subtract,
    try_sum,
    when,
)

from snapwake.changes import (
    CHANGE_TYPE_NAMES,
    DELETE,
    INSERT,
    NEW,
    OLD,
    UNCHANGED,
    UPDATE,
    has_change_type,
)
from snapwake.functions.columns import get_columns
from snapwake.functions.times import hours_after
from snapwake.operators.series import RUN, ExtractSeries, run_order_window, run_dates
from snapwake.sources.scratch import materialize

DEFAULT_THRESHOLD = 4.0

_CLASSES = (INSERT, UPDATE, DELETE, UNCHANGED)

# Prior weight, in keys, used to shrink a sender's baseline rate towards the global rate.
_PRIOR_KEYS = 50
# Variance floors: a baseline rate's minimum distance from 0 and 1, and the minimum standard
# deviation of arrival times.
_MIN_SHARE = 0.01
_MIN_STDDEV_HOURS = 3.0
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def score_deliveries(
    series: ExtractSeries,
    raw_df: DataFrame,
    deliveries_df: DataFrame,
    sender_columns: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score each sender's daily extracts after its first, including those that never arrived.

    `raw_df` holds all loaded rows, including those without a key. `deliveries_df` is the file log,
    with the sender, `extract_date`, `received_at` and `declared_rows`; a day is included if either
    table has it. Returns the counts per change type, `repeated_rows`, `missing_rows`, the last
    file's `arrival_hour`, and a `score` in standard deviations. `reason` names the most anomalous
    metric: excess 'deletes', 'inserts', 'updates' or 'repeats', 'missing_rows', or 'late_arrival'.
    `is_abnormal` is true if the score is at least `threshold`.

    Missing rows were expected but neither loaded nor counted as deletes. The expected count is the
    declared count, or the sender's median on a day with no rows and no declared count. The second
    of two consecutive missed deliveries is therefore flagged like the first.

    Baselines and their variability are estimated with medians, which are robust to the bad exports
    themselves. A sender with few keys is mostly compared with the global baseline. Reinserted keys
    (`returned`) and updates that undo the previous one (`reverted`) do not count against an
    extract, since they correct a bad one.
    """
    stats_df = _compute_delivery_stats(series, raw_df, deliveries_df, sender_columns)
    extracts_df = materialize(stats_df, "delivery-mix").rows
    inserted, updated, deleted, unchanged = (
        col(CHANGE_TYPE_NAMES[kind]) for kind in _CLASSES
    )
    key_count = inserted + updated + unchanged
    duplicates = col("repeated_rows")
    missing = col("missing_rows")
    rate_terms = {
        "deletes": (deleted, deleted + updated + unchanged),
        "inserts": (inserted - col("returned"), key_count),
        "updates": (updated - col("reverted"), updated + unchanged),
        "repeats": (duplicates, key_count + duplicates),
        "missing_rows": (missing, key_count + missing),
    }
    # Exclude empty days from the baseline rates, so that they cannot bias them even when frequent.
    metrics = {
        name: when(key_count > 0, try_divide(*terms))
        for name, terms in rate_terms.items()
    }
    global_rates = extracts_df.agg(
        *(avg(rate).alias(name) for name, rate in metrics.items())
    ).first()

    # A sender has one row per run, so its window partition is small regardless of its key count.
    sender_window = Window.partitionBy(*get_columns(sender_columns))
    metrics["late_arrival"] = col("arrival_hour")
    medians = {
        f"_typical_{name}": median(value).over(sender_window)
        for name, value in metrics.items()
    }
    baselines = dict(zip(metrics, map(col, medians)))

    def robust_stddev(name: str) -> Column:
        return (
            median(F.abs(metrics[name] - baselines[name])).over(sender_window)
            * _MAD_TO_SIGMA
        )

    scores = {}
    for name, (count, total) in rate_terms.items():
        sample_size = F.sum(total).over(sender_window)
        prior = global_rates[name] or 0.0
        weighted_sum = (
            coalesce(baselines[name], lit(prior)) * sample_size + prior * _PRIOR_KEYS
        )
        scores[name] = _excess_z_score(
            count,
            total,
            weighted_sum / (sample_size + _PRIOR_KEYS),
            robust_stddev(name),
        )
    delay = col("arrival_hour") - baselines["late_arrival"]
    scores["late_arrival"] = delay / greatest(
        robust_stddev("late_arrival"), lit(_MIN_STDDEV_HOURS)
    )

    score_structs = [
        struct(greatest(score, lit(0.0)).alias("score"), lit(name).alias("reason"))
        for name, score in scores.items()
    ]
    score = bround("_worst.score", 3)
    scored_df = extracts_df.withColumns(medians).withColumn(
        "_worst", greatest(*score_structs)
    )
    return scored_df.select(
        *get_columns(extracts_df.columns),
        score.alias("score"),
        when(score > 0, col("_worst.reason")).alias("reason"),
        (score >= threshold).alias("is_abnormal"),
    )


def _compute_delivery_stats(
    series: ExtractSeries,
    raw_df: DataFrame,
    deliveries_df: DataFrame,
    sender_columns: Sequence[str],
) -> DataFrame:
    """Compute daily statistics per sender, excluding its first day, when every row is new."""
    extract_keys = [*sender_columns, RUN]
    sender_window = Window.partitionBy(*get_columns(sender_columns))
    declared = col("declared_rows")
    loaded = col("loaded")
    log_stats_df = deliveries_df.groupBy(*get_columns(extract_keys)).agg(
        F.max(hours_after(col("received_at"), col(RUN))).alias("arrival_hour"),
        when(every(declared.isNotNull()), try_sum(declared)).alias("declared_rows"),
    )
    row_counts_df = raw_df.groupBy(*get_columns(extract_keys)).agg(
        F.count("*").alias("loaded")
    )
    received_df = materialize(
        row_counts_df.join(log_stats_df, extract_keys, "full"), "deliveries"
    ).rows

    days = lit(list(run_dates(received_df))).cast("array<date>")
    first_days_df = received_df.groupBy(*get_columns(sender_columns)).agg(
        F.min(RUN).alias("_first_day")
    )
    date_spine_df = first_days_df.withColumn(RUN, explode(days)).filter(
        col(RUN) >= col("_first_day")
    )
    change_counts_df = _count_change_types(series, extract_keys)
    count_columns = change_counts_df.drop(*extract_keys, "keyed_rows").columns
    joined_df = date_spine_df.join(received_df, extract_keys, "left").join(
        change_counts_df, extract_keys, "left"
    )
    joined_df = joined_df.fillna(0, [*count_columns, "keyed_rows", "loaded"])

    median_row_count = (
        median(when(loaded > 0, loaded)).over(sender_window).cast("bigint")
    )
    expected = coalesce(declared, when(loaded == 0, median_row_count), loaded)
    key_count = col("inserted") + col("updated") + col("unchanged")
    is_first_load = col(RUN) == F.min(when(key_count > 0, col(RUN))).over(sender_window)
    metrics = {
        "returned": when(is_first_load, col("inserted")).otherwise(col("returned")),
        "repeated_rows": col("keyed_rows") - key_count,
        "missing_rows": greatest(
            try_subtract(expected, loaded + col("deleted")), lit(0)
        ),
    }
    stats_df = joined_df.withColumns(metrics).filter(col(RUN) > col("_first_day"))
    return stats_df.select(
        *get_columns(extract_keys),
        *count_columns,
        "repeated_rows",
        "missing_rows",
        "arrival_hour",
    )


def _count_change_types(
    series: ExtractSeries, extract_keys: Sequence[str]
) -> DataFrame:
    """Count change types, corrections and `keyed_rows` (including duplicates) per extract."""
    type_counts = [
        count_if(has_change_type(kind)).alias(CHANGE_TYPE_NAMES[kind])
        for kind in _CLASSES
    ]
    previous_old_image = lag(OLD).over(run_order_window(series.layout.keys))
    corrections = {
        "returned": has_change_type(INSERT) & previous_old_image.isNotNull(),
        "reverted": has_change_type(UPDATE) & (previous_old_image == col(NEW)),
    }
    changes_df = series.tracked_only().classified().withColumns(corrections)
    counts_df = changes_df.groupBy(*get_columns(extract_keys)).agg(
        *type_counts, *(count_if(n).alias(n) for n in corrections)
    )
    keyed_counts_df = series.rows.groupBy(*get_columns(extract_keys)).agg(
        F.count("*").alias("keyed_rows")
    )
    return counts_df.join(keyed_counts_df, list(extract_keys), "left")


def _excess_z_score(
    count: Column, total: Column, baseline: Column, stddev: Column
) -> Column:
    """Return the z-score of `count / total` if it exceeds the `baseline` rate, otherwise null.

    Uses the square root of the binomial deviance, which stays reliable for small samples. If the
    sender's `stddev` exceeds binomial noise, the deviance is scaled down for overdispersion.
    """
    rate = try_divide(count, total)
    baseline = least(greatest(baseline, lit(_MIN_SHARE)), lit(1 - _MIN_SHARE))
    complement_term = coalesce((1 - rate) * log((1 - rate) / (1 - baseline)), lit(0.0))
    divergence = greatest(rate * log(rate / baseline) + complement_term, lit(0.0))
    dispersion = greatest(
        total * stddev * stddev / (baseline * (1 - baseline)), lit(1.0)
    )
    return when(rate > baseline, sqrt(2.0 * total * divergence / dispersion))
