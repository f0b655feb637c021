"""Change history analysis across the runs of an extract series.

All per-key computations reuse the single shuffle performed by the series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    concat,
    conv,
    count,
    count_if,
    desc,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
)

from snapwake.changes import (
    CHANGE_TYPE,
    CHANGE_TYPE_NAMES,
    DELETE,
    INSERT,
    NEW,
    OLD,
    UNCHANGED,
    UPDATE,
    classify_change,
    has_change_type,
)
from snapwake.functions.columns import (
    get_columns,
    pack_struct,
    select_struct_fields,
    unpack_struct,
)
from snapwake.functions.hashing import hash_columns
from snapwake.layout import HashMode
from snapwake.operators.series import (
    RUN,
    ExtractSeries,
    run_order_window,
    in_runs,
    transitions,
)
from snapwake.sources.scratch import create_local_table

# Change type for a key that is absent from both snapshots or has no net change.
NO_CHANGE = "none"

# Limits a percentile's rank error to 0.1% of the rows. All partial summaries for a run are merged
# in a single task, so accuracy should be no higher than necessary.
_QUANTILE_ACCURACY = 1_000


def compute_control_totals(
    series: ExtractSeries, input_rows: Mapping[date, int]
) -> DataFrame:
    """Return one row per run with the `input_rows` received, the count of each change type, the
    update count of each tracked column (`<column>_updates`), and the resulting `state_rows`.
    """
    old, new = col(OLD), col(NEW)
    conditions = {
        CHANGE_TYPE_NAMES[kind]: has_change_type(kind)
        for kind in (INSERT, UPDATE, DELETE, UNCHANGED)
    }
    for name in series.layout.tracked:
        conditions[f"{name}_updates"] = has_change_type(UPDATE) & ~old[name].eqNullSafe(
            new[name]
        )
    conditions["state_rows"] = new.isNotNull()
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    totals = series.tracked_only().classified().groupBy(RUN).agg(*count_exprs)
    schema = f"{RUN} date, input_rows bigint"
    input_counts = create_local_table(
        totals.sparkSession, list(input_rows.items()), schema
    )
    return input_counts.join(totals, RUN, "left").fillna(0)


def compute_column_activity(series: ExtractSeries) -> DataFrame:
    """Measure how tracking or ignoring each non-key column affects the update count.

    Returns `column_name`, `is_tracked`, `compared_rows` (rows present in two consecutive runs),
    `changed_rows` (those where the column differs) and `decisive_rows` (changed rows where no other
    tracked column differs). The last is how many updates toggling its tracking would remove or add.
    """
    layout = series.layout
    old = col(OLD)
    new = col(NEW)

    def build_column_stats(name: str) -> Column:
        is_changed = ~old[name].eqNullSafe(new[name])
        other_tracked = [other for other in layout.tracked if other != name]
        is_only_change = is_changed & (
            select_struct_fields(old, other_tracked)
            == select_struct_fields(new, other_tracked)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(name in layout.tracked).alias("is_tracked"),
            count("*").alias("compared_rows"),
            count_if(is_changed).alias("changed_rows"),
            count_if(is_only_change).alias("decisive_rows"),
        )

    matched = series.classified().filter(has_change_type(UPDATE, UNCHANGED))
    column_stats = matched.agg(
        array(*map(build_column_stats, layout.values)).alias("columns")
    )
    return column_stats.select(inline("columns"))


def compute_net_changes(series: ExtractSeries) -> DataFrame:
    """Aggregate all changes after the first run into one row per changed key.

    Returns `net_type` (I, U, D or 'none'), `change_count`, `last_change_date` and the final
    tracked values, which are null if the key was deleted.
    """
    later_changes = series.tracked_only().changes().filter(~in_runs(series.runs[:1]))
    net_changes = later_changes.groupBy(*get_columns(series.layout.keys)).agg(
        min_by(OLD, RUN).alias(OLD),
        max_by(NEW, RUN).alias(NEW),
        count("*").alias("change_count"),
        F.max(RUN).alias("last_change_date"),
    )
    old, new = col(OLD), col(NEW)
    net_type = when(old.eqNullSafe(new), NO_CHANGE).otherwise(
        classify_change(old, new, lit(True))
    )
    return net_changes.select(
        *get_columns(series.layout.keys),
        net_type.alias("net_type"),
        "change_count",
        "last_change_date",
        *unpack_struct(NEW, series.layout.tracked),
    )


def find_reverted_changes(series: ExtractSeries) -> DataFrame:
    """Find changes that were undone by the key's next change, with `changed_on` and `undone_on`.

    `kind` is 'reappeared' for a delete followed by an insert, and 'reverted' for an update that
    the next one reverses. `same_values` indicates whether the tracked values were restored.
    """
    window = run_order_window(series.layout.keys)
    consecutive_changes = (
        series.tracked_only()
        .changes()
        .select(
            *get_columns(series.layout.keys),
            col(RUN).alias("changed_on"),
            lead(RUN).over(window).alias("undone_on"),
            concat(CHANGE_TYPE, lead(CHANGE_TYPE).over(window)).alias("kind"),
            lead(NEW).over(window).eqNullSafe(col(OLD)).alias("same_values"),
        )
    )
    change_codes = col("kind")
    kind = when(change_codes == DELETE + INSERT, "reappeared").when(
        (change_codes == UPDATE + UPDATE) & col("same_values"), "reverted"
    )
    return consecutive_changes.withColumn("kind", kind).filter(col("kind").isNotNull())


def rank_most_updated_keys(
    series: ExtractSeries, group_keys: Sequence[str], top_n: int
) -> DataFrame:
    """Return the `top_n` most updated keys per group, breaking ties by ascending key.

    `group_keys` is a subset of the key columns. The result includes `place`, `update_count` and
    `runs_present`. Spark keeps only `top_n` rows per group in each task before the shuffle, so a
    large group is never sent in full to a single task.
    """
    other_keys = [name for name in series.layout.keys if name not in group_keys]
    counts = (
        series.tracked_only()
        .classified()
        .groupBy(*get_columns(series.layout.keys))
        .agg(
            count_if(has_change_type(UPDATE)).alias("update_count"),
            count(NEW).alias("runs_present"),
        )
        .filter(col("update_count") > 0)
    )
    window = Window.partitionBy(*get_columns(group_keys)).orderBy(
        desc("update_count"), *get_columns(other_keys)
    )
    ranked = counts.withColumn("place", row_number().over(window))
    return ranked.filter(col("place") <= top_n).select(
        *get_columns(group_keys),
        "place",
        *get_columns(other_keys),
        "update_count",
        "runs_present",
    )


def find_significant_changes(
    series: ExtractSeries, amount: Column, min_percent: int
) -> DataFrame:
    """Report a key's integer `amount` when it changes by at least `min_percent` since last reported.

    The first amount is always reported, and runs where it is null are skipped. Returns the key, the
    run, `amount` and `previous_amount`. Each report depends on the previous one, so a key's amounts
    are collected into an array, with at most one entry per run, and processed in order.
    """
    keys = get_columns(series.layout.keys)
    readings = series.snapshots().select(
        *keys, RUN, amount.cast("bigint").alias("amount")
    )
    readings_by_key = (
        readings.filter(col("amount").isNotNull())
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(RUN, "amount"))).alias("readings"))
    )

    def append_if_significant(reports: Column, reading: Column) -> Column:
        last_amount = try_element_at(reports, lit(-1))["amount"]
        delta = F.abs(reading["amount"] - last_amount)
        should_report = last_amount.isNull() | (
            (delta > 0) & (delta * 100 >= F.abs(last_amount) * min_percent)
        )
        report = reading.withField("previous_amount", last_amount)
        return when(should_report, array_append(reports, report)).otherwise(reports)

    empty_reports = array().cast(
        f"array<struct<{RUN}: date, amount: bigint, previous_amount: bigint>>"
    )
    return readings_by_key.select(
        *keys, inline(aggregate("readings", empty_reports, append_if_significant))
    )


def compute_delta_quantiles(
    series: ExtractSeries,
    get_amount: Callable[[Column], Column],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute approximate percentiles, per run, of an amount's change since the previous run.

    `get_amount` derives the amount from a row image. Null and zero deltas are excluded. Returns one
    row per run and `percentile`, with the exact `move_count`; `move` is always an observed delta.
    """
    deltas = series.classified().select(
        RUN, (get_amount(col(NEW)) - get_amount(col(OLD))).alias("move")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_by_run = (
        deltas.filter(col("move") != 0)
        .groupBy(RUN)
        .agg(
            lit(list(percentiles)).alias("percentile"),
            count("*").alias("move_count"),
            percentile_approx("move", probabilities, _QUANTILE_ACCURACY).alias("move"),
        )
    )
    exploded = quantiles_by_run.select(
        RUN, "move_count", inline(arrays_zip("percentile", "move"))
    )
    return exploded.select(RUN, "percentile", "move_count", "move")


def compute_group_checksums(
    series: ExtractSeries, group_keys: Sequence[str]
) -> DataFrame:
    """Compute a checksum per run and non-empty group; `group_keys` is a subset of the key columns.

    `checksum` is the sum of 32 bits of each row's hash modulo 2**63, so it is order-independent and
    partially aggregated before the shuffle. `same_as_previous` is true if it and `row_count` match
    the previous run, in which case the group's rows are almost certainly unchanged.
    """
    layout = series.layout
    snapshots = series.tracked_only().snapshots()
    hashed_columns = [
        name for name in layout.columns if name not in (*group_keys, *layout.ignored)
    ]
    row_hash = conv(
        substring(hash_columns(snapshots, hashed_columns, HashMode.FRAMED), 1, 8),
        16,
        10,
    )
    checksum = pmod(
        F.sum(row_hash.cast("decimal(28,0)")), lit(str(2**63)).cast("decimal(19,0)")
    )
    checksums = snapshots.groupBy(*get_columns(group_keys), RUN).agg(
        count("*").alias("row_count"), checksum.cast("bigint").alias("checksum")
    )
    present_groups = transitions(checksums, group_keys, series.runs).filter(
        col(NEW).isNotNull()
    )
    is_unchanged = col(NEW).eqNullSafe(col(OLD))
    return present_groups.select(
        *get_columns(group_keys),
        RUN,
        f"{NEW}.*",
        is_unchanged.alias("same_as_previous"),
    )


def find_restatements(series: ExtractSeries, is_late: Column) -> DataFrame:
    """Find where late-arriving rows alter the change history.

    Returns each run and key whose `reported_type` (excluding late rows) differs from its
    `restated_type` (including them). Either may be 'none'. Both histories are computed in one pass.
    """
    keys = series.layout.keys
    order = col(series.order_column)
    tracked_values = pack_struct(series.layout.tracked)
    flagged_series = replace(
        series.tracked_only(), rows=series.rows.withColumn("_late", is_late)
    )
    partitioned = flagged_series.thinned(apart=["_late"]).repartition(
        *get_columns(keys)
    )
    snapshots = partitioned.groupBy(*get_columns(keys), RUN).agg(
        max_by(tracked_values, when(~col("_late").eqNullSafe(True), order)).alias(
            "reported"
        ),
        max_by(tracked_values, order).alias("restated"),
    )

    def classify_history(history: str) -> Column:
        old = col(OLD)[history]
        new = col(NEW)[history]
        when_absent = when(old.isNull() & new.isNull(), NO_CHANGE)
        return when_absent.otherwise(classify_change(old, new, old != new)).alias(
            f"{history}_type"
        )

    run_transitions = transitions(snapshots, keys, series.runs)
    classified = run_transitions.select(
        RUN,
        *get_columns(keys),
        classify_history("reported"),
        classify_history("restated"),
    )
    return classified.filter(col("reported_type") != col("restated_type"))
