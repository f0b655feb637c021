"""Data profiling and reconciliation of extracts before they are processed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from snapwake.changes import NEW, OLD
from snapwake.functions.columns import get_columns
from snapwake.functions.csv_fields import is_blank
from snapwake.functions.times import utc_date
from snapwake.operators.series import RUN, run_dates
from snapwake.sources.scratch import create_local_table, materialize

# Maximum number of runs pivoted into count columns on a single row.
_RUNS_PER_BLOCK = 16

# Approximate upper bound on the number of candidate key groups per task.
_GROUPS_PER_TASK = 500_000


def compare_profiles(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per column with exact profile metrics for both extracts.

    The metrics are `rows`, `nulls`, `blanks`, `distinct` and `max_length`, each prefixed `old_`
    and `new_`. Each extract is read once, and value counts are pre-aggregated before the shuffle.
    """
    column_structs = [
        struct(lit(name).alias("column_name"), value.cast("string").alias("value"))
        for name, value in zip(columns, get_columns(columns))
    ]
    old_unpivoted, new_unpivoted = (
        df.select(inline(array(*column_structs)), lit(side).alias("side"))
        for side, df in ((OLD, old_df), (NEW, new_df))
    )
    frequencies = (
        old_unpivoted.union(new_unpivoted)
        .groupBy("column_name", "value")
        .agg(*(count_if(col("side") == side).alias(side) for side in (OLD, NEW)))
    )
    value = col("value")
    metrics = {
        "rows": _total,
        "nulls": lambda count: _total(when(value.isNull(), count)),
        "blanks": lambda count: _total(when(is_blank(value), count)),
        "distinct": lambda count: F.count(when(count > 0, value)),
        "max_length": lambda count: F.max(when(count > 0, length(value))),
    }
    aggregates = [
        metric(col(side)).alias(f"{side}_{name}")
        for name, metric in metrics.items()
        for side in (OLD, NEW)
    ]
    return (
        _add_placeholder_rows(frequencies, "column_name", columns)
        .groupBy("column_name")
        .agg(*aggregates)
    )


def profile_candidate_keys(extracts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the uniqueness of each combination of `columns` within an `extract_date`.

    Returns `key_columns`, the exact `group_count`, `repeated_rows` (rows with a duplicate key),
    `largest_group`, and `null_rows` (rows with a null in the combination).

    The cost doubles with each additional column. Since successive extracts mostly hold the same
    rows, they are aggregated into one row with a count per run before exploding by combination.
    """
    subsets = [
        s for size in range(len(columns)) for s in combinations(columns, size + 1)
    ]
    values = get_columns(columns)
    in_subset = _in_subset(columns)
    run_counts, count_columns = _count_per_run(extracts, columns)
    label = concat_ws(
        ",", *(when(used, name) for used, name in zip(in_subset, columns))
    )
    has_null = array_max(
        array(*(used & value.isNull() for used, value in zip(in_subset, values)))
    )
    group_sizes = get_columns(count_columns)
    groups = _sum_per_subset(run_counts, columns, count_columns).select(
        label.alias("key_columns"),
        sum((size > 0).cast("bigint") for size in group_sizes).alias("group_count"),
        sum(when(size > 1, size).otherwise(0) for size in group_sizes).alias(
            "repeated_rows"
        ),
        greatest(*group_sizes, lit(0)).alias("largest_group"),
        when(has_null, sum(group_sizes)).alias("null_rows"),
    )
    return (
        _add_placeholder_rows(
            groups, "key_columns", [",".join(subset) for subset in subsets]
        )
        .groupBy("key_columns")
        .agg(
            F.sum("group_count").alias("group_count"),
            F.sum("repeated_rows").alias("repeated_rows"),
            F.max("largest_group").alias("largest_group"),
            F.sum("null_rows").alias("null_rows"),
        )
        .fillna(0)
    )


def reconcile_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Reconcile the loaded row count per `delivery_id` against the delivery log.

    The log has one row per delivery, with `extract_date`, `received_at` and the sender's
    `declared_rows`. Returns both counts, a `status`, and the delivery delay in UTC days.
    """
    loaded = col("loaded_rows")
    declared = col("declared_rows")
    delay = datediff(utc_date(col("received_at")), "extract_date")
    delivery_log = deliveries.select(
        "delivery_id", declared, greatest(delay, lit(0)).alias("days_late")
    )
    loaded_counts = rows.groupBy("delivery_id").agg(F.count("*").alias("loaded_rows"))
    status = (
        when(col("days_late").isNull(), "unlogged")
        .when(declared.isNull(), "undeclared")
        .when(loaded == declared, "complete")
        .when(loaded == 0, "lost")
        .when(loaded < declared, "short")
        .otherwise("surplus")
    )
    joined = loaded_counts.join(delivery_log, "delivery_id", "full").fillna(
        0, ["loaded_rows"]
    )
    return joined.select(
        "delivery_id", loaded, declared, status.alias("status"), "days_late"
    )


def _count_per_run(
    extracts: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Group by `columns` within each `_block` of runs, with one count column per run.
    Return the aggregated DataFrame and the names of its count columns."""
    runs = run_dates(extracts)
    run_index = array_position(lit(list(runs)).cast("array<date>"), col(RUN)) - 1
    indexed = extracts.withColumns(
        {
            "_block": floor(run_index / _RUNS_PER_BLOCK),
            "_slot": run_index % _RUNS_PER_BLOCK,
        }
    )
    slots = range(max(1, min(len(runs), _RUNS_PER_BLOCK)))
    counts = {f"_rows_{slot}": count_if(col("_slot") == slot) for slot in slots}
    grouped = indexed.groupBy("_block", *get_columns(columns))
    return grouped.agg(*(count.alias(name) for name, count in counts.items())), list(
        counts
    )


def _sum_per_subset(
    run_counts: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Sum `count_columns` by `_block` and by the values of each non-empty `_subset` of `columns`.
    Columns outside the subset are null.

    The partition count is set explicitly because Spark would size tasks by their input bytes
    before the explode. Aggregation runs in two stages to limit skew: each slice is pre-aggregated,
    so a frequent value is shuffled as one row per slice.
    """
    table = materialize(run_counts, "folded")
    num_subsets = 2 ** len(columns) - 1
    min_partitions = math.ceil(table.row_count * num_subsets / _GROUPS_PER_TASK)
    num_partitions = max(
        min_partitions, run_counts.sparkSession.sparkContext.defaultParallelism
    )
    values = get_columns(columns)
    group_keys = get_columns(["_block", "_subset", *columns])
    sums = [F.sum(name).alias(name) for name in count_columns]

    slice_id = pmod(xxhash64("_block", *values), lit(num_partitions)).cast("int")
    sliced = table.rows.withColumn("_slice", slice_id).repartitionById(
        num_partitions, "_slice"
    )
    exploded = sliced.withColumn("_subset", explode(sequence(lit(1), lit(num_subsets))))
    masked = exploded.withColumns(
        dict(zip(columns, map(when, _in_subset(columns), values)))
    )
    partial_sums = masked.groupBy("_slice", *group_keys).agg(*sums)
    return (
        partial_sums.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(*sums)
    )


def _in_subset(columns: Sequence[str]) -> list[Column]:
    """Return one predicate per column that tests its bit in the `_subset` bitmask."""
    return [col("_subset").bitwiseAND(1 << index) != 0 for index in range(len(columns))]


def _total(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def _add_placeholder_rows(
    rows: DataFrame, column: str, labels: Sequence[str]
) -> DataFrame:
    """Add a row of nulls per label, so every label has a group even if the input is empty."""
    placeholders = create_local_table(
        rows.sparkSession, [(label,) for label in labels], f"{column} string"
    )
    return rows.unionByName(placeholders, allowMissingColumns=True)
