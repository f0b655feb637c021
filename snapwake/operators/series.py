"""Single-pass change detection across a series of dated extracts from one feed.

Comparing R extracts pairwise takes R joins and reads each extract twice. Instead, this module
shuffles once by key and applies a window over each key's runs. A window partition holds about one
row per run, because hot keys are deduplicated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, explode, lag, lead, lit, when

from snapwake.changes import (
    CHANGE_TYPE,
    NEW,
    OLD,
    REPORTED_CHANGE_TYPES,
    classify_change,
    has_change_type,
)
from snapwake.errors import ExtractError
from snapwake.functions.columns import get_columns, pack_struct, select_struct_fields
from snapwake.layout import Layout
from snapwake.operators.keys import all_not_null, get_latest_rows
from snapwake.operators.skew import HotKeys
from snapwake.sources.scratch import create_local_table

# Date column of dated extracts and of all tables derived from them.
RUN = "extract_date"
NEXT_RUN = "next_run"


def count_rows_per_run(rows: DataFrame) -> dict[date, int]:
    """Return the row count per run. Safe to collect: there is at most one run per calendar day."""
    row_counts = dict(rows.groupBy(RUN).count().collect())
    if None in row_counts:
        raise ExtractError(f"some rows have no {RUN}")
    return row_counts


def run_dates(rows: DataFrame) -> tuple[date, ...]:
    """Return the distinct run dates in ascending order."""
    return tuple(sorted(count_rows_per_run(rows)))


def in_runs(runs: Iterable[date]) -> Column:
    """Return a run date filter that supports predicate pushdown and partition pruning."""
    return col(RUN).isin(list(runs))


def get_first_and_last_extracts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest and latest extracts, which may be the same."""
    runs = run_dates(rows)
    return rows.filter(in_runs(runs[:1])), rows.filter(in_runs(runs[-1:]))


def run_order_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by run date."""
    return Window.partitionBy(*get_columns(keys)).orderBy(RUN)


def build_run_calendar(spark: SparkSession, runs: Sequence[date]) -> DataFrame:
    """Map each run to the next one. The table is broadcast, as it has only one row per run."""
    run_pairs = list(zip_longest(runs, runs[1:]))
    return broadcast(
        create_local_table(spark, run_pairs, f"{RUN} date, {NEXT_RUN} date")
    )


def transitions(
    snapshots: DataFrame, keys: Sequence[str], runs: Sequence[date]
) -> DataFrame:
    """Pair each key's row in a run with its row in the previous run.

    `snapshots` must have at most one row per key and run. Returns the key, the run, and the other
    columns as the `old` and `new` row images, wherever at least one of the two exists.
    """
    value_columns = [name for name in snapshots.columns if name not in (*keys, RUN)]
    run = col(RUN)
    next_run = col(NEXT_RUN)
    window = run_order_window(keys)
    with_next_run = snapshots.join(
        build_run_calendar(snapshots.sparkSession, runs), RUN, "left"
    )
    images = with_next_run.withColumn(NEW, pack_struct(value_columns)).select(
        *get_columns(keys),
        run,
        next_run,
        NEW,
        when(lag(next_run).over(window) == run, lag(NEW).over(window)).alias(OLD),
        lead(run).over(window).eqNullSafe(next_run).alias("_stays"),
    )
    # A key missing from the next run has no row there, so copy its last row to emit the delete.
    delete_flags = when(col("_stays"), lit([False])).otherwise(lit([False, True]))
    is_delete = col("_leaves")
    return images.withColumn("_leaves", explode(delete_flags)).select(
        *get_columns(keys),
        when(is_delete, next_run).otherwise(run).alias(RUN),
        when(is_delete, col(NEW)).otherwise(col(OLD)).alias(OLD),
        when(~is_delete, col(NEW)).alias(NEW),
    )


@dataclass(frozen=True)
class ExtractSeries:
    """A table of full extracts identified by `extract_date`, where each date is a run.

    Rows with a null in the key are dropped. Duplicate keys within a run resolve to the row with
    the greatest `order_column`. Values are compared column by column with null-safe equality.
    """

    rows: DataFrame
    layout: Layout
    order_column: str
    runs: tuple[date, ...]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        layout: Layout,
        order_column: str,
        runs: Iterable[date] | None = None,
    ) -> ExtractSeries:
        """Build a series from a DataFrame. Pass `runs` explicitly to include empty extracts."""
        valid_rows = rows.filter(all_not_null(layout.keys))
        if runs is None:
            return cls(valid_rows, layout, order_column, run_dates(rows))
        return cls(valid_rows, layout, order_column, ()).only(runs)

    def only(self, runs: Iterable[date]) -> ExtractSeries:
        """Return the series filtered to the given runs."""
        runs = tuple(sorted(runs))
        return replace(self, rows=self.rows.filter(in_runs(runs)), runs=runs)

    def keeping(self, value_columns: Iterable[str]) -> ExtractSeries:
        """Prune the series to the key and `value_columns` to reduce scan and shuffle size."""
        dropped = set(self.layout.values) - set(value_columns)
        return replace(self, layout=self.layout.without(dropped))

    def tracked_only(self) -> ExtractSeries:
        """Return the series without its ignored columns."""
        return self.keeping(self.layout.tracked)

    def thinned(self, apart: Sequence[str] = ()) -> DataFrame:
        """Deduplicate hot keys to their latest row per run, so that any key fits in one task.

        `apart` lists additional columns to include in the deduplication key.
        """
        keys, order = self.layout.keys, self.order_column
        rows = self.rows.select(
            RUN, order, *get_columns([*self.layout.columns, *apart])
        )
        return HotKeys.of(rows, keys).condense(
            rows,
            lambda hot_rows: get_latest_rows(hot_rows, [*keys, RUN, *apart], [order]),
        )

    def snapshots(self) -> DataFrame:
        """Return the latest row for each key and run, partitioned by key."""
        keys = self.layout.keys
        order = self.order_column
        rows = self.thinned()
        next_row_run = lead(RUN).over(
            Window.partitionBy(*get_columns(keys)).orderBy(RUN, order)
        )
        flagged = rows.withColumn("_counts", ~next_row_run.eqNullSafe(col(RUN)))
        return flagged.filter("_counts").drop("_counts", order)

    def classified(self) -> DataFrame:
        """Return every key's `transitions` with their `change_type`, including unchanged rows."""
        tracked = self.layout.tracked
        change_type = classify_change(
            col(OLD),
            col(NEW),
            select_struct_fields(OLD, tracked) != select_struct_fields(NEW, tracked),
        )
        key_transitions = transitions(self.snapshots(), self.layout.keys, self.runs)
        return key_transitions.withColumn(CHANGE_TYPE, change_type)

    def changes(self) -> DataFrame:
        """Return the inserts, updates and deletes as if the extracts were processed sequentially.

        `old` is the stored image: its ignored columns come from the last insert or update.
        """
        changes = self.classified().filter(has_change_type(*REPORTED_CHANGE_TYPES))
        if not self.layout.ignored:
            return changes
        return changes.withColumn(
            OLD, lag(NEW).over(run_order_window(self.layout.keys))
        )

    def changes_since(
        self, state: DataFrame | None, state_run: date | None
    ) -> DataFrame:
        """Return `changes`, starting from the `state` of the earlier run `state_run`, if any."""
        if state is None or state_run is None:
            return self.changes()
        baseline = state.select(
            lit(state_run).alias(RUN), *get_columns(self.layout.columns)
        )
        rows = self.rows.unionByName(baseline, allowMissingColumns=True)
        extended_series = replace(self, rows=rows, runs=(state_run, *self.runs))
        return extended_series.changes().filter(col(RUN) > state_run)
