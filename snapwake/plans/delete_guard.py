"""Protect a state table against mass deletes caused by truncated extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    struct,
    transform,
    when,
)

from snapwake.functions.columns import get_columns
from snapwake.operators.keys import get_latest_rows
from snapwake.operators.series import RUN, ExtractSeries, in_runs
from snapwake.operators.skew import size_aware_lookup
from snapwake.plans.following import IncrementalTable
from snapwake.sources.scratch import scratch_scope
from snapwake.sources.tables import PartitionedTable, PublishedTable

# In a key's presence bitmask, this bit represents the stored state and higher bits represent runs.
_STATE_BIT = 1


class GuardedState(IncrementalTable):
    """Stores the last accepted extract of each sender, as identified by `sender_columns`.

    A sender's extract is rejected if its baseline (the last accepted extract) has at least
    `min_baseline_rows` rows and it would delete more than `max_deleted_percent` of them. Once a
    sender has been seen, a run with no rows for it counts as an empty extract.

    Each verdict depends on the earlier ones, but the runs do not need to be diffed sequentially.
    Each key is reduced to a bitmask of the runs that contain it, keys are counted per bitmask, and
    the verdicts are derived from those counts.
    """

    # A sender has at most 2 ** (runs_per_step + 1) distinct bitmasks, regardless of its row count.
    runs_per_step = 12

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sender_columns: Sequence[str],
        min_baseline_rows: int = 10,
        max_deleted_percent: int = 30,
    ):
        super().__init__(PublishedTable(spark, f"{folder}/state"))
        self._verdicts = PartitionedTable(spark, f"{folder}/verdicts", [RUN])
        self._sender = tuple(sender_columns)
        self._min_baseline = min_baseline_rows
        self._max_deleted_percent = max_deleted_percent

    def read(self) -> DataFrame | None:
        """Return the rows of each sender's last accepted extract, with its run date."""
        return self._table.read()

    def verdicts(self) -> DataFrame | None:
        """Return `baseline_date`, `baseline_rows`, `would_delete` and `accepted` per sender and run."""
        return self._verdicts.read()

    def _advance(
        self, series: ExtractSeries, last_run: date | None, notes: dict
    ) -> None:
        self._verdicts.recover()
        sender_stats_df = self._count_patterns(series, last_run)
        self._verdicts.replace(
            self._decide(sender_stats_df, series.runs), clearing=series.runs
        )

        baselines_df = self._baselines_after(series.runs[-1:])
        join_keys = [*self._sender, RUN]
        with scratch_scope():
            accepted_df = size_aware_lookup(
                series.rows, baselines_df, join_keys, "left_semi"
            )
            latest_df = get_latest_rows(
                accepted_df, series.layout.keys, [series.order_column]
            )
            state_df = latest_df.select(*get_columns(series.layout.columns), RUN)
            if last_run:
                retained_df = size_aware_lookup(
                    self.read(), baselines_df, join_keys, "left_semi"
                )
                state_df = state_df.unionByName(retained_df)
            self._table.publish(state_df, notes)

    def _baselines_after(self, runs: Sequence[date]) -> DataFrame:
        """Return the date of each sender's last accepted extract as of the single run in `runs`."""
        baseline_date = when(col("accepted"), col(RUN)).otherwise(col("baseline_date"))
        verdicts_df = self.verdicts().filter(in_runs(runs))
        return verdicts_df.select(*get_columns(self._sender), baseline_date.alias(RUN))

    def _count_patterns(
        self, series: ExtractSeries, last_run: date | None
    ) -> DataFrame:
        """Return each sender's key count per presence bitmask and the date of its stored extract."""
        key_cols = get_columns(series.layout.keys)
        sender_cols = get_columns(self._sender)
        run_position = array_position(
            lit(list(series.runs)).cast("array<date>"), col(RUN)
        )
        presence_df = series.rows.select(*key_cols, _run_bit(run_position).alias("bit"))
        if last_run:
            presence_df = presence_df.union(
                self.read().select(*key_cols, lit(_STATE_BIT))
            )
        counts_df = (
            presence_df.groupBy(*key_cols)
            .agg(bit_or("bit").alias("pattern"))
            .groupBy(*sender_cols, "pattern")
            .agg(count("*").alias("keys"))
            .withColumn(RUN, lit(None).cast("date"))
        )
        if last_run:
            baselines_df = self._baselines_after([last_run])
            counts_df = counts_df.unionByName(
                baselines_df.withColumns({"pattern": lit(0), "keys": lit(0)})
            )
        return counts_df.groupBy(*sender_cols).agg(
            collect_list(struct("pattern", "keys")).alias("patterns"),
            bit_or("pattern").alias("seen"),
            F.max(RUN).alias("stored_run"),
        )

    def _decide(self, sender_stats_df: DataFrame, runs: Sequence[date]) -> DataFrame:
        """Accept or reject each sender's runs in order, carrying the baseline forward."""

        def build_run_struct(bit: Column, run_date: Column) -> Column:
            return struct(bit.alias("bit"), run_date.alias("date"))

        def build_verdict(
            run: Column, baseline: Column, baseline_count: Column, delete_count: Column
        ) -> Column:
            return struct(
                run.alias("run"),
                baseline.alias("baseline"),
                baseline_count.alias("baseline_rows"),
                delete_count.alias("would_delete"),
            )

        def append_verdict(verdicts: Column, run: Column) -> Column:
            previous = element_at(verdicts, -1)
            baseline = when(self._accepts(previous), previous["run"]).otherwise(
                previous["baseline"]
            )
            baseline_count = _count_key_difference(baseline["bit"], but_not=lit(0))
            delete_count = _count_key_difference(baseline["bit"], but_not=run["bit"])
            return array_append(
                verdicts, build_verdict(run, baseline, baseline_count, delete_count)
            )

        def is_sender_known(run: Column) -> Column:
            seen_mask = col("seen").bitwiseAND(run["bit"] * 2 - 1)
            return col("stored_run").isNotNull() | (seen_mask != 0)

        run_dates = lit(list(runs)).cast("array<date>")
        sender_runs = F.filter(
            transform(run_dates, lambda day, i: build_run_struct(_run_bit(i + 1), day)),
            is_sender_known,
        )
        stored_run = build_run_struct(lit(_STATE_BIT), col("stored_run"))
        zero = lit(0).cast("bigint")
        verdict_array = aggregate(
            sender_runs,
            array(build_verdict(stored_run, stored_run, zero, zero)),
            append_verdict,
        )

        verdict = col("verdict")
        verdicts_df = sender_stats_df.select(
            *get_columns(self._sender), explode(verdict_array).alias("verdict")
        )
        return verdicts_df.filter(verdict["run"]["bit"] != _STATE_BIT).select(
            *get_columns(self._sender),
            verdict["run"]["date"].alias(RUN),
            verdict["baseline"]["date"].alias("baseline_date"),
            "verdict.baseline_rows",
            "verdict.would_delete",
            self._accepts(verdict).alias("accepted"),
        )

    def _accepts(self, verdict: Column) -> Column:
        baseline_count = verdict["baseline_rows"]
        delete_count = verdict["would_delete"]
        return (baseline_count < self._min_baseline) | (
            delete_count * 100 <= baseline_count * self._max_deleted_percent
        )


def _run_bit(position: Column) -> Column:
    """Return the bit for the run at the given 1-based position."""
    return call_function("shiftleft", lit(_STATE_BIT), position.cast("int"))


def _count_key_difference(bit: Column, but_not: Column) -> Column:
    """Count a sender's keys that are present in extract `bit` and absent from extract `but_not`."""

    def add_matching_count(total: Column, entry: Column) -> Column:
        matches = entry["pattern"].bitwiseAND(bit.bitwiseOR(but_not)) == bit
        return total + when(matches, entry["keys"]).otherwise(0)

    return aggregate("patterns", lit(0).cast("bigint"), add_matching_count)
