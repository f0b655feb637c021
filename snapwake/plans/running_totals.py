"""Per-group running totals, maintained incrementally from change records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from snapwake.changes import DELETE, INSERT, NEW, OLD, has_change_type
from snapwake.functions.columns import get_columns
from snapwake.operators.keys import get_latest_rows
from snapwake.operators.series import RUN, run_order_window, in_runs
from snapwake.sources.tables import PartitionedTable, PublishedTable

_MONEY_TYPE = "decimal(38,2)"


class RunningTotals:
    """Maintains the row count and the sum of a monetary amount for each group.

    `amount` computes the value from a row image; null counts as 0. A change subtracts its old
    amount and adds its new one, so cost scales with the number of changes and groups, not rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group_columns: Sequence[str],
        amount: Callable[[Column], Column],
    ):
        self._summary = PublishedTable(spark, f"{folder}/summary")
        self._ledger = PartitionedTable(spark, f"{folder}/ledger", [RUN])
        self._group = group_columns
        self._amount = amount

    def summary(self) -> DataFrame | None:
        """Return each group's current `row_count` and `total`, and the run that last changed it."""
        return self._summary.read()

    def ledger(self) -> DataFrame | None:
        """Return each group's `row_count`, `delta` and `total` after each run that changed it."""
        return self._ledger.read()

    def apply(self, changes_df: DataFrame, runs: Sequence[date]) -> None:
        """Apply the changes, with `old` and `new` images, for any `runs` not yet processed."""
        self._ledger.recover()
        self._summary.recover()
        summary_df = self.summary()
        last_run_iso = self._summary.notes().get("last_run", "")
        runs = [run for run in runs if run.isoformat() > last_run_iso]
        if summary_df is not None and not runs:
            return

        # Union the deltas with the stored summary, which provides each group's opening balance.
        entries_df = self._movements(changes_df.filter(in_runs(runs)))
        entries_df = (
            entries_df if summary_df is None else entries_df.unionByName(summary_df)
        )
        cumulative_window = run_order_window(self._group)
        balances_df = entries_df.select(
            *get_columns(self._group),
            RUN,
            F.sum("row_count").over(cumulative_window).alias("row_count"),
            col("total").alias("delta"),
            F.sum("total").over(cumulative_window).alias("total"),
        )
        self._ledger.replace(balances_df.filter(in_runs(runs)), clearing=runs)

        totals_df = self.ledger().filter(in_runs(runs)).drop("delta")
        totals_df = (
            totals_df if summary_df is None else totals_df.unionByName(summary_df)
        )
        notes = {"last_run": max(runs).isoformat()} if runs else {}
        self._summary.publish(get_latest_rows(totals_df, self._group, [RUN]), notes)

    def _movements(self, changes_df: DataFrame) -> DataFrame:
        """Return the net change in `row_count` and `total` per group and run."""
        old_amount, new_amount = (
            coalesce(self._amount(col(image)), lit(0)) for image in (OLD, NEW)
        )
        return changes_df.groupBy(*get_columns(self._group), RUN).agg(
            (
                count_if(has_change_type(INSERT)) - count_if(has_change_type(DELETE))
            ).alias("row_count"),
            F.sum((new_amount - old_amount).cast(_MONEY_TYPE)).alias("total"),
        )
