"""The change log of a dated feed and the state table derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit, when, xxhash64

from snapwake.changes import CHANGE_TYPE, DELETE, OLD, has_change_type, get_latest_image
from snapwake.functions.columns import get_columns, unpack_struct
from snapwake.layout import Layout
from snapwake.operators.keys import get_latest_rows
from snapwake.operators.series import RUN, ExtractSeries, run_order_window, in_runs
from snapwake.plans.following import IncrementalTable
from snapwake.sources.tables import PartitionedTable, PublishedTable

IMAGE_DATE = "image_date"


class ChangeLog:
    """A log of inserts, updates and deletes, partitioned by `extract_date` and `change_type`.

    Each row has the feed's columns (the old values for a delete), plus the tracked values from
    before the change as `previous_<column>`.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self._table = PartitionedTable(spark, path, [RUN, CHANGE_TYPE])
        self._layout = layout

    def read(self) -> DataFrame | None:
        """Return the full log, or None if nothing has been written yet."""
        return self._table.read()

    def write(self, changes: DataFrame, runs: Sequence[date]) -> None:
        """Write the output of `ExtractSeries.changes`, overwriting only partitions for `runs`."""
        entries = changes.select(
            RUN,
            *get_columns(self._layout.keys),
            CHANGE_TYPE,
            *unpack_struct(get_latest_image(), self._layout.values),
            *unpack_struct(OLD, self._layout.tracked, "previous_"),
        )
        # Rebalance by the partition columns so tasks don't each write a small file per partition.
        # The earliest run may be an initial load, as large as the whole feed, so salt it by key.
        salt = when(in_runs(runs[:1]), xxhash64(*get_columns(self._layout.keys)))
        rebalanced = entries.withColumn("_spread", salt).hint(
            "rebalance", RUN, CHANGE_TYPE, "_spread"
        )
        self._table.recover()
        self._table.replace(rebalanced.drop("_spread"), clearing=runs)

    def state_as_of(self, dates: Sequence[date]) -> DataFrame:
        """Reconstruct the state from the log as of each date, which need not be a run date.

        Returns `as_of`, the key, `valid_from` (the run of the row's last insert or update) and the
        value columns. Partitions for later dates are pruned.
        """
        keys, run = self._layout.keys, col(RUN)
        entries = self.read().filter(run <= lit(max(dates, default=None)))
        versions = entries.withColumn("_until", lead(run).over(run_order_window(keys)))
        valid_dates = F.filter(
            lit(list(dates)).cast("array<date>"),
            lambda day: (day >= run) & (col("_until").isNull() | (day < col("_until"))),
        )
        return versions.filter(~has_change_type(DELETE)).select(
            explode(valid_dates).alias("as_of"),
            *get_columns(keys),
            run.alias("valid_from"),
            *get_columns(self._layout.values),
        )


class LoggedState(IncrementalTable):
    """Maintains the same state and change log as processing each extract sequentially would."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        super().__init__(PublishedTable(spark, f"{folder}/state"))
        self.layout = layout
        self.log = ChangeLog(spark, f"{folder}/changes", layout)

    def read(self) -> DataFrame | None:
        """Return the current rows, each with the `image_date` of its last insert or update."""
        return self._table.read()

    def _advance(
        self, series: ExtractSeries, last_run: date | None, metadata: dict
    ) -> None:
        state = self.read()
        self.log.write(series.changes_since(state, last_run), series.runs)

        # Derive the next state from the few logged changes to avoid a second pass over the runs.
        changes = self.log.read().filter(in_runs(series.runs))
        rows = changes.select(
            *get_columns(self.layout.columns), col(RUN).alias(IMAGE_DATE), CHANGE_TYPE
        )
        latest = get_latest_rows(rows, self.layout.keys, [IMAGE_DATE])
        current = latest.filter(~has_change_type(DELETE)).drop(CHANGE_TYPE)
        if state is not None:
            current = current.unionByName(
                state.join(changes, list(self.layout.keys), "left_anti")
            )
        self._table.publish(current, metadata)
