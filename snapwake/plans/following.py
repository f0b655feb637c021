"""Base class for tables that are updated incrementally from a series of extracts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from snapwake.operators.series import ExtractSeries
from snapwake.sources.tables import PartitionedTable, PublishedTable


class IncrementalTable(ABC):
    """A stored table that processes each run once, in date order.

    The last processed run is committed together with the table. A step's other outputs are written
    first and overwrite their own dates, so an interrupted step is safe to retry.
    """

    # Runs are batched into one pass over the data; this limits the work lost to an interruption.
    runs_per_step = 32

    def __init__(self, table: PublishedTable | PartitionedTable):
        self._table = table

    def recover(self) -> None:
        """Complete a step that was interrupted while publishing."""
        self._table.recover()

    def last_run(self) -> date | None:
        """Return the date of the last processed run, if any."""
        last_run_iso = self._table.notes().get("last_run")
        return date.fromisoformat(last_run_iso) if last_run_iso else None

    def catch_up(self, series: ExtractSeries) -> None:
        """Process the runs in `series` that are later than `last_run`."""
        self.recover()
        last_run, batch_size = self.last_run(), self.runs_per_step
        pending_runs = [
            run for run in series.runs if last_run is None or run > last_run
        ]
        for start in range(0, len(pending_runs), batch_size):
            runs = pending_runs[start : start + batch_size]
            self._advance(
                series.only(runs), last_run, {"last_run": runs[-1].isoformat()}
            )
            last_run = runs[-1]
        if not self._table.manifest():
            self._advance(series.only(()), None, {})

    @abstractmethod
    def _advance(
        self, series: ExtractSeries, last_run: date | None, notes: dict
    ) -> None:
        """Process all of `series`, which follows `last_run`, and publish with `notes` as metadata."""
