"""The storage interface for a run's extracts, state and changes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if

from snapwake.changes import CHANGE_TYPE_NAMES, Counts, has_change_type
from snapwake.layout import Layout
from snapwake.sources.tables import AFTER_STAGING, DURING_PUBLISH

AFTER_CHANGES = "after_changes"

# The steps of a publish, in execution order.
PUBLICATION_STEPS = (AFTER_CHANGES, AFTER_STAGING, DURING_PUBLISH)


@dataclass(frozen=True)
class ReadErrors:
    """Unreadable input: `bad_lines` has the columns `file`, `reason` and `line_text`, and
    `rejected_files` has `file` and `fault` (the header error)."""

    bad_lines: DataFrame
    rejected_files: DataFrame


@dataclass(frozen=True)
class Extract:
    """The rows of one source extract. `identity` lets a restarted run detect the same extract."""

    rows: DataFrame
    identity: str | None = None
    damage: ReadErrors | None = None

    needs_parsing: bool = False
    """Whether every scan reparses text, in which case the rows are worth materializing."""


@dataclass(frozen=True)
class RunRecord:
    """Run metadata. It is stored with the state, so the state's column roles are known."""

    layout: Layout
    initial_load: bool
    extract_identity: str | None = None
    run_no: int = 0
    counts: Counts = Counts()

    quarantine: str | None = None
    """The folder containing the extract's unreadable lines, if any."""

    def to_json(self) -> dict:
        """Convert the record to a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> RunRecord:
        """Create a record from the output of `to_json`."""
        nested = {
            "layout": Layout(**data["layout"]),
            "counts": Counts(**data["counts"]),
        }
        return cls(**(data | nested))


@dataclass(frozen=True)
class State:
    """The snapshot after a run, in the stored format. `record` is None if written externally."""

    rows: DataFrame
    record: RunRecord | None = None

    is_bucketed: bool = False
    """Whether the rows are bucketed by key hash, so that joining on it does not shuffle them."""

    def is_empty(self) -> bool:
        """Return whether the state has no rows."""
        return (
            self.record.counts.state_rows == 0 if self.record else self.rows.isEmpty()
        )


class Store(Protocol):
    """The storage backend for one feed. It handles all of a run's reads and writes.

    An *outcome* is every row of a run in the stored format, with its `change_type`. The next
    state is the outcome without its deletes.
    """

    def read_extract(self, source: str) -> Extract:
        """Read the extract identified by `source`."""

    def recover(self) -> None:
        """Complete an interrupted publish, if any."""

    def read_state(self) -> State | None:
        """Return the current state, or None before the first run."""

    def publish(self, outcome: DataFrame, run: RunRecord) -> RunRecord:
        """Atomically write the changes and next state; return `run` with its number and counts."""

    def read_outcome(self) -> DataFrame:
        """Return the outcome that produced the current state, with exact types and values."""


def write_with_counts(outcome: DataFrame, write: Callable[[DataFrame], None]) -> Counts:
    """Write an outcome using `write` and count its rows by change type in the same pass."""
    observation = Observation()
    count_exprs = [
        count_if(has_change_type(code)).alias(name)
        for code, name in CHANGE_TYPE_NAMES.items()
    ]
    write(outcome.observe(observation, *count_exprs))
    return Counts(**observation.get)
