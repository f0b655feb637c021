"""Change types, change record columns, and row counts per change type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

CHANGE_TYPE = "change_type"

# Struct columns holding a row's before and after images; null on the side where the row is absent.
OLD = "old"
NEW = "new"

INSERT = "I"
UPDATE = "U"
DELETE = "D"
UNCHANGED = "N"
HELD = "H"  # missing from the extract, but retained because its absence does not imply a delete

CHANGE_TYPE_NAMES = {
    INSERT: "inserted",
    UPDATE: "updated",
    DELETE: "deleted",
    UNCHANGED: "unchanged",
    HELD: "held",
}

# Change types reported to downstream consumers.
REPORTED_CHANGE_TYPES = (INSERT, UPDATE, DELETE)


@dataclass(frozen=True)
class Counts:
    """Row counts per change type for a single run."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    unchanged: int = 0
    held: int = 0

    @property
    def state_rows(self) -> int:
        """The number of rows in the state after the run."""
        return self.inserted + self.updated + self.unchanged + self.held

    def of(self, change_type: str) -> int:
        """Return the row count for the given change type code."""
        return getattr(self, CHANGE_TYPE_NAMES[change_type])

    def reported(self, initial_load: bool) -> list[str]:
        """Return the types that get a change file: those with rows, or INSERT on initial load."""
        return (
            [INSERT]
            if initial_load
            else [code for code in REPORTED_CHANGE_TYPES if self.of(code)]
        )


def classify_change(old_image: Column, new_image: Column, is_changed: Column) -> Column:
    """Return the change type code for a pair of row images, at most one of which may be null."""
    return (
        when(old_image.isNull(), INSERT)
        .when(new_image.isNull(), DELETE)
        .when(is_changed, UPDATE)
        .otherwise(UNCHANGED)
    )


def has_change_type(*change_types: str) -> Column:
    """Return a predicate matching rows with any of the given change types."""
    return col(CHANGE_TYPE).isin(*change_types)


def get_latest_image() -> Column:
    """Return a changed row's last known values: the new image, or the old one for a delete."""
    return coalesce(NEW, OLD)
