"""Null-safe equality comparators for typed columns. Each returns true or false, never null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sort_array

Equality = Callable[[Column, Column], Column]


def exactly(left: Column, right: Column) -> Column:
    """Compare by value. Null equals only null, at any nesting level, and NaN equals NaN."""
    return left.eqNullSafe(right)


def in_any_order(left: Column, right: Column) -> Column:
    """Compare two arrays as multisets, ignoring order but counting duplicates."""
    return exactly(sort_array(left), sort_array(right))


def within_tolerance(tolerance: float) -> Equality:
    """Return a comparator matching numbers that are equal or differ by at most `tolerance`."""

    def is_close(left: Column, right: Column) -> Column:
        return exactly(left, right) | (F.abs(left - right) <= tolerance).eqNullSafe(
            True
        )

    return is_close


def after(normalize: Callable[[Column], Column]) -> Equality:
    """Return a comparator that applies `normalize` to both values before comparing them."""
    return lambda left, right: exactly(normalize(left), normalize(right))
