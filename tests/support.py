"""Test helpers for comparing DataFrames with Python rows and DuckDB query results."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapwake.sources.files import HadoopFileSystems


def day(number: int) -> date:
    """Return the date for a day number (1 is 2024-01-01), for tests where only order matters."""
    return date(2024, 1, 1) + timedelta(number - 1)


def md5_concat(*values: str | None) -> str:
    """Return the MD5 hex digest of the values joined without a separator, with None as "null"."""
    return hashlib.md5(
        "".join("null" if v is None else v for v in values).encode()
    ).hexdigest()


def bag(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def brute_force_similar_pairs(
    left: Iterable[str], right: Iterable[str], threshold: float
) -> list:
    """Return (left, right, similarity) for pairs with trigram Jaccard similarity >= `threshold`."""
    lhs, rhs = (
        {
            text: {text[i : i + 3] for i in range(len(text) - 2)}
            for text in texts
            if len(text) > 2
        }
        for texts in (left, right)
    )
    pairs = (
        (a, b, len(x & y) / len(x | y)) for a, x in lhs.items() for b, y in rhs.items()
    )
    return [pair for pair in pairs if pair[2] >= threshold]


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at_move(number: int) -> Iterator[SimpleNamespace]:
    """Simulate a crash just before the `number`th rename; `happened` is True if it was reached."""
    fault = SimpleNamespace(happened=False, moves=0)
    original_move = HadoopFileSystems.move

    def move_or_fail(files: HadoopFileSystems, source: str, target: str) -> None:
        fault.moves += 1
        if fault.moves == number:
            raise InterruptedError
        original_move(files, source, target)

    with mock.patch.object(HadoopFileSystems, "move", move_or_fail):
        try:
            yield fault
        except InterruptedError:
            fault.happened = True


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert _columns(actual) == _columns(expected)
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_row_multiset(table: pa.Table) -> Counter:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return Counter(zip(*(column.to_pylist() for column in columns)))
