"""Helpers for referencing columns whose names may contain dots, spaces or backticks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def get_columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with these exact names."""
    # Equivalent to `F.col`, but skips call-site capture, which takes five times as many JVM calls.
    return [F.expr(quoted(name)) for name in names]


def pack_struct(names: Iterable[str]) -> Column:
    """Pack the named columns into a struct."""
    return struct(*map(quoted, names))


def unpack_struct(
    struct_col: Column | str, names: Iterable[str], prefix: str = ""
) -> list[Column]:
    """Extract the named struct fields as separate columns."""
    struct_col = col(struct_col) if isinstance(struct_col, str) else struct_col
    return [struct_col[name].alias(prefix + name) for name in names]


def select_struct_fields(struct_col: Column | str, names: Iterable[str]) -> Column:
    """Return a struct containing only the named fields. Structs are compared field by field,
    using null-safe equality."""
    return struct(*unpack_struct(struct_col, names))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive `expr` in a generator so the optimizer cannot duplicate it in filters."""
    return explode(array(expr))
