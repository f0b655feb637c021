"""Canonical string serialization and hashing of row values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    concat,
    length,
    lit,
    map_entries,
    md5,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from snapwake.functions.columns import get_columns, unpack_struct
from snapwake.layout import KEY_HASH, NONKEY_HASH, HashMode, Layout

# The null placeholder for each hash mode.
NULL_TEXT = "null"
NULL_FRAME = "-"

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def exact_json(value: Column) -> Column:
    """Serialize a nested value to JSON with explicit nulls and microsecond UTC timestamps."""
    return to_json(value, _LOSSLESS_JSON_OPTIONS)


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string that is identical for equal values in any session time zone."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, TimestampType):
        return unix_micros(value).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, MapType):
        return exact_json(array_sort(transform(map_entries(value), exact_json)))
    if isinstance(data_type, (ArrayType, StructType)):
        return exact_json(value)
    if isinstance(data_type, (FloatType, DoubleType)):
        return when(value == 0, "0.0").otherwise(value.cast("string"))
    return value.cast("string")


def concat_for_hash(cols: Sequence[Column], mode: HashMode) -> Column:
    """Concatenate string columns into a single non-null string according to `mode`."""
    if mode is HashMode.FRAMED:
        cols = [concat(length(col).cast("string"), lit(":"), col) for col in cols]
    null_placeholder = lit(NULL_FRAME if mode is HashMode.FRAMED else NULL_TEXT)
    return (
        concat(*(coalesce(col, null_placeholder) for col in cols)) if cols else lit("")
    )


def build_hash_input(
    df: DataFrame, names: Sequence[str], mode: HashMode, struct_col: str | None = None
) -> Column:
    """Build the string to hash from the named columns of `df`, or fields of its `struct_col`."""
    values = (
        get_columns(names) if struct_col is None else unpack_struct(struct_col, names)
    )
    schema = df.select(values).schema
    return concat_for_hash(
        [to_canonical_string(value, f.dataType) for value, f in zip(values, schema)],
        mode,
    )


def hash_columns(df: DataFrame, names: Sequence[str], mode: HashMode) -> Column:
    """Return the MD5 hash of the named columns as 32 lowercase hex digits."""
    return md5(build_hash_input(df, names, mode))


def with_hashes(df: DataFrame, layout: Layout) -> DataFrame:
    """Add a hash of the key columns and a hash of the tracked columns to `df`."""
    return df.withColumns(
        {
            KEY_HASH: hash_columns(df, layout.keys, layout.hash_mode),
            NONKEY_HASH: hash_columns(df, layout.tracked, layout.hash_mode),
        }
    )
