"""Read and write change events as JSON Lines, for consumers that do not read tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_tuple, lit, replace, struct

from snapwake.changes import (
    CHANGE_TYPE,
    NEW,
    OLD,
    REPORTED_CHANGE_TYPES,
    has_change_type,
    get_latest_image,
)
from snapwake.functions.columns import select_struct_fields
from snapwake.functions.hashing import exact_json
from snapwake.layout import Layout

# JSON allows these unescaped, but some readers treat them as line terminators: next line, line
# separator and paragraph separator.
_UNICODE_LINE_ENDS = (0x85, 0x2028, 0x2029)


def write_events(classified_df: DataFrame, layout: Layout, path: str) -> None:
    """Write an object with `op`, `key`, `before` and `after` for each insert, update and delete.

    `key` is the key column's value, or an object for a composite key. Nulls are written explicitly.
    """
    key_columns = layout.keys
    key = (
        get_latest_image()[key_columns[0]]
        if len(key_columns) == 1
        else select_struct_fields(get_latest_image(), key_columns)
    )
    fields = {"op": col(CHANGE_TYPE), "key": key, "before": col(OLD), "after": col(NEW)}
    event_json = exact_json(
        struct(*(value.alias(name) for name, value in fields.items()))
    )
    for code_point in _UNICODE_LINE_ENDS:
        event_json = replace(
            event_json, lit(chr(code_point)), lit(f"\\u{code_point:04x}")
        )
    classified_df.filter(has_change_type(*REPORTED_CHANGE_TYPES)).select(
        event_json.alias("value")
    ).write.text(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events as `event_json`, extracting `key` and `change_type` as strings for routing."""
    return spark.read.text(path).select(
        json_tuple("value", "key", "op").alias("key", CHANGE_TYPE),
        col("value").alias("event_json"),
    )
