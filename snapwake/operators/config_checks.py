"""Validate a registry of feed configurations stored as a table.

The table has `config_name`, the paths `current_table_path`, `new_table_path` and
`output_csv_path_prefix`, and `columns_metadata`: an array of structs with `column_name`, `is_key`
and `is_ignored`. Null flags are treated as false and a null array as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    lit,
    posexplode,
    regexp_replace,
    transform,
    when,
)

from snapwake.functions.text import ascii_lower, empty_to_null
from snapwake.layout import RESERVED_NAMES, STORED_PREFIX, INVALID_NAME_CHARS_PATTERN

_PATH_FIELDS = ("current_table_path", "new_table_path", "output_csv_path_prefix")


def resolve_columns(configs_df: DataFrame) -> DataFrame:
    """Return one row per configured column, with its 1-based position, role and stored name."""
    entries_df = configs_df.select(
        "config_name", posexplode("columns_metadata").alias("at", "entry")
    )
    entry = col("entry")
    return entries_df.select(
        "config_name",
        (col("at") + 1).alias("column_no"),
        entry["column_name"].alias("column_name"),
        _role(entry).alias("column_role"),
        _stored_name(entry["column_name"]).alias("stored_name"),
    )


def find_problems(configs_df: DataFrame) -> DataFrame:
    """Return one row per configuration and `problem`, or one 'ok' row for a valid configuration."""
    entries = coalesce("columns_metadata", array())
    names = array_compact(
        transform(entries, lambda entry: empty_to_null(entry["column_name"]))
    )
    stored_names = transform(names, lambda name: ascii_lower(_stored_name(name)))
    paths = [empty_to_null(col(name)) for name in _PATH_FIELDS]
    current_path, staging_path = (
        regexp_replace(path, r"/+\z", "") for path in paths[:2]
    )
    checks = {
        "no_key": ~exists(entries, lambda entry: _role(entry) == "key"),
        "blank_name": array_size(names) < array_size(entries),
        "name_clash": array_size(array_distinct(stored_names)) < array_size(names),
        "reserved_name": exists(
            names, lambda name: ascii_lower(name).isin(*RESERVED_NAMES)
        ),
        "missing_path": exists(array(*paths), lambda path: path.isNull()),
        "same_path": current_path == staging_path,
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return configs_df.select(
        "config_name", explode_outer(problems).alias("problem")
    ).fillna("ok", ["problem"])


def _role(entry: Column) -> Column:
    return (
        when(entry["is_ignored"], "ignored")
        .when(entry["is_key"], "key")
        .otherwise("tracked")
    )


def _stored_name(name: Column) -> Column:
    return concat(
        lit(STORED_PREFIX), regexp_replace(name, INVALID_NAME_CHARS_PATTERN, "_")
    )
