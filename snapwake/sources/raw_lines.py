"""Parse CSV data landed as a table of raw lines, where each file may have its own header.

The table has `file_id`, `line_no` (1-based), `has_header` and `line_text`, one record per line.
Lines are parsed in their existing partitions, so large files do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    get,
    lit,
    transform,
    when,
)

from snapwake.functions.columns import evaluate_once
from snapwake.functions.csv_fields import (
    parse_field_value,
    is_blank,
    raw_fields,
    strip_byte_order_mark,
)
from snapwake.operators.skew import size_aware_lookup

_USABLE_HEADERS = ("exact", "remapped")


def read_by_position(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse headerless files into `file_id`, `line_no` and `columns`, mapping fields by position.

    Blank and malformed lines are skipped, missing fields are null and extra fields are dropped.
    """
    positions = [lit(index) for index in range(len(columns))]
    return _parse_records(lines.filter(~col("has_header")), columns, positions)


def read_by_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse files with a header like `read_by_position`, but map `columns` by name in each file.

    Files reported by `rejected_files` produce no records.
    """
    header_indexes = [array_position("names", name).cast("int") - 1 for name in columns]
    valid_headers = (
        _validate_headers(lines, columns)
        .filter(col("status").isin(*_USABLE_HEADERS))
        .select("file_id", array(*header_indexes).alias("positions"))
    )
    data_lines = lines.filter(col("has_header") & ~_is_header())
    positions = [col("positions")[index] for index in range(len(columns))]
    return _parse_records(
        size_aware_lookup(data_lines, valid_headers, ["file_id"], "inner"),
        columns,
        positions,
    )


def check_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Validate each file's header against `columns`.

    `status` is 'malformed', 'rejected' (a column is missing or duplicated), 'exact', or 'remapped'
    (usable, but reordered or with extra fields). Unless the header is malformed, the result also
    has the `missing_columns` and `repeated_columns` arrays and the `extra_fields` count.
    """
    return _validate_headers(lines, columns).select(
        "file_id", "status", "missing_columns", "repeated_columns", "extra_fields"
    )


def rejected_files(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `check_headers` rows for unusable files, with status 'absent' if line 1 is missing."""
    files = lines.filter("has_header").select("file_id").distinct()
    header_checks = files.join(check_headers(lines, columns), "file_id", "left")
    return header_checks.fillna("absent", ["status"]).filter(
        ~col("status").isin(*_USABLE_HEADERS)
    )


def bad_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return data lines a permissive reader would skip, pad, truncate or corrupt, with a `reason`.

    The expected field count comes from the file's header, or from `columns` for headerless files.
    """
    header_field_counts = _headers(lines).select(
        "file_id", array_size("names").alias("header_fields")
    )
    text = col("line_text")
    actual = col("field_count")
    expected = col("expected_fields")
    expected_expr = when(col("has_header"), col("header_fields")).otherwise(
        len(columns)
    )
    with_counts = size_aware_lookup(
        lines.filter(~_is_header()), header_field_counts, ["file_id"]
    ).withColumns(
        {
            "field_count": when(~is_blank(text), array_size(raw_fields(text))),
            "expected_fields": expected_expr,
        }
    )
    reason = (
        when(is_blank(text), "blank")
        .when(actual.isNull(), "malformed")
        .when(expected.isNull(), "no_header")
        .when(actual < expected, "short")
        .otherwise("long")
    )
    return with_counts.filter(~(actual == expected).eqNullSafe(True)).select(
        "file_id", "line_no", reason.alias("reason"), actual, expected, text
    )


def write_files(lines: DataFrame, folder: str) -> str:
    """Write the lines to one file per `file_id` and return a glob pattern matching the files.

    A missing first line is written as an empty line, so the second is not mistaken for a header.
    """
    min_line_numbers = lines.groupBy("file_id").agg(F.min("line_no").alias("first"))
    placeholders = min_line_numbers.filter(col("first") > 1).select(
        "file_id", lit(1), lit("")
    )
    all_lines = lines.select("file_id", "line_no", "line_text").union(placeholders)
    sorted_lines = all_lines.repartition("file_id").sortWithinPartitions(
        "file_id", "line_no"
    )
    sorted_lines.drop("line_no").write.partitionBy("file_id").text(folder)
    return f"{folder}/file_id=*/part-*"


def _is_header() -> Column:
    return col("has_header") & (col("line_no") == 1)


def _headers(lines: DataFrame) -> DataFrame:
    fields = raw_fields(strip_byte_order_mark(col("line_text")))
    names = evaluate_once(transform(fields, lambda field: parse_field_value(field)))
    return lines.filter(_is_header()).select("file_id", names.alias("names"))


def _validate_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = col("names")
    expected = lit(list(columns))

    def is_duplicate(name: Column) -> Column:
        return array_size(names) - array_size(array_remove(names, name)) > 1

    matched_names = F.filter(names, lambda name: array_contains(expected, name))
    validation_columns = {
        "missing_columns": array_except(expected, names),
        "repeated_columns": when(names.isNotNull(), F.filter(expected, is_duplicate)),
        "extra_fields": array_size(names) - array_size(matched_names),
    }
    status = (
        when(names.isNull(), "malformed")
        .when(array_size(concat("missing_columns", "repeated_columns")) > 0, "rejected")
        .when(names == expected, "exact")
        .otherwise("remapped")
    )
    return _headers(lines).withColumns(validation_columns).withColumn("status", status)


def _parse_records(
    lines: DataFrame, columns: Sequence[str], positions: Sequence[Column]
) -> DataFrame:
    text = col("line_text")
    parsed = lines.filter(~is_blank(text)).withColumn(
        "fields", evaluate_once(raw_fields(text))
    )
    values = [
        parse_field_value(get("fields", pos)).alias(name)
        for name, pos in zip(columns, positions)
    ]
    return parsed.filter(col("fields").isNotNull()).select(
        "file_id", "line_no", *values
    )
