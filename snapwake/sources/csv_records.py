"""Splittable reader for CSV files whose quoted values may contain line breaks.

Files are read line by line. `opens` is true if a line, parsed as the start of a record, ends inside
a quoted value. A line is a candidate record boundary (`stop`) unless, parsed from inside a quoted
value, it also ends inside one. `closes` is true if that parse ends a well-formed record. Every line
with `opens` set is also a boundary. A multiline record therefore spans from an `opens` line that did
not just close another record to the next boundary, provided that boundary has `closes` set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from snapwake.functions.csv_fields import field_pattern, quoted_text_pattern
from snapwake.sources.scratch import materialize

_SPLIT_KEY = ["file", "split"]
_PRECEDING_FRAME = Window.unboundedPreceding, -1


def read_records(
    spark: SparkSession, paths: list[str], line_end: str, escape: str, has_header: bool
) -> DataFrame:
    """Return the `file` and `line_text` of each record, skipping file headers if `has_header`.

    A line that starts no well-formed record is returned alone, so it cannot consume later lines.
    """
    lines_df = materialize(
        _add_local_quote_state(_read_numbered_lines(spark, paths, line_end, escape)),
        "lines",
    ).rows
    in_quotes = pmod(coalesce("base", "entry") + col("flips"), lit(2)) == 1
    next_boundary = coalesce("next_stop", "later_stop")
    last_line = when(in_quotes & next_boundary["closes"], next_boundary["number"]).when(
        col("stop.closes"), col("number")
    )
    tagged_df = lines_df.join(
        broadcast(_propagate_quote_state(lines_df)), _SPLIT_KEY
    ).withColumn("last", last_line)

    sorted_lines = sort_array(collect_list(struct("split", "number", "line_text")))
    record_text = array_join(sorted_lines["line_text"], line_end).alias("line_text")
    grouped = tagged_df.filter(col("last").isNotNull()).groupBy("file", "last")
    merged_df = grouped.agg(record_text, F.max("is_first").alias("is_first")).drop(
        "last"
    )
    records_df = (
        tagged_df.filter(col("last").isNull())
        .select(merged_df.columns)
        .union(merged_df)
    )
    return (records_df.filter(~col("is_first")) if has_header else records_df).drop(
        "is_first"
    )


def _read_numbered_lines(
    spark: SparkSession, paths: list[str], line_end: str, escape: str
) -> DataFrame:
    """Read all lines, assigning each a unique `number` that increases within its split."""
    lines_df = spark.read.text(paths, lineSep=line_end).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        col("value").alias("line_text"),
    )
    line = col("line_text")
    field_regex = field_pattern(escape)
    quoted_text_regex = quoted_text_pattern(escape)
    unclosed_regex = rf'(?:{field_regex},)*+"{quoted_text_regex}'
    closes_record = line.rlike(rf'\A{quoted_text_regex}"(?:,{field_regex})*+\z').alias(
        "closes"
    )
    boundary = when(
        ~line.rlike(rf'\A{quoted_text_regex}(?:",{unclosed_regex})?\z'),
        struct("number", closes_record),
    )
    return lines_df.withColumns(
        {"opens": line.rlike(rf"\A{unclosed_regex}\z"), "stop": boundary}
    )


def _add_local_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote state and next boundary (`next_stop`), computed within its split.

    A line ends inside quotes if `base + flips` is odd. A line with both `opens` and `closes` toggles
    that state. Any other boundary sets it, and `base` is null until the first such boundary.
    """
    split_window = Window.partitionBy(_SPLIT_KEY)
    running_window = split_window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, 0
    )
    following_window = split_window.orderBy(desc("number")).rowsBetween(
        *_PRECEDING_FRAME
    )
    toggles_state = col("opens") & col("stop.closes")
    base_state = when(
        col("stop").isNotNull() & ~toggles_state,
        col("opens").cast("long") - col("flips"),
    )
    return (
        lines_df.withColumn("flips", count_if(toggles_state).over(running_window))
        .withColumn(
            "is_first", (col("split") == 0) & (row_number().over(running_window) == 1)
        )
        .withColumn("base", last(base_state, ignorenulls=True).over(running_window))
        .withColumn("next_stop", last("stop", ignorenulls=True).over(following_window))
    )


def _propagate_quote_state(lines_df: DataFrame) -> DataFrame:
    """Return each split's `entry` state (odd if inside quotes) and following boundary (`later_stop`)."""
    splits_df = lines_df.groupBy(_SPLIT_KEY).agg(
        F.max("flips").alias("flips"),
        max_by("base", "number").alias("base"),
        F.min("stop").alias("stop"),
    )
    preceding_window = (
        Window.partitionBy("file").orderBy("split").rowsBetween(*_PRECEDING_FRAME)
    )
    following_window = (
        Window.partitionBy("file").orderBy(desc("split")).rowsBetween(*_PRECEDING_FRAME)
    )
    base_state = last(col("base") - col("before"), ignorenulls=True).over(
        preceding_window
    )
    return splits_df.withColumn(
        "before", coalesce(F.sum("flips").over(preceding_window), lit(0))
    ).select(
        *_SPLIT_KEY,
        (coalesce(base_state, lit(0)) + col("before")).alias("entry"),
        last("stop", ignorenulls=True).over(following_window).alias("later_stop"),
    )
