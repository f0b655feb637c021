"""Read a feed's CSV input, either permissively or with per-record validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, lit, struct, transform, when

from snapwake.config import CsvFormat, Feed, MalformedRecords
from snapwake.errors import ExtractError
from snapwake.functions.columns import evaluate_once
from snapwake.functions.csv_fields import parse_field_value, is_blank, raw_fields
from snapwake.sources.csv_files import read_csv
from snapwake.sources.csv_openings import FileGroup, group_files
from snapwake.sources.csv_records import read_records
from snapwake.sources.files import HadoopFileSystems
from snapwake.sources.scratch import create_local_table, materialize
from snapwake.sources.store import ReadErrors, Extract

# With this separator (two Unicode noncharacters) and quoting off, the CSV reader keeps lines intact.
_NO_SEPARATOR = "\uffff\ufffe"


def read_extract(spark: SparkSession, source: str, feed: Feed) -> Extract:
    """Read the CSV extract at a path or glob pattern."""
    fingerprint = HadoopFileSystems(spark).fingerprint(source)
    if fingerprint is None:
        raise ExtractError(f"there is no extract at {source}")
    csv_format = feed.csv
    columns = feed.layout.columns
    if csv_format.malformed is not MalformedRecords.TOLERATE:
        if groups := group_files(spark, source, csv_format):
            valid_df, read_errors = _read_and_validate(
                spark, groups, csv_format, columns
            )
            return Extract(valid_df, fingerprint, damage=read_errors)
    return Extract(
        read_csv(spark, source, csv_format, columns), fingerprint, needs_parsing=True
    )


def _read_and_validate(
    spark: SparkSession,
    groups: Sequence[FileGroup],
    csv_format: CsvFormat,
    columns: Sequence[str],
) -> tuple[DataFrame, ReadErrors | None]:
    """Parse the records once and return the valid rows along with any read errors."""
    group_dfs, rejected_files = [], {}
    for group in groups:
        header_names = group.names(csv_format.escape) if csv_format.header else columns
        records_df = _read_group_records(spark, group, csv_format)
        if header_error := _get_header_error(header_names, columns):
            rejected_files |= dict.fromkeys(group.files, header_error)
        column_indices = (
            None if header_error else [header_names.index(name) for name in columns]
        )
        expected_layout = {
            "places": lit(column_indices).cast("array<int>"),
            "width": lit(None if header_error else len(header_names)).cast("int"),
        }
        group_dfs.append(records_df.withColumns(expected_layout))

    line = col("line_text")
    fields = col("fields")
    expected_field_count = col("width")
    reason = (
        when(expected_field_count.isNull(), "no_header")
        .when(fields.isNull(), "malformed")
        .when(array_size(fields) < expected_field_count, "short")
        .when(array_size(fields) > expected_field_count, "long")
    )
    values = transform(
        "places", lambda i: parse_field_value(fields[i], csv_format.escape)
    )
    validated_df = (
        reduce(DataFrame.union, group_dfs)
        .filter(~is_blank(line))
        .withColumn("fields", evaluate_once(raw_fields(line, csv_format.escape)))
        .select(
            when(reason.isNull(), values).alias("values"),
            when(
                reason.isNotNull(), struct("file", reason.alias("reason"), line)
            ).alias("bad"),
        )
    )
    materialized = materialize(validated_df, "records", bad=count("bad"))
    valid_df = materialized.rows.filter(col("values").isNotNull())
    parsed_df = valid_df.select(
        *(col("values")[i].alias(name) for i, name in enumerate(columns))
    )
    if not (materialized.measures["bad"] or rejected_files):
        return parsed_df, None
    bad_lines_df = materialized.rows.filter(col("bad").isNotNull()).select("bad.*")
    rejected_files_df = create_local_table(
        spark, list(rejected_files.items()), "file string, fault string"
    )
    return parsed_df, ReadErrors(bad_lines_df, rejected_files_df)


def _get_header_error(
    header_names: Sequence[str] | None, columns: Sequence[str]
) -> str | None:
    if header_names is None:
        return "the header is malformed"
    missing_or_duplicated = [name for name in columns if header_names.count(name) != 1]
    return (
        f"the header lacks or repeats {missing_or_duplicated}"
        if missing_or_duplicated
        else None
    )


def _read_group_records(
    spark: SparkSession, group: FileGroup, csv_format: CsvFormat
) -> DataFrame:
    """Return the `file` and `line_text` of each record after the header."""
    if csv_format.multi_line:
        return read_records(
            spark, group.patterns, group.line_end, csv_format.escape, csv_format.header
        )
    file_path = col("_metadata.file_path").alias("file")
    # The reader already skips blank lines, so the header option must be off for a blank header.
    has_header = bool(group.header and group.header.strip())
    reader = spark.read.schema("line_text string").options(
        header=has_header,
        lineSep=group.line_end,
        sep=_NO_SEPARATOR,
        quote="",
        escape="",
    )
    return reader.csv(group.patterns).select(file_path, "line_text")
