"""Read CSV extracts and write CSV change files.

All columns are strings. Empty strings and nulls are equivalent in a file and are read as null. All
other strings round-trip unchanged, including quotes, line breaks and surrounding whitespace.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array_position, col, lit, struct, to_csv
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from snapwake.changes import (
    CHANGE_TYPE,
    CHANGE_TYPE_NAMES,
    REPORTED_CHANGE_TYPES,
    has_change_type,
)
from snapwake.config import CsvFormat, Feed
from snapwake.errors import ExtractError, OutputExistsError
from snapwake.functions.columns import get_columns
from snapwake.functions.hashing import to_canonical_string
from snapwake.functions.text import empty_to_null
from snapwake.layout import Layout
from snapwake.sources.csv_openings import FileGroup, group_files
from snapwake.sources.csv_records import read_records
from snapwake.sources.files import HadoopFileSystems, TempFolder
from snapwake.sources.scratch import create_local_table, scratch_scope
from snapwake.sources.stored_format import configured_columns

_LINE_END = "\n"
_BYTE_ORDER_MARK = "\ufeff"

# Temporary partition column used when writing, named to avoid collisions with feed columns.
CLASS_FOLDER = "snapwake_change_class"


def text_schema(columns: Sequence[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


def as_csv_values(rows: DataFrame) -> DataFrame:
    """Cast all columns to string and convert empty strings to null, as a CSV round trip would."""
    string_columns = [
        (
            empty_to_null(column)
            if isinstance(field.dataType, StringType)
            else column.cast("string")
        )
        for field, column in zip(rows.schema, get_columns(rows.columns))
    ]
    return rows.select(string_columns).toDF(*rows.columns)


def select_configured(
    rows: DataFrame, columns: Sequence[str], source_name: str = "the extract"
) -> DataFrame:
    """Select the configured columns of an extract by exact name, dropping any others."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ExtractError(
            f"{source_name} lacks the columns {missing}; it has {rows.columns}"
        )
    return rows.select(get_columns(columns))


def read_csv(
    spark: SparkSession, path: str, csv: CsvFormat, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the CSV files at a path or glob pattern.

    With a header, `columns` are matched by name in each file and default to all columns. Without
    one, they are assigned by position. Line breaks in values are preserved for any line separator.
    """

    def read_group(group: FileGroup, paths: str | list[str]) -> DataFrame:
        reader = spark.read.options(**_dialect_options(csv), multiLine=csv.multi_line)
        if csv.multi_line or csv.line_separator:
            reader = reader.option("lineSep", group.line_end)
        if not csv.header:
            return reader.schema(text_schema(columns)).csv(paths)
        names = group.names(csv.escape) or []
        if names and all(names.count(name) == 1 for name in columns or names):
            positional_names = [f"_{index}" for index in range(len(names))]
            # Spark warns if the schema differs from the header, but rejects duplicate names.
            is_valid = all(names) and len(set(map(str.lower, names))) == len(names)
            df = (
                reader.schema(text_schema(names if is_valid else positional_names))
                .csv(paths)
                .toDF(*positional_names)
            )
            return df.select(
                *(df[names.index(name)].alias(name) for name in columns or names)
            )
        # Fall back to Spark's header parsing, which also tolerates blank lines and stray quotes.
        file_dfs = (
            select_configured(df := reader.csv(pattern), columns or df.columns, file)
            for pattern, file in zip(group.patterns, group.files)
        )
        return reduce(DataFrame.unionByName, file_dfs)

    groups = group_files(spark, path, csv)
    if not groups:
        if csv.header:
            raise ExtractError(f"{path} is empty and lacks even a header")
        return create_local_table(spark, [], text_schema(columns))
    if len(groups) == 1:
        return read_group(groups[0], path)
    return reduce(
        DataFrame.unionByName, (read_group(group, group.patterns) for group in groups)
    )


def write_csv(rows: DataFrame, path: str, csv: CsvFormat) -> None:
    """Write `rows` as a new folder of CSV files."""
    _build_writer(rows, csv).csv(path)


def _dialect_options(csv: CsvFormat) -> dict:
    return {
        "header": csv.header,
        "escape": csv.escape,
        "charToEscapeQuoteEscaping": csv.escape,
    }


def _build_writer(rows: DataFrame, csv: CsvFormat) -> DataFrameWriter:
    flat_df = _flatten_columns(rows)
    return flat_df.write.options(**_write_options(flat_df, csv))


def _render_single_file_lines(
    rows: DataFrame, change_types: Sequence[str], csv: CsvFormat
) -> DataFrame:
    """Render CSV lines into one partition per change type, with the header first if enabled.

    Rendering happens before the shuffle, so the single task writing each file only appends lines.
    """
    flat_df = _flatten_columns(rows)
    names = flat_df.drop(CLASS_FOLDER).columns
    options = _write_options(flat_df, csv)

    def render_lines(df: DataFrame, values: Iterable[Column], rank: int) -> DataFrame:
        line = to_csv(struct(*values), options)
        return df.select(line.alias("line"), CLASS_FOLDER, lit(rank).alias("rank"))

    lines_df = render_lines(flat_df, get_columns(names), 1)
    if csv.header:
        change_types_df = create_local_table(
            rows.sparkSession, list(zip(change_types)), text_schema([CLASS_FOLDER])
        )
        lines_df = lines_df.union(render_lines(change_types_df, map(lit, names), 0))
    partition_id = (
        array_position(lit(list(change_types)), col(CLASS_FOLDER)).cast("int") - 1
    )
    partitioned_df = lines_df.repartitionById(len(change_types), partition_id)
    return partitioned_df.sortWithinPartitions(CLASS_FOLDER, "rank").drop("rank")


def _flatten_columns(rows: DataFrame) -> DataFrame:
    unsupported_types = (ArrayType, MapType, StructType, BinaryType)
    flat_columns = [
        (
            to_canonical_string(column, field.dataType)
            if isinstance(field.dataType, unsupported_types)
            else column
        )
        for field, column in zip(rows.schema, get_columns(rows.columns))
    ]
    return rows.select(flat_columns).toDF(*rows.columns)


def _write_options(flat_df: DataFrame, csv: CsvFormat) -> dict:
    return dict(
        **_dialect_options(csv),
        lineSep=_LINE_END,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        quoteAll=_needs_all_quoted(flat_df.drop(CLASS_FOLDER), csv),
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )


def _needs_all_quoted(rows: DataFrame, csv: CsvFormat) -> bool:
    """Return whether `quoteAll` is needed. Without it, readers would drop a single-column null
    (written as an empty line) or a value's leading byte order mark at the start of a file.
    """
    if len(rows.columns) == 1:
        return True
    first_column = get_columns(rows.columns)[0].cast("string")
    return (
        not csv.header
        and not rows.filter(first_column.startswith(_BYTE_ORDER_MARK)).isEmpty()
    )


class ChangeFiles:
    """The outputs of one run: `<prefix>_inserted`, `<prefix>_updated` and `<prefix>_deleted`.

    Each output is a folder of part files, or a single `.csv` file if `csv.single_file` is set.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, csv: CsvFormat, layout: Layout
    ):
        self._spark = spark
        self._files = HadoopFileSystems(spark)
        self._csv = replace(csv, multi_line=True, line_separator=_LINE_END)
        self._layout = layout
        self._columns = layout.columns
        extension = ".csv" if csv.single_file else ""
        self.paths = {
            change_type: self._files.qualified(
                f"{prefix}_{CHANGE_TYPE_NAMES[change_type]}{extension}"
            )
            for change_type in REPORTED_CHANGE_TYPES
        }

    @classmethod
    def of_run(cls, spark: SparkSession, feed: Feed, run_no: int) -> ChangeFiles:
        """Return the change files for a feed's run, whether or not they have been written yet."""
        prefix = feed.paths.output_prefix.replace("{run}", f"{run_no:06d}")
        return cls(spark, prefix, feed.csv, feed.layout)

    def present(self) -> list[str]:
        """Return the codes of the change types whose output exists."""
        return [
            change_type
            for change_type, path in self.paths.items()
            if self._files.exists(path)
        ]

    def file_name(self, change_type: str) -> str:
        """Return the base name of the output path for a change type."""
        return posixpath.basename(self.paths[change_type])

    def require_absent(self) -> None:
        """Raise if any output exists, as it would be overwritten or mistaken for this run's."""
        existing_paths = [self.paths[change_type] for change_type in self.present()]
        if existing_paths:
            raise OutputExistsError(
                f"change files of an earlier run are still there: {existing_paths}"
            )

    def read_class(self, change_type: str) -> DataFrame:
        """Read the output for one change type."""
        columns = None if self._csv.header else self._columns
        return read_csv(self._spark, self.paths[change_type], self._csv, columns)

    def count_class(self, change_type: str) -> int:
        """Count the records for one change type. Even a single file is counted in parallel."""
        paths, csv = [self.paths[change_type]], self._csv
        with scratch_scope():
            return read_records(
                self._spark, paths, _LINE_END, csv.escape, csv.header
            ).count()

    def read(self) -> DataFrame:
        """Read all outputs with a leading change type column, treating missing outputs as empty."""
        reader = self._spark.read.schema(text_schema(self._columns)).options(
            **_dialect_options(self._csv),
            multiLine=True,
            lineSep=_LINE_END,
            enforceSchema=False,
        )
        output_dfs = [
            reader.csv(self.paths[change_type]).select(
                lit(change_type).alias(CHANGE_TYPE), "*"
            )
            for change_type in self.present()
        ]
        if not output_dfs:
            return create_local_table(
                self._spark, [], text_schema([CHANGE_TYPE, *self._columns])
            )
        return reduce(DataFrame.union, output_dfs)

    def prepare(
        self, label: str, outcome_df: DataFrame, change_types: Sequence[str]
    ) -> dict[str, str]:
        """Write outputs to hidden staging paths in one pass and map each to its final path.

        Exactly the given `change_types` get an output, even if empty. Single files are concatenated
        from part files if the file system supports it, and otherwise written by one task each.
        """
        if not change_types:
            return {}
        output_folder = posixpath.dirname(self.paths[change_types[0]])
        changes_df = outcome_df.filter(has_change_type(*change_types)).select(
            *configured_columns(self._layout), col(CHANGE_TYPE).alias(CLASS_FOLDER)
        )
        use_concat = self._csv.single_file and self._files.can_concatenate(
            output_folder
        )
        staging_paths = {
            change_type: f"{output_folder}/_{CHANGE_TYPE_NAMES[change_type]}-{label}"
            for change_type in change_types
        }
        with TempFolder(self._files, output_folder, "_writing") as temp_path:
            if self._csv.single_file and not use_concat:
                lines_df = _render_single_file_lines(
                    changes_df, change_types, self._csv
                )
                lines_df.write.partitionBy(CLASS_FOLDER).text(
                    f"{temp_path}/parts", lineSep=_LINE_END
                )
            else:
                writer = _build_writer(changes_df, self._csv).partitionBy(CLASS_FOLDER)
                writer.csv(
                    f"{temp_path}/parts", header=self._csv.header and not use_concat
                )
            for change_type, path in staging_paths.items():
                self._files.move(
                    self._assemble(temp_path, change_type, use_concat), path
                )
        return {
            path: self.paths[change_type] for change_type, path in staging_paths.items()
        }

    def _assemble(self, temp_path: str, change_type: str, use_concat: bool) -> str:
        """Assemble a change type's part files into its output file or folder and return the path."""
        folder = f"{temp_path}/parts/{CLASS_FOLDER}={change_type}"
        part_files = [f"{folder}/{name}" for name in self._files.names(folder)]
        if not part_files or (use_concat and self._csv.header):
            part_files.insert(
                0, self._write_opening(f"{temp_path}/opening-{change_type}", folder)
            )
        if not self._csv.single_file:
            return folder
        if len(part_files) == 1:
            return part_files[0]
        self._files.concatenate(part_files, f"{folder}/joined.csv")
        return f"{folder}/joined.csv"

    def _write_opening(self, temp_path: str, folder: str) -> str:
        """Write a part file containing only the header, if any, to `folder` and return its path."""
        write_csv(
            create_local_table(self._spark, [], text_schema(self._columns)),
            temp_path,
            self._csv,
        )
        header_path = f"{folder}/opening.csv"
        self._files.move(f"{temp_path}/{self._files.names(temp_path)[0]}", header_path)
        return header_path
