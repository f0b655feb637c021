"""Detect the header and line separator of each file in a CSV extract."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

from snapwake.config import CsvFormat
from snapwake.functions.csv_fields import field_pattern
from snapwake.sources.files import HadoopFileSystems

# Read sizes in bytes, tried in order until one covers the file's entire first record.
_HEAD_READ_SIZES = (2**12, 2**18, 2**24)
_MAX_CONCURRENT_READS = 16


@dataclass(frozen=True)
class FileGroup:
    """Files that share a `header` line and `line_end`. `header` is None for headerless feeds."""

    header: str | None
    line_end: str
    files: list[str]

    @property
    def patterns(self) -> list[str]:
        """The file paths with glob characters escaped, since Spark readers expand wildcards."""
        return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in self.files]

    def names(self, escape: str) -> list[str] | None:
        """Parse the column names from the header, or return None if it is malformed."""
        field_regex = field_pattern(escape)
        escape_regex = re.escape(escape)
        if not re.fullmatch(f"(?:{field_regex},)+", f"{self.header},"):
            return None
        return [
            (
                re.sub(f'{escape_regex}(["{escape_regex}])', r"\1", name[1:-1])
                if name.startswith('"')
                else name
            )
            for name in re.findall(f"({field_regex}),", f"{self.header},")
        ]


def group_files(spark: SparkSession, path: str, csv: CsvFormat) -> list[FileGroup]:
    """Group the non-empty files at a path or glob pattern by header and line separator."""
    files = HadoopFileSystems(spark)
    paths = sorted(map(unquote, spark.read.text(path).inputFiles()))
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        group_keys = pool.map(
            lambda file_path: _sniff_header_and_line_end(files, file_path, csv), paths
        )
    groups = defaultdict(list)
    for file_path, group_key in zip(paths, group_keys):
        if group_key:
            groups[group_key].append(file_path)
    return [
        FileGroup(*group_key, group_paths) for group_key, group_paths in groups.items()
    ]


def _sniff_header_and_line_end(
    files: HadoopFileSystems, path: str, csv: CsvFormat
) -> tuple[str | None, str] | None:
    line_end_regex = (
        re.escape(csv.line_separator) if csv.line_separator else r"\r\n|\n|\r"
    )
    escape_regex = re.escape(csv.escape)
    quoted_regex = (
        rf'(?<![^,])"(?:[^"{escape_regex}]|{escape_regex}["{escape_regex}])*+(?:"|\Z)|'
        if csv.multi_line
        else ""
    )
    first_record_regex = re.compile(
        rf"((?>{quoted_regex}.)*?)({line_end_regex}|\Z)", re.DOTALL
    )
    for size in _HEAD_READ_SIZES:
        head = files.head(path, size)
        text = head.decode("utf-8-sig", errors="replace")
        match = first_record_regex.match(text)
        if len(head) < size or match.end() < len(text):
            break
    if not text:
        return None
    return match[1] if csv.header else None, match[2] or csv.line_separator or "\n"
