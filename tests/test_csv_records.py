"""Tests that reading multiline CSV records across input splits matches a sequential read."""

import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from snapwake import CsvFormat
from snapwake.functions.csv_fields import field_pattern
from snapwake.sources.csv_extracts import _read_group_records
from snapwake.sources.csv_openings import group_files
from tests.support import bag, settings


def split_records_sequentially(text, line_end, escape):
    field_regex = rf'(?>(?="){field_pattern(escape)}|(?:(?!{line_end})[^",])*+)'
    return re.findall(
        rf"(?s)({field_regex}(?:,{field_regex})*+|.*?)(?:{line_end}|\Z)", text
    )[:-1]


@pytest.mark.parametrize(
    "line_end, escape, header", [("\n", "\\", True), ("\r\n", '"', False)]
)
def test_parallel_read_of_one_file_matches_sequential_read(
    spark, tmp_path, line_end, escape, header
):
    # Synthetic fuzz input, deliberately malformed.
    fragments = ['"', '"\n', ',"', '",', ",", "\\", "é", "\n", '\n1,"a\n\nb",2\n']
    fuzz_text = "".join(random.Random(0).choices(fragments, k=3000))
    plain_lines = "kale,leek\n" * 200
    quote_lines = '"\n' * 801
    text = f'"a\nb",c\n1,"{plain_lines}"\n{quote_lines}{fuzz_text}\nx"y\n2,"{plain_lines}end'
    text = text.replace("\n", line_end)
    (tmp_path / "in.csv").write_bytes(text.encode("utf-8-sig"))
    csv = CsvFormat(header=header, multi_line=True, escape=escape)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "701"}):
        [group] = group_files(spark, str(tmp_path), csv)
        rows = (
            _read_group_records(spark, group, csv)
            .select("line_text", spark_partition_id())
            .collect()
        )
    expected = split_records_sequentially(text, line_end, escape)[header:]
    assert bag([row[:1] for row in rows]) == bag([(record,) for record in expected])
    assert len({row[1] for row in rows}) > 1
