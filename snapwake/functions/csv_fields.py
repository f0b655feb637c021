"""Strict CSV field parsing.

Unlike Spark's CSV reader, these expressions do not parse malformed lines on a best-effort basis.
A field must either contain no double quotes or be fully quoted, with the `escape` character before
each embedded quote or escape character.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    trim,
    when,
)


def quoted_text_pattern(escape: str = "\\") -> str:
    """Return a regex matching the contents of a quoted field."""
    escape_re = re.escape(escape)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    return rf'(?:[^"{escape_re}]++|{escape_re}["{escape_re}])*+'


def field_pattern(escape: str = "\\") -> str:
    """Return a regex matching one field. It behaves the same in Java and Python."""
    return rf'(?>"{quoted_text_pattern(escape)}"|[^",]*+)'


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return trim(text) == ""


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some programs write at the start of a file."""
    return regexp_replace(line, r"\A\x{FEFF}", "")


def raw_fields(line: Column, escape: str = "\\") -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is malformed."""
    field_re = field_pattern(escape)
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",", -1)).when(
        line.rlike(rf"\A{field_re}(?:,{field_re})*+\z"),
        regexp_extract_all(terminated_line, lit(rf"\G({field_re}),"), 1),
    )


def parse_field_value(field: Column, escape: str = "\\") -> Column:
    """Unquote and unescape a raw field. Return null if it is empty."""
    unquoted = substr(field, lit(2), length(field) - 2)
    escape_re = re.escape(escape)
    unescaped = regexp_replace(unquoted, rf'{escape_re}(["{escape_re}])', "$1")
    is_empty = field.isin("", '""')
    return when(is_empty, None).when(field.startswith('"'), unescaped).otherwise(field)
