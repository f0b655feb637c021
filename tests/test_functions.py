"""Tests for column expressions against plain Python reference results."""

import hashlib
from datetime import UTC, datetime

from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, transform

from snapwake import HashMode, Layout
from snapwake.functions.csv_fields import parse_field_value, raw_fields
from snapwake.functions.hashing import hash_columns, with_hashes
from snapwake.functions.text import dollars_as_cents, trigrams, unicode_nfc
from tests.support import md5_concat, settings

few_examples = example_settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply(table, column_fn, texts):
    df = table("text string", [(text,) for text in texts])
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def test_concat_hashes_use_no_separator(table):
    rows = [("ab", "c", "x", None), ("a", "bc", "y", "null"), (None, "", "z", "é😀")]
    layout = Layout(
        ["k.1", "k `2`", "note", "v"], keys=["k.1", "k `2`", "note"], ignored=["note"]
    )
    extract_df = table("a string, b string, c string, d string", rows).toDF(
        *layout.columns
    )
    hashed_df = with_hashes(extract_df, layout)
    assert [row[-2:] for row in hashed_df.collect()] == [
        (md5_concat(*r[:2]), md5_concat(r[3])) for r in rows
    ]


def test_nonkey_hash_uses_empty_string_without_tracked_columns(table):
    hashed_df = with_hashes(table("k string", [("a",)]), Layout(["k"], ["k"]))
    assert hashed_df.first().nonkeyhash == hashlib.md5(b"").hexdigest()


def test_framed_hashes_differ_for_distinct_values(table):
    values = [None, "", "null", "-", "0:", "1:a", "a", "1:", ":"]
    df = table("a string, b string", [(a, b) for a in values for b in values])
    assert (
        df.select(hash_columns(df, ["a", "b"], HashMode.FRAMED)).distinct().count()
        == 81
    )


def test_non_string_types_hash_by_value(spark):
    def count_distinct_hashes(*values):
        df = spark.sql(f"SELECT * FROM VALUES ({'), ('.join(values)}) AS t(v)")
        return df.select(hash_columns(df, ["v"], HashMode.FRAMED)).distinct().count()

    assert count_distinct_hashes("0.0D", "-0.0D") == 1
    assert count_distinct_hashes("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)") == 1
    assert (
        count_distinct_hashes(
            "array('a, b')", "array('a', 'b')", "array(NULL)", "array('null')"
        )
        == 4
    )
    assert count_distinct_hashes("X'FE'", "X'FF'") == 2
    assert count_distinct_hashes("named_struct('a', NULL::INT)", "NULL") == 2


def test_timestamp_hashes_are_independent_of_session_time_zone(spark, table):
    # Both instants are 02:30 in Berlin, on the night that daylight saving time ends.
    df = table(
        "t timestamp", [(datetime(2024, 10, 27, h, 30, tzinfo=UTC),) for h in (0, 1)]
    )
    hashes = []
    for zone in ("UTC", "Europe/Berlin"):
        with settings(spark, {"spark.sql.session.timeZone": zone}):
            hashes.append(df.select(hash_columns(df, ["t"], HashMode.FRAMED)).collect())
    assert hashes[0] == hashes[1] and len(set(hashes[0])) == 2


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab,"\\ \n😀'), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_quoted_fields_round_trip(table, records):
    def quote(field):
        if not set(field) & set(',"'):
            return field
        return '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'

    lines = [",".join(map(quote, record)) for record in records]

    def parse_line(line):
        return transform(raw_fields(line), lambda field: parse_field_value(field))

    parsed = apply(table, parse_line, lines)
    assert parsed == [[field or None for field in record] for record in records]


def test_invalid_quoting_makes_line_malformed(table):
    lines = ['"a', 'a"', 'a,"b"c', ' "a"', '"a""b"', '"a\\"']
    assert apply(table, raw_fields, lines) == [None] * len(lines)


def test_very_long_lines_are_fully_parsed(table):
    lines = ['"' + 'x\\"' * 200_000 + '",y', '"a",' * 100_000]
    assert apply(table, lambda line: array_size(raw_fields(line)), lines) == [
        2,
        100_001,
    ]


def test_only_well_formed_prices_are_parsed(table):
    texts = [
        "$0.07",
        "$9999999.99",
        "$10000000.00",
        "$1.5",
        "1.50",
        "$1.50\n",
        "$١.50",
        None,
    ]
    assert apply(table, dollars_as_cents, texts) == [7, 999_999_999, *[None] * 6]


@few_examples
@given(st.lists(st.text("ab \n😀é", max_size=8), min_size=20, max_size=40))
def test_trigrams_use_unicode_code_points(table, texts):
    expected = [
        sorted({text[i : i + 3] for i in range(len(text) - 2)}) for text in texts
    ]
    assert [sorted(grams) for grams in apply(table, trigrams, texts)] == expected


def test_nfc_normalization_preserves_nulls(table):
    assert apply(table, unicode_nfc, ["e\u0301", None, ""]) == ["\xe9", None, ""]
