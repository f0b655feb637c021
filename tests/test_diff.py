"""Tests for the diff operators against a brute-force comparison of all old and new rows."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from snapwake import HashMode, Layout
from snapwake.operators import diff
from tests.support import bag

SCHEMA = "k1 string, k2 string, note string, a string, b string"
LAYOUT = Layout(["k1", "k2", "note", "a", "b"], keys=["k1", "k2"], ignored=["note"])
VALUES = [None, "", "null", "1", "11", "-"]
NULL_ROW = (None,) * 5


@pytest.fixture(params=HashMode)
def layout(request):
    return replace(LAYOUT, hash_mode=request.param)


def generate_snapshot(seed, num_rows):
    rng = random.Random(seed)
    return [
        (*rng.choices(VALUES, k=3), *rng.choices(VALUES[:3], k=2))
        for _ in range(num_rows)
    ]


def to_comparison_key(values, layout):
    if layout.hash_mode is HashMode.FRAMED:
        return values
    return "".join("null" if value is None else value for value in values)


def deduplicate_by_key(rows, layout):
    return list({to_comparison_key(row[:2], layout): row for row in rows}.values())


def brute_force_diff(old, new, layout):
    def matches(left, right):
        return to_comparison_key(left, layout) == to_comparison_key(right, layout)

    matched_pairs = [(o, n) for o in old for n in new if matches(o[:2], n[:2])]
    return (
        [("N" if matches(o[3:], n[3:]) else "U", o, n) for o, n in matched_pairs]
        + [
            ("D", o, NULL_ROW)
            for o in old
            if not any(matches(o[:2], n[:2]) for n in new)
        ]
        + [
            ("I", NULL_ROW, n)
            for n in new
            if not any(matches(o[:2], n[:2]) for o in old)
        ]
    )


def test_diff_handles_duplicate_and_colliding_keys(table, layout, either_path):
    old = generate_snapshot(1, 45)
    new = generate_snapshot(2, 45) + [("unseen", None, "", "", None)] * 3
    pairs = brute_force_diff(old, new, layout)
    op_counts = Counter(op for op, _, _ in pairs)
    assert len(op_counts) == 4

    def get_expected_rows(old_ops="", new_ops=""):
        return bag(
            [o if op in old_ops else n for op, o, n in pairs if op in old_ops + new_ops]
        )

    diff_args = table(SCHEMA, old), table(SCHEMA, new), layout
    assert bag(diff.build_change_feed(*diff_args)) == bag(
        [(op, *o, *n) for op, o, n in pairs]
    )
    assert bag(diff.inserted_rows(*diff_args)) == get_expected_rows(new_ops="I")
    assert bag(diff.updated_rows(*diff_args)) == get_expected_rows(new_ops="U")
    assert bag(diff.deleted_rows(*diff_args)) == get_expected_rows(old_ops="D")
    assert bag(diff.unchanged_rows(*diff_args)) == get_expected_rows(old_ops="N")
    assert bag(diff.build_next_snapshot(*diff_args)) == get_expected_rows(
        old_ops="N", new_ops="IU"
    )
    assert list(diff.count_changes(*diff_args).first()) == [
        op_counts[op] for op in "IUDN"
    ]


def test_diff_by_hash_matches_diff_by_value(table, layout):
    old, new = (
        deduplicate_by_key(generate_snapshot(seed, 45), layout) for seed in (3, 4)
    )
    pairs = brute_force_diff(old, new, layout)
    expected = [(op, *(o if op == "D" else n)) for op, o, n in pairs if op != "N"]
    changes_df = diff.diff_by_hash(table(SCHEMA, old), table(SCHEMA, new), layout)
    assert bag(changes_df) == bag(expected)


def test_self_diff_with_unique_keys_has_no_changes(table, layout):
    rows = deduplicate_by_key(generate_snapshot(5, 60), layout)
    counts_df = diff.count_changes(
        table(SCHEMA, rows), table(SCHEMA, rows[::-1]), layout
    )
    assert tuple(counts_df.first()) == (0, 0, 0, len(rows))


def test_duplicate_key_pairs_are_counted_without_materializing_them(spark):
    layout = Layout(["k", "v"], keys=["k"])
    df = spark.range(300_000).selectExpr(
        "string(least(id, 0)) AS k", "string(id % 3) AS v"
    )
    assert tuple(diff.count_changes(df, df, layout).first()) == (
        0,
        6 * 10**10,
        0,
        3 * 10**10,
    )
    duplicates_df = df.filter("v = '0'")
    assert diff.updated_rows(duplicates_df, duplicates_df, layout).isEmpty()
