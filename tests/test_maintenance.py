"""Tests for replica sync, patch merging and state deduplication."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from snapwake import Capture, Counts, Feed, FeedPaths
from snapwake.errors import ReplicaMismatchError
from snapwake.operators.patches import PatchFormat
from snapwake.plans.maintenance import (
    merge_patches,
    deduplicate_state,
    sync_replica,
    verify_replica,
)
from snapwake.sources.tables import PublishedTable
from tests.support import bag, day
from tests.test_capture import LAYOUT, DAY_1_ROWS, SCHEMA, DAY_2_ROWS


@pytest.fixture
def capture(spark, tmp_path):
    return Capture(spark, Feed("stock", LAYOUT, FeedPaths.under(str(tmp_path))))


def test_sync_replica_is_idempotent(spark, table, capture, tmp_path):
    replica = PublishedTable(spark, f"{tmp_path}/replica")
    replica.publish(table(SCHEMA, DAY_1_ROWS))
    capture.seed(table(SCHEMA, DAY_1_ROWS))
    capture.run(table(SCHEMA, DAY_2_ROWS))
    for _ in range(2):
        sync_replica(replica, capture.store.change_files(), LAYOUT)
        assert bag(replica.read()) == bag([DAY_1_ROWS[0], *DAY_2_ROWS[1:]])
    verify_replica(replica.read(), table(SCHEMA, DAY_2_ROWS), LAYOUT)


def test_sync_replica_preserves_column_types(spark, table, capture, tmp_path):
    schema = "id int, note timestamp, price decimal(5,2)"
    timestamp = datetime(2024, 1, 1, 12, tzinfo=UTC)
    old_df = table(
        schema, [(1, timestamp, Decimal("1.10")), (2, timestamp, Decimal("2.00"))]
    )
    new_df = table(
        schema,
        [(1, timestamp.replace(microsecond=7), Decimal("1.15")), (3, None, None)],
    )
    replica = PublishedTable(spark, f"{tmp_path}/replica")
    replica.publish(old_df)
    capture.seed(old_df)
    capture.run(new_df)
    sync_replica(replica, capture.store.change_files(), LAYOUT)
    assert replica.read().dtypes == new_df.dtypes and bag(replica.read()) == bag(new_df)


@pytest.mark.parametrize(
    "copy, differences",
    [
        ([("a", "", "1")], 1),
        ([("a", "", None), ("b", "", "1")], 4),
        ([("a", "", "1"), ("b", "", "null")], 2),
        ([("a", "", "1"), *[("b", "", None)] * 3], 1),
        ([], 2),
    ],
)
def test_verify_replica_reports_drift(table, copy, differences):
    extract_df = table(SCHEMA, [("a", "", "1"), ("b", "", None)])
    with pytest.raises(ReplicaMismatchError) as exc_info:
        verify_replica(table(SCHEMA, copy), extract_df, LAYOUT)
    assert exc_info.value.report.count() == differences


def test_merge_patches_quarantines_invalid_patches_and_is_idempotent(
    spark, table, tmp_path
):
    invalid = [(3, None, "D", "stays", None, None), (4, day(1), "u", "stays", "", "9")]
    valid = [(1, day(2), "U", "moves", "", "7"), (2, day(1), "D", "moves", None, None)]
    patches_df = table(
        f"patch_id int, changed_at date, op_code string, {SCHEMA}", valid + invalid * 2
    )
    merged, quarantine = (
        PublishedTable(spark, f"{tmp_path}/{name}") for name in ("merged", "bad")
    )
    snapshot_df = table(SCHEMA, DAY_1_ROWS)
    for _ in range(2):
        merge_patches(snapshot_df, patches_df, PatchFormat(LAYOUT), merged, quarantine)
        snapshot_df = merged.read()
        assert bag(snapshot_df.drop("patch_id")) == bag(
            [DAY_1_ROWS[0], ("moves", "", "7"), DAY_1_ROWS[2]]
        )
        assert bag(quarantine.read()) == bag(invalid)


def test_feed_resumes_from_deduplicated_state(spark, table, capture):
    for _ in range(2):
        capture.run(table(SCHEMA, DAY_1_ROWS * 2))
    state = PublishedTable(spark, capture.feed.paths.current)
    assert [row.copies for row in deduplicate_state(state.read(), state).collect()] == [
        4,
        4,
        4,
    ]
    assert capture.run(table(SCHEMA, DAY_2_ROWS)).counts == Counts(1, 1, 1, 1)
