"""Test that a writer can crash at any rename without losing, duplicating or deleting data."""

import shutil
import uuid
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapwake import (
    Capture,
    Counts,
    Extract,
    Feed,
    FeedPaths,
    FileStore,
    TableStore,
    roll_back,
)
from snapwake.errors import ConfigError, StateError
from snapwake.sources import scratch
from snapwake.sources.files import HadoopFileSystems
from snapwake.sources.tables import DURING_PUBLISH, PartitionedTable, PublishedTable
from tests.support import bag, stopping_at_move
from tests.test_capture import LAYOUT, DAY_1_ROWS, SCHEMA, DAY_2_ROWS

EXPECTED_CHANGES = bag(
    [("U", *DAY_2_ROWS[1]), ("I", *DAY_2_ROWS[2]), ("D", *DAY_1_ROWS[2])]
)


def create_feed(base_dir):
    return Feed("stock", LAYOUT, FeedPaths.under(str(base_dir)))


def stop_while_publishing(step):
    if step == DURING_PUBLISH:
        raise InterruptedError


def test_run_recovers_from_crash_at_every_rename(spark, table, tmp_path):
    extract = Extract(table(SCHEMA, DAY_2_ROWS), identity="tuesday")
    for crash_point in count(1):
        feed = create_feed(tmp_path / str(crash_point))
        Capture(spark, feed).seed(table(SCHEMA, DAY_1_ROWS))
        with stopping_at_move(crash_point) as crash:
            Capture(spark, feed).run(extract)
        if not crash.happened:
            break
        restarted = Capture(spark, feed)
        record = restarted.run(extract)
        assert (record.run_no, record.counts) == (2, Counts(1, 1, 1, 1))
        assert bag(restarted.store.change_files().read()) == EXPECTED_CHANGES
        assert bag(restarted.state()) == bag([DAY_1_ROWS[0], *DAY_2_ROWS[1:]])
    assert crash_point > 8


def test_restart_after_last_rename_is_idempotent(spark, table, tmp_path):
    feed = create_feed(tmp_path)
    duplicate_key_rows = [("moves", "", "5"), ("moves", "", "6")]
    Capture(spark, feed).seed(table(SCHEMA, DAY_1_ROWS[1:2]))
    extract = Extract(table(SCHEMA, duplicate_key_rows), identity="tuesday")
    first_run, rerun = (Capture(spark, feed).run(extract) for _ in range(2))
    assert first_run == rerun and first_run.counts == Counts(updated=2)
    assert bag(Capture(spark, feed).state()) == bag(duplicate_key_rows)
    assert [path.name for path in tmp_path.glob("outbox/*")] == ["000002"]
    assert Capture(spark, feed).run(extract, force=True).run_no == 3


def test_interrupted_run_completes_before_next_extract(spark, table, tmp_path):
    feed = create_feed(tmp_path)
    Capture(spark, feed).seed(table(SCHEMA, DAY_1_ROWS))
    failing_capture = Capture(
        spark, feed, FileStore(spark, feed, on_step=stop_while_publishing)
    )
    with pytest.raises(InterruptedError):
        failing_capture.run(Extract(table(SCHEMA, DAY_2_ROWS), "tuesday"))

    capture = Capture(spark, feed)
    with pytest.raises(StateError, match="interrupted"):
        capture.state()
    record = capture.run(Extract(table(SCHEMA, DAY_2_ROWS[:2]), "wednesday"))
    assert (record.run_no, record.counts) == (3, Counts(deleted=1, unchanged=2))
    assert bag(capture.store.change_files(2).read()) == EXPECTED_CHANGES


def test_interrupted_rollback_completes_exactly_once(spark, table, tmp_path):
    feed = create_feed(tmp_path)
    capture = Capture(spark, feed)
    for rows in (DAY_1_ROWS, DAY_2_ROWS):
        capture.run(table(SCHEMA, rows))
    with pytest.raises(InterruptedError):
        roll_back(feed, FileStore(spark, feed, on_step=stop_while_publishing))
    inverse_changes_df = roll_back(feed, FileStore(spark, feed))
    assert bag(capture.state()) == bag(DAY_1_ROWS)
    assert bag(inverse_changes_df) == bag(
        [("D", *DAY_2_ROWS[2]), ("U", *DAY_1_ROWS[1]), ("I", *DAY_1_ROWS[2])]
    )


@pytest.mark.parametrize("archived", ["replaced", "deleted"])
def test_rollback_fails_when_archive_is_missing(spark, table, tmp_path, archived):
    capture = Capture(spark, create_feed(tmp_path))
    for rows in (DAY_1_ROWS, DAY_1_ROWS[:2]):
        capture.run(table(SCHEMA, rows))
    next(tmp_path.glob(f"current.history/000002-*/{archived}")).rename(
        tmp_path / "on tape"
    )
    with pytest.raises(StateError, match="cleared away"):
        roll_back(capture.feed, capture.store)
    assert capture.run(table(SCHEMA, DAY_1_ROWS)).counts == Counts(
        inserted=1, unchanged=2
    )


def test_rollback_of_copy_does_not_modify_original(spark, table, tmp_path):
    for rows in (DAY_1_ROWS, DAY_2_ROWS):
        Capture(spark, create_feed(tmp_path / "original")).run(table(SCHEMA, rows))
    paths_before = sorted(tmp_path.glob("original/**/*"))
    copy = Capture(
        spark, create_feed(shutil.copytree(tmp_path / "original", tmp_path / "copy"))
    )
    roll_back(copy.feed, copy.store)
    assert bag(copy.state()) == bag(DAY_1_ROWS)
    assert sorted(tmp_path.glob("original/**/*")) == paths_before


def test_empty_state_directory_triggers_initial_load(spark, table, tmp_path):
    feed = create_feed(tmp_path)
    Path(feed.paths.current).mkdir()
    assert Capture(spark, feed).run(table(SCHEMA, DAY_1_ROWS)).initial_load
    assert bag(Capture(spark, feed).state()) == bag(DAY_1_ROWS)


def test_stale_staging_files_are_archived_not_published(spark, table, tmp_path):
    feed = create_feed(tmp_path)
    Path(feed.paths.staging).mkdir()
    Path(feed.paths.staging, "leftover.parquet").write_text("half a file")
    capture = Capture(spark, feed)
    capture.run(table(SCHEMA, DAY_1_ROWS))
    assert bag(capture.state()) == bag(DAY_1_ROWS)
    assert [path.parent.name for path in tmp_path.rglob("leftover.parquet")] == [
        "stale_staging"
    ]


def test_failed_job_leaves_no_partial_output(spark, table, tmp_path):
    capture = Capture(spark, create_feed(tmp_path))
    capture.seed(table(SCHEMA, DAY_1_ROWS))
    paths_before = sorted(tmp_path.rglob("*"))
    failing_df = spark.sql(
        "SELECT 'k' id, '' note, string(raise_error('')) price FROM range(1)"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        capture.run(failing_df)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_commits_are_numbered_without_gaps(spark, tmp_path):
    journal = PublishedTable(spark, f"{tmp_path}/t").journal
    for commit_number in range(20):
        assert journal.last_number() == commit_number
        with journal.commit() as commit:
            commit.mark("nothing to place")
        assert journal.finished(commit_number + 1) == commit


def test_concurrent_write_conflict_fails_slower_writer(spark, tmp_path):
    slow_writer, fast_writer = (
        PublishedTable(spark, f"{tmp_path}/t") for _ in range(2)
    )
    with pytest.raises(
        StateError, match="another writer"
    ), slow_writer.journal.commit():
        fast_writer.publish(spark.range(3))
    assert slow_writer.read().count() == 3


def test_partition_overwrite_recovers_from_crash_at_every_rename(
    spark, table, tmp_path
):
    schema = "day int, kind string, v int"
    for crash_point in count(1):
        target = PartitionedTable(spark, f"{tmp_path}/{crash_point}", ["day", "kind"])
        target.replace(
            table(schema, [(1, "a", 1), (2, "a", 2), (2, "b", 3), (3, "a", 4)])
        )
        with stopping_at_move(crash_point) as crash:
            target.replace(
                table(schema, [(2, "b", 5)]), clearing=[3], notes={"done": True}
            )
        target.recover()
        if target.notes():
            assert bag(target.read()) == bag([(1, "a", 1), (2, "b", 5)])
        else:
            assert target.read().agg(F.sum("v")).first()[0] == 10
        if not crash.happened:
            break


def test_rerun_recovers_from_crash_before_view_refresh(
    spark, table, tmp_path, monkeypatch
):
    store = TableStore(spark, f"t{uuid.uuid4().hex}", str(tmp_path), buckets=1)
    capture = Capture(spark, replace(create_feed(tmp_path), paths=None), store)
    extract = Extract(table(SCHEMA, DAY_1_ROWS), "monday")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            TableStore, "_show", lambda *_: stop_while_publishing(DURING_PUBLISH)
        )
        capture.run(extract)
    assert capture.run(extract).run_no == 1
    assert spark.table(store.state_view).count() == 3


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    materialized = scratch.materialize(spark.range(5), "probe", total=F.sum("id"))
    assert (materialized.row_count, materialized.measures) == (5, {"total": 10})
    assert materialized.folder.path.startswith(scratch.get_shared_folder(spark))
    materialized.folder.remove()
    assert not HadoopFileSystems(spark).exists(materialized.folder.path)


def test_scratch_scope_removes_only_its_own_tables_on_failure(spark):
    earlier = scratch.materialize(spark.range(1), "earlier")
    with pytest.raises(InterruptedError), scratch.scratch_scope():
        inner = scratch.materialize(spark.range(2), "inner")
        raise InterruptedError
    later = scratch.materialize(spark.range(3), "later")
    exists = [
        HadoopFileSystems(spark).exists(materialized.folder.path)
        for materialized in (earlier, inner, later)
    ]
    assert exists == [True, False, True]


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.snapwake.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigError):
        scratch.get_shared_folder(spark)
