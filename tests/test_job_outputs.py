"""Tests for the files that book-trade jobs write in addition to the results they return."""

import pytest

from snapwake import FileStore
from snapwake.booktrade import intake, runs, safeguards, streams
from snapwake.booktrade.tables import (
    CATALOG_LAYOUT,
    build_feed,
    load_table,
    load_offer_series,
)
from snapwake.operators.audits import find_stale_hashes
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import bag

ROWS = generate_edge_case_rows(seed=9, runs=4)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), ROWS)


def test_headerless_change_files_contain_only_records(spark, data_dir, tmp_path):
    changes_df = runs.headerless_run(spark, data_dir, str(tmp_path))
    line_count = sum(
        path.read_bytes().count(b"\n")
        for path in tmp_path.glob("outbox/000002/*/*.csv")
    )
    assert line_count == changes_df.count() > 0


def test_files_with_invalid_headers_are_reported_and_skipped(spark, data_dir, tmp_path):
    loaded_ids = {
        row.file_id
        for row in intake.csv_header_scan(spark, data_dir, str(tmp_path)).collect()
    }
    rejected_ids = {
        row.file_id
        for row in spark.read.parquet(f"{tmp_path}/rejected_files").collect()
    }
    ids_with_header = {line[0] for line in ROWS["catalog_lines"] if line[3]}
    assert loaded_ids and rejected_ids == ids_with_header - loaded_ids


def test_column_role_change_updates_state_layout_and_hashes(spark, data_dir, tmp_path):
    safeguards.role_change_run(spark, data_dir, str(tmp_path))
    state = FileStore(
        spark, build_feed(str(tmp_path), "catalog", CATALOG_LAYOUT)
    ).read_state()
    assert state.record.layout == CATALOG_LAYOUT and not state.rows.isEmpty()
    assert find_stale_hashes(state.rows, CATALOG_LAYOUT).isEmpty()


def test_offers_with_suppressed_deletes_remain_in_state(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    held_df = safeguards.scoped_delete_run(spark, data_dir, str(tmp_path)).filter(
        "change_type = 'H'"
    )
    offers = load_offer_series(spark, data_dir)
    extract_count = offers.only(offers.runs[-1:]).snapshots().count()
    assert (
        spark.read.parquet(f"{tmp_path}/current").count() - extract_count
        == held_df.count()
        > 0
    )


def test_missing_table_fails_only_its_own_feed(spark, tmp_path):
    data_dir = write_tables(tmp_path, ROWS, without=["offer_extracts"])
    summary_df = runs.multi_feed_run(spark, data_dir, f"{tmp_path}/work")
    assert bag(summary_df.filter("inserted IS NULL").select("feed_name")) == bag(
        [("offers",)]
    )
    published_feeds = {path.parent.name for path in tmp_path.glob("work/*/current")}
    assert published_feeds == {"catalog", "editions"}


def test_resuming_extract_stream_is_idempotent(spark, data_dir, tmp_path):
    first, second = (
        bag(streams.stream_extract_runs(spark, data_dir, str(tmp_path))) for _ in "12"
    )
    assert first and first == second
    landing_df = spark.read.parquet(f"{tmp_path}/landing/rows")
    assert landing_df.count() == load_table(spark, data_dir, "offer_extracts").count()
