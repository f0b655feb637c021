"""Test that streaming output does not depend on micro-batch boundaries or restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from snapwake.booktrade import streams, streams_sql
from snapwake.booktrade.tables import (
    CATALOG_LAYOUT,
    CATALOG_PATCH_FORMAT,
    OFFERS_LAYOUT,
    SCHEMAS,
    load_table,
    load_offer_series,
    table_path,
)
from snapwake.operators.series import RUN, in_runs
from snapwake.plans.change_log import LoggedState
from snapwake.sources.batch_tables import AppendTable, UpsertTable
from snapwake.streaming import patches
from snapwake.streaming.extracts import (
    COMPLETION_MARKER_SCHEMA,
    ExtractStream,
    LandingZone,
)
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import assert_matches_sql, bag, day

PATCH_JOBS = {
    "stream_patch_upsert": patches.PatchUpsert,
    "stream_patch_classify": patches.PatchClassifier,
    "stream_hourly_change_counts": patches.HourlyPatchCounts,
}


def fail_after_writing(monkeypatch, job_class):
    """Make a job fail after writing a micro-batch but before committing it to the checkpoint."""
    original_write_batch = job_class.write_batch

    def write_and_fail(job, batch_df, batch_id):
        original_write_batch(job, batch_df, batch_id)
        raise InterruptedError

    monkeypatch.setattr(job_class, "write_batch", write_and_fail)


@pytest.mark.parametrize("name", PATCH_JOBS)
def test_incremental_patches_match_sql_after_batch_replay(
    spark, table, tmp_path, monkeypatch, name
):
    rows = generate_edge_case_rows(seed=3, runs=2)
    data_dir = write_tables(tmp_path, rows, without=["catalog_patches"])
    job = getattr(streams, name)
    work_dir = f"{tmp_path}/work"
    for batch_index in range(4):
        batch_df = table(
            SCHEMAS["catalog_patches"], rows["catalog_patches"][batch_index::4]
        )
        batch_df.write.mode("append").parquet(table_path(data_dir, "catalog_patches"))
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                fail_after_writing(patch, PATCH_JOBS[name])
                job(spark, data_dir, work_dir)
        result_df = job(spark, data_dir, work_dir)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), data_dir)


def test_extract_is_processed_only_when_it_and_earlier_extracts_are_complete(
    spark, table, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, generate_edge_case_rows(seed=4, runs=5))
    offers_df = load_table(spark, data_dir, "offer_extracts")
    series = load_offer_series(spark, data_dir)
    first_run, second_run, *later_runs = series.runs
    zone = LandingZone(
        spark, f"{tmp_path}/landing", SCHEMAS["offer_extracts"], "load_seq"
    )

    def process_available():
        job = ExtractStream(zone, f"{tmp_path}/work", OFFERS_LAYOUT)
        job.drain()
        return job.state

    def append_to_landing_zone(df):
        df.write.mode("append").partitionBy(RUN).parquet(zone.rows_path)

    assert process_available().last_run() is None
    zone.deliver(offers_df.filter(in_runs([first_run])))
    halves = [
        offers_df.filter(in_runs([second_run]) & (col("load_seq") % 2 == n))
        for n in (0, 1)
    ]
    append_to_landing_zone(halves[0])
    zone.deliver(offers_df.filter(in_runs(later_runs)))
    assert process_available().last_run() == first_run

    marker_df = table(
        COMPLETION_MARKER_SCHEMA,
        [(second_run, offers_df.filter(in_runs([second_run])).count())],
    )
    marker_df.write.mode("append").parquet(zone.seals_path)
    assert process_available().last_run() == first_run

    append_to_landing_zone(halves[1])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_writing(patch, ExtractStream)
        process_available()
    stream_state = process_available()
    batch_state = LoggedState(spark, f"{tmp_path}/batch", OFFERS_LAYOUT)
    batch_state.catch_up(series)
    assert bag(stream_state.log.read()) == bag(batch_state.log.read())
    assert bag(stream_state.read()) == bag(batch_state.read())


def create_offers_df(table, day_number):
    rows = [
        (10 * day_number + n, 0, day(day_number), 1, f"s{n}", None, "$1", "1", None)
        for n in range(10)
    ]
    return table(SCHEMAS["offer_extracts"], rows)


def test_duplicate_part_does_not_complete_partial_extract(spark, table, tmp_path):
    zone = LandingZone(
        spark, f"{tmp_path}/landing", SCHEMAS["offer_extracts"], "load_seq"
    )
    job = ExtractStream(zone, f"{tmp_path}/work", OFFERS_LAYOUT)
    zone.deliver(create_offers_df(table, 1))
    day_2_df = create_offers_df(table, 2).withColumn(
        "price", expr("if(sku = 's9', '$2', price)")
    )
    table(COMPLETION_MARKER_SCHEMA, [(day(2), 10)]).write.mode("append").parquet(
        zone.seals_path
    )

    def append_to_landing_zone(condition):
        day_2_df.filter(condition).write.mode("append").partitionBy(RUN).parquet(
            zone.rows_path
        )

    for _ in range(2):
        append_to_landing_zone("sku < 's5'")
    job.drain()
    assert job.state.last_run() == day(1)

    append_to_landing_zone("sku >= 's5'")
    job.drain()
    changes_df = (
        job.state.log.read().filter(in_runs([day(2)])).select("sku", "change_type")
    )
    assert bag(changes_df) == bag([("s9", "U")]) and job.state.read().count() == 10


def test_delivery_retry_before_completion_marker_adds_no_duplicates(
    spark, table, tmp_path
):
    zone = LandingZone(spark, str(tmp_path), SCHEMAS["offer_extracts"], "load_seq")
    offers_df = create_offers_df(table, 1)
    offers_df.filter("sku < 's5'").write.mode("append").partitionBy(RUN).parquet(
        zone.rows_path
    )
    zone.deliver(offers_df)
    assert bag(zone.read().select(offers_df.columns)) == bag(offers_df)
    assert bag(spark.read.parquet(zone.seals_path)) == bag([(day(1), 10)])


def corrupt_files(paths):
    """Overwrite files with invalid bytes so that any job reading them fails."""
    assert paths
    for path in paths:
        path.write_bytes(b"?" * path.stat().st_size)


def test_single_patch_lookup_prunes_snapshot_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(patches.SnapshotLookup, "facts_per_partition", 100)
    books_df = spark.range(1000).withColumns(
        dict.fromkeys(CATALOG_LAYOUT.columns, expr("string(id)"))
    )
    books_df.write.parquet(f"{tmp_path}/snapshot")
    snapshot_df = spark.read.parquet(f"{tmp_path}/snapshot")
    snapshot_lookup = patches.SnapshotLookup(
        snapshot_df, f"{tmp_path}/facts", CATALOG_PATCH_FORMAT
    )
    corrupt_files(list(tmp_path.glob("snapshot/*.parquet")))
    matched_df = snapshot_lookup.asked_by(books_df.filter("id = 7"))
    assert matched_df.count() == 2 and len(list(tmp_path.glob("facts/part=*"))) == 20
    assert 1 <= sum("/part=" in path for path in matched_df.inputFiles()) <= 2


def test_late_arriving_patch_does_not_scan_intervening_days(spark, tmp_path):
    def ingest_and_count(days_df, id_offset):
        df = days_df.selectExpr(
            f"id + {id_offset}", "timestamp_seconds(id * 86400)", "'U'", "'book'"
        )
        batch_df = df.toDF("patch_id", "changed_at", "op_code", "isbn_10")
        batch_df.write.mode("append").parquet(
            table_path(str(tmp_path), "catalog_patches")
        )
        return streams.stream_hourly_change_counts(
            spark, str(tmp_path), f"{tmp_path}/work"
        )

    ingest_and_count(spark.range(10), 0)
    corrupt_files(list(tmp_path.glob("work/seen/*/day=[1-8]/*.parquet")))
    counts_df = ingest_and_count(spark.range(0, 10, 9), 100)
    assert bag(counts_df.select("updates", "keys_touched")) == bag(
        [(2, 1)] * 2 + [(1, 1)] * 8
    )


def test_running_stream_detects_extracts_in_initially_empty_landing_zone(
    spark, tmp_path
):
    offers_df = load_table(
        spark,
        write_tables(tmp_path, generate_edge_case_rows(seed=5, runs=2)),
        "offer_extracts",
    )
    zone = LandingZone(
        spark, f"{tmp_path}/landing", SCHEMAS["offer_extracts"], "load_seq"
    )
    job = ExtractStream(zone, f"{tmp_path}/work", OFFERS_LAYOUT)
    query = job.start()
    try:
        query.processAllAvailable()
        zone.deliver(offers_df)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.state.last_run() == offers_df.agg(F.max(RUN)).first()[0]


def test_hourly_counts_recover_from_crash_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def fail_append(table, df):
        raise InterruptedError

    data_dir = write_tables(tmp_path, generate_edge_case_rows(seed=3, runs=2))
    work_dir = f"{tmp_path}/work"
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "add", fail_append)
        streams.stream_hourly_change_counts(spark, data_dir, work_dir)
    counts_df = streams.stream_hourly_change_counts(spark, data_dir, work_dir)
    assert_matches_sql(counts_df, streams_sql.STREAM_HOURLY_CHANGE_COUNTS, data_dir)


def test_base_segment_is_not_compacted_until_upserts_exceed_its_size(
    spark, table, tmp_path
):
    def list_segments():
        return {path.name for path in tmp_path.glob("t/segment=*")}

    target = UpsertTable(spark, f"{tmp_path}/t", ["id"], ["version"])
    target.add(spark.range(50_000).withColumn("version", lit(1)))
    for batch in ([(0, 3)], [(0, 2), (1, 0)], [(2, 2)]) * 3:
        target.add(table("id bigint, version int", batch))
    assert "segment=1" in list_segments() and len(list_segments()) <= 5
    assert bag(target.read().filter("version != 1")) == bag([(0, 3), (2, 2)])
    assert target.read().count() == 50_000

    for _ in range(2):
        target.add(spark.range(100_000).withColumn("version", lit(1)))
    assert len(list_segments()) == 1
    assert bag(target.read().filter("version != 1")) == bag([(0, 3), (2, 2)])
    assert target.read().count() == 100_000
