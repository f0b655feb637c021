"""Test the main change data capture job with file-backed and table-backed stores."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from snapwake import (
    Capture,
    Counts,
    CsvFormat,
    DeleteScope,
    DuplicateKeys,
    Feed,
    FeedPaths,
    Layout,
    TableStore,
    roll_back,
)
from snapwake.errors import (
    DuplicateKeyError,
    ExtractError,
    OutputExistsError,
    StateError,
)
from snapwake.operators.outcome import Baseline, compare_with_baseline
from snapwake.plans.nightly import run_feeds, summarize
from snapwake.plans.quarantine import run_with_quarantine
from snapwake.sources.stored_format import to_stored_format
from snapwake.sources.tables import PublishedTable
from tests.support import bag, md5_concat, get_physical_plan

SCHEMA = "id string, note string, price string"
LAYOUT = Layout(["id", "note", "price"], keys=["id"], ignored=["note"])
DAY_1_ROWS = [
    ("stays", "old note", "1"),
    ("moves", "old note", "2"),
    ("goes", "old note", "3"),
]
DAY_2_ROWS = [
    ("stays", "new note", "1"),
    ("moves", "new note", "5"),
    ("comes", "new note", "4"),
]


@pytest.fixture
def feed(tmp_path):
    return Feed("stock", LAYOUT, FeedPaths.under(str(tmp_path)))


@pytest.fixture(params=["files", "tables"])
def capture_of(request, spark, tmp_path):
    """Return a factory for Capture instances that share the same storage."""
    table_name = f"t{uuid.uuid4().hex}"

    def create_capture(feed):
        if request.param == "files":
            return Capture(spark, feed)
        return Capture(
            spark, feed, TableStore(spark, table_name, str(tmp_path), buckets=2)
        )

    return create_capture


def test_second_run_keeps_before_image_of_unchanged_rows(table, feed, capture_of):
    capture = capture_of(feed)
    assert capture.state() is None
    first = capture.run(table(SCHEMA, DAY_1_ROWS))
    second = capture.run(table(SCHEMA, DAY_2_ROWS))

    assert (first.run_no, first.initial_load, first.counts) == (
        1,
        True,
        Counts(inserted=3),
    )
    assert (second.run_no, second.initial_load, second.counts) == (
        2,
        False,
        Counts(1, 1, 1, 1),
    )
    expected = [
        ("N", *DAY_1_ROWS[0]),
        ("U", *DAY_2_ROWS[1]),
        ("I", *DAY_2_ROWS[2]),
        ("D", *DAY_1_ROWS[2]),
    ]
    assert bag(capture.outcome()) == bag(expected)
    assert bag(capture.state()) == bag([DAY_1_ROWS[0], *DAY_2_ROWS[1:]])


def test_state_is_plain_parquet_in_stored_format(spark, table, feed):
    capture = Capture(spark, feed)
    capture.run(table(SCHEMA, DAY_1_ROWS))
    capture.run(table(SCHEMA, DAY_2_ROWS))
    df = spark.read.parquet(feed.paths.current)
    assert df.columns == [
        "PCPid",
        "PCPnote",
        "PCPprice",
        "currentkeyhash",
        "currentnonkeyhash",
    ]
    assert bag(df) == bag(
        [
            (*r, md5_concat(r[0]), md5_concat(r[2]))
            for r in [DAY_1_ROWS[0], *DAY_2_ROWS[1:]]
        ]
    )
    assert not Path(feed.paths.staging).exists()


def test_skips_empty_change_files_except_on_initial_load(spark, table, feed):
    capture = Capture(spark, feed)
    written_change_types = []
    for rows in ([], DAY_1_ROWS, DAY_1_ROWS, [], DAY_2_ROWS):
        capture.run(table(SCHEMA, rows))
        written_change_types.append(capture.store.change_files().present())
        assert spark.read.parquet(feed.paths.current).count() == len(rows)
    assert written_change_types == [["I"], ["I"], [], ["D"], ["I"]]


def test_duplicate_keys_join_many_to_many(table, feed, capture_of, either_path):
    capture = capture_of(feed)
    capture.seed(table(SCHEMA, [(None, "a", "1"), ("null", "b", "2")]))
    result = capture.run(
        table(SCHEMA, [(None, "c", "1"), (None, "d", "1"), (None, "e", "3")])
    )
    assert result.counts == Counts(updated=4, unchanged=2)
    assert sorted(row.note for row in capture.state().collect()) == list("aacdee")


@pytest.mark.parametrize(
    "stored, incoming", [(DAY_1_ROWS * 2, DAY_2_ROWS), (DAY_1_ROWS, DAY_2_ROWS * 2)]
)
def test_writes_nothing_on_duplicate_key_error(
    spark, table, feed, tmp_path, stored, incoming
):
    capture = Capture(spark, replace(feed, duplicate_keys=DuplicateKeys.REFUSE))
    capture.seed(table(SCHEMA, stored))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(DuplicateKeyError) as exc_info:
        capture.run(table(SCHEMA, incoming))
    assert exc_info.value.report.count() == 3
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_initial_load_rejects_duplicate_keys_and_accepts_unique_keys(
    spark, table, feed
):
    capture = Capture(spark, replace(feed, duplicate_keys=DuplicateKeys.REFUSE))
    with pytest.raises(DuplicateKeyError):
        capture.run(table(SCHEMA, DAY_1_ROWS * 2))
    assert capture.run(table(SCHEMA, DAY_1_ROWS)).counts.inserted == 3


def test_unconsumed_change_files_block_next_run(spark, table, feed, tmp_path):
    feed = replace(feed, paths=replace(feed.paths, output_prefix=f"{tmp_path}/changes"))
    capture = Capture(spark, feed)
    capture.run(table(SCHEMA, DAY_1_ROWS))
    with pytest.raises(OutputExistsError):
        capture.run(table(SCHEMA, DAY_1_ROWS[:1]))
    assert bag(capture.state()) == bag(DAY_1_ROWS)


def test_rejects_extract_missing_configured_column(table, feed, capture_of):
    with pytest.raises(ExtractError, match="note"):
        capture_of(feed).run(table(SCHEMA, DAY_1_ROWS).drop("note"))


def test_feed_can_only_be_seeded_once(table, feed, capture_of):
    capture_of(feed).seed(table(SCHEMA, DAY_1_ROWS))
    with pytest.raises(StateError):
        capture_of(feed).seed(table(SCHEMA, DAY_1_ROWS))


@pytest.mark.parametrize(
    "layout", [LAYOUT.framed(), Layout(LAYOUT.columns, ["id", "price"])]
)
def test_new_layout_causes_no_spurious_changes(table, feed, capture_of, layout):
    capture_of(feed).seed(table(SCHEMA, DAY_1_ROWS))
    capture = capture_of(replace(feed, layout=layout, trust_stored_hashes=True))
    for _ in range(2):
        assert capture.run(table(SCHEMA, DAY_1_ROWS)).counts == Counts(unchanged=3)


def test_added_column_is_compared_only_in_subsequent_runs(table, feed, capture_of):
    capture_of(replace(feed, layout=LAYOUT.without(["price"]))).seed(
        table(SCHEMA, DAY_1_ROWS)
    )
    capture = capture_of(feed)
    assert capture.run(table(SCHEMA, DAY_1_ROWS)).counts == Counts(unchanged=3)
    assert capture.run(table(SCHEMA, DAY_2_ROWS)).counts == Counts(1, 1, 1, 1)


def test_rejects_key_column_missing_from_state(spark, table, feed):
    Capture(spark, replace(feed, layout=LAYOUT.without(["price"]))).seed(
        table(SCHEMA, DAY_1_ROWS)
    )
    rekeyed_feed = replace(feed, layout=Layout(LAYOUT.columns, ["price"]))
    with pytest.raises(StateError, match="price"):
        Capture(spark, rekeyed_feed).run(table(SCHEMA, DAY_1_ROWS))


@pytest.mark.parametrize(
    "trust, counts", [(True, Counts(updated=3)), (False, Counts(unchanged=3))]
)
def test_uses_externally_written_state_as_baseline(spark, table, feed, trust, counts):
    stale_df = to_stored_format(table(SCHEMA, DAY_1_ROWS), LAYOUT).withColumn(
        "currentnonkeyhash", lit("stale")
    )
    stale_df.write.parquet(feed.paths.current)
    capture = Capture(spark, replace(feed, trust_stored_hashes=trust))
    assert capture.run(table(SCHEMA, DAY_1_ROWS)).counts == counts


def test_supports_any_valid_column_name(table, feed, capture_of):
    columns = ["a.b (c)", "change_type", "it's `old`=\\"]
    capture = capture_of(
        replace(feed, layout=Layout(columns, columns[:1], columns[1:2]))
    )
    for rows in (DAY_1_ROWS, DAY_2_ROWS):
        result = capture.run(table(SCHEMA, rows).toDF(*columns))
    assert result.counts == Counts(1, 1, 1, 1) and capture.state().columns == columns


def test_partial_extracts_never_delete(spark, table, feed):
    capture = Capture(spark, replace(feed, partial_extracts=True))
    capture.seed(table(SCHEMA, DAY_1_ROWS))
    assert capture.run(table(SCHEMA, DAY_2_ROWS)).counts == Counts(1, 1, 0, 1, held=1)
    assert capture.store.change_files().present() == ["I", "U"]
    assert capture.run(table(SCHEMA, DAY_2_ROWS)).counts == Counts(unchanged=3, held=1)


def test_rows_outside_delete_scope_are_retained_until_later_run(spark, table, feed):
    capture = Capture(spark, feed)
    capture.seed(table(SCHEMA, [("a", "north", "1"), ("b", "south", "1")]))
    capture.run(
        table(SCHEMA, []), DeleteScope.only(table("note string", [("north",)] * 2))
    )
    assert bag(capture.store.change_files().read()) == bag([("D", "a", "north", "1")])
    assert bag(capture.state()) == bag([("b", "south", "1")])
    assert capture.run(table(SCHEMA, [])).counts == Counts(deleted=1)


def test_quarantined_key_keeps_its_stored_row(spark, table, feed, tmp_path):
    capture = Capture(spark, feed)
    quarantine = PublishedTable(spark, f"{tmp_path}/quarantine")
    capture.seed(table(SCHEMA, DAY_1_ROWS))
    rows = [("moves", "", "7"), ("moves", "", "8"), ("", "", "1"), ("BAD", "", "1")]
    rows += DAY_1_ROWS[:1] * 2
    result = run_with_quarantine(
        capture, table(SCHEMA, rows), col("id") != "BAD", quarantine
    )
    assert result.counts == Counts(deleted=1, unchanged=1, held=1)
    assert bag(capture.state()) == bag(DAY_1_ROWS[:2])
    reasons = sorted(row.reason for row in quarantine.read().collect())
    assert reasons == ["bad_key", "duplicate_key", "duplicate_key", "missing_key"]


def test_duplicate_key_report_is_readable_after_failed_quarantine_run(
    spark, table, feed, tmp_path
):
    capture = Capture(spark, replace(feed, duplicate_keys=DuplicateKeys.REFUSE))
    capture.seed(table(SCHEMA, DAY_1_ROWS * 2))
    quarantine = PublishedTable(spark, f"{tmp_path}/quarantine")
    with pytest.raises(DuplicateKeyError) as exc_info:
        run_with_quarantine(capture, table(SCHEMA, DAY_2_ROWS), lit(True), quarantine)
    assert sorted(row.new_rows for row in exc_info.value.report.collect()) == [0, 1, 1]


def test_each_rollback_restores_previous_state(spark, table, feed):
    capture = Capture(spark, feed)
    capture.run(table(SCHEMA, DAY_1_ROWS))
    capture.run(table(SCHEMA, DAY_2_ROWS))

    expected = bag(
        [("D", *DAY_2_ROWS[2]), ("U", *DAY_1_ROWS[1]), ("I", *DAY_1_ROWS[2])]
    )
    assert bag(roll_back(feed, capture.store)) == expected
    assert bag(capture.store.change_files().read()) == expected
    assert bag(capture.state()) == bag(DAY_1_ROWS)

    assert bag(roll_back(feed, capture.store)) == bag(
        [("D", *row) for row in DAY_1_ROWS]
    )
    assert capture.state() is None
    with pytest.raises(StateError):
        roll_back(feed, capture.store)
    assert capture.run(table(SCHEMA, DAY_2_ROWS)).run_no == 5


def test_failing_feed_does_not_affect_other_feeds(spark, table, feed, tmp_path):
    failing_feed = Feed(
        "broken", LAYOUT, FeedPaths.under(f"{tmp_path}/broken"), CsvFormat()
    )
    feed_extracts = [
        (failing_feed, [table(SCHEMA, DAY_1_ROWS), f"{tmp_path}/nowhere.csv"]),
        (feed, [table(SCHEMA, DAY_1_ROWS), table(SCHEMA, DAY_2_ROWS)]),
    ]
    failed, succeeded = summarize(spark, run_feeds(spark, feed_extracts)).collect()
    assert failed.inserted is None and "nowhere.csv" in failed.error
    assert tuple(succeeded) == ("stock", 1, 1, 1, 1, 0, None)
    assert bag(Capture(spark, failing_feed).state()) == bag(DAY_1_ROWS)


def test_reads_extract_by_table_name_and_exposes_views(spark, table, feed, tmp_path):
    store = TableStore(spark, f"t{uuid.uuid4().hex}", str(tmp_path))
    for rows in (DAY_1_ROWS, DAY_2_ROWS):
        table(SCHEMA, rows).createOrReplaceTempView("stock_extract")
        Capture(spark, feed, store).run("stock_extract")
    assert bag(spark.table(store.state_view).select("change_type")) == bag(list("IUN"))
    assert bag(spark.table(store.changes_view).select("change_type")) == bag(
        list("IUD")
    )


@pytest.mark.parametrize("trust", [False, True])
def test_stored_hashes_are_read_only_when_trusted(spark, table, feed, trust):
    capture = Capture(spark, replace(feed, trust_stored_hashes=trust))
    capture.seed(table(SCHEMA, DAY_1_ROWS))
    incoming_df = to_stored_format(table(SCHEMA, DAY_2_ROWS), LAYOUT)
    baseline = Baseline.of(capture.store.read_state(), capture.feed, incoming_df.schema)
    plan = get_physical_plan(compare_with_baseline(incoming_df, baseline, capture.feed))
    assert (
        "currentkeyhash" in plan.partition("ReadSchema")[2].splitlines()[0]
    ) == trust


def test_bucketed_state_avoids_shuffle_and_has_one_file_per_bucket(
    spark, feed, tmp_path
):
    df = spark.range(5000).selectExpr("string(id) AS id", "'' AS note", "'1' AS price")
    store = TableStore(spark, f"t{uuid.uuid4().hex}", str(tmp_path), buckets=4)
    for _ in range(2):
        Capture(spark, feed, store).run(df)
        assert len(store.read_outcome().inputFiles()) == 4
    incoming_df = to_stored_format(df, LAYOUT)
    baseline = Baseline.of(store.read_state(), feed, incoming_df.schema)
    assert (
        get_physical_plan(compare_with_baseline(incoming_df, baseline, feed)).count(
            "Exchange"
        )
        == 1
    )
