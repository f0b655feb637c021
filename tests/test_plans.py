"""Test the scans, shuffles and writes that determine each job's cost on large tables."""

import re

import pytest

from snapwake.booktrade import audits, diffs, history, intake
from snapwake.layout import Layout
from snapwake.operators import diff, sieve
from snapwake.operators.skew import BROADCAST_BYTES_SETTING
from tests.support import bag, get_physical_plan, settings


@pytest.fixture
def plan(spark, data_root):
    """Yield a function that returns a job's physical plan with auto-broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda job: get_physical_plan(job(spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (diffs.row_hashes, 0),
        (intake.csv_positional_scan, 0),
        (intake.csv_header_scan, 0),
        (diffs.updated_rows, 1),
        (diffs.cell_changes, 1),
        (history.net_changes, 1),
        (history.transient_changes, 1),
        (history.significant_price_changes, 1),
        (history.late_delivery_restatement, 1),
        (diffs.change_feed, 2),
        (diffs.next_snapshot, 2),
        (audits.silent_change_audit, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(plan, job, shuffles):
    plan_text = plan(job)
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles
    assert not re.search("Python|ExistingRDD|Cartesian|NestedLoop", plan_text)


def test_wide_rows_are_prefiltered_before_single_shuffle(plan):
    plan_nodes = re.findall(
        r"\b(Exchange|LeftSemi|FileScan(?=.*blurb))", plan(diffs.wide_row_changes)
    )
    assert plan_nodes[:3] == ["Exchange", "LeftSemi", "FileScan"]


@pytest.mark.parametrize("pages_per_scan", [2, 32_768])
def test_shuffled_wide_row_count_is_close_to_change_count(
    spark, monkeypatch, pages_per_scan
):
    def prefilter_and_count(*args):
        filtered_df = sieve.sieve(*args)
        shuffled_counts.append(filtered_df.count())
        return filtered_df

    shuffled_counts = []
    monkeypatch.setattr(sieve, "_PAGES_PER_SCAN", pages_per_scan)
    monkeypatch.setattr(diff, "sieve", prefilter_and_count)
    old_df = spark.range(100_000).selectExpr("id", "'old' AS blurb")
    new_df = spark.range(500, 100_500).selectExpr(
        "id", "if(id % 20 = 0, 'new', 'old') AS blurb"
    )
    no_broadcast_conf = {
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf):
        changes = bag(
            diff.diff_by_hash(old_df, new_df, Layout(["id", "blurb"], ["id"]))
        )
    expected = [("D", n, "old") for n in range(500)]
    expected += [("U", n, "new") for n in range(500, 100_000, 20)]
    expected += [("I", n, "old" if n % 20 else "new") for n in range(100_000, 100_500)]
    assert changes == bag(expected) and shuffled_counts[0] < 1.15 * len(expected)


def test_rows_without_hot_keys_are_sorted_once(plan):
    assert len(re.findall(r"\bSort ", plan(diffs.cell_changes))) == 1


def test_insert_detection_prunes_old_snapshot_to_key_column(plan):
    assert "ReadSchema: struct<isbn_10:string>" in plan(diffs.inserted_rows)


def test_date_filters_are_pushed_down_to_scan(plan):
    assert plan(diffs.typed_nested_diff).count("EqualTo(extract_date") == 2


def test_change_log_splits_initial_load_and_writes_one_file_per_small_partition(
    spark, data_root, tmp_path
):
    history.partitioned_change_log(spark, f"{data_root}/sf0.1", str(tmp_path))
    partition_dirs = sorted(tmp_path.glob("changes/extract_date=*/change_type=*"))
    initial_file_count, *later_file_counts = (
        len(list(path.glob("*.parquet"))) for path in partition_dirs
    )
    assert initial_file_count > 1
    assert len(later_file_counts) > 20 and set(later_file_counts) == {1}
