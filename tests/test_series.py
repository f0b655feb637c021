"""Test that tables built from an extract series do not depend on how the runs are batched."""

from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snapwake import Capture, Feed, FeedPaths
from snapwake.booktrade import intake, intake_sql
from snapwake.booktrade.tables import (
    OFFERS_LAYOUT,
    SELLER_KEY_COLUMNS,
    load_offer_series,
)
from snapwake.functions.text import dollars_as_cents
from snapwake.operators.profiles import profile_candidate_keys
from snapwake.operators.series import RUN, ExtractSeries
from snapwake.plans.change_log import ChangeLog, LoggedState
from snapwake.plans.delete_guard import GuardedState
from snapwake.plans.key_sketches import KeySketches
from snapwake.plans.running_totals import RunningTotals
from snapwake.plans.tombstones import TombstoneState
from snapwake.plans.versions import VersionHistory
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import (
    assert_matches_sql,
    bag,
    day,
    get_physical_plan,
    stopping_at_move,
)

INCREMENTAL_CONSUMERS = {
    "log": (
        lambda spark, path: LoggedState(spark, path, OFFERS_LAYOUT),
        lambda t: [t.read(), t.log.read()],
    ),
    "guard": (
        lambda spark, path: GuardedState(spark, path, SELLER_KEY_COLUMNS),
        lambda t: [t.read(), t.verdicts()],
    ),
    "versions": (VersionHistory, lambda t: [t.read()]),
    "tombstones": (TombstoneState, lambda t: [t.read()]),
    "sketches": (KeySketches, lambda t: [t.turnover()]),
}


@pytest.fixture(scope="module")
def series(spark, tmp_path_factory):
    return load_offer_series(
        spark,
        write_tables(tmp_path_factory.mktemp("offers"), generate_edge_case_rows(2, 7)),
    )


@pytest.mark.parametrize("kind", INCREMENTAL_CONSUMERS)
def test_incremental_processing_matches_single_batch(spark, series, tmp_path, kind):
    create_consumer, read_outputs = INCREMENTAL_CONSUMERS[kind]
    single_batch = create_consumer(spark, f"{tmp_path}/at_once")
    single_batch.catch_up(series)
    for num_runs in (0, 2, 3, 4, 7, 7):
        incremental = create_consumer(spark, f"{tmp_path}/in_steps")
        incremental.catch_up(series.only(series.runs[:num_runs]))
    assert incremental.last_run() == series.runs[-1]
    assert list(map(bag, read_outputs(incremental))) == list(
        map(bag, read_outputs(single_batch))
    )


def test_backfill_matches_daily_runs(spark, series, tmp_path):
    series = series.only(series.runs[3:])
    backfill = LoggedState(spark, f"{tmp_path}/backlog", OFFERS_LAYOUT)
    backfill.catch_up(series)
    daily = Capture(
        spark,
        Feed("offers", OFFERS_LAYOUT.framed(), FeedPaths.under(f"{tmp_path}/daily")),
    )
    for run in series.runs:
        daily.run(series.only([run]).snapshots())
        changes_df = (
            backfill.log.read()
            .filter(col(RUN) == run)
            .select("change_type", *OFFERS_LAYOUT.columns)
        )
        assert bag(changes_df) == bag(daily.outcome().filter("change_type != 'N'"))
    assert bag(backfill.read().select(*OFFERS_LAYOUT.columns)) == bag(daily.state())


def test_interrupted_backfill_processes_each_run_exactly_once(spark, series, tmp_path):
    series = series.only(series.runs[-2:])
    baseline = LoggedState(spark, f"{tmp_path}/undisturbed", OFFERS_LAYOUT)
    baseline.catch_up(series)
    for crash_point in count(4, step=4):
        state = LoggedState(spark, f"{tmp_path}/{crash_point}", OFFERS_LAYOUT)
        state.runs_per_step = 1
        with stopping_at_move(crash_point) as crash:
            state.catch_up(series)
        state.catch_up(series)
        assert bag(state.log.read()) == bag(baseline.log.read())
        assert bag(state.read()) == bag(baseline.read())
        if not crash.happened:
            break


def test_rewriting_date_overwrites_only_its_partition(spark, series, tmp_path):
    log = ChangeLog(spark, f"{tmp_path}/log", OFFERS_LAYOUT)
    last_run = series.runs[-1]
    log.write(series.changes(), series.runs)
    expected = bag(
        log.read().filter((col(RUN) < last_run) | (col("change_type") == "I"))
    )
    log.write(
        series.changes().filter((col(RUN) == last_run) & (col("change_type") == "I")),
        [last_run],
    )
    assert bag(log.read()) == expected
    assert [path.name for path in (tmp_path / f"log/{RUN}={last_run}").iterdir()] == [
        "change_type=I"
    ]


def test_guarded_state_holds_latest_accepted_extract_per_seller(
    spark, series, tmp_path
):
    state = GuardedState(spark, str(tmp_path), SELLER_KEY_COLUMNS)
    state.catch_up(series)
    assert not state.verdicts().filter("NOT accepted").isEmpty()
    accepted_df = (
        state.verdicts()
        .filter("accepted")
        .groupBy(*SELLER_KEY_COLUMNS)
        .agg(F.max(RUN).alias(RUN))
    )
    expected_df = (
        series.snapshots()
        .join(accepted_df, [*SELLER_KEY_COLUMNS, RUN])
        .select(*OFFERS_LAYOUT.columns, RUN)
    )
    assert bag(state.read()) == bag(expected_df)


def test_running_totals_match_full_recompute_and_apply_each_run_once(
    spark, series, tmp_path
):
    totals = RunningTotals(
        spark,
        str(tmp_path),
        SELLER_KEY_COLUMNS,
        lambda row: dollars_as_cents(row["price"]),
    )
    for num_runs in (3, 3, 7):
        totals.apply(series.changes(), series.runs[:num_runs])
    latest_df = series.only(series.runs[-1:]).snapshots()
    recomputed_df = latest_df.groupBy(*SELLER_KEY_COLUMNS).agg(
        F.count("*"), F.sum(dollars_as_cents(col("price")))
    )
    summary_df = (
        totals.summary()
        .filter("row_count > 0")
        .select(*SELLER_KEY_COLUMNS, "row_count", "total")
    )
    assert bag(summary_df) == bag(
        [
            (seller, n, Decimal(total or 0))
            for seller, n, total in recomputed_df.collect()
        ]
    )


def test_declared_empty_run_deletes_all_rows(table):
    schema = f"{RUN} date, seq int, seller_id int, sku string, price string"
    layout = OFFERS_LAYOUT.without(["isbn_10", "qty_in_stock", "seller_note"])
    df = table(schema, [(day(1), 1, 1, "a", "1"), (day(3), 2, 1, "a", "1")])
    changes_df = ExtractSeries.of(df, layout, "seq", map(day, (1, 2, 3))).changes()
    expected = [(day(1), "I"), (day(2), "D"), (day(3), "I")]
    assert bag(changes_df.select(RUN, "change_type")) == bag(expected)


def test_candidate_keys_are_counted_per_run_across_many_runs(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_rows(seed=10, runs=35))
    profile_df = intake.key_candidate_search(spark, data_dir)
    assert_matches_sql(profile_df, intake_sql.KEY_CANDIDATE_SEARCH, data_dir)


def test_key_profiling_parallelism_scales_with_group_count(spark, table, monkeypatch):
    monkeypatch.setattr(
        "snapwake.operators.profiles._GROUPS_PER_TASK", 30, raising=False
    )
    num_tasks = spark.sparkContext.defaultParallelism + 11
    num_rows = 10 * num_tasks
    df = table(
        f"{RUN} date, id int, `a.b` string",
        [(day(1), n, None) for n in range(num_rows)],
    )
    profile_df = profile_candidate_keys(df, ["id", "a.b"])
    exchanges = [
        line
        for line in get_physical_plan(profile_df).splitlines()
        if "Exchange" in line
    ]
    assert sum(f", {num_tasks})" in line for line in exchanges) == 2
    expected = [
        ("id", num_rows, 0, 1, 0),
        ("a.b", 1, num_rows, num_rows, num_rows),
        ("id,a.b", num_rows, 0, 1, num_rows),
    ]
    assert bag(profile_df) == bag(expected)
