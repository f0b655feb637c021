"""End-to-end change data capture jobs, from extract to change files and published state."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from snapwake import cli
from snapwake.booktrade.tables import (
    CATALOG_LAYOUT,
    FEEDS_FOLDER,
    OFFERS_LAYOUT,
    TRADE_CSV_FORMAT,
    load_catalogs,
    build_feed,
    job_folder,
    load_table,
    load_offer_series,
)
from snapwake.changes import (
    CHANGE_TYPE,
    CHANGE_TYPE_NAMES,
    REPORTED_CHANGE_TYPES,
    has_change_type,
)
from snapwake.config import CsvFormat, DuplicateKeys, Feed, load_feed
from snapwake.errors import SnapwakeError
from snapwake.layout import HashMode, Layout
from snapwake.operators.series import get_first_and_last_extracts, in_runs, run_dates
from snapwake.plans.capture import Capture
from snapwake.plans.nightly import run_feeds, run_concurrently, summarize
from snapwake.sources.csv_files import as_csv_values, write_csv
from snapwake.sources.file_store import FileStore
from snapwake.sources.journal import interrupt_at
from snapwake.sources.raw_lines import read_by_position
from snapwake.sources.scratch import create_local_table
from snapwake.sources.store import PUBLICATION_STEPS, Extract
from snapwake.sources.stored_format import configured_columns
from snapwake.sources.table_store import CsvTableStore, TableStore
from snapwake.sources.tables import AFTER_STAGING

EDITION_FACTS_LAYOUT = Layout(
    columns=[
        "edition_id",
        "isbn_10",
        "list_price",
        "page_count",
        "in_print",
        "modified_at",
    ],
    keys=["edition_id"],
    ignored=["modified_at"],
    hash_mode=HashMode.FRAMED,
)
EDITION_BLURBS_LAYOUT = Layout(
    ["edition_id", "blurb"], keys=["edition_id"], hash_mode=HashMode.FRAMED
)


def export_csv(df: DataFrame, job_dir: str) -> str:
    """Write a DataFrame to the job's inbox as a CSV extract with a header and return its path."""
    path = f"{job_dir}/inbox/{uuid.uuid4().hex}"
    write_csv(df, path, TRADE_CSV_FORMAT)
    return path


def initial_load_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run an initial load of the old catalog from CSV and return the resulting state."""
    job_dir = job_folder(spark, work_dir)
    capture = Capture(spark, build_feed(job_dir, "catalog", CATALOG_LAYOUT))
    capture.run(export_csv(load_table(spark, data_dir, "catalog_old"), job_dir))
    return _read_state(capture)


def incremental_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process both catalogs from CSV and return the records in the second run's change files."""
    return _run_both_catalogs(spark, data_dir, work_dir).store.change_files().read()


def two_run_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process both catalogs from CSV and return the state. Unchanged books keep their old titles."""
    return _read_state(_run_both_catalogs(spark, data_dir, work_dir))


def headerless_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the first and last day of headerless files and return the second run's changes."""
    feed = build_feed(
        job_folder(spark, work_dir),
        "raw catalog",
        CATALOG_LAYOUT,
        csv=CsvFormat(header=False),
    )
    capture = Capture(spark, feed)
    for lines_df in get_first_and_last_extracts(
        load_table(spark, data_dir, "catalog_lines").filter(~col("has_header"))
    ):
        capture.run(read_by_position(lines_df, CATALOG_LAYOUT.columns))
    return capture.store.change_files().read()


def composite_key_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the last two days of offers and return the changes. The composite key concatenates
    seller and SKU without a delimiter, so (12, '3') collides with (1, '23')."""
    capture = Capture(
        spark, build_feed(job_folder(spark, work_dir), "offers", OFFERS_LAYOUT)
    )
    offers_df = load_table(spark, data_dir, "offer_extracts")
    extract_dates = run_dates(offers_df)
    for batch_dates in (extract_dates[-2:-1], extract_dates[-1:]):
        capture.run(as_csv_values(offers_df.filter(in_runs(batch_dates))))
    changes_df = capture.store.change_files().read()
    return changes_df.withColumn("seller_id", col("seller_id").cast("bigint"))


def long_text_change_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process edition blurbs from CSV and return the changed blurbs from the change files."""
    job_dir = job_folder(spark, work_dir)
    feed = build_feed(
        job_dir,
        "blurbs",
        EDITION_BLURBS_LAYOUT,
        duplicate_keys=DuplicateKeys.TRUST_UNIQUE,
    )
    capture = Capture(spark, feed)
    for editions_df in get_first_and_last_extracts(
        load_table(spark, data_dir, "edition_extracts")
    ):
        capture.run(
            export_csv(editions_df.select(*EDITION_BLURBS_LAYOUT.columns), job_dir)
        )
    changes_df = capture.store.change_files().read()
    return changes_df.select(col("edition_id").cast("bigint"), CHANGE_TYPE, "blurb")


def command_line_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process both catalogs through the CLI and list each run's outputs with their row counts and
    columns. Empty change files are listed only for the first run."""
    job_dir = job_folder(spark, work_dir)
    config_path = FEEDS_FOLDER / "trade_catalog.yaml"
    feed = load_feed(config_path, job_dir)
    store = FileStore(spark, feed)
    summary_rows = []
    for run_no, catalog_df in enumerate(load_catalogs(spark, data_dir), start=1):
        _call_command_line(
            spark, config_path, catalog_df.toDF(*feed.layout.columns), job_dir
        )
        change_files = store.change_files()
        state = store.read_state()
        summary_rows.append(
            (run_no, "state", state.rows.count(), ",".join(state.rows.columns))
        )
        for change_type in change_files.present():
            row_count = change_files.count_class(change_type)
            header = change_files.read_class(change_type).columns
            if row_count or run_no == 1:
                summary_rows.append(
                    (
                        run_no,
                        change_files.file_name(change_type),
                        row_count,
                        ",".join(header),
                    )
                )
    schema = "run_no int, output_name string, row_count bigint, column_names string"
    return create_local_table(spark, summary_rows, schema)


def object_storage_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load both catalogs into a state table through the CLI, interrupting the second run just
    before it publishes and then restarting it. Return the state visible to readers during the
    interruption, plus the final change files and state, each tagged with `output_name`.
    """
    job_dir = job_folder(spark, work_dir)
    config_path = FEEDS_FOLDER / "catalog_table.yaml"
    store = CsvTableStore(spark, load_feed(config_path, job_dir))
    old_df, new_df = load_catalogs(spark, data_dir)

    def read_current_state() -> DataFrame:
        return spark.table(store.state_view).select(configured_columns(CATALOG_LAYOUT))

    _call_command_line(spark, config_path, old_df, job_dir)
    extract_path = export_csv(new_df, job_dir)
    _call_command_line(
        spark, config_path, extract_path, job_dir, "--stop-at", AFTER_STAGING
    )
    outputs = {"state_at_stop": read_current_state()}
    _call_command_line(spark, config_path, extract_path, job_dir)
    change_files = store.change_files()
    outputs |= {
        CHANGE_TYPE_NAMES[change_type]: change_files.read_class(change_type)
        for change_type in change_files.present()
    }
    outputs["state"] = read_current_state()
    tagged_dfs = (
        df.select(lit(name).alias("output_name"), "*") for name, df in outputs.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def state_retention_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process daily offers in order with a feed that retains two previous state versions. Return
    all retained states, each with its `state_date` and an `is_current` flag."""
    feed = load_feed(FEEDS_FOLDER / "daily_offers.yaml", job_folder(spark, work_dir))
    capture = Capture(spark, feed)
    offer_series = load_offer_series(spark, data_dir)
    for run_date in offer_series.runs:
        capture.run(
            Extract(
                offer_series.only([run_date]).snapshots(), identity=run_date.isoformat()
            )
        )
    if not offer_series.runs:
        capture.run(offer_series.snapshots())
    states = capture.store.stored_states()
    state_dfs = (
        state.rows.select(
            lit(state.record.extract_identity).cast("date").alias("state_date"),
            *configured_columns(feed.layout),
            lit(state is states[-1]).alias("is_current"),
        )
        for state in states
    )
    return reduce(DataFrame.union, state_dfs)


def embedded_library_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load both typed edition extracts into catalog tables and return the second run's outcome."""
    feed = Feed(
        "editions", EDITION_FACTS_LAYOUT, duplicate_keys=DuplicateKeys.TRUST_UNIQUE
    )
    store = TableStore(
        spark, f"editions_{uuid.uuid4().hex[:12]}", job_folder(spark, work_dir)
    )
    capture = Capture(spark, feed, store)
    for editions_df in get_first_and_last_extracts(
        load_table(spark, data_dir, "edition_extracts")
    ):
        capture.run(editions_df)
    return capture.outcome().select(
        "edition_id", CHANGE_TYPE, *EDITION_FACTS_LAYOUT.values
    )


def repeated_extract_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the new catalog twice and measure how duplicate keys affect the second run."""
    capture = Capture(
        spark, build_feed(job_folder(spark, work_dir), "catalog", CATALOG_LAYOUT)
    )
    extract_df = as_csv_values(load_table(spark, data_dir, "catalog_new"))
    capture.run(extract_df)
    initial_state_count = capture.state().count()
    counts = capture.run(extract_df).counts
    metrics = {
        "inserted": counts.inserted,
        "updated": counts.updated,
        "deleted": counts.deleted,
        "unchanged": counts.unchanged,
        "state_before": initial_state_count,
    }
    metric_columns = [
        lit(value).cast("bigint").alias(name) for name, value in metrics.items()
    ]
    return capture.state().agg(*metric_columns, count("*").alias("state_after"))


def restart_after_stop(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt the new catalog's run at each publication step, restart
    it, and count the change records and state rows. All counts must match an uninterrupted run.
    """
    job_dir = job_folder(spark, work_dir)
    old_df, new_df = map(as_csv_values, load_catalogs(spark, data_dir))
    extract = Extract(new_df, identity="catalog_new")

    def interrupt_and_restart(stop_point: str) -> DataFrame:
        feed = build_feed(f"{job_dir}/{stop_point}", "catalog", CATALOG_LAYOUT)
        Capture(spark, feed).seed(old_df)
        interrupting_store = FileStore(spark, feed, on_step=interrupt_at(stop_point))
        with suppress(InterruptedError):
            Capture(spark, feed, interrupting_store).run(extract)
        restarted_capture = Capture(spark, feed)
        restarted_capture.run(extract)
        changes_df = restarted_capture.store.change_files().read()
        outputs_df = changes_df.unionByName(
            restarted_capture.state(), allowMissingColumns=True
        )
        return outputs_df.select(lit(stop_point).alias("stop_point"), CHANGE_TYPE)

    stop_points_df = create_local_table(
        spark, [(step,) for step in PUBLICATION_STEPS], "stop_point string"
    )
    results_df = reduce(
        DataFrame.union,
        run_concurrently(spark, interrupt_and_restart, PUBLICATION_STEPS),
    )
    counts_df = results_df.groupBy("stop_point").agg(
        *(
            count_if(has_change_type(change_type)).alias(CHANGE_TYPE_NAMES[change_type])
            for change_type in REPORTED_CHANGE_TYPES
        ),
        count_if(col(CHANGE_TYPE).isNull()).alias("state_rows"),
    )
    return stop_points_df.join(counts_df, "stop_point", "left").fillna(0)


def multi_feed_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the catalog, offers and editions feeds concurrently and count each feed's changes.

    Each feed is loaded from its YAML file and processes an old and a new extract. Failed feeds are
    logged and have null counts.
    """
    job_dir = job_folder(spark, work_dir)

    # Load lazily with generators so that an unreadable table fails only its own feed.
    def iter_tables(*tables: str) -> Iterator[DataFrame]:
        return (load_table(spark, data_dir, table) for table in tables)

    def iter_first_and_last_extracts(table: str) -> Iterator[DataFrame]:
        yield from get_first_and_last_extracts(load_table(spark, data_dir, table))

    extracts_by_config = {
        "catalog.yaml": iter_tables("catalog_old", "catalog_new"),
        "offers.yaml": iter_first_and_last_extracts("offer_extracts"),
        "editions.yaml": iter_first_and_last_extracts("edition_extracts"),
    }
    feeds = [
        (load_feed(FEEDS_FOLDER / config_file, job_dir), extracts)
        for config_file, extracts in extracts_by_config.items()
    ]
    return summarize(spark, run_feeds(spark, feeds)).drop("held", "error")


def _call_command_line(
    spark: SparkSession,
    config_path: Path,
    extract: DataFrame | str,
    job_dir: str,
    *options: str,
) -> None:
    path = extract if isinstance(extract, str) else export_csv(extract, job_dir)
    exit_code = cli.main(
        [str(config_path), path, "--base-dir", job_dir, "--quiet", *options], spark
    )
    if exit_code not in (0, cli.EXIT_STOPPED):
        raise SnapwakeError(f"the run of {path} was refused")


def _run_both_catalogs(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> Capture:
    job_dir = job_folder(spark, work_dir)
    capture = Capture(spark, build_feed(job_dir, "catalog", CATALOG_LAYOUT))
    for catalog_df in load_catalogs(spark, data_dir):
        capture.run(export_csv(catalog_df, job_dir))
    return capture


def _read_state(capture: Capture) -> DataFrame:
    state_df = capture.store.read_state().rows
    return state_df.toDF(*(name.lower() for name in state_df.columns))
