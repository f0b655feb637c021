"""Streaming change data capture from full extracts as they arrive in a landing zone."""

from __future__ import annotations

import logging
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, regexp_extract
from pyspark.sql.types import StructType

from snapwake.layout import Layout
from snapwake.operators.series import RUN, ExtractSeries, in_runs, run_dates
from snapwake.plans.change_log import LoggedState
from snapwake.sources.files import HadoopFileSystems
from snapwake.streaming.job import StreamJob

log = logging.getLogger(__name__)

COMPLETION_MARKER_SCHEMA = f"{RUN} date, declared_rows bigint"


class LandingZone:
    """The folder where extracts arrive, in date order and in any number of files each.

    Rows land as Parquet under `rows/extract_date=<date>/`. Before or after an extract's rows, the
    producer writes a completion marker with its row count under `seals/`. Each row has a unique
    sequence number in `order_column`, so a file that is delivered twice is counted only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        order_column: str,
    ):
        self.spark = spark
        self.rows_path = f"{folder}/rows"
        self.seals_path = f"{folder}/seals"
        self.order_column = order_column
        self._schema = schema
        fs = HadoopFileSystems(spark)
        fs.make_folder(self.rows_path)
        fs.make_folder(self.seals_path)

    def deliver(self, extracts: DataFrame) -> None:
        """Write full extracts and their completion markers, skipping those already marked complete.

        Called by the producer. A retry writes only the rows that have not landed yet.
        """
        completed_dates = run_dates(
            self.spark.read.schema(COMPLETION_MARKER_SCHEMA).parquet(self.seals_path)
        )
        extracts, landed_df = (
            df.filter(~in_runs(completed_dates)) for df in (extracts, self.read())
        )
        pending_df = extracts
        if not landed_df.isEmpty():
            pending_df = extracts.join(landed_df, [RUN, self.order_column], "left_anti")
        pending_df.write.mode("append").partitionBy(RUN).parquet(self.rows_path)
        markers_df = extracts.groupBy(RUN).agg(count("*").alias("declared_rows"))
        markers_df.write.mode("append").parquet(self.seals_path)

    def read(self) -> DataFrame:
        """Read all rows in the landing zone."""
        return self.spark.read.schema(self._schema).parquet(self.rows_path)

    def arrivals(self) -> DataFrame:
        """Stream `arrived_rows` (including duplicates) and `declared_rows` (if known) per date."""
        reader = self.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        # Parse the date from the file path, since a stream that starts on an empty folder never
        # discovers the partition columns.
        run_date = regexp_extract(
            "_metadata.file_path", f"/{RUN}=([^/]+)/[^/]+$", 1
        ).cast("date")
        arrivals_df = reader.parquet(self.rows_path).select(run_date.alias(RUN))
        markers_df = self.spark.readStream.schema(COMPLETION_MARKER_SCHEMA).parquet(
            self.seals_path
        )
        declared_rows = col("declared_rows")
        return (
            arrivals_df.unionByName(markers_df, allowMissingColumns=True)
            .groupBy(RUN)
            .agg(
                count_if(declared_rows.isNull()).alias("arrived_rows"),
                F.max(declared_rows).alias("declared_rows"),
            )
        )


class ExtractStream(StreamJob):
    """Processes each extract as soon as it and all earlier extracts are complete.

    An extract may span many micro-batches, and deletes can only be detected once it is complete,
    so the streaming state is just a row count per date. When that reaches the completion marker's
    count, the date's distinct rows are counted. The landed files are diffed against the stored
    state only if the distinct count matches exactly. Multiple dates are processed in one pass.
    """

    output_mode = "complete"

    def __init__(self, zone: LandingZone, folder: str, layout: Layout):
        super().__init__(zone.arrivals(), folder)
        self.state = LoggedState(zone.spark, folder, layout)
        self._zone = zone

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process the pending dates that are complete. `batch_df` has one row per date."""
        self.state.recover()
        last_run = self.state.last_run()
        pending = sorted(
            row for row in batch_df.collect() if last_run is None or row[RUN] > last_run
        )
        candidates = takewhile(
            lambda row: row.declared_rows is not None
            and row.arrived_rows >= row.declared_rows,
            pending,
        )
        declared_counts = {row[RUN]: row.declared_rows for row in candidates}
        landed_df = self._zone.read().filter(in_runs(declared_counts))
        order_column = self._zone.order_column
        distinct_counts = dict(
            landed_df.groupBy(RUN).agg(count_distinct(order_column)).collect()
        )
        ready_dates = []
        for run_date, expected in declared_counts.items():
            if distinct_counts.get(run_date, 0) != expected:
                log.warning(
                    "%s waits: %s distinct rows, %d declared",
                    run_date,
                    distinct_counts.get(run_date),
                    expected,
                )
                break
            ready_dates.append(run_date)
        self.state.catch_up(
            ExtractSeries.of(landed_df, self.state.layout, order_column, ready_dates)
        )
