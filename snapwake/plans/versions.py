"""SCD Type 2 history: every version of every key, with its validity interval."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when

from snapwake.changes import DELETE, NEW, has_change_type
from snapwake.functions.columns import get_columns, unpack_struct
from snapwake.operators.series import RUN, ExtractSeries
from snapwake.plans.following import IncrementalTable
from snapwake.sources.tables import PartitionedTable

# The partition column: 'latest' for each key's last version, open or closed, and otherwise the
# date of the merge that superseded the version.
_PARTITION_COLUMN = "shelf"
_LATEST_PARTITION = "latest"


class VersionHistory(IncrementalTable):
    """SCD Type 2 table: an insert or update opens a version; the next update or delete closes it.

    Only the latest version of a key can still change. These versions have their own partition, so
    a merge reads and rewrites about one snapshot, regardless of the length of the history.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(PartitionedTable(spark, path, [_PARTITION_COLUMN]))

    def read(self) -> DataFrame | None:
        """Return keys, `version_no`, `valid_from`, exclusive `valid_to`, `is_current` and values."""
        versions_df = self._table.read()
        return None if versions_df is None else versions_df.drop(_PARTITION_COLUMN)

    def _advance(
        self, series: ExtractSeries, last_run: date | None, notes: dict
    ) -> None:
        keys = get_columns(series.layout.keys)
        values = series.layout.values
        latest_df = (
            self._table.read().filter(col(_PARTITION_COLUMN) == _LATEST_PARTITION)
            if last_run
            else None
        )
        changes_df = series.changes_since(
            latest_df.filter("is_current") if last_run else None, last_run
        )

        # Version numbers are a running sum, seeded with the stored version's number.
        events_df = changes_df.select(
            *keys,
            when(has_change_type(DELETE), 0).otherwise(1).alias("version_no"),
            col(RUN).alias("valid_from"),
            lit(None).cast("date").alias("valid_to"),
            *unpack_struct(NEW, values),
        )
        if last_run:
            events_df = events_df.unionByName(
                latest_df.drop(_PARTITION_COLUMN, "is_current")
            )

        key_window = Window.partitionBy(*keys).orderBy("valid_from")
        following_window = key_window.rowsBetween(1, Window.unboundedFollowing)
        valid_to = coalesce("valid_to", lead("valid_from").over(key_window))
        is_superseded = F.sum("version_no").over(following_window) > 0
        versions_df = events_df.select(
            *keys,
            F.sum("version_no").over(key_window).cast("int").alias("version_no"),
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            *get_columns(values),
            when(is_superseded, notes.get("last_run"))
            .otherwise(_LATEST_PARTITION)
            .alias(_PARTITION_COLUMN),
            (col("version_no") > 0).alias("_opens"),
        )
        self._table.replace(
            versions_df.filter("_opens").drop("_opens"), [_LATEST_PARTITION], notes
        )
