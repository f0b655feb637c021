"""Tables that ingest streaming micro-batches without a full rewrite per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snapwake.operators.keys import get_latest_rows
from snapwake.sources.tables import PartitionedTable

_SEGMENT = "segment"


class AppendTable:
    """Stores each batch in its own partition, called a segment.

    To limit small files, a segment is compacted with all later ones once their combined size
    reaches its own. This leaves a few dozen segments at most, and most data is rarely rewritten.
    Each segment is subpartitioned by `split_by`, which enables partition pruning on those columns.
    """

    def __init__(self, spark: SparkSession, path: str, split_by: Sequence[str] = ()):
        self._table = PartitionedTable(spark, path, [_SEGMENT, *split_by])
        self._split_by = split_by

    def recover(self) -> None:
        """Complete an interrupted write. Writers call this before reading the table."""
        self._table.recover()

    def read(self) -> DataFrame | None:
        """Return all rows, or None before the first batch."""
        df = self._table.read()
        return None if df is None else df.drop(_SEGMENT)

    def add(self, df: DataFrame) -> None:
        """Append a batch atomically."""
        self.recover()
        segments = sorted(map(int, self._table.partitions()))
        segments_to_compact = self._outgrown(segments)
        if segments_to_compact:
            stored_df = self._table.read().filter(
                col(_SEGMENT).isin(segments_to_compact)
            )
            df = df.unionByName(stored_df.drop(_SEGMENT))
        if self._split_by:
            df = df.hint("rebalance", *self._split_by)
        next_segment = lit(max(segments, default=0) + 1)
        self._table.replace(
            self._reduced(df).withColumn(_SEGMENT, next_segment),
            clearing=segments_to_compact,
        )

    def _reduced(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain. The base implementation retains all of them."""
        return df

    def _outgrown(self, segments: list[int]) -> list[int]:
        sizes = [self._table.partition_bytes(segment) for segment in segments]
        for i, size in enumerate(sizes):
            if size <= sum(sizes[i + 1 :]):
                return segments[i:]
        return []


class UpsertTable(AppendTable):
    """Keeps the latest row per key according to `order_by`, regardless of arrival order.

    Adding a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str],
    ):
        super().__init__(spark, path)
        self._keys = keys
        self._order = order_by

    def read(self) -> DataFrame | None:
        """Return the latest row for each key, or None before the first batch."""
        df = super().read()
        return self._reduced(df) if len(self._table.partitions()) > 1 else df

    def _reduced(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self._keys, self._order)
