"""Shared base for streaming jobs: a checkpoint and a sink that must tolerate replayed batches."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Limits how much data is reprocessed after a restart, even with a large backlog.
DEFAULT_BATCH_BYTES = 64 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read `path` as a Parquet stream. It may be a folder or a single file."""
    folder, name = posixpath.split(path.rstrip("/"))
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # The file source treats a plain path as a folder, but a glob pattern can also match a file.
    return reader.parquet(posixpath.join(folder, f"{{{name}}}"))


class StreamJob(ABC):
    """A streaming job that writes each micro-batch to tables under `folder`."""

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: str):
        self._stream = stream
        self._checkpoint = f"{folder}/checkpoint"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job, with a trigger such as `processingTime="1 minute"`."""
        writer = (
            self._stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self.write_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a batch may be replayed after a restart."""
