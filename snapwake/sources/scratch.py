"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from snapwake.errors import ConfigError
from snapwake.sources.files import HadoopFileSystems, TempFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[list[TempFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to all executors."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ConfigError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapwake-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for persistent output."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class ScratchTable:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    row_count: int
    measures: dict
    folder: TempFolder


@contextmanager
def scratch_scope(keep_after: type[Exception] | tuple = ()) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits.

    The block must write out its result, so that no DataFrame still depends on these tables. On a
    `keep_after` exception they are kept until application exit, as the error report may read them.
    """
    folders: list[TempFolder] = []
    token = _active_scope.set(folders)
    cleanup = TempFolder.remove
    try:
        yield
    except keep_after:
        cleanup = TempFolder.remove_at_exit
        raise
    finally:
        _active_scope.reset(token)
        for folder in folders:
            cleanup(folder)


def materialize(rows: DataFrame, label: str, **measures: Column) -> ScratchTable:
    """Compute `rows` once into a temporary table that is kept until the enclosing `scratch_scope`
    exits or, if there is none, until the application does.

    This truncates lineage and gives the optimizer an actual size for choosing broadcast joins.
    `measures` are aggregates over all rows, observed during the write.
    """
    return _write_scratch_table(
        rows, _create_work_folder(rows.sparkSession, label), measures
    )


def materialize_result(
    label: str, work: Callable[..., DataFrame], spark: SparkSession, *arguments
) -> ScratchTable:
    """Materialize the result of `work(spark, *arguments)` and delete its intermediate tables."""
    folder = _create_work_folder(spark, label)
    with scratch_scope():
        return _write_scratch_table(work(spark, *arguments), folder, {})


def _create_work_folder(spark: SparkSession, label: str) -> TempFolder:
    folder = TempFolder(HadoopFileSystems(spark), get_shared_folder(spark), label)
    scope = _active_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


def _write_scratch_table(
    rows: DataFrame, folder: TempFolder, measures: dict[str, Column]
) -> ScratchTable:
    observation = Observation()
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    path = f"{folder.path}/rows"
    rows.observe(observation, count("*").alias("row_count"), *aggregates).write.parquet(
        path
    )
    metrics = dict(observation.get)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return ScratchTable(materialized_df, metrics.pop("row_count"), metrics, folder)


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame of known size that is scanned without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
