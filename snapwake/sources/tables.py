"""Parquet tables that are replaced in full or by partition, never modified in place."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapwake.errors import ConfigError
from snapwake.functions.columns import get_columns
from snapwake.sources.files import HadoopFileSystems
from snapwake.sources.journal import Commit, Journal, StepListener

# Stored alongside the data files; Parquet readers skip names that start with an underscore.
MANIFEST = "_manifest.json"

# The name under which a commit archives the data it replaces.
REPLACED = "replaced"

# Publish steps at which the step listener is called.
AFTER_STAGING = "after_staging"
DURING_PUBLISH = "during_publish"


def read_manifest(fs: HadoopFileSystems, folder: str) -> dict:
    """Return a folder's schema, commit and notes, or an empty dict if it was written externally."""
    return fs.read_json(f"{folder}/{MANIFEST}") or {}


def write_manifest(
    fs: HadoopFileSystems, folder: str, commit: Commit, schema: StructType, notes: dict
) -> None:
    """Write the manifest (commit name, schema and notes) for a prepared folder."""
    manifest = {"commit": commit.name, "schema": schema.jsonValue(), "notes": notes}
    fs.write_json(f"{folder}/{MANIFEST}", manifest)


def read_parquet(spark: SparkSession, folder: str, manifest: dict) -> DataFrame:
    """Read a Parquet folder, using the schema from its manifest if it has one."""
    reader = (
        spark.read.schema(StructType.fromJson(manifest["schema"]))
        if manifest
        else spark.read
    )
    return reader.parquet(folder)


class _JournaledTable:
    """A Parquet table with a manifest and a commit journal.

    A DataFrame from `read` references the current files and is valid only until they are replaced.
    """

    def __init__(
        self, spark: SparkSession, path: str, on_step: StepListener | None = None
    ):
        self.spark = spark
        self.files = HadoopFileSystems(spark)
        self.path = self.files.qualified(path)
        self.journal = Journal(self.files, self.path, on_step)

    def recover(self) -> Commit | None:
        """Complete an interrupted publish. Writers call this before reading the table."""
        return self.journal.recover()

    def manifest(self) -> dict:
        """Return the manifest of the published data."""
        self.journal.require_settled()
        return read_manifest(self.files, self.path)

    def notes(self) -> dict:
        """Return the custom metadata stored by the last writer, such as its progress."""
        return self.manifest().get("notes", {})

    def read(self) -> DataFrame | None:
        """Return the published rows, or None if nothing has been published yet."""
        manifest = self.manifest()
        if not manifest:
            return (
                self.spark.read.parquet(self.path)
                if self.files.exists(self.path)
                else None
            )
        column_order = [field["name"] for field in manifest["schema"]["fields"]]
        return read_parquet(self.spark, self.path, manifest).select(
            get_columns(column_order)
        )

    def _set_aside(self, commit: Commit, path: str, name: str) -> None:
        if self.files.exists(path):
            commit.set_aside(path, name)


class PublishedTable(_JournaledTable):
    """A table whose next version is written to a staging path and then swapped in."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        staging_path: str | None = None,
        on_step: StepListener | None = None,
    ):
        super().__init__(spark, path, on_step)
        self.staging_path = self.files.qualified(staging_path or f"{self.path}.staging")
        if urlsplit(self.staging_path)[:2] != urlsplit(self.path)[:2]:
            raise ConfigError(
                f"{self.staging_path} is not on the file system of {self.path}"
            )

    def publish(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        with self.journal.commit() as commit:
            prepared_path = f"{commit.folder}/prepared"
            rows.write.parquet(prepared_path)
            self.plan_publication(commit, prepared_path, rows.schema, notes or {})

    def plan_publication(
        self, commit: Commit, prepared_path: str, schema: StructType, notes: dict
    ) -> None:
        """Add commit steps that stage and publish a fully written Parquet folder."""
        write_manifest(self.files, prepared_path, commit, schema, notes)
        self._set_aside(commit, self.staging_path, "stale_staging")
        commit.place(prepared_path, self.staging_path)
        commit.mark(AFTER_STAGING)
        self.plan_swap(commit, self.staging_path)

    def plan_swap(self, commit: Commit, replacement_path: str | None) -> None:
        """Add commit steps that archive the table and swap in `replacement_path`, if given."""
        self._set_aside(commit, self.path, REPLACED)
        commit.mark(DURING_PUBLISH)
        if replacement_path:
            commit.place(replacement_path, self.path)


class PartitionedTable(_JournaledTable):
    """A table that is overwritten by top-level partition (its first partition column).

    Spark's dynamic partition overwrite replaces only leaf partitions, so it would leave stale data
    when a top-level partition is rewritten with fewer subpartitions or with no rows.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str]):
        super().__init__(spark, path)
        self.partition_by = tuple(partition_by)

    def partitions(self) -> list[str]:
        """Return the stored values of the first partition column as strings."""
        return [name.partition("=")[2] for name in self.files.names(self.path)]

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions of a published table without listing the others."""
        schema = StructType.fromJson(self.manifest()["schema"])
        folders = (f"{self.path}/{self._folder_name(value)}" for value in values)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*filter(self.files.exists, folders))

    def partition_bytes(self, value: object) -> int:
        """Return the stored size of a partition in bytes."""
        return self.files.size(f"{self.path}/{self._folder_name(value)}")

    def replace(
        self,
        rows: DataFrame,
        clearing: Iterable[object] = (),
        notes: dict | None = None,
    ) -> None:
        """Overwrite the partitions present in `rows` and drop any others listed in `clearing`."""
        with self.journal.commit() as commit:
            prepared_path = f"{commit.folder}/prepared"
            rows.write.partitionBy(*self.partition_by).parquet(prepared_path)
            write_manifest(self.files, prepared_path, commit, rows.schema, notes or {})
            if not self.files.exists(self.path):
                commit.place(prepared_path, self.path)
                return
            written_names = {MANIFEST, *self.files.names(prepared_path)}
            for name in sorted(written_names.union(map(self._folder_name, clearing))):
                self._set_aside(commit, f"{self.path}/{name}", f"{REPLACED}/{name}")
                if name in written_names:
                    commit.place(f"{prepared_path}/{name}", f"{self.path}/{name}")

    def _folder_name(self, value: object) -> str:
        return f"{self.partition_by[0]}={value}"
