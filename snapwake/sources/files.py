"""Utilities for paths, folders and small metadata files on any file system Spark can write to.

This module never deletes a caller-supplied path. Only `TempFolder`s are deleted, and only by the
process that created them.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession

from snapwake.errors import OutputExistsError

# Renames are I/O-bound, and a large table can have hundreds of thousands of files.
_MAX_CONCURRENT_RENAMES = 16


class HadoopFileSystems:
    """Wrapper around the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")

    def locate(self, path: str):
        """Return the Hadoop `FileSystem` and `Path` for a path."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """List a folder's entry names in sorted order, excluding those Spark treats as hidden."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def fingerprint(self, pattern: str) -> str | None:
        """Hash the paths, sizes and modification times of glob matches; return None if no match."""
        fs, hadoop_path = self.locate(pattern)
        matches = []
        for status in fs.globStatus(hadoop_path) or ():
            path = status.getPath().toString()
            matches.append((path, self.size(path), status.getModificationTime()))
        return (
            hashlib.sha256(repr(sorted(matches)).encode()).hexdigest()
            if matches
            else None
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        fs, target_path = self.locate(target)
        if fs.exists(target_path):
            raise OutputExistsError(f"{target} already exists")
        fs.mkdirs(fs.makeQualified(target_path).getParent())
        if not fs.rename(self._path_class(source), target_path):
            raise OSError(f"cannot move {source} to {target}")

    def move_contents(self, source: str, target: str, prefix: str) -> None:
        """Move non-hidden files from one folder to another, prepending `prefix` to their names."""
        names = self.names(source)
        fs, target_path = self.locate(target)
        if names:
            fs.mkdirs(target_path)

        def rename(name: str) -> None:
            old_path = f"{source}/{name}"
            new_path = f"{target}/{prefix}{name}"
            if not fs.rename(self._path_class(old_path), self._path_class(new_path)):
                raise OSError(f"cannot move {old_path} to {new_path}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(rename, names))

    def head(self, path: str, size: int) -> bytes:
        """Read up to `size` bytes from the start of a file, decompressing based on its extension."""
        fs, hadoop_path = self.locate(path)
        codec = self._codecs.getCodec(hadoop_path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(size)
            )

    @cached_property
    def _codecs(self):
        factory_class_name = "org.apache.hadoop.io.compress.CompressionCodecFactory"
        return getattr(self._gateway.jvm, factory_class_name)(self._conf)

    def read_json(self, path: str) -> dict | None:
        """Read a small JSON file, or return None if it does not exist."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, path: str, content: dict) -> None:
        """Write a small JSON file. The path must not already exist."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())

    def can_concatenate(self, path: str) -> bool:
        """Return whether the file system has native concat, as HDFS does by relinking blocks."""
        fs, hadoop_path = self.locate(path)
        return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def concatenate(self, part_files: Sequence[str], target: str) -> None:
        """Natively concatenate files into a new file in the same folder, consuming the sources."""
        fs, target_path = self.locate(target)
        source_paths = self._gateway.new_array(self._path_class, len(part_files))
        for index, part_file in enumerate(part_files):
            source_paths[index] = self._path_class(part_file)
        fs.create(target_path, False).close()
        fs.concat(target_path, source_paths)


class TempFolder:
    """A uniquely named folder that this process creates and can therefore safely delete.

    As a context manager, it returns its path on entry and is deleted on exit.
    """

    def __init__(self, files: HadoopFileSystems, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = posixpath.join(parent, self.name)
        self._system, self._location = files.locate(self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)

    def remove_part(self, name: str) -> None:
        """Delete a file or subfolder that this process wrote and placed in the folder."""
        self._system.delete(self._location.suffix(f"/{name}"), True)

    def remove_at_exit(self) -> None:
        """Delete the folder on application exit, for data that is still read lazily."""
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_exc_info) -> None:
        self.remove()
