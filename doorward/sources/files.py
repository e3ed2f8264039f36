"""Directory operations on any Hadoop-compatible file system used by Spark."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from doorward.session import PARQUET_SETTINGS, default_settings


class Folder:
    """A path on a file system that supports atomic renames, which streaming checkpoints also require."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def make(self) -> None:
        self._system.mkdirs(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of Spark's default file system."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def make_local(self) -> str:
        """Create the directory and return its local path for use outside Spark."""
        uri = self._system.makeQualified(self._location).toUri()
        if uri.getScheme() != "file":
            raise ValueError(f"{self.path} is not on a mounted file system.")
        self.make()
        return uri.getPath()

    def count(self, pattern: str) -> int:
        """Count the entries under this directory that match a glob pattern."""
        return len(self._glob(pattern))

    def names(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        ]

    def numbers(self, prefix: str) -> list[int]:
        """Return the values of the ``<prefix>=<number>`` subdirectories in ascending order."""
        return sorted(
            int(name.removeprefix(f"{prefix}=")) for name in self.names(f"{prefix}=*")
        )

    def last(self, prefix: str) -> int:
        """Return the highest ``<prefix>=<number>`` value, or 0 if there is none."""
        return max(self.numbers(prefix), default=0)

    def next(self, prefix: str) -> Folder:
        """Return the next ``<prefix>=<number>`` subdirectory in the sequence."""
        return self / f"{prefix}={self.last(prefix) + 1}"

    def size(self, pattern: str | None = None) -> int:
        """Return the total size in bytes of all files under this directory, or of those matching a glob pattern."""
        if pattern:
            return sum(status.getLen() for status in self._matches(pattern))
        return self._system.getContentSummary(self._location).getLength()

    def scratch(self) -> Folder:
        """Return a unique staging subdirectory that is hidden from readers of this directory."""
        return self / f"_staging/{uuid.uuid4().hex}"

    def stage(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> Folder:
        """Write rows as Parquet to a staging subdirectory, to be moved into place when complete."""
        staging_dir = self.scratch()
        with default_settings(rows.sparkSession, PARQUET_SETTINGS):
            rows.write.options(**options).partitionBy(*partition_by).parquet(
                staging_dir.path
            )
        return staging_dir

    def move_to(self, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(
                f"{target.path} was written by someone else meanwhile."
            )
        self._system.mkdirs(target._location.getParent())
        if not self._system.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def _glob(self, pattern: str) -> Sequence:
        return self._system.globStatus((self / pattern)._location) or []

    def _matches(self, pattern: str) -> list:
        statuses = self._glob(pattern)
        return [statuses[index] for index in range(len(statuses))]


class CommitMarkers:
    """Marker directories for completed writes, hash-bucketed by write id so exact lookups need no listing."""

    _DRAWERS = 1024

    def __init__(self, folder: Folder):
        self._folder = folder

    def of(self, write_id: str) -> Folder:
        return (
            self._folder / f"{zlib.crc32(write_id.encode()) % self._DRAWERS}/{write_id}"
        )

    def __contains__(self, write_id: str) -> bool:
        """Return whether a marker exists for this id. The id may end in a ``*`` wildcard."""
        return (
            self._folder.count(f"*/{write_id}") > 0
            if write_id.endswith("*")
            else self.of(write_id).exists()
        )
