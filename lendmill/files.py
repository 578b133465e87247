"""Path utilities for any file system Spark is configured to use: local, HDFS or an object store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A path that uses the session's Hadoop client for file operations the DataFrame API does not provide."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` of this path."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        file_system, path = self.hadoop()
        file_system.createNewFile(path)

    def glob(self, pattern: str) -> list[StoragePath]:
        """List the paths under this directory that match ``pattern``, sorted by URI."""
        file_system, path = (self / pattern).hadoop()
        uris = sorted(
            status.getPath().toString() for status in file_system.globStatus(path) or ()
        )
        return [StoragePath(self.spark, uri) for uri in uris]


class ManagedDirectories:
    """Track the directories this run creates under a caller-supplied path. Only those directories are ever deleted."""

    def __init__(self) -> None:
        self._made: set[StoragePath] = set()

    def __contains__(self, folder: StoragePath) -> bool:
        return folder in self._made

    def make(self, folder: StoragePath) -> None:
        """Create and track ``folder``. A pre-existing directory is left unchanged and is not tracked."""
        file_system, path = folder.hadoop()
        if not file_system.exists(path):
            file_system.mkdirs(path)
            self._made.add(folder)

    def remove(self, folder: StoragePath) -> bool:
        """Delete ``folder`` if this instance created it, and return whether it was deleted."""
        if folder not in self._made:
            return False
        self._made.remove(folder)
        file_system, path = folder.hadoop()
        return file_system.delete(path, True)
