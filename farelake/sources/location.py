"""Path operations on any file system that Spark is configured to access."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StorageUsage:
    """File count and total size under a location."""

    files: int
    bytes: int


class Location:
    """A file or directory accessed through the Hadoop FileSystem API, like Spark's own I/O."""

    def __init__(self, path_class: Any, file_system: Any, path: Any) -> None:
        self._path_class = path_class
        self._file_system = file_system
        self._path = path

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Location:
        """Resolve `path` the way the session's readers and writers would."""
        sc = spark.sparkContext
        path_class = sc._jvm.org.apache.hadoop.fs.Path
        hadoop_path = path_class(str(path))
        file_system = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        return cls(path_class, file_system, file_system.makeQualified(hadoop_path))

    def __truediv__(self, name: str) -> Location:
        return Location(
            self._path_class, self._file_system, self._path_class(self._path, name)
        )

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._file_system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def usage(self) -> StorageUsage:
        """Return the recursive file count and total size from a single content summary call."""
        if not self.exists():
            return StorageUsage(0, 0)
        summary = self._file_system.getContentSummary(self._path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file. It must not already exist."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist, creating parent directories as needed."""
        if target.exists():
            raise FileExistsError(f"cannot move {self}: {target} exists")
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def new_folder(self, name: str) -> OwnedFolder:
        """Create the subdirectory `name`. It must not already exist."""
        path = (self / name)._path
        if self._file_system.exists(path) or not self._file_system.mkdirs(path):
            raise FileExistsError(f"could not create a new folder {name} in {self}")
        return OwnedFolder(self._path_class, self._file_system, path)


class OwnedFolder(Location):
    """A directory created by this process, and the only location type that supports deletion."""

    def delete(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)
