"""Directory operations on the cluster's configured Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory accessible to every executor. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this directory."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves identically in every application."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def make(self) -> Folder:
        """Create the directory and its parents if they are missing."""
        file_system, path = self.hadoop()
        file_system.mkdirs(path)
        return self

    def partition_values(self, column: str) -> list[str]:
        """List the partition values of the immediate ``column=value`` subdirectories."""
        if not self.exists():
            return []
        file_system, path = self.hadoop()
        names = (entry.getPath().getName() for entry in file_system.listStatus(path))
        prefix = f"{column}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file to this directory, failing if it already exists."""
        file_system, path = (self / name).hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        """Read a file written by :meth:`write_note`, or return ``None`` if it does not exist."""
        file_system, path = (self / name).hadoop()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
