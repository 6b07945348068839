"""Hadoop FileSystem helpers for small control files, such as markers and job status."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on HDFS, an object store or the local file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def contains(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._files.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._files.globStatus(self._child(pattern)) or [])

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return sorted(entry.getPath().getName() for entry in matches)

    def has_nested_entry(self) -> bool:
        """Return whether any subdirectory is non-empty, stopping at the first match."""
        if not self.exists():
            return False
        entries = self._files.listStatusIterator(self._location)
        while entries.hasNext():
            entry = entries.next()
            if (
                entry.isDirectory()
                and self._files.listStatusIterator(entry.getPath()).hasNext()
            ):
                return True
        return False

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str = "") -> bool:
        """Create a small file. Return False without writing if the path already exists."""
        try:
            stream = self._files.create(self._child(name), False)
        except Py4JJavaError:
            if self.contains(name):
                return False
            raise
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return True


class _ManagedFolder(Folder):
    """A directory created by the current run, and therefore safe to delete."""

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the directory, or only its entry ``name`` if given."""
        self._files.delete(self._child(name) if name else self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._files.deleteOnExit(self._location)


class WorkFolder(_ManagedFolder):
    """A new, empty working directory with a unique name."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent_dir}/{self.name}"
        super().__init__(spark, self.path)
        self.create()


class RedoFolder(_ManagedFolder):
    """The staging directory for a pending rewrite of ``table``. Each rewrite overwrites it."""

    # Spark readers ignore names that start with an underscore.
    NAME = "_redo"

    def __init__(self, table: str, df: DataFrame):
        df.write.parquet(f"{table}/{self.NAME}", "overwrite")
        super().__init__(df.sparkSession, f"{table}/{self.NAME}")
