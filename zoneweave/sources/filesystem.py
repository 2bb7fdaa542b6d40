"""Path utilities for Hadoop-compatible file systems: local disk, HDFS and object stores."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        """Create an empty file and any missing parent folders."""
        self._files.createNewFile(self._path)

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def names_descending(self) -> Iterator[str]:
        """Yield the folder's entry names in descending order, fetching each lazily from the JVM."""
        if self.exists():
            entries = self._files.globStatus((self / "*")._path)
            for index in reversed(range(len(entries))):
                yield entries[index].getPath().getName()

    def new_folder(self, name: str) -> OwnedFolder:
        return OwnedFolder(self._spark, f"{self}/{name}")


class OwnedFolder(HadoopPath):
    """A folder created by this object and therefore safe to delete. It must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
