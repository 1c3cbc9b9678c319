"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared storage accessible to every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, text: str) -> None:
        """Write this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))


class ManagedFolder(SharedPath):
    """A randomly named directory created by this process. It is the only kind of path that is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/dealmill-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
