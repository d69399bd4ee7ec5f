"""File system helpers for any storage that Spark can read: local disk, HDFS or an object store."""

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the session's Hadoop file systems."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @property
    def _store(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> "Location":
        """Return the fully qualified location: an absolute path with its scheme."""
        return Location(
            self.spark, self._store.makeQualified(self._hadoop_path).toString()
        )

    def contains(self, other: "Location") -> bool:
        return other.qualified().path.startswith(
            self.qualified().path.rstrip("/") + "/"
        )

    def exists(self) -> bool:
        return self._store.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._store.getContentSummary(self._hadoop_path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (entry.getPath().toString() for entry in self._glob(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def has_any(self, pattern: str) -> bool:
        return len(self._glob(pattern)) > 0

    def last_name(self, pattern: str = "*") -> str | None:
        entries = self._glob(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def _glob(self, pattern: str):
        escaped = Location(self.spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path))
        return self._store.globStatus((escaped / pattern)._hadoop_path) or []

    def read_text(self) -> str:
        stream = self._store.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> "OwnLocation":
        return self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> "OwnLocation":
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = Location(
            self.spark, f"{self.path}.{uuid4().hex}.draft"
        )._hadoop_path
        fs = self._store
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not fs.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)
        return OwnLocation(self.spark, self.path)

    def unused_child(self, prefix: str) -> "OwnLocation":
        """Return a unique child path to write to, without creating it."""
        return OwnLocation(self.spark, (self / f"{prefix}-{uuid4().hex}").path)

    def new_temporary_folder(self, prefix: str) -> "OwnLocation":
        """Create a uniquely named subdirectory that is deleted on application exit."""
        temp_dir = self.unused_child(prefix)
        temp_dir._store.mkdirs(temp_dir._hadoop_path)
        temp_dir._store.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir


class OwnLocation(Location):
    """A file or directory created by the current application. Only these can be removed."""

    def remove(self) -> None:
        self._store.delete(self._hadoop_path, True)
        self._store.cancelDeleteOnExit(self._hadoop_path)


def count_input_files(df: DataFrame) -> int:
    """Count the input files of `df` without copying the file listing into Python."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `df` without copying the file listing into Python."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")
