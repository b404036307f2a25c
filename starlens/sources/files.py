"""File and directory utilities for any file system that Spark is configured for."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class Folder:
    """Hadoop FileSystem wrapper for small files in a directory, using the session's config."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the location is a file rather than a directory."""
        return self._files.getFileStatus(self._root).isFile()

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last matching entry in sort order, or None if nothing matches."""
        matches = self._glob(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path(self._root, f".draft-{uuid4().hex}")
        target_path = self._path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def create_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self._files.exists(self._root):
            raise FileExistsError(self._root.toString())
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._files.delete(self._root, True)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._path(self._root, pattern)) or []


def compact_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or zstd, which compresses better than the default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def write_and_count(
    df: DataFrame,
    location: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> int:
    """Write a DataFrame to a new directory and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, F.expr("count(*) AS rows"))
    writer = (
        observed_df.write.option("compression", codec) if codec else observed_df.write
    )
    writer.save(location, file_format, partitionBy=list(partition_by) or None)
    return observation.get["rows"]
