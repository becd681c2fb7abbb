"""File system helpers built on the Hadoop FileSystem API, so they work with any storage Spark can write to."""

import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a Hadoop glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path (absolute, with its scheme), as it appears in directory listings."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a :func:`qualify_path` result, for tasks without JVM access."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@")
    )


class OwnedDirectories:
    """Track the directories a writer created during this run, and allow only those to be deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def create(self, location: str) -> None:
        """Create and track a directory. An existing directory is left unchanged and is not tracked."""
        file_system, path = _resolve_hadoop_path(self._spark, location)
        if not file_system.exists(path) and file_system.mkdirs(path):
            self._created.add(location)

    def discard(self, location: str) -> None:
        """Delete a directory if it was created by :meth:`create`."""
        if location in self._created:
            self._created.remove(location)
            file_system, path = _resolve_hadoop_path(self._spark, location)
            file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, _PATH_CLASS)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
