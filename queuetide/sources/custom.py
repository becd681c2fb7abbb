"""Helpers for custom streaming data sources, with an example implementation."""

import signal
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StringType

from queuetide import storage

SPLIT_BYTES = 128 << 20
ROWS_PER_READ = 1024


def open_stream(
    spark: SparkSession, source: type[DataSource], **options: str
) -> DataFrame:
    """Register a Python data source and read it as a stream."""
    # Spark looks up the source in the calling thread's active session, and only the first thread has one.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(source)
    return spark.readStream.format(source.name()).options(**options).load()


def stream_custom_bodies(
    spark: SparkSession, source: type[DataSource], **options: str
) -> DataFrame:
    """A stream of ``body`` from any Python data source that has one string column.

    When the query stops, the reader's ``stop`` is called. Spark alone would end the reader's process without that.
    """

    class GracefulShutdownSource(source):
        def streamReader(self, schema):
            signal.signal(signal.SIGTERM, _exit_cleanly)
            return source.streamReader(self, schema)

    GracefulShutdownSource.__name__ = source.__name__
    stream_df = open_stream(spark, GracefulShutdownSource, **options)
    if [field.dataType for field in stream_df.schema] != [StringType()]:
        raise TypeError(
            f"a source of bodies has one string column, not {stream_df.schema.simpleString()}"
        )
    return stream_df.toDF("body")


def _exit_cleanly(number: int, frame: object) -> None:
    """Raise ``SystemExit`` so the reader's cleanup runs, ignoring repeated signals that would interrupt it."""
    signal.signal(number, signal.SIG_IGN)
    sys.exit()


class ParquetColumnSource(DataSource):
    """Streaming source that emits each value of a string column in a Parquet file or directory once.

    Options: ``path`` and ``column``. The offset lists the files already processed, so new files can have any name.
    """

    @classmethod
    def name(cls) -> str:
        return "parquet_column"

    def schema(self) -> str:
        return "value string"

    def streamReader(self, schema) -> "ParquetColumnReader":
        return ParquetColumnReader(self.options["path"], self.options["column"])


@dataclass
class _Share(InputPartition):
    """Row groups of ``file`` (relative to the source path), starting at ``first`` with a stride of ``shares``."""

    file: str
    first: int
    shares: int


class ParquetColumnReader(DataSourceStreamReader):
    """Stream reader that plans partitions from the file listing only. Footers and rows are read on the executors."""

    def __init__(self, path: str, column: str, split_bytes: int = SPLIT_BYTES):
        self._path = path
        self._column = column
        self._split_bytes = split_bytes
        self._store = None

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        return {"files": sorted(self._file_sizes())}

    def partitions(self, start: dict, end: dict) -> list[_Share]:
        sizes = self._file_sizes()
        processed = set(start["files"])
        split_counts = {
            file: sizes[file] // self._split_bytes + 1
            for file in end["files"]
            if file not in processed
        }
        return [
            _Share(file, i, count)
            for file, count in split_counts.items()
            for i in range(count)
        ]

    def read(self, partition: _Share | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        file_system, root = self._open()
        with file_system.open_input_file(root + partition.file) as input_file:
            parquet_file = parquet.ParquetFile(input_file)
            for row_group in range(
                partition.first, parquet_file.num_row_groups, partition.shares
            ):
                for batch in parquet_file.iter_batches(
                    ROWS_PER_READ, [row_group], [self._column], use_threads=False
                ):
                    yield pa.record_batch({"value": batch.column(0).cast(pa.string())})

    def stop(self) -> None:
        """Release the file system connection."""
        self._store = None

    def _open(self):
        if self._store is None:
            self._store = storage.resolve_arrow_filesystem(self._path)
        return self._store

    def _file_sizes(self) -> dict[str, int]:
        file_system, root = self._open()
        root_info = file_system.get_file_info(root)
        entries = (
            [root_info]
            if root_info.is_file
            else file_system.get_file_info(fs.FileSelector(root, recursive=True))
        )
        return {
            entry.path[len(root) :]: entry.size
            for entry in entries
            if entry.is_file
            and not any(
                part.startswith(("_", "."))
                for part in entry.path[len(root) :].split("/")
            )
        }
