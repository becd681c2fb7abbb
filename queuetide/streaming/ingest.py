"""Ingest objects referenced by queue notifications without listing the object store."""

import io
import math
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    when,
)

from queuetide import storage
from queuetide.operators import notifications
from queuetide.operators.skew import with_exclusive_running_agg
from queuetide.session import cached
from queuetide.sinks.merge_tables import LogTable
from queuetide.sources.queues import QueueSource
from queuetide.streaming.job import ROCKSDB_STATE_STORE_OPTIONS, QueueJob

OBJECT_KEY_COLUMNS = ["bucket_name", "object_key"]
QUARANTINE_SCHEMA = "delivery_id bigint, bucket_name string, object_key string, content string, reason string"

BYTES_PER_READ = 4 << 20
BYTES_PER_TASK = 64 << 20

# Estimated cost of opening an object, as the number of bytes that could be read in the same time.
OPENING_BYTES = 64 << 10

# Arrow decompresses objects with these extensions. They must be read from the start, so they are not splittable.
_COMPRESSED_EXTENSIONS = (".bz2", ".gz", ".lz4", ".zst")

_RANGE_SCHEMA = (
    "bucket_name string, object_key string, start long, stop long, size long"
)
_LINE_SCHEMA = "bucket_name string, object_key string, line binary, reason string"

# Matches bucket/key paths that could escape the store (path traversal) or cannot refer to a file.
_INVALID_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)|\x00"


class ObjectIngestJob(QueueJob):
    """Load each newly created JSON Lines object once into a table with ``row_schema`` plus bucket and key columns.

    Objects are read from ``store/BUCKET/KEY``. Each task reads about ``BYTES_PER_TASK``, so large uncompressed objects
    are split across tasks and must not change during the read. Creation events are counted per object in Spark's state
    store, and only the first triggers a load. Invalid input is quarantined with a ``reason`` of ``not_a_notification``,
    ``bad_key``, ``missing_object`` or ``bad_line``. Messages are acknowledged after both tables are written.
    """

    output_mode = "update"
    cache_batches = True
    query_settings = ROCKSDB_STATE_STORE_OPTIONS

    def __init__(self, source: QueueSource, output: str, store: str, row_schema: str):
        super().__init__(source, output)
        self._store = storage.qualify_path(self.spark, store)
        self._row_schema = row_schema
        self.rows = LogTable(
            self.spark,
            f"{self.output}/rows",
            f"bucket_name string, object_key string, {row_schema}",
        )
        self.quarantine = LogTable(
            self.spark, f"{self.output}/quarantine", QUARANTINE_SCHEMA
        )

    def stream(self) -> DataFrame:
        deliveries = self.source.deliveries(
            "delivery_id", "queue_name", "receipt_handle", "body"
        )
        return deliveries.unionByName(
            _count_events_per_object(
                _extract_creation_events(_parse_notification_records(deliveries))
            ),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries = batch_df.filter(col("total").isNull()).drop(
            *OBJECT_KEY_COLUMNS, "total"
        )
        with cached(_parse_notification_records(deliveries)) as records:
            creation_events = _extract_creation_events(records)
            new_objects = (
                _count_events_per_object(creation_events)
                .intersect(batch_df.select(*OBJECT_KEY_COLUMNS, "total"))
                .select(*OBJECT_KEY_COLUMNS)
            )
            non_notifications = deliveries.join(
                records, "delivery_id", "left_anti"
            ).withColumnRenamed("body", "content")
            invalid_records = non_notifications.withColumn(
                "reason", lit("not_a_notification")
            ).unionByName(
                creation_events.filter(~col("usable")).withColumn(
                    "reason", lit("bad_key")
                ),
                allowMissingColumns=True,
            )
            with cached(self._ranges(new_objects)) as ranges, cached(
                self._parsed_lines(ranges)
            ) as lines:
                is_rejected = col("reason").isNotNull()
                self.rows.write_once(
                    lines.filter(~is_rejected).select(*OBJECT_KEY_COLUMNS, "row.*"),
                    batch_id,
                )
                self.quarantine.append(
                    invalid_records.unionByName(
                        lines.filter(is_rejected), allowMissingColumns=True
                    ),
                    batch_id,
                )
        self.acknowledge(deliveries, batch_id)

    def result(self) -> DataFrame:
        return self.rows.read()

    def _ranges(self, objects: DataFrame) -> DataFrame:
        store = self._store
        max_range_bytes = BYTES_PER_TASK // 4
        # Sort so that range IDs stay deterministic if a partition is recomputed.
        partitioned_objects = objects.repartition(
            self.spark.sparkContext.defaultParallelism, *OBJECT_KEY_COLUMNS
        ).sortWithinPartitions(*OBJECT_KEY_COLUMNS)
        ranges = partitioned_objects.mapInArrow(
            lambda batches: _split_byte_ranges(store, max_range_bytes, batches),
            _RANGE_SCHEMA,
        )
        return ranges.withColumns(
            {
                "number": monotonically_increasing_id(),
                "cost": col("size") + OPENING_BYTES,
            }
        )

    def _dealt_by_cost(self, ranges: DataFrame) -> DataFrame:
        """Repartition ranges to balance read cost across all cores. Spark would size partitions by key size instead."""
        total_cost = ranges.agg(F.sum("cost")).first()[0] or 1
        cost_per_task = min(
            BYTES_PER_TASK,
            math.ceil(total_cost / self.spark.sparkContext.defaultParallelism),
        )
        ranges_with_offsets = with_exclusive_running_agg(
            ranges, [], col("number"), "before", F.sum, col("cost")
        )
        return ranges_with_offsets.repartitionById(
            math.ceil(total_cost / cost_per_task),
            (col("before") / cost_per_task).cast("int"),
        )

    def _parsed_lines(self, ranges: DataFrame) -> DataFrame:
        store = self._store
        lines = self._dealt_by_cost(ranges).mapInArrow(
            lambda batches: _read_lines(store, batches), _LINE_SCHEMA
        )
        text = col("line").cast("string")
        parsed_row = from_json(
            text,
            f"{self._row_schema}, _bad_line string",
            {"columnNameOfCorruptRecord": "_bad_line"},
        )
        corrupt_record = col("row._bad_line")
        reason = coalesce("reason", when(corrupt_record.isNotNull(), "bad_line"))
        return lines.withColumn("row", parsed_row).select(
            *OBJECT_KEY_COLUMNS,
            "row",
            corrupt_record.alias("content"),
            reason.alias("reason"),
        )


def _parse_notification_records(deliveries: DataFrame) -> DataFrame:
    return notifications.parse_typed_records(deliveries).select(
        "delivery_id", "event_name", *OBJECT_KEY_COLUMNS
    )


def _extract_creation_events(records: DataFrame) -> DataFrame:
    is_valid_path = ~concat("bucket_name", lit("/"), "object_key").rlike(
        _INVALID_PATH_PATTERN
    ) & ~col("bucket_name").contains("/")
    creation_events = records.filter(
        col("event_name").startswith(notifications.CREATED_EVENT_PREFIX)
    )
    return creation_events.withColumn("usable", is_valid_path.eqNullSafe(True))


def _count_events_per_object(events: DataFrame) -> DataFrame:
    return (
        events.filter("usable")
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(count("*").alias("total"))
    )


def _path(root: str, record: dict) -> str:
    return "/".join([root, *(record[name] for name in OBJECT_KEY_COLUMNS)])


def _split_byte_ranges(
    store: str, max_range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split objects into byte ranges of up to ``max_range_bytes``.

    The last range of each object has a null ``stop``. Compressed and missing objects yield a single range.
    """
    file_system, root = storage.resolve_arrow_filesystem(store)
    for record in (row for batch in batches for row in batch.to_pylist()):
        size = file_system.get_file_info(_path(root, record)).size or 0
        split_offsets = (
            []
            if record["object_key"].endswith(_COMPRESSED_EXTENSIONS)
            else range(max_range_bytes, size, max_range_bytes)
        )
        sizes = [stop - start for start, stop in pairwise([0, *split_offsets, size])]
        columns = {
            name: pa.repeat(record[name], len(sizes)) for name in OBJECT_KEY_COLUMNS
        }
        stop_offsets = pa.array([*split_offsets, None], pa.int64())
        yield pa.record_batch(
            columns
            | {"start": [0, *split_offsets], "stop": stop_offsets, "size": sizes}
        )


def _read_lines(
    store: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = storage.resolve_arrow_filesystem(store)

    def build_record_batch(
        byte_range: dict, lines: list[bytes | None], reason: str | None = None
    ) -> pa.RecordBatch:
        columns = {
            name: pa.repeat(byte_range[name], len(lines)) for name in OBJECT_KEY_COLUMNS
        }
        reasons = pa.repeat(pa.scalar(reason, pa.string()), len(lines))
        return pa.record_batch(
            columns | {"line": pa.array(lines, pa.binary()), "reason": reasons}
        )

    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        path = _path(root, byte_range)
        if not file_system.get_file_info(path).is_file:
            yield build_record_batch(byte_range, [None], "missing_object")
            continue
        for block in _read_line_blocks(
            file_system, path, byte_range["start"], byte_range["stop"] or math.inf
        ):
            yield build_record_batch(
                byte_range,
                [line.rstrip(b"\r") for line in block.split(b"\n") if line.strip()],
            )


def _read_line_blocks(
    file_system: fs.FileSystem, path: str, start: int, stop: float
) -> Iterator[bytes]:
    """Yield blocks of the complete lines that begin in the byte range ``[start, stop)``."""
    input_stream = (
        file_system.open_input_file(path)
        if start
        else file_system.open_input_stream(path)
    )
    with io.BufferedReader(input_stream) as reader:
        if start:
            reader.seek(start - 1)
            start += len(reader.readline()) - 1
        while start < stop and (
            block := reader.read(min(BYTES_PER_READ, stop - start))
        ):
            if not block.endswith(b"\n"):
                block += reader.readline()
            start += len(block)
            yield block
