"""Shared job lifecycle: start, restart from the checkpoint, and stop.

Each job stores its checkpoint and tables in one output directory. Spark replays an unfinished micro-batch with the same
batch ID and rows, and table writes are idempotent per batch ID, so a restart neither loses nor duplicates data.
"""

import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from queuetide import schemas, storage
from queuetide.functions import times
from queuetide.session import cached, settings
from queuetide.sinks.merge_tables import LogTable
from queuetide.sources.queues import QueueSource
from queuetide.sources.tables import stream_files

BATCH_INTERVAL = f"{times.BATCH_SECONDS} seconds"

MAX_RESTARTS = 60
MAX_RESTART_BACKOFF_S = 60
STATUS_POLL_INTERVAL_S = 0.05

AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"

# Settings for queries whose state never expires.
ROCKSDB_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so jobs that override it must start one at a time.
_QUERY_START_LOCK = threading.Lock()

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """Base class for a streaming query and the ``upstream`` jobs it depends on."""

    checkpoint_name = "checkpoint"
    query_settings: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, output: str, upstream: Sequence["StreamJob"] = ()
    ):
        self.spark = spark
        self.output = output.rstrip("/")
        self.upstream = list(upstream)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the stream to write. Select only the required columns: Spark does not prune them past this point."""

    @abstractmethod
    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Configure the stream writer for ``df``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def run(
        self,
        batch_interval: str = BATCH_INTERVAL,
        stop: threading.Event | None = None,
        restarts: int = MAX_RESTARTS,
        restart_pause_s: float = 2.0,
    ) -> None:
        """Run until ``stop`` is set, then finish the current batch and shut down.

        On failure, restart from the checkpoint with exponential backoff capped at one minute. Raise the error once
        ``restarts`` consecutive restarts have failed to complete a batch, which takes about an hour by default.
        """
        stop = stop or threading.Event()
        failures, backoff_s = 0, restart_pause_s
        while failed_query := self._run_until_failure(batch_interval, stop):
            if any(
                "addBatch" in progress.durationMs
                for progress in failed_query.recentProgress
            ):
                failures, backoff_s = 0, restart_pause_s
            if failures >= restarts:
                raise failed_query.exception()
            log.warning(
                "%s failed and restarts in %g s: %s",
                type(self).__name__,
                backoff_s,
                failed_query.exception(),
            )
            if stop.wait(backoff_s):
                break
            failures = failures + 1
            backoff_s = min(2 * backoff_s, MAX_RESTART_BACKOFF_S)
        log.info("%s has stopped", type(self).__name__)

    def drain(self) -> Self:
        """Process all available input, running upstream jobs first, then stop."""
        for job in self.upstream:
            job.drain()
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def start(self, **trigger) -> StreamingQuery:
        """Start only this job's query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        stream_df = self.stream()
        with _QUERY_START_LOCK, settings(self.spark, self.query_settings):
            writer = self.sink(stream_df).option(
                "checkpointLocation", f"{self.output}/{self.checkpoint_name}"
            )
            return writer.trigger(**trigger).start()

    def _with_upstream(self) -> list["StreamJob"]:
        return [
            *(
                job
                for upstream_job in self.upstream
                for job in upstream_job._with_upstream()
            ),
            self,
        ]

    def _run_until_failure(
        self, batch_interval: str, stop: threading.Event
    ) -> StreamingQuery | None:
        queries = []
        try:
            for job in self._with_upstream():
                queries.append(job.start(processingTime=batch_interval))
            while all(query.isActive for query in queries):
                if stop.wait(STATUS_POLL_INTERVAL_S):
                    return None
            return next((query for query in queries if query.exception()), None)
        finally:
            for query in queries:
                stop_between_batches(query)


class AppendJob(StreamJob):
    """A job that appends to a single table using Spark's built-in exactly-once file sink."""

    table_name: str
    schema: str
    partition_by: Sequence[str] = ()

    @property
    def table_path(self) -> str:
        """Path to the table directory."""
        return f"{self.output}/{self.table_name}"

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return (
            df.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", self.table_path)
        )

    def result(self) -> DataFrame:
        """Return the rows written so far."""
        return self.spark.read.schema(self.schema).parquet(self.table_path)

    def follow(self) -> DataFrame:
        """Stream each committed row exactly once, using the sink's metadata log instead of directory listing."""
        storage.make_dirs(self.spark, self.table_path)
        return stream_files(self.spark, self.table_path, self.schema)


class ForeachBatchJob(StreamJob):
    """A job that processes each micro-batch as a static DataFrame. Empty batches are skipped."""

    output_mode = "append"
    cache_batches = False

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent: the batch may be replayed after a failure at any point."""

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode(self.output_mode).foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        # Spark disables AQE for stateful streams, but joins on the micro-batch need it to handle skewed keys.
        aqe_settings = settings(
            batch_df.sparkSession,
            {AQE_ENABLED_CONF: self.spark.conf.get(AQE_ENABLED_CONF)},
        )
        with aqe_settings, cached(batch_df) if self.cache_batches else nullcontext():
            if not batch_df.isEmpty():
                self.process(batch_df, batch_id)
                log.info(
                    "%s wrote batch %d in %.1f s",
                    type(self).__name__,
                    batch_id,
                    time.monotonic() - start_time,
                )


class QueueJob(ForeachBatchJob):
    """A job that consumes a queue source. ``ack_extras`` maps extra acknowledgement columns to their data types."""

    ack_extras: Mapping[str, str] = {}

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source.spark, output, source.upstream)
        self.source = source
        extra_fields = (
            f"{name} {data_type}" for name, data_type in self.ack_extras.items()
        )
        self.acks = LogTable(
            self.spark,
            f"{self.output}/acks",
            ", ".join([schemas.ACKNOWLEDGEMENTS, *extra_fields]),
        )

    def acknowledge(self, deliveries: DataFrame, batch_id: int) -> None:
        """Delete the deliveries from their queues and record the outcome. Call this after all other writes."""
        delete_requests = schemas.select_columns(
            deliveries,
            ["delivery_id", "queue_name", "receipt_handle", *self.ack_extras],
        )
        self.acks.write_once(
            self.source.delete(delete_requests.dropna(subset="receipt_handle")),
            batch_id,
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._on_batch(batch_df, batch_id)
        self.source.pause()


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop a query gracefully after its current micro-batch completes."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return None if progress is None else progress.batchId

    last_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == last_batch_id
    ):
        time.sleep(STATUS_POLL_INTERVAL_S)
    query.stop()
