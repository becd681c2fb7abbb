"""A Spark data source that polls live queues from the executors."""

import json
import logging
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, struct, when
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from queuetide import schemas
from queuetide.sources.client import (
    MAX_MESSAGES_PER_CALL,
    Connection,
    QueueError,
    QueueOptions,
)
from queuetide.sources.custom import open_stream

# A delivery ID packs the batch's epoch second, the receiver index and the row index into 63 bits.
_RECEIVER_BITS = 11
_ROW_BITS = 20

_ROWS_PER_RECORD_BATCH = 1_000

POLL_SCHEMA = f"{schemas.DELIVERIES}, poll_error string"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PollLimits:
    """Polling limits per micro-batch. Messages beyond these limits stay in the queue for the next batch.

    :param receivers: the number of parallel polling tasks. With more receivers than queues, several share a queue;
        with fewer, each polls several queues round-robin. Each occupies a core, so leave some for downstream jobs.
    :param seconds: how long a receiver polls; keep it well below the queues' visibility timeout
    :param messages: the number of messages after which a receiver stops polling
    :param dedicated: the number of additional receivers reserved for each high-volume queue
    """

    receivers: int = 4
    seconds: float = 4.0
    messages: int = 100_000
    dedicated: Mapping[str, int] = field(default_factory=dict)


@dataclass
class _ReceiverPartition(InputPartition):
    queue_names: list[str]
    first_id: int


class QueueReader(DataSourceStreamReader):
    """Stream reader that polls live queues.

    Queues have no replayable offsets, so the offset is the current epoch second, which allows one batch per second.
    Recomputing a batch therefore returns different messages: write it to storage before anything else reads it.
    A failed poll emits one row with only the queue name and a ``poll_error``; the other queues are still polled.
    """

    def __init__(self, options: QueueOptions, limits: PollLimits):
        if not options.queues or options.client_factory is None:
            raise ValueError("polling needs at least one queue and a client_factory")
        if not set(limits.dedicated) <= set(options.queues):
            raise ValueError("only a polled queue can have receivers of its own")
        if (
            not 0
            < limits.receivers
            <= (1 << _RECEIVER_BITS) - sum(limits.dedicated.values())
        ):
            raise ValueError(f"there can be 1 to {1 << _RECEIVER_BITS} receivers")
        if (
            not 0
            < limits.messages
            <= (1 << _ROW_BITS) - MAX_MESSAGES_PER_CALL * len(options.queues)
        ):
            raise ValueError(
                "a receiver takes at most a million messages per batch; add receivers instead"
            )
        self._options = options
        self._limits = limits
        self._schema = to_arrow_schema(StructType.fromDDL(POLL_SCHEMA))
        self._second = 0

    def initialOffset(self) -> dict:
        return {"second": 0}

    def latestOffset(self) -> dict:
        self._second = max(self._second, int(time.time()))
        return {"second": self._second}

    def partitions(self, start: dict, end: dict) -> list[_ReceiverPartition]:
        queues = list(self._options.queues)
        num_receivers = self._limits.receivers
        assignments = [
            queues[i % len(queues) :: num_receivers] for i in range(num_receivers)
        ]
        assignments += [
            [name]
            for name, num_dedicated in self._limits.dedicated.items()
            for _ in range(num_dedicated)
        ]
        batch_prefix = end["second"] << _RECEIVER_BITS
        return [
            _ReceiverPartition(names, (batch_prefix + i) << _ROW_BITS)
            for i, names in enumerate(assignments)
        ]

    def read(self, partition: _ReceiverPartition) -> Iterator[pa.RecordBatch]:
        with closing(Connection(self._options)) as connection:
            deliveries = self._deliveries(connection, partition)
            while rows := list(islice(deliveries, _ROWS_PER_RECORD_BATCH)):
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=self._schema
                )

    def _deliveries(
        self, connection: Connection, receiver: _ReceiverPartition
    ) -> Iterator[tuple]:
        """Poll the queues round-robin until empty. Limits are checked after each full round to avoid starvation."""
        deadline = time.monotonic() + self._limits.seconds
        next_id = receiver.first_id
        active_queues = list(receiver.queue_names)
        while active_queues:
            for queue_name in list(active_queues):
                try:
                    messages = connection.receive(queue_name)
                except QueueError as error:
                    log.warning("%s cannot be polled: %s", queue_name, error)
                    error_row, messages = {
                        "queue_name": queue_name,
                        "poll_error": str(error),
                    }, ()
                    yield tuple(map(error_row.get, self._schema.names))
                received_at = datetime.now(timezone.utc)
                for position, message in enumerate(messages):
                    yield (
                        next_id + position,
                        queue_name,
                        next_id,
                        position,
                        received_at,
                        *message,
                        None,
                    )
                next_id += len(messages)
                if not messages:
                    active_queues.remove(queue_name)
                self._options.pause_after_poll()
            if (
                next_id - receiver.first_id >= self._limits.messages
                or time.monotonic() >= deadline
            ):
                return


def poll_queues(
    spark: SparkSession, options: QueueOptions, limits: PollLimits
) -> DataFrame:
    """Return a stream of deliveries polled from live queues, without deleting any messages.

    The options are bound to the source instead of being passed as Spark options, which show up in plans and logs.
    Polling failures are recorded in each batch's progress report; see :func:`get_poll_errors`.
    """
    reader = QueueReader(options, limits)
    format_name = f"queues_{uuid.uuid4().hex}"

    class QueueDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return POLL_SCHEMA

        def streamReader(self, schema) -> QueueReader:
            return reader

    has_error = col("poll_error").isNotNull()
    failures = collect_set(when(has_error, struct("queue_name", "poll_error"))).alias(
        "failures"
    )
    observed_df = open_stream(spark, QueueDataSource).observe(
        "polls", failures, count_if(~has_error).alias("messages")
    )
    return observed_df.where(~has_error).drop("poll_error")


def get_poll_errors(query: StreamingQuery) -> dict[str, str]:
    """Return the latest polling error per queue from the recent progress of a :func:`poll_queues` query."""
    reports = (json.loads(progress.json) for progress in query.recentProgress)
    failures = (
        failure
        for report in reports
        for failure in _get_poll_metrics(report).get("failures", ())
    )
    return {failure["queue_name"]: failure["poll_error"] for failure in failures}


def is_idle_since(query: StreamingQuery, epoch_s: float) -> bool:
    """Return whether the last batch of a :func:`poll_queues` query started at or after ``epoch_s`` and was empty."""
    progress = query.lastProgress
    if progress is None or "addBatch" not in progress.durationMs:
        return False
    report = json.loads(progress.json)
    (source,) = report["sources"]
    return (
        _get_poll_metrics(report).get("messages") == 0
        and source["endOffset"]["second"] >= epoch_s
    )


def _get_poll_metrics(report: dict) -> dict:
    return report.get("observedMetrics", {}).get("polls", {})
