"""Publishing object-store events as queue messages."""

from collections.abc import Callable
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    md5,
    nullif,
    spark_partition_id,
    uuid,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from queuetide import schemas
from queuetide.functions.text import folder_name
from queuetide.operators.publishing import route_events
from queuetide.sinks.queue_calls import UnsentMessagesError, send_messages
from queuetide.sources.client import QueueOptions
from queuetide.sources.queues import QueueSource, simulate_deletes
from queuetide.streaming.job import ROCKSDB_STATE_STORE_OPTIONS, AppendJob

DUPLICATE_SALT_BUCKETS = 256

_MESSAGE_COLUMNS = (
    "message_id",
    "invocation_id",
    "queue_name",
    "invoked_at",
    "queue_url",
    "body",
)


class PublisherJob(AppendJob):
    """Store each event as a message for its queue, with the event's compact JSON as the body.

    Events with invalid JSON or an unknown queue are quarantined. The outbox and the quarantine are two partitions
    of one file sink, so each event is parsed once and is committed to exactly one of them.
    """

    table_name = "published"
    partition_by = ("store", "queue")
    schema = """
        message_id string, invocation_id bigint, queue_name string, invoked_at timestamp, queue_url string, body string,
        event_json string, reason string, store string, queue string
    """

    def __init__(self, events: DataFrame, queues: DataFrame, output: str):
        super().__init__(events.sparkSession, output)
        self.queues = queues
        self._events = events

    def stream(self) -> DataFrame:
        is_valid = col("reason").isNull()
        return self._addressed().withColumns(
            {
                "message_id": when(is_valid, uuid()),
                "event_json": when(~is_valid, col("event_json")),
                "store": when(is_valid, "outbox").otherwise("quarantine"),
                "queue": when(is_valid, folder_name(col("queue_name"))).otherwise(
                    "all"
                ),
            }
        )

    def result(self) -> DataFrame:
        """Return the messages in the outbox."""
        return _select_outbox_messages(super().result())

    def quarantine(self) -> DataFrame:
        """Return the rejected events, each with its ``reason``."""
        rejected_df = super().result().filter(col("store") == "quarantine")
        return rejected_df.select(
            "invocation_id", "queue_name", "invoked_at", "event_json", "reason"
        )

    def follow(self) -> DataFrame:
        """Read the outbox as a stream that emits each message exactly once."""
        return _select_outbox_messages(super().follow())

    def _addressed(self) -> DataFrame:
        return route_events(self._events, self.queues)


class DistinctPublisherJob(PublisherJob):
    """A publisher that deduplicates events by ``invocation_id`` and defers unknown-queue errors to the sender."""

    query_settings = ROCKSDB_STATE_STORE_OPTIONS

    def _addressed(self) -> DataFrame:
        # Deduplicate on a salted key first, so that a heavily duplicated event doesn't skew a single task.
        salted_df = self._events.withColumn(
            "spread", spark_partition_id() % DUPLICATE_SALT_BUCKETS
        )
        deduped_df = (
            salted_df.dropDuplicates(["invocation_id", "spread"])
            .dropDuplicates(["invocation_id"])
            .drop("spread")
        )
        return route_events(deduped_df, self.queues).withColumn(
            "reason", nullif("reason", lit("unknown_queue"))
        )


class SenderJob(AppendJob):
    """Send a publisher's messages and log each attempt's message ID or error to the ``send_results`` table.

    ``send`` is either the options for live queues or a function that adds ``sent_message_id`` and ``error_code`` to
    rows of ``queue_name`` and ``body``. The job streams from its own log, where failed attempts retain the body, so
    each failed attempt is retried exactly once, in the next batch or drain, and a recorded success is never resent.
    Raises :class:`UnsentMessagesError` if any messages remain unsent when the job ends.
    """

    table_name = "send_results.parquet"
    schema = f"{schemas.SEND_RESULTS}, attempt_no int, body string"

    def __init__(
        self,
        publisher: PublisherJob,
        send: QueueOptions | Callable[[DataFrame], DataFrame],
        output: str,
    ):
        super().__init__(publisher.spark, output, [publisher])
        self._publisher = publisher
        self._send = (
            partial(send_messages, options=send)
            if isinstance(send, QueueOptions)
            else send
        )

    def stream(self) -> DataFrame:
        message_cols = ["invocation_id", "queue_name", "body"]
        is_failed = col("error_code").isNotNull()
        new_df = self._publisher.follow().select(
            *message_cols, lit(1).alias("attempt_no")
        )
        retry_df = (
            self.follow()
            .filter(is_failed)
            .select(*message_cols, (col("attempt_no") + 1).alias("attempt_no"))
        )
        return self._send(new_df.unionByName(retry_df)).select(
            "invocation_id",
            "queue_name",
            current_timestamp().alias("attempted_at"),
            col("sent_message_id").alias("message_id"),
            "error_code",
            "attempt_no",
            when(is_failed, col("body")).alias("body"),
        )

    def run(self, *args, **kwargs) -> None:
        super().run(*args, **kwargs)
        self._report_unsent()

    def drain(self) -> Self:
        super().drain()
        self._report_unsent()
        return self

    def _report_unsent(self) -> None:
        (unsent_count,) = (
            self.result()
            .agg(count_if(col("attempt_no") == 1) - count("message_id"))
            .first()
        )
        if unsent_count:
            raise UnsentMessagesError(unsent_count, self.table_path)


class PublishedQueues(QueueSource):
    """A queue source backed by a publisher's outbox. Each message is delivered once, stamped with its event time."""

    def __init__(self, publisher: PublisherJob):
        super().__init__(publisher.spark, [publisher])
        self._publisher = publisher

    def deliveries(self, *columns: str) -> DataFrame:
        message_id_hash = xxhash64("message_id")
        exprs = {
            "delivery_id": message_id_hash,
            "queue_name": col("queue_name"),
            "poll_id": message_id_hash,
            "poll_pos": lit(0),
            "received_at": col("invoked_at"),
            "message_id": col("message_id"),
            "receipt_handle": col("message_id"),
            "body": col("body"),
            "md5_of_body": md5("body"),
        }
        schema = StructType.fromDDL(schemas.DELIVERIES)
        return self._publisher.follow().select(
            *(
                exprs.get(name, lit(None)).cast(schema[name].dataType).alias(name)
                for name in columns or schema.names
            )
        )

    def delete(self, requests: DataFrame) -> DataFrame:
        return simulate_deletes(requests, self._publisher.queues)


def _select_outbox_messages(published_df: DataFrame) -> DataFrame:
    return published_df.filter(col("store") == "outbox").select(*_MESSAGE_COLUMNS)
