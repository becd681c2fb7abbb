"""Ingesting messages from live queues.

Structured Streaming recovers by replaying its source, but queues are not replayable. One job therefore only writes
polled messages to a landing table, and all downstream work, including deletes, streams from that table. The table
exposes only committed batches, so a message that was polled but not committed is never deleted and is redelivered.

The receiver's output is a valid data directory, so the built-in queries can run on it during ingestion.
"""

import time
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    lit,
)

from queuetide import schemas
from queuetide.functions import times
from queuetide.sinks.queue_calls import delete_messages
from queuetide.sources.client import QueueError, QueueOptions
from queuetide.sources.polling import (
    PollLimits,
    get_poll_errors,
    is_idle_since,
    poll_queues,
)
from queuetide.sources.queues import QueueSource
from queuetide.streaming.job import (
    STATUS_POLL_INTERVAL_S,
    AppendJob,
    stop_between_batches,
)


class ReceiverJob(AppendJob):
    """Poll queues in parallel and append the messages to the ``queue_messages`` table without deleting them."""

    table_name = "queue_messages.parquet"
    schema = f"{schemas.DELIVERIES}, received_date date"
    partition_by = ("received_date",)

    def __init__(
        self,
        spark: SparkSession,
        options: QueueOptions,
        output: str,
        limits: PollLimits | None = None,
    ):
        super().__init__(spark, output)
        self._options = options
        self._limits = limits or PollLimits()
        self.failures: dict[str, str] = {}

    def stream(self) -> DataFrame:
        polled_df = poll_queues(self.spark, self._options, self._limits)
        return polled_df.withColumn("received_date", times.utc_date(col("received_at")))

    def delete(self, requests: DataFrame) -> DataFrame:
        """Delete messages. Deletes are network-bound, so they use as many tasks as polling regardless of row count."""
        return delete_messages(
            requests.repartition(self._limits.receivers), self._options
        )

    def drain(self) -> Self:
        """Poll until every queue is empty for an entire batch.

        Polling errors are recorded per queue in ``failures``. Raises :class:`QueueError` only if every queue failed.
        """
        start_time = time.time()
        query = self.start(processingTime="1 second")
        try:
            while not query.awaitTermination(
                STATUS_POLL_INTERVAL_S
            ) and not is_idle_since(query, start_time):
                continue
        finally:
            stop_between_batches(query)
        self.failures = get_poll_errors(query)
        if set(self.failures) == set(self._options.queues):
            raise QueueError(f"no queue could be polled: {self.failures}")
        return self


class DeleteOnReceiptJob(AppendJob):
    """Delete every ingested message and log the calls to the ``delete_requests`` table in the receiver's output."""

    table_name = "delete_requests.parquet"
    schema = f"{schemas.DELETE_REQUESTS}, queue_name string"
    checkpoint_name = "delete-checkpoint"

    def __init__(self, receiver: ReceiverJob):
        super().__init__(receiver.spark, receiver.output, [receiver])
        self._receiver = receiver

    def stream(self) -> DataFrame:
        deliveries_df = self._receiver.follow().select(
            "delivery_id", "queue_name", "receipt_handle"
        )
        return self._receiver.delete(deliveries_df).select(
            col("delivery_id").alias("request_id"),
            "queue_url",
            "receipt_handle",
            current_timestamp().alias("requested_at"),
            col("error").alias("error_code"),
            "queue_name",
        )

    def result(self) -> DataFrame:
        """Return per-queue counts of ingested deliveries, distinct messages, and successful and failed deletes."""
        counts_df = (
            self._receiver.result()
            .groupBy("queue_name")
            .agg(
                count("*").alias("landed"),
                count_distinct("message_id").alias("messages"),
            )
        )
        is_failed = col("error_code").isNotNull()
        delete_aggs = [
            count_if(~is_failed).alias("deleted"),
            count_if(is_failed).alias("failed_deletes"),
        ]
        return counts_df.join(
            super().result().groupBy("queue_name").agg(*delete_aggs),
            "queue_name",
            "left",
        ).fillna(0)


class LiveQueues(QueueSource):
    """A queue source that reads live queues through a receiver's landing table.

    With ``delete_on_receipt``, a message is deleted as soon as it is ingested, and the job's acknowledgement only
    marks the row as processed. Otherwise, the message stays in its queue until the job acknowledges it.
    """

    def __init__(self, receiver: ReceiverJob, delete_on_receipt: bool = True):
        super().__init__(
            receiver.spark,
            [DeleteOnReceiptJob(receiver) if delete_on_receipt else receiver],
        )
        self._receiver = receiver
        self._delete_on_receipt = delete_on_receipt

    def deliveries(self, *columns: str) -> DataFrame:
        return self._receiver.follow().drop("received_date").select(*(columns or ["*"]))

    def delete(self, requests: DataFrame) -> DataFrame:
        if self._delete_on_receipt:
            return requests.withColumns(
                dict.fromkeys(["queue_url", "error"], lit(None).cast("string"))
            )
        return self._receiver.delete(requests)
