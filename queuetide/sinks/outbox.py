"""Durable outbox for batch jobs that publish messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, when

from queuetide.functions.text import folder_name
from queuetide.sinks.batch_tables import BatchTable
from queuetide.sinks.queue_calls import UnsentMessagesError, send_messages
from queuetide.sources.client import QueueOptions


class Outbox:
    """Persist messages, partitioned by queue, before sending them so that a failed send loses no data.

    ``origin`` is the DDL schema of the lineage columns, which precede ``queue_name`` and ``body``. ``receipts`` records
    the result of every attempt and retains the body of failed messages. Both tables share one batch ID sequence, so
    each send run covers all messages with a lower batch ID than its own.
    """

    def __init__(self, spark: SparkSession, path: str, origin: str):
        message_schema = f"{origin}, queue_name string, body string"
        result_schema = (
            "attempted_at timestamp, sent_message_id string, error_code string"
        )
        self.messages = BatchTable(
            spark, f"{path}/messages", f"{message_schema}, queue string", ["queue"]
        )
        self.receipts = BatchTable(
            spark, f"{path}/receipts", f"{message_schema}, {result_schema}"
        )

    def add(self, messages: DataFrame) -> DataFrame:
        """Write messages atomically and return them."""
        with_queue_df = messages.withColumn("queue", folder_name(col("queue_name")))
        return self.messages.write(with_queue_df, self._next_number()).drop("queue")

    def add_new(self, messages: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Write and return only the messages whose ``keys`` are not already in the outbox."""
        return self.add(self.messages.not_stored(messages, keys))

    def send(self, options: QueueOptions) -> None:
        """Send every message that has no recorded success and persist the results.

        If any fail, :class:`UnsentMessagesError` is raised after all results are written. The next run retries only
        the failed messages.
        """
        last_send_id, last_receipts_dir = max(
            self.receipts.batches().items(), default=(-1, None)
        )
        new_dirs = [
            batch_dir
            for batch_id, batch_dir in self.messages.batches().items()
            if batch_id > last_send_id
        ]
        pending_df = self.messages.read_folders(new_dirs).drop("queue")
        has_error = col("error_code").isNotNull()
        if last_receipts_dir:
            pending_df = pending_df.unionByName(
                self.receipts.read_folders([last_receipts_dir])
                .filter(has_error)
                .select(*pending_df.columns)
            )
        receipt_columns = {
            "attempted_at": current_timestamp(),
            "body": when(has_error, col("body")),
        }
        receipts_df = self.receipts.write(
            send_messages(pending_df, options).withColumns(receipt_columns),
            self._next_number(),
        )
        if unsent_count := receipts_df.filter(has_error).count():
            raise UnsentMessagesError(unsent_count, self.receipts.path)

    def _next_number(self) -> int:
        return max(self.messages.next_batch_id(), self.receipts.next_batch_id())
