"""Jobs for retained messages, which arrive as JSON envelopes and stay in their queue until a job deletes them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from queuetide.operators import envelopes
from queuetide.operators.counting import (
    count_bodies,
    with_batch_start,
    explode_sliding_windows,
)
from queuetide.sinks.console import DisplayFn, show_counts, to_stderr
from queuetide.sinks.merge_tables import (
    LogTable,
    MergeTable,
    build_count_table,
    merge_by,
)
from queuetide.sources.queues import QueueSource
from queuetide.streaming.job import QueueJob


class EnvelopeJob(QueueJob):
    """Base job that decodes each batch once. Invalid envelopes are quarantined and never acknowledged."""

    cache_batches = True

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        self.quarantine = LogTable(
            self.spark, f"{self.output}/quarantine", envelopes.QUARANTINE_SCHEMA
        )

    def stream(self) -> DataFrame:
        return envelopes.select_cache_columns(envelopes.decode(self.source.envelopes()))

    def sort_out(self, decoded_df: DataFrame, batch_id: int) -> DataFrame:
        """Quarantine a batch's rejected rows and return the valid rows as deliveries."""
        self.quarantine.append(envelopes.filter_rejected(decoded_df), batch_id)
        return envelopes.filter_valid(decoded_df).withColumnRenamed(
            "envelope_id", "delivery_id"
        )


class EnvelopeBodyCountJob(EnvelopeJob):
    """Count valid envelopes by queue, 5-second batch and message body, then acknowledge them."""

    def __init__(
        self, source: QueueSource, output: str, display: DisplayFn = to_stderr
    ):
        super().__init__(source, output)
        key_schema = "queue_name string, batch_start timestamp, body string"
        self.counts = build_count_table(self.spark, f"{self.output}/counts", key_schema)
        self._display = display

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = self.sort_out(batch_df, batch_id)
        counts_df = self.counts.upsert_merged(
            count_bodies(with_batch_start(valid_df), "queue_name", "batch_start"),
            batch_id,
        )
        show_counts(counts_df, batch_id, self._display)
        self.acknowledge(valid_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class SlidingBodyCountJob(EnvelopeJob):
    """Count valid envelopes by queue and message body over 5-second windows that slide every 3 seconds."""

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        key_schema = "queue_name string, window_start timestamp, body string"
        self.counts = build_count_table(self.spark, f"{self.output}/counts", key_schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = explode_sliding_windows(self.sort_out(batch_df, batch_id))
        self.counts.upsert_merged(
            count_bodies(windowed_df, "queue_name", "window_start"), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class AckLedgerJob(QueueJob):
    """Record delete requests for valid envelopes in a ledger and pass each to the source's delete action.

    Each request is upserted into the ledger before it is issued. Its outcome, with any error, is written to ``acks``.
    """

    def __init__(self, source: QueueSource, output: str, queues: DataFrame):
        super().__init__(source, output)
        self._addresses = queues.select("queue_name", "queue_url")
        self.ledger = MergeTable(
            self.spark,
            f"{self.output}/ledger",
            """queue_name string, receipt_handle string, queue_url string, batch_start timestamp, copies bigint,
            delivery_id bigint""",
            merge_by(
                "queue_name",
                "receipt_handle",
                "queue_url",
                batch_start=F.min,
                copies=F.sum,
                delivery_id=F.min,
            ),
        )

    def stream(self) -> DataFrame:
        valid_df = envelopes.filter_valid(envelopes.decode(self.source.envelopes()))
        pending_df = with_batch_start(valid_df).filter(
            col("receipt_handle").isNotNull()
        )
        return pending_df.select(
            "queue_name",
            "receipt_handle",
            "batch_start",
            col("envelope_id").alias("delivery_id"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = batch_df.join(self._addresses, "queue_name", "left").withColumn(
            "copies", lit(1)
        )
        self.acknowledge(self.ledger.upsert(requests, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read().drop("delivery_id")
