"""Jobs that persist every delivery: landing tables, the message log, and fan-out to multiple sinks."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from queuetide import schemas
from queuetide.functions import times
from queuetide.operators import envelopes
from queuetide.operators.counting import count_bodies, count_words
from queuetide.operators.messages import build_log_entries
from queuetide.sinks.merge_tables import LogTable, build_count_table
from queuetide.sources.queues import QueueSource
from queuetide.streaming.job import AppendJob, QueueJob

MESSAGE_LOG_SCHEMA = """
    delivery_id bigint, queue_name string, message_id string, receipt_handle string, md5_of_body string, body string,
    attribute_text string, log_date date
"""


class DeliveryAppendJob(AppendJob):
    """Base class for jobs that append a row per delivery without acknowledging it."""

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source.spark, output, source.upstream)
        self.source = source


class _BodyAppendJob(DeliveryAppendJob):
    table_name = "bodies"
    schema = """
        delivery_id bigint, queue_name string, received_at timestamp, body string, receipt_handle string,
        received_date date
    """
    partition_by = ("received_date",)
    checkpoint_name = "landing-checkpoint"

    def stream(self) -> DataFrame:
        deliveries = self.source.deliveries(
            "delivery_id", "queue_name", "received_at", "body", "receipt_handle"
        )
        return deliveries.withColumn(
            "received_date", times.utc_date(col("received_at"))
        )


class BodyLandingJob(QueueJob):
    """Write each delivery's body to a landing table, then acknowledge the delivery.

    The acknowledgement query streams from the landing table. Other jobs can also stream it from the beginning with
    ``landing.follow()``.
    """

    ack_extras = {"received_date": "date"}

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        self.landing = _BodyAppendJob(source, output)
        self.upstream = [self.landing]

    def stream(self) -> DataFrame:
        return self.landing.follow().select(
            "delivery_id", "queue_name", "receipt_handle", "received_date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.acknowledge(batch_df, batch_id)

    def result(self, since: date | None = None) -> DataFrame:
        """Return landed rows with their acknowledgement's queue URL and receipt handle, null if not yet acknowledged.

        If ``since`` (a UTC date) is given, earlier bodies and acknowledgements are neither read nor shuffled.
        """
        date_filter = lit(True) if since is None else col("received_date") >= since
        successful_acks = self.acks.read().filter(date_filter & col("error").isNull())
        acks = successful_acks.select(
            "delivery_id", "queue_url", "receipt_handle"
        ).toDF("delivery_id", "ack_url", "ack_handle")
        landed_df = (
            self.landing.result()
            .filter(date_filter)
            .drop("receipt_handle", "received_date")
        )
        return landed_df.join(acks, "delivery_id", "left")


class EnvelopeLandingJob(DeliveryAppendJob):
    """Land every delivery as a JSON envelope, leaving the message in its queue."""

    table_name = "envelopes.parquet"
    schema = schemas.ENVELOPES

    def stream(self) -> DataFrame:
        return envelopes.encode(self.source.deliveries())


class MessageLogJob(DeliveryAppendJob):
    """Log the ID, receipt handle, checksum, body and attributes of every delivery, partitioned by date."""

    table_name = "log"
    schema = MESSAGE_LOG_SCHEMA
    partition_by = ("log_date",)

    def stream(self) -> DataFrame:
        return build_log_entries(self.source.deliveries())


class FanOutJob(QueueJob):
    """Write the message log, word counts and body counts from a single read of the queues, then acknowledge.

    The micro-batch is read only to write the log. Counts and acknowledgements are derived from the persisted entries.
    """

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        self.log = LogTable(self.spark, f"{self.output}/log", MESSAGE_LOG_SCHEMA)
        self.words = build_count_table(
            self.spark, f"{self.output}/words", "queue_name string, word string"
        )
        self.bodies = build_count_table(
            self.spark, f"{self.output}/bodies", "queue_name string, body string"
        )

    def stream(self) -> DataFrame:
        return build_log_entries(self.source.deliveries())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        log_entries = self.log.write_once(batch_df, batch_id)
        self.words.upsert_merged(count_words(log_entries, "queue_name"), batch_id)
        self.bodies.upsert_merged(count_bodies(log_entries, "queue_name"), batch_id)
        self.acknowledge(log_entries, batch_id)

    def result(self) -> DataFrame:
        """Return per-queue counts from each output table for reconciliation."""

        def aggregate_by_queue(df: DataFrame, **metrics) -> DataFrame:
            return df.groupBy("queue_name").agg(
                *(metric.alias(name) for name, metric in metrics.items())
            )

        acks = self.acks.read().filter(col("error").isNull())
        output_counts = [
            aggregate_by_queue(self.log.read(), logged=count("*")),
            aggregate_by_queue(
                self.words.read(), word_total=F.sum("n"), distinct_words=count("*")
            ),
            aggregate_by_queue(
                self.bodies.read(), body_total=F.sum("n"), distinct_bodies=count("*")
            ),
            aggregate_by_queue(acks, acknowledged=count_distinct("receipt_handle")),
        ]
        return reduce(
            lambda left, right: left.join(right, "queue_name", "left"), output_counts
        ).fillna(0)
