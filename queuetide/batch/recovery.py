"""Recover stuck and lost messages through dead-letter routing, redrive and republishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from queuetide import schemas
from queuetide.functions.json_text import compact_json
from queuetide.operators.deletes import dead_letters, poison_messages
from queuetide.operators.publishing import find_lost_events
from queuetide.sinks.batch_tables import BatchTable, write_snapshot
from queuetide.sinks.outbox import Outbox


class DeadLetterRouter:
    """Idempotently adds poison messages that haven't reached their dead-letter queue to its outbox."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.outbox = Outbox(
            spark, f"{output}/outbox", "source_queue string, message_id string"
        )

    def route(
        self, deliveries: DataFrame, delete_requests: DataFrame, queues: DataFrame
    ) -> DataFrame:
        """Add pending poison messages to the outbox, and return all poison messages."""
        poison_df = write_snapshot(
            poison_messages(deliveries, delete_requests, queues),
            f"{self._output}/poison",
        )
        pending_df = poison_df.filter(
            col("dead_letter_queue").isNotNull() & ~col("arrived")
        ).select(
            col("queue_name").alias("source_queue"),
            "message_id",
            col("dead_letter_queue").alias("queue_name"),
            "body",
        )
        self.outbox.add_new(pending_df, ["source_queue", "message_id"])
        return poison_df


class Redriver:
    """Idempotently adds dead-letter messages to the outbox for their source queue."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        origin_schema = (
            f"dead_letter_queue string, message_id string, {schemas.MESSAGE_ATTRIBUTES}"
        )
        self.outbox = Outbox(spark, f"{output}/outbox", origin_schema)

    def redrive(
        self, deliveries: DataFrame, delete_requests: DataFrame, queues: DataFrame
    ) -> DataFrame:
        """Add eligible messages to the outbox with their body and attributes, and return all dead letters."""
        dead_letters_df = write_snapshot(
            dead_letters(deliveries, delete_requests, queues), f"{self._output}/letters"
        )
        eligible_df = dead_letters_df.filter(
            col("status") == "redriven"
        ).withColumnRenamed("queue_name", "dead_letter_queue")
        self.outbox.add_new(
            eligible_df.withColumnRenamed("source_queue", "queue_name"),
            ["dead_letter_queue", "message_id"],
        )
        return dead_letters_df.drop("message_attributes")


class Republisher:
    """Idempotently adds events that never reached a queue to the outbox, quarantining those with invalid JSON."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.outbox = Outbox(spark, f"{output}/outbox", "invocation_id bigint")
        self.quarantine = BatchTable(
            spark, f"{output}/quarantine", f"{schemas.OBJECT_EVENTS}, reason string"
        )

    def republish(self, events: DataFrame, attempts: DataFrame) -> DataFrame:
        """Republish eligible events, and return those with no successful send in ``attempts`` or from this outbox."""
        unsent_df = find_lost_events(events, attempts.unionByName(self.send_results()))
        lost_df = write_snapshot(
            unsent_df.withColumn("body", compact_json(col("event_json"))),
            f"{self._output}/lost",
        )
        is_json = col("body").isNotNull()
        self.outbox.add_new(lost_df.filter(is_json), ["invocation_id"])
        self.quarantine.append_new(
            lost_df.filter(~is_json).withColumn("reason", lit("not_json")),
            ["invocation_id"],
        )
        return lost_df.select(
            "invocation_id",
            "queue_name",
            "invoked_at",
            "attempts",
            "last_error",
            is_json.alias("republished"),
        )

    def send_results(self) -> DataFrame:
        """Return the outbox's send attempts so far, using the schema of the ``send_results`` table."""
        receipts = self.outbox.receipts.read().withColumnRenamed(
            "sent_message_id", "message_id"
        )
        return receipts.select(
            "invocation_id", "queue_name", "attempted_at", "message_id", "error_code"
        )
