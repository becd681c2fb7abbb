"""Convert events to messages and reconcile publish attempts with consumer deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from queuetide.functions import times
from queuetide.functions.json_text import compact_json
from queuetide.operators.deletes import with_deleted_at
from queuetide.operators.messages import MESSAGE_KEYS
from queuetide.operators.quantiles import exact_percentiles
from queuetide.operators.skew import lookup_join

EVENT_KEYS = ["invocation_id", "queue_name"]

_UTC_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def route_events(events: DataFrame, queues: DataFrame) -> DataFrame:
    """Add each event's compact JSON ``body``, its ``queue_url``, and the ``reason`` if it cannot be published."""
    reason = when(col("body").isNull(), "not_json").when(
        col("queue_url").isNull(), "unknown_queue"
    )
    return (
        events.withColumn("body", compact_json(col("event_json")))
        .join(queues.select("queue_name", "queue_url"), "queue_name", "left")
        .withColumn("reason", reason)
    )


def rows_as_messages(df: DataFrame, queue_name: str) -> DataFrame:
    """Add a ``body`` column with the row serialized as JSON, and the destination ``queue_name``."""
    return df.withColumns({"body": row_as_json(df), "queue_name": lit(queue_name)})


def row_as_json(df: DataFrame) -> Column:
    """Serialize each row as a JSON object. Timestamps are UTC with millisecond precision; NaN and infinity become null."""
    columns = []
    for field in df.schema:
        value = df[f"`{field.name}`"]
        if isinstance(field.dataType, (FloatType, DoubleType)):
            value = when(F.abs(value) < float("inf"), value)
        columns.append(value.alias(field.name))
    timestamp_options = {
        "timeZone": "UTC",
        "timestampFormat": _UTC_TIMESTAMP_FORMAT,
        "timestampNTZFormat": _UTC_TIMESTAMP_FORMAT,
    }
    return to_json(struct(*columns), {"ignoreNullFields": "false", **timestamp_options})


def find_lost_events(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return events that were never published successfully, with their distinct attempt count and last error.

    Uses a union and aggregation instead of a join, so duplicate events are combined before the shuffle.
    """
    event = struct("queue_name", "invoked_at", "event_json").alias("event")
    return (
        events.select("invocation_id", event)
        .unionByName(attempts.distinct(), allowMissingColumns=True)
        .groupBy("invocation_id")
        .agg(
            first("event", ignorenulls=True).alias("event"),
            count("attempted_at").alias("attempts"),
            count(_sent_message_id()).alias("successes"),
            F.max(struct("attempted_at", "error_code"))["error_code"].alias(
                "last_error"
            ),
        )
        .filter(col("event").isNotNull() & (col("successes") == 0))
        .select("invocation_id", "event.*", "attempts", "last_error")
    )


def summarize_send_failures(attempts: DataFrame) -> DataFrame:
    """Count failed attempts, affected events and events that were never sent, per queue and error code."""
    sent_events = (
        attempts.filter(_sent_message_id().isNotNull())
        .select("invocation_id", lit(True).alias("sent"))
        .distinct()
    )
    failures = attempts.filter(_sent_message_id().isNull()).distinct()
    failures_per_event = failures.groupBy(*EVENT_KEYS, "error_code").agg(
        count("*").alias("attempts"),
        F.min("attempted_at").alias("first_seen"),
        F.max("attempted_at").alias("last_seen"),
    )
    return (
        lookup_join(failures_per_event, sent_events, ["invocation_id"])
        .groupBy("queue_name", "error_code")
        .agg(
            F.sum("attempts").alias("attempts"),
            count("*").alias("events"),
            count_if(col("sent").isNull()).alias("lost"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def compute_publish_funnel(
    attempts: DataFrame, deliveries: DataFrame, delete_requests: DataFrame
) -> DataFrame:
    """Count the events attempted, sent, received, deleted and sent more than once, per queue."""
    received = (
        with_deleted_at(deliveries, delete_requests)
        .groupBy(*MESSAGE_KEYS)
        .agg(count("deleted_at").alias("deletes"))
    )
    send_results = attempts.select(
        *EVENT_KEYS, _sent_message_id().alias("message_id")
    ).distinct()
    return (
        lookup_join(send_results, received, MESSAGE_KEYS)
        .groupBy(*EVENT_KEYS)
        .agg(count("message_id").alias("messages"), F.max("deletes").alias("deletes"))
        .groupBy("queue_name")
        .agg(
            count("*").alias("tried"),
            count_if(col("messages") > 0).alias("sent"),
            count("deletes").alias("received"),
            count_if(col("deletes") > 0).alias("deleted"),
            count_if(col("messages") > 1).alias("sent_twice"),
        )
    )


def compute_publish_latency(attempts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per queue and hour, in microseconds from first attempt to first receipt."""
    first_receipts = deliveries.groupBy(*MESSAGE_KEYS).agg(
        F.min("received_at").alias("arrived_at")
    )
    latencies = (
        lookup_join(
            attempts.withColumn("message_id", _sent_message_id()),
            first_receipts,
            MESSAGE_KEYS,
        )
        .groupBy(*EVENT_KEYS)
        .agg(
            F.min("attempted_at").alias("started_at"),
            F.min("arrived_at").alias("arrived_at"),
        )
        .select(
            "queue_name",
            times.floor_time(col("started_at"), times.SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            times.micros_between(col("started_at"), col("arrived_at")).alias(
                "latency_us"
            ),
        )
    )
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    return exact_percentiles(
        latencies, ["queue_name", "hour_start"], "latency_us", percentiles
    )


def _sent_message_id() -> Column:
    """Return the message id of a successful attempt, or null if the attempt failed."""
    return when(col("error_code").isNull(), col("message_id"))
