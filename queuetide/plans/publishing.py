"""Queries that publish events and table rows as messages and track their delivery to consumers."""

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from queuetide.batch.recovery import Republisher
from queuetide.operators import publishing
from queuetide.plans import sql
from queuetide.session import new_work_dir_path
from queuetide.sinks.outbox import Outbox
from queuetide.sinks.queue_calls import (
    MAX_BYTES_PER_SEND,
    UnsentMessagesError,
    rehearse_sends,
)
from queuetide.sources.tables import read_table, stream_table
from queuetide.streaming.counts import WordCountJob
from queuetide.streaming.publisher import (
    DistinctPublisherJob,
    PublishedQueues,
    PublisherJob,
    SenderJob,
)


def event_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each object-store event to its queue, with the event's compact JSON as the body.

    Events are not deduplicated. Events with invalid JSON or an unknown queue are quarantined.
    Columns: invocation_id, queue_url, body.
    """
    publisher = _publisher(spark, data_dir, new_work_dir_path(spark, "publisher"))
    return publisher.drain().result().select("invocation_id", "queue_url", "body")


def event_to_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: publish events, consume them, and count words per queue and 5-second batch.

    The consumer reads only the publisher's stored output, and uses the event time as the receive time.
    Columns: queue_name, batch_start, word, n.
    """
    output = new_work_dir_path(spark, "event-words")
    source = PublishedQueues(_publisher(spark, data_dir, f"{output}/publisher"))
    return WordCountJob(source, f"{output}/consumer").drain().result()


def _publisher(spark: SparkSession, data_dir: str, output: str) -> PublisherJob:
    return PublisherJob(
        stream_table(spark, data_dir, "object_events"),
        read_table(spark, data_dir, "queues"),
        output,
    )


def send_outcome_ledger(
    spark: SparkSession,
    data_dir: str,
    size_limits: Sequence[int] = (1024, MAX_BYTES_PER_SEND, MAX_BYTES_PER_SEND),
) -> DataFrame:
    """Simulate publishing each distinct event, to show which sends would fail and which would succeed on retry.

    The sender runs once per entry in ``size_limits`` against a shared ledger, skipping events already sent. This is a
    dry run with no service calls: a send fails if its queue is unknown or its body exceeds the byte limit.
    Columns: invocation_id, run_no, queue_name, message_id, error_code.
    """
    output = new_work_dir_path(spark, "send-ledger")
    queues = read_table(spark, data_dir, "queues")
    publisher = DistinctPublisherJob(
        stream_table(spark, data_dir, "object_events"), queues, f"{output}/publisher"
    )
    for limit in size_limits:
        sender = SenderJob(
            publisher,
            partial(rehearse_sends, queues=queues, max_bytes=limit),
            f"{output}/sender",
        )
        with suppress(UnsentMessagesError):
            sender.drain()
    run_no = col("attempt_no").alias("run_no")
    return sender.result().select(
        "invocation_id", run_no, "queue_name", "message_id", "error_code"
    )


def table_rows_publish(
    spark: SparkSession, data_dir: str, queue_name: str = "events"
) -> DataFrame:
    """Publish each row of the ``events`` table to a queue as a JSON message.

    The JSON fields are the table's columns, in order and including null values.
    Columns: event_id, body.
    """
    messages = publishing.rows_as_messages(
        read_table(spark, data_dir, "events"), queue_name
    )
    return (
        Outbox(spark, new_work_dir_path(spark, "row-outbox"), "event_id bigint")
        .add(messages)
        .select("event_id", "body")
    )


def republish_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish events that never reached a queue because the send failed or was never attempted.

    Events with invalid JSON are quarantined instead, with ``republished`` set to false.
    Columns: invocation_id, queue_name, invoked_at, attempts, last_error, republished.
    """
    events = read_table(spark, data_dir, "object_events")
    attempts = read_table(spark, data_dir, "send_results")
    return Republisher(spark, new_work_dir_path(spark, "republisher")).republish(
        events, attempts
    )


LOST_EVENTS_SQL = """
SELECT e.invocation_id, e.queue_name, invoked_at, count(attempted_at) AS attempts,
    first(error_code ORDER BY attempted_at DESC, error_code DESC NULLS LAST) AS last_error,
    coalesce(json_valid(event_json), false) AS republished
FROM (SELECT DISTINCT * FROM object_events) e LEFT JOIN (SELECT DISTINCT * FROM send_results) USING (invocation_id)
GROUP BY ALL
HAVING count(message_id) FILTER (error_code IS NULL) = 0
"""


def send_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed sends by queue and error code, to distinguish transient errors from those that lose events.

    An event is ``lost`` if no send attempt succeeded on any queue. A null ``error_code`` means the attempt returned
    neither an error nor a message ID.
    Columns: queue_name, error_code, attempts, events, lost, first_seen, last_seen.
    """
    return publishing.summarize_send_failures(
        read_table(spark, data_dir, "send_results")
    )


SEND_FAILURES_SQL = """
WITH sent AS (SELECT invocation_id FROM send_results WHERE error_code IS NULL AND message_id IS NOT NULL)
SELECT queue_name, error_code, count(*) AS attempts, count(DISTINCT invocation_id) AS events,
    count(DISTINCT invocation_id) FILTER (invocation_id NOT IN (FROM sent)) AS lost,
    min(attempted_at) AS first_seen, max(attempted_at) AS last_seen
FROM (SELECT DISTINCT * FROM send_results WHERE error_code IS NOT NULL OR message_id IS NULL)
GROUP BY ALL
"""


def publish_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each queue's funnel from first send attempt to delete, to show at which stage events drop off.

    All counts are of distinct events. ``sent_twice`` counts events that produced two or more messages.
    Columns: queue_name, tried, sent, received, deleted, sent_twice.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("send_results", "queue_messages", "delete_requests")
    )
    return publishing.compute_publish_funnel(*tables)


PUBLISH_FUNNEL_SQL = f"""
WITH invocations AS (
    SELECT s.queue_name, invocation_id, count(DISTINCT s.message_id) FILTER (error_code IS NULL) AS messages,
        count(delivery_id) AS deliveries, count(deleted_at) AS deletes
    FROM send_results s LEFT JOIN {sql.DELIVERIES_WITH_DELETES} d
        ON (s.queue_name, s.message_id) = (d.queue_name, d.message_id) AND error_code IS NULL
    GROUP BY ALL)
SELECT queue_name, count(*) AS tried, count(*) FILTER (messages > 0) AS sent,
    count(*) FILTER (deliveries > 0) AS received, count(*) FILTER (deletes > 0) AS deleted,
    count(*) FILTER (messages > 1) AS sent_twice
FROM invocations
GROUP BY ALL
"""


def publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the latency from an event's first send attempt to its first delivery.

    Events are grouped by the hour of their first attempt. Undelivered events are excluded.
    Columns: queue_name, hour_start, n, p50_us, p95_us, p99_us, max_us.
    """
    attempts = read_table(spark, data_dir, "send_results")
    deliveries = read_table(spark, data_dir, "queue_messages")
    return publishing.compute_publish_latency(attempts, deliveries)


PUBLISH_LATENCY_SQL = f"""
WITH journeys AS (
    SELECT s.queue_name, invocation_id, min(attempted_at) AS started_at,
        epoch_us(min(received_at)) - epoch_us(min(attempted_at)) AS latency
    FROM send_results s LEFT JOIN queue_messages d
        ON s.queue_name = d.queue_name AND s.message_id = d.message_id AND error_code IS NULL
    GROUP BY ALL),
hours AS (
    SELECT queue_name, {sql.floor_time("started_at", 3600)} AS hour_start, count(*) AS n,
        list(latency ORDER BY latency) AS latencies
    FROM journeys WHERE latency IS NOT NULL GROUP BY ALL)
SELECT queue_name, hour_start, n, latencies[(50 * n + 99) // 100] AS p50_us, latencies[(95 * n + 99) // 100] AS p95_us,
    latencies[(99 * n + 99) // 100] AS p99_us, latencies[n] AS max_us
FROM hours
"""
