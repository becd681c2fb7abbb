"""Queries that join deliveries to delete requests to track pending messages and consumer acknowledgements."""

from pyspark.sql import DataFrame, SparkSession

from queuetide.batch.recovery import DeadLetterRouter, Redriver
from queuetide.operators import deletes, tuning
from queuetide.plans import sql
from queuetide.session import new_work_dir_path
from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_deliveries, read_table, stream_table
from queuetide.streaming.matching import DeleteMatchJob, MessageStateJob


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List messages that were received but never deleted, with the latest receipt handle for deleting them.

    ``failed_deletes`` distinguishes messages whose deletes failed from those with no delete attempt.
    Columns: queue_name, message_id, deliveries, last_received_at, last_handle, failed_deletes.
    """
    return deletes.pending_messages(
        read_deliveries(spark, data_dir), read_table(spark, data_dir, "delete_requests")
    )


PENDING_MESSAGES_SQL = """
SELECT queue_name, message_id, count(DISTINCT receipt_handle) AS deliveries, max(received_at) AS last_received_at,
    last(receipt_handle ORDER BY received_at, delivery_id) AS last_handle, count(DISTINCT request_id) AS failed_deletes
FROM queue_messages LEFT JOIN delete_requests USING (receipt_handle)
GROUP BY ALL
HAVING count(request_id) FILTER (error_code IS NULL) = 0
"""


def poll_delete_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls that were only partially acknowledged.

    ``first_only`` flags polls where the consumer deleted only the first message, leaving the rest to be redelivered.
    Columns: queue_name, poll_id, received_at, handles, deleted, first_only.
    """
    requests = read_table(spark, data_dir, "delete_requests")
    return deletes.partially_deleted_polls(read_deliveries(spark, data_dir), requests)


PARTLY_DELETED_POLLS_SQL = f"""
SELECT queue_name, poll_id, min(received_at) AS received_at, count(DISTINCT receipt_handle) AS handles,
    count(DISTINCT receipt_handle) FILTER (deleted_at IS NOT NULL) AS deleted,
    list_sort(list(DISTINCT receipt_handle) FILTER (deleted_at IS NOT NULL))
        IS NOT DISTINCT FROM list_sort(list(DISTINCT receipt_handle) FILTER (poll_pos = 0)) AS first_only
FROM {sql.DELIVERIES_WITH_DELETES}
GROUP BY queue_name, poll_id
HAVING 0 < deleted AND deleted < handles
"""


def dead_letter_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route poison messages, which reached the max receive count without being deleted, to their dead-letter queue.

    Messages already in that queue (``arrived``) are not routed again. ``body`` comes from the first delivery.
    Columns: queue_name, message_id, deliveries, body, dead_letter_queue, arrived.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("queue_messages", "delete_requests", "queues")
    )
    return DeadLetterRouter(spark, new_work_dir_path(spark, "dead-letters")).route(
        *tables
    )


POISON_MESSAGES_SQL = f"""
SELECT queue_name, message_id, deliveries, body, dead_letter_queue,
    EXISTS (FROM queue_messages a WHERE a.queue_name = dead_letter_queue AND a.message_id = u.message_id) AS arrived
FROM (
    SELECT queue_name, message_id, count(DISTINCT receipt_handle) AS deliveries,
        first(body ORDER BY received_at, delivery_id) AS body
    FROM {sql.DELIVERIES_WITH_DELETES} GROUP BY ALL HAVING count(deleted_at) = 0) u
JOIN queues USING (queue_name)
WHERE deliveries >= max_receive_count
"""


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive dead-letter messages to their source queues after the consumer has been fixed.

    Only messages with status ``redriven`` are sent; ``no_source``, ``already_handled`` and ``no_body`` are skipped.
    Columns: queue_name, message_id, body, source_queue, source_url, status.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("queue_messages", "delete_requests", "queues")
    )
    return Redriver(spark, new_work_dir_path(spark, "redrive")).redrive(*tables)


DEAD_LETTERS_SQL = f"""
WITH arrivals AS (
    FROM {sql.FIRST_DELIVERIES} WHERE queue_name IN (SELECT dead_letter_queue FROM queues)),
sources AS (
    SELECT a.queue_name, a.message_id, a.body, count(e.deleted_at) AS deletes,
        first(e.queue_name ORDER BY e.received_at DESC, e.delivery_id DESC) AS source_queue,
        first(e.queue_url ORDER BY e.received_at DESC, e.delivery_id DESC) AS source_url
    FROM arrivals a LEFT JOIN (FROM {sql.DELIVERIES_WITH_DELETES} JOIN queues USING (queue_name)) e
        ON e.message_id = a.message_id AND e.dead_letter_queue = a.queue_name AND e.queue_name <> a.queue_name
        AND e.received_at <= a.received_at
    GROUP BY ALL)
SELECT * EXCLUDE deletes, CASE
    WHEN source_queue IS NULL THEN 'no_source' WHEN deletes > 0 THEN 'already_handled'
    WHEN body IS NULL THEN 'no_body' ELSE 'redriven' END AS status
FROM sources
"""


def delete_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delete request to diagnose why acknowledged messages are redelivered.

    See :func:`queuetide.operators.deletes.audit_deletes` for the statuses.
    Columns: request_id, delivery_id, status.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("delete_requests", "queue_messages", "queues")
    )
    return deletes.audit_deletes(*tables)


DELETE_STATUSES_SQL = """
SELECT request_id, delivery_id, CASE
    WHEN r.receipt_handle IS NULL THEN 'no_handle'
    WHEN delivery_id IS NULL THEN 'unknown_handle'
    WHEN r.queue_url <> q.queue_url THEN 'wrong_queue'
    WHEN error_code IS NOT NULL THEN 'failed'
    WHEN EXISTS (
        FROM queue_messages o
        WHERE o.queue_name = d.queue_name AND o.message_id = d.message_id AND o.receipt_handle <> d.receipt_handle
            AND o.received_at > d.received_at AND o.received_at <= requested_at) THEN 'stale'
    WHEN requested_at > received_at + to_seconds(visibility_timeout_s) THEN 'late'
    ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM delete_requests) r
LEFT JOIN (FROM queue_messages QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY receipt_handle)) d
    ON r.receipt_handle = d.receipt_handle
LEFT JOIN queues q ON q.queue_name = d.queue_name
"""


def visibility_timeout_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each queue's visibility timeout with its receive-to-delete latency.

    A timeout below the p99 latency is ``too_short``: messages become visible again while still being processed. The
    recommended timeout is twice the p99.
    Columns: queue_name, n, p50_ms, p99_ms, max_ms, visibility_timeout_s, too_short, advised_timeout_s.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("queue_messages", "delete_requests", "queues")
    )
    return tuning.recommend_visibility_timeouts(*tables)


TIMEOUT_RECOMMENDATIONS_SQL = f"""
WITH handled AS (
    SELECT queue_name, epoch_us(min(deleted_at)) // 1000 - epoch_us(min(received_at)) // 1000 AS ms
    FROM {sql.DELIVERIES_WITH_DELETES} GROUP BY queue_name, receipt_handle HAVING ms >= 0)
SELECT queue_name, n, ordered[(50 * n + 99) // 100] AS p50_ms, ordered[(99 * n + 99) // 100] AS p99_ms,
    ordered[n] AS max_ms, visibility_timeout_s, p99_ms > 1000 * visibility_timeout_s::BIGINT AS too_short,
    greatest((2 * p99_ms + 999) // 1000, 1) AS advised_timeout_s
FROM (SELECT queue_name, count(*) AS n, list(ms ORDER BY ms) AS ordered FROM handled GROUP BY ALL)
JOIN queues USING (queue_name)
"""


def delivery_delete_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the delivery and delete streams, and flag unacknowledged deliveries that will be redelivered.

    A delete matches if it falls between the receive time and the end of the visibility timeout, inclusive. The timeout
    defaults to 30 seconds for unknown queues.
    Columns: delivery_id, queue_name, deleted_at, unacknowledged.
    """
    requests = stream_table(spark, data_dir, "delete_requests")
    queues = read_table(spark, data_dir, "queues")
    job = DeleteMatchJob(
        StoredQueues(spark, data_dir),
        new_work_dir_path(spark, "delete-match"),
        requests,
        queues,
    )
    return job.drain().result()


TIMELY_DELETES_SQL = """
SELECT delivery_id, queue_name, min(requested_at) AS deleted_at, min(requested_at) IS NULL AS unacknowledged
FROM queue_messages d
LEFT JOIN queues USING (queue_name)
LEFT JOIN delete_requests r ON r.receipt_handle = d.receipt_handle AND error_code IS NULL
    AND requested_at BETWEEN received_at AND received_at + to_seconds(coalesce(visibility_timeout_s, 30))
GROUP BY ALL
"""


def message_state_merge(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge the delivery and delete streams into one current-state row per message.

    ``state`` is ``open`` until any of the message's receipt handles is deleted, then stays ``deleted`` even after a
    redelivery. Pass the ``output`` of a previous run to resume it.
    Columns: queue_name, message_id, deliveries, first_received_at, last_received_at, deleted_at, state.
    """
    columns = ("receipt_handle", "requested_at", "error_code")
    requests = stream_table(
        spark, data_dir, "delete_requests", *columns, files_per_batch=files_per_batch
    )
    source = StoredQueues(spark, data_dir, files_per_batch=files_per_batch)
    return (
        MessageStateJob(
            source, output or new_work_dir_path(spark, "message-state"), requests
        )
        .drain()
        .result()
    )


MESSAGE_STATES_SQL = f"""
SELECT queue_name, message_id, count(DISTINCT receipt_handle) AS deliveries, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at, min(deleted_at) AS deleted_at,
    CASE WHEN count(deleted_at) > 0 THEN 'deleted' ELSE 'open' END AS state
FROM {sql.DELIVERIES_WITH_DELETES}
GROUP BY ALL
"""
