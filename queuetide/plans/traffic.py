"""Queue traffic over time: throughput, backlog, outages, ordering, sessions and spikes."""

from pyspark.sql import DataFrame, SparkSession

from queuetide.operators import traffic, tuning
from queuetide.plans import sql
from queuetide.session import new_work_dir_path
from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_deliveries, read_table
from queuetide.streaming.monitors import SenderSessionsJob, SpikeAlertJob


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput per 5-second batch, for consumer capacity planning.

    Every hour with traffic includes all 720 batches; empty batches are zero-filled.
    Columns: batch_start, deliveries, polls, messages, body_bytes.
    """
    return traffic.compute_batch_throughput(read_deliveries(spark, data_dir))


BATCH_LOAD_SQL = f"""
WITH grid AS (
    SELECT hour_start + to_seconds(unnest(range(0, 3600, 5))) AS batch_start
    FROM (SELECT DISTINCT {sql.floor_time("received_at", 3600)} AS hour_start FROM queue_messages))
SELECT batch_start, count(delivery_id) AS deliveries,
    count(DISTINCT (queue_name, poll_id)) FILTER (delivery_id IS NOT NULL) AS polls,
    count(DISTINCT (queue_name, message_id)) FILTER (delivery_id IS NOT NULL) AS messages,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM grid LEFT JOIN queue_messages ON batch_start = {sql.floor_time("received_at", 5)}
GROUP BY ALL
"""


def poll_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report poll utilization per queue and hour, for receiver tuning.

    Frequent full polls suggest adding receivers; frequent single-message polls suggest a longer poll interval.
    Columns: queue_name, hour_start, polls, single_polls, full_polls, mean_size.
    """
    return tuning.compute_poll_utilization(read_deliveries(spark, data_dir))


POLL_UTILIZATION_SQL = f"""
SELECT queue_name, {sql.floor_time("polled_at", 3600)} AS hour_start, count(*) AS polls,
    count(*) FILTER (size = 1) AS single_polls, count(*) FILTER (size >= 10) AS full_polls, avg(size) AS mean_size
FROM (
    SELECT queue_name, poll_id, min(received_at) AS polled_at, count(DISTINCT receipt_handle) AS size
    FROM queue_messages GROUP BY ALL)
GROUP BY ALL
"""


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each queue's backlog of sent but undeleted messages, to identify consumer lag.

    Returns one row per minute in which a message was enqueued or deleted; ``backlog`` is the end-of-minute queue depth.
    Columns: queue_name, minute_start, entered, removed, backlog.
    """
    return traffic.compute_backlog_by_minute(
        read_deliveries(spark, data_dir), read_table(spark, data_dir, "delete_requests")
    )


BACKLOG_SQL = f"""
WITH stays AS (
    SELECT queue_name, message_id, min(deleted_at) AS deleted_at,
        first(least({sql.SENT_AT}, received_at) ORDER BY received_at, delivery_id) AS entered_at
    FROM {sql.DELIVERIES_WITH_DELETES} GROUP BY ALL),
minutes AS (
    SELECT queue_name, {sql.floor_time("moved_at", 60)} AS minute_start, count(*) FILTER (enters) AS entered,
        count(*) FILTER (NOT enters) AS removed
    FROM (
        SELECT queue_name, entered_at AS moved_at, true AS enters FROM stays
        UNION ALL
        SELECT queue_name, greatest(entered_at, deleted_at), false FROM stays WHERE deleted_at IS NOT NULL)
    GROUP BY ALL)
SELECT *, sum(entered - removed) OVER (PARTITION BY queue_name ORDER BY minute_start)::BIGINT AS backlog FROM minutes
"""


def in_flight_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of in-flight deliveries for each queue in ``queues``. Queue services limit this number.

    A delivery is in flight from when it is received until it is deleted or its visibility timeout expires.
    Columns: queue_name, deliveries, peak, peak_at.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("queue_messages", "delete_requests", "queues")
    )
    return traffic.compute_in_flight_peaks(*tables)


IN_FLIGHT_PEAKS_SQL = f"""
WITH flights AS (
    SELECT queue_name, min(received_at) AS started_at,
        least(min(received_at + to_seconds(visibility_timeout_s)), min(deleted_at)) AS ended_at
    FROM {sql.DELIVERIES_WITH_DELETES} JOIN queues USING (queue_name)
    GROUP BY queue_name, receipt_handle
    HAVING ended_at > started_at),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY queue_name ORDER BY instant)::BIGINT AS level
    FROM (SELECT queue_name, unnest([started_at, ended_at]) AS instant, unnest([1, -1]) AS change FROM flights))
SELECT queue_name, count(*) // 2 AS deliveries, max(level) AS peak,
    first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
"""


def receiver_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a minute between consecutive deliveries in each queue.

    ``waiting`` counts messages sent during the gap, which distinguishes an outage from an idle queue.
    Columns: queue_name, gap_start, gap_end, waiting, oldest_sent_at.
    """
    return traffic.find_receive_gaps(read_deliveries(spark, data_dir))


RECEIVE_GAPS_SQL = f"""
WITH gaps AS (
    SELECT queue_name, lag(received_at) OVER (PARTITION BY queue_name ORDER BY received_at) AS gap_start,
        received_at AS gap_end
    FROM queue_messages
    QUALIFY gap_end > gap_start + INTERVAL 60 SECOND)
SELECT g.queue_name, gap_start, gap_end, count(DISTINCT message_id) AS waiting, min(sent_at) AS oldest_sent_at
FROM gaps g LEFT JOIN (SELECT *, {sql.SENT_AT} AS sent_at FROM queue_messages) m
    ON m.queue_name = g.queue_name AND sent_at > gap_start AND sent_at < gap_end
GROUP BY ALL
"""


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order messages (received after one sent later) per sender, for consumers that rely on ordering.

    Only first deliveries with a sender ID and a valid send timestamp are included.
    Columns: queue_name, sender_id, messages, overtaken, max_lag_ms.
    """
    return traffic.count_out_of_order_messages(read_deliveries(spark, data_dir))


OUT_OF_ORDER_MESSAGES_SQL = f"""
WITH lags AS (
    SELECT *, max(sent_ms) OVER (
        PARTITION BY queue_name, sender_id ORDER BY epoch_us(received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - sent_ms AS lag_ms
    FROM (SELECT *, attributes['SenderId'] AS sender_id, {sql.SENT_MS} AS sent_ms FROM {sql.FIRST_DELIVERIES})
    WHERE sender_id IS NOT NULL AND sent_ms IS NOT NULL)
SELECT queue_name, sender_id, count(*) AS messages, count(*) FILTER (lag_ms > 0) AS overtaken,
    greatest(max(lag_ms), 0) AS max_lag_ms
FROM lags
GROUP BY ALL
"""


def sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's deliveries, starting a new session after more than a minute of inactivity.

    Open sessions are included, and a late-arriving delivery can merge two sessions.
    Columns: queue_name, sender_id, session_start, session_end, deliveries, messages.
    """
    return (
        SenderSessionsJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "sessions")
        )
        .drain()
        .result()
    )


SENDER_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY queue_name, sender_id ORDER BY received_at)
        + INTERVAL 60 SECOND AS opens
    FROM (SELECT *, attributes['SenderId'] AS sender_id FROM queue_messages)
    WHERE sender_id IS NOT NULL)
SELECT queue_name, sender_id, min(received_at) AS session_start, max(received_at) AS session_end,
    count(*) AS deliveries, count(DISTINCT message_id) AS messages
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY queue_name, sender_id ORDER BY received_at) AS session_no
    FROM marked)
GROUP BY queue_name, sender_id, session_no
"""


def traffic_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on minutes in which a queue had at least ten deliveries and over five times its recent rate.

    ``previous_n`` counts deliveries in the preceding ten minutes. Alerts invalidated by late data are retracted.
    Columns: queue_name, minute_start, n, previous_n.
    """
    return (
        SpikeAlertJob(StoredQueues(spark, data_dir), new_work_dir_path(spark, "spikes"))
        .drain()
        .result()
    )


TRAFFIC_SPIKES_SQL = f"""
WITH minutes AS (
    SELECT queue_name, {sql.floor_time("received_at", 60)} AS minute_start, count(*) AS n
    FROM queue_messages GROUP BY ALL)
SELECT a.queue_name, a.minute_start, a.n, coalesce(sum(b.n), 0)::BIGINT AS previous_n
FROM minutes a LEFT JOIN minutes b ON a.queue_name = b.queue_name AND b.minute_start < a.minute_start
    AND b.minute_start >= a.minute_start - INTERVAL 600 SECOND
GROUP BY a.queue_name, a.minute_start, a.n
HAVING a.n >= 10 AND 2 * a.n > previous_n
"""
