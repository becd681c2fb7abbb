"""Streaming queries that count, land, log and deduplicate plain deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from queuetide.plans import sql
from queuetide.session import new_work_dir_path
from queuetide.sources.queues import StoredQueues
from queuetide.streaming import counts, landing, once


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count colon-separated words per queue and 5-second batch to profile message content.

    Redeliveries are counted again, and late rows are assigned to the batch of their ``received_at``. Every delivery is
    acknowledged after its counts are stored.
    Columns: queue_name, batch_start, word, n.
    """
    return (
        counts.WordCountJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "word-count")
        )
        .drain()
        .result()
    )


BATCH_WORD_COUNTS_SQL = f"""
SELECT queue_name, {sql.floor_time("received_at", 5)} AS batch_start, word, count(*) AS n
FROM (SELECT *, {sql.words("body")} AS word FROM queue_messages)
GROUP BY ALL
"""


def body_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count identical bodies per queue and 5-second batch to identify repeated messages.

    Null bodies form one group, separate from empty ones. Every delivery is acknowledged after its counts are stored.
    Columns: queue_name, batch_start, body, n.
    """
    return (
        counts.BodyCountJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "body-count")
        )
        .drain()
        .result()
    )


BATCH_BODY_COUNTS_SQL = f"""
SELECT queue_name, {sql.floor_time("received_at", 5)} AS batch_start, body, count(*) AS n
FROM queue_messages
GROUP BY ALL
"""


def trigger_word_count(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count words per micro-batch, then sum the stored batches to reconcile them with the input.

    ``n`` is independent of batch boundaries; the number of batches containing a word and its largest per-batch count
    vary by run. Pass the ``output`` of an earlier run to resume it.
    Columns: word, n, batches, largest_n.
    """
    source = StoredQueues(spark, data_dir, files_per_batch=files_per_batch)
    return (
        counts.MicroBatchWordCountJob(
            source, output or new_work_dir_path(spark, "micro-batch-words")
        )
        .drain()
        .result()
    )


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per queue in 5-second windows sliding every 3 seconds, to avoid splitting bursts at a boundary.

    A row belongs to every window that contains its ``received_at`` (start inclusive, end exclusive).
    Columns: queue_name, window_start, word, n.
    """
    return (
        counts.SlidingWordCountJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "sliding-words")
        )
        .drain()
        .result()
    )


SLIDING_WORD_COUNTS_SQL = f"""
SELECT queue_name, window_start, word, count(*) AS n
FROM (SELECT *, {sql.words("body")} AS word FROM {sql.sliding_windows("queue_messages")})
GROUP BY ALL
"""


def sent_time_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 5-second windows by send time, which reflects sender rather than receiver activity.

    Rows received over a minute after they were sent are counted separately as late. Rows without a valid send time
    fall back to ``received_at``.
    Columns: queue_name, window_start, word, n_on_time, n_late.
    """
    return (
        counts.SentTimeWordCountJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "sent-words")
        )
        .drain()
        .result()
    )


SENT_TIME_WORD_COUNTS_SQL = f"""
SELECT queue_name, {sql.floor_time("sent_at", 5)} AS window_start, word,
    count(*) FILTER (received_at <= sent_at + INTERVAL 60 SECOND) AS n_on_time,
    count(*) FILTER (received_at > sent_at + INTERVAL 60 SECOND) AS n_late
FROM (SELECT *, coalesce({sql.SENT_AT}, received_at) AS sent_at, {sql.words("body")} AS word FROM queue_messages)
GROUP BY ALL
"""


def running_word_totals(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain cumulative word counts per queue in a table updated by every micro-batch.

    Words never expire, and late rows never move ``last_seen`` backwards. Pass the ``output`` of an earlier run to
    resume it.
    Columns: queue_name, word, n, last_seen.
    """
    source = StoredQueues(spark, data_dir, files_per_batch=files_per_batch)
    return (
        counts.RunningWordTotalsJob(
            source, output or new_work_dir_path(spark, "running-totals")
        )
        .drain()
        .result()
    )


QUEUE_WORD_TOTALS_SQL = f"""
SELECT queue_name, word, count(*) AS n, max(received_at) AS last_seen
FROM (SELECT *, {sql.words("body")} AS word FROM queue_messages)
GROUP BY ALL
"""


def queue_body_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queues into a table of bodies that other jobs can replay, since deleted messages cannot be reread.

    Every delivery in a poll is acknowledged, but only after it has landed. ``ack_url`` is null for queues missing from
    the ``queues`` table.
    Columns: delivery_id, queue_name, received_at, body, ack_url, ack_handle.
    """
    return (
        landing.BodyLandingJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "body-landing")
        )
        .drain()
        .result()
    )


LANDED_BODIES_SQL = """
SELECT delivery_id, queue_name, received_at, body, queue_url AS ack_url, receipt_handle AS ack_handle
FROM queue_messages LEFT JOIN queues USING (queue_name)
"""


def queue_envelope_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every delivery as a JSON envelope without deleting it, deferring acknowledgement to a downstream job.

    Envelopes round-trip the delivery's values exactly, including nulls.
    Columns: delivery_id, queue_name, envelope.
    """
    job = landing.EnvelopeLandingJob(
        StoredQueues(spark, data_dir), new_work_dir_path(spark, "envelope-landing")
    )
    return (
        job.drain()
        .result()
        .select(col("envelope_id").alias("delivery_id"), "queue_name", "envelope")
    )


LANDED_ENVELOPES_SQL = """
SELECT delivery_id, queue_name, to_json({
    'messageId': message_id, 'receiptHandle': receipt_handle, 'body': body, 'attributes': attributes,
    'messageAttributes': map(map_keys(message_attributes), [
        CASE WHEN v IS NOT NULL THEN {'stringValue': v.string_value, 'dataType': v.data_type} END
        FOR v IN map_values(message_attributes)]),
    'md5OfBody': md5_of_body, 'md5OfMessageAttributes': md5_of_message_attributes})::VARCHAR AS envelope
FROM queue_messages
"""


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every delivery's id, receipt handle, checksum, body and attributes for later lookup.

    Values are stored unchanged; the attributes are serialized to a single string of ``name=value`` entries.
    Columns: delivery_id, log_date, message_id, receipt_handle, md5_of_body, body, attribute_text.
    """
    log = (
        landing.MessageLogJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "message-log")
        )
        .drain()
        .result()
    )
    return log.select(
        "delivery_id",
        "log_date",
        "message_id",
        "receipt_handle",
        "md5_of_body",
        "body",
        "attribute_text",
    )


MESSAGE_LOG_SQL = f"""
SELECT delivery_id, {sql.utc_date("received_at")} AS log_date, message_id, receipt_handle, md5_of_body, body,
    coalesce(array_to_string(
        [e.key || '=' || coalesce(e.value, '') FOR e IN list_sort(map_entries(attributes))], ';'), '') AS attribute_text
FROM queue_messages
"""


def consume_once_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log, word counts and body counts from a single read of the queues, and report their totals per queue.

    A batch is acknowledged only after all three sinks are written, so ``logged`` and ``body_total`` both equal the
    queue's delivery count.
    Columns: queue_name, logged, word_total, distinct_words, body_total, distinct_bodies, acknowledged.
    """
    return (
        landing.FanOutJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "fan-out")
        )
        .drain()
        .result()
    )


FAN_OUT_COUNTS_SQL = f"""
WITH words AS (
    SELECT queue_name, count(*) AS word_total, count(DISTINCT word) AS distinct_words
    FROM (SELECT queue_name, {sql.words("body")} AS word FROM queue_messages)
    GROUP BY ALL)
SELECT queue_name, count(*) AS logged, coalesce(any_value(word_total), 0) AS word_total,
    coalesce(any_value(distinct_words), 0) AS distinct_words, count(*) AS body_total,
    count(DISTINCT [body]) AS distinct_bodies, count(DISTINCT receipt_handle) AS acknowledged
FROM queue_messages LEFT JOIN words USING (queue_name)
GROUP BY queue_name
"""


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries so that downstream jobs see each message once.

    Messages are keyed by queue and message id, and the deduplication state persists across restarts. Dropped
    redeliveries are also acknowledged.
    Columns: queue_name, message_id, delivery_id, received_at, body.
    """
    return (
        once.DeduplicationJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "deduplication")
        )
        .drain()
        .result()
    )
