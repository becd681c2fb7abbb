"""Queries that decode, count, quarantine and acknowledge retained messages stored as JSON envelopes."""

from pyspark.sql import DataFrame, SparkSession

from queuetide.batch.quarantine import ReplayableBodyCounts, quarantine_envelopes
from queuetide.functions.json_values import reads_json
from queuetide.operators import envelopes
from queuetide.plans import sql
from queuetide.session import new_work_dir_path
from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_table
from queuetide.streaming.once import VerifiedWordCountJob
from queuetide.streaming.retained import (
    AckLedgerJob,
    EnvelopeBodyCountJob,
    SlidingBodyCountJob,
)


@reads_json
def envelope_body_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode retained envelopes and count occurrences of each body per queue and 5-second batch.

    Valid envelopes are acknowledged after their counts are written. Invalid envelopes are quarantined and remain in
    their queue.
    Columns: queue_name, batch_start, body, n.
    """
    return (
        EnvelopeBodyCountJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "envelope-bodies")
        )
        .drain()
        .result()
    )


ENVELOPE_BODY_COUNTS_SQL = f"""
SELECT queue_name, {sql.floor_time("received_at", 5)} AS batch_start, body, count(*) AS n
FROM {sql.VALID_ENVELOPES}
GROUP BY ALL
"""


@reads_json
def sliding_body_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each retained message body per queue in 5-second windows that slide every 3 seconds.

    Invalid envelopes are quarantined and excluded from the counts.
    Columns: queue_name, window_start, body, n.
    """
    return (
        SlidingBodyCountJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "sliding-bodies")
        )
        .drain()
        .result()
    )


SLIDING_BODY_COUNTS_SQL = f"""
SELECT queue_name, window_start, body, count(*) AS n FROM {sql.sliding_windows(sql.VALID_ENVELOPES)} GROUP BY ALL
"""


@reads_json
def verified_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in retained messages exactly once: decode, verify the checksum, deduplicate and tokenize.

    Envelopes that are invalid or fail verification are quarantined. All others are acknowledged, including duplicates.
    Columns: queue_name, word, n.
    """
    return (
        VerifiedWordCountJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "verified-words")
        )
        .drain()
        .result()
    )


VERIFIED_WORD_COUNTS_SQL = f"""
WITH verified AS (
    SELECT DISTINCT queue_name, message_id, body FROM {sql.VALID_ENVELOPES}
    WHERE message_id IS NOT NULL AND md5(body) = lower(md5_of_body))
SELECT queue_name, word, count(*) AS n FROM (SELECT *, {sql.words("body")} AS word FROM verified) GROUP BY ALL
"""


@reads_json
def envelope_ack_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ledger of pending deletes for valid envelopes, so that none are lost after a failure.

    There is one row per queue and receipt handle; ``copies`` counts the envelopes with that key.
    Columns: queue_name, receipt_handle, queue_url, batch_start, copies.
    """
    queues = read_table(spark, data_dir, "queues")
    return (
        AckLedgerJob(
            StoredQueues(spark, data_dir),
            new_work_dir_path(spark, "ack-ledger"),
            queues,
        )
        .drain()
        .result()
    )


PENDING_DELETES_SQL = f"""
SELECT queue_name, receipt_handle, queue_url, {sql.floor_time("min(received_at)", 5)} AS batch_start, count(*) AS copies
FROM {sql.VALID_ENVELOPES} LEFT JOIN queues USING (queue_name)
WHERE receipt_handle IS NOT NULL
GROUP BY ALL
"""


@reads_json
def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid envelopes into typed columns, and verify each body against its checksum.

    ``md5_ok`` is null if the body or the checksum is missing.
    Columns: envelope_id, queue_name, message_id, receipt_handle, body, md5_of_body, md5_of_message_attributes,
    attribute_count, custom_count, md5_ok.
    """
    return envelopes.messages(read_table(spark, data_dir, "envelopes"))


DECODED_MESSAGES_SQL = f"""
SELECT envelope_id, queue_name, message_id, receipt_handle, body, md5_of_body, md5_of_message_attributes,
    coalesce(len(json_keys(doc, 'attributes')), 0)::INT AS attribute_count,
    coalesce(len(json_keys(doc, 'messageAttributes')), 0)::INT AS custom_count,
    md5(body) = lower(md5_of_body) AS md5_ok
FROM {sql.VALID_ENVELOPES}
"""


@reads_json
def envelope_custom_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the custom attributes of retained messages into one row per envelope and attribute.

    Values remain strings regardless of their declared type.
    Columns: envelope_id, attr_name, string_value, data_type.
    """
    return envelopes.explode_custom_attributes(read_table(spark, data_dir, "envelopes"))


CUSTOM_ATTRIBUTES_SQL = f"""
SELECT envelope_id, attr_name, member ->> 'stringValue' AS string_value, member ->> 'dataType' AS data_type
FROM (
    SELECT envelope_id, unnest(json_keys(doc, 'messageAttributes')) AS attr_name,
        unnest(json_extract(doc, '$.messageAttributes.*')) AS member
    FROM {sql.VALID_ENVELOPES})
"""


@reads_json
def envelope_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: report the unknown fields that cause envelope rejections per queue, and when they were seen.

    Only top-level fields are checked, and field names are case-sensitive.
    Columns: queue_name, member_name, n, first_seen, last_seen.
    """
    return envelopes.summarize_unknown_fields(read_table(spark, data_dir, "envelopes"))


UNKNOWN_FIELDS_SQL = f"""
SELECT queue_name, member_name, count(*) AS n, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT *, unnest(unknown_names) AS member_name FROM {sql.DECODED_ENVELOPES})
GROUP BY ALL
"""


@reads_json
def envelope_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid envelopes with their raw text for inspection and replay.

    ``reason`` is ``empty``, ``not_object``, ``unknown_member`` or ``wrong_type``.
    Columns: envelope_id, queue_name, envelope, reason.
    """
    quarantined = quarantine_envelopes(
        read_table(spark, data_dir, "envelopes"), new_work_dir_path(spark, "quarantine")
    )
    return quarantined.drop("received_at")


INVALID_ENVELOPES_SQL = f"""
SELECT envelope_id, queue_name, envelope, reason FROM {sql.DECODED_ENVELOPES} WHERE reason IS NOT NULL
"""


@reads_json
def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the body counts by replaying envelopes that were rejected only for unknown fields.

    ``n`` includes the ``n_recovered`` replayed envelopes. Replay is idempotent.
    Columns: queue_name, batch_start, body, n, n_recovered.
    """
    tables = ReplayableBodyCounts(spark, new_work_dir_path(spark, "quarantine-replay"))
    tables.load(read_table(spark, data_dir, "envelopes"))
    tables.replay()
    return tables.counts.read()


CORRECTED_BODY_COUNTS_SQL = f"""
SELECT queue_name, {sql.floor_time("received_at", 5)} AS batch_start, body, count(*) AS n, count(reason) AS n_recovered
FROM {sql.DECODED_ENVELOPES}
WHERE doc IS NOT NULL AND NOT wrong_type
GROUP BY ALL
"""
