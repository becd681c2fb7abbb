"""Message-level reports built from stored deliveries."""

from pyspark.sql import DataFrame, SparkSession

from queuetide.batch.archive import MessageArchive
from queuetide.operators import messages
from queuetide.operators.forwards import resolve_forward_roots
from queuetide.plans import sql
from queuetide.session import new_work_dir_path
from queuetide.sources.tables import read_deliveries, read_table


def message_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each delivery's system attributes into rows for filtering and joining.

    Names and values are returned as unmodified strings. Entries with null values are retained.
    Columns: delivery_id, message_id, attr_name, attr_value.
    """
    return messages.explode_system_attributes(read_deliveries(spark, data_dir))


SYSTEM_ATTRIBUTES_SQL = """
SELECT delivery_id, message_id, unnest(map_keys(attributes)) AS attr_name, unnest(map_values(attributes)) AS attr_value
FROM queue_messages
"""


def body_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose body cannot be verified against its MD5 checksum, e.g. after truncation in transit.

    ``status`` is ``no_body``, ``no_checksum`` or ``mismatch``. Checksum comparison is case-insensitive.
    Columns: delivery_id, queue_name, md5_of_body, actual_md5, status.
    """
    return messages.find_unverified_bodies(read_deliveries(spark, data_dir))


UNVERIFIED_BODIES_SQL = """
SELECT delivery_id, queue_name, md5_of_body, md5(body) AS actual_md5,
    CASE WHEN body IS NULL THEN 'no_body' WHEN md5_of_body IS NULL THEN 'no_checksum' ELSE 'mismatch' END AS status
FROM queue_messages
WHERE (md5(body) = lower(md5_of_body)) IS NOT TRUE
"""


def redelivery_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each queue's histogram of deliveries per message, with the mean time from first to last delivery.

    Deliveries are counted by distinct receipt handle, so duplicate rows count once.
    Columns: queue_name, deliveries, messages, share, mean_span_s.
    """
    return messages.compute_redelivery_histogram(read_deliveries(spark, data_dir))


REDELIVERY_HISTOGRAM_SQL = """
SELECT queue_name, deliveries, count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY queue_name) AS share,
    avg(span_us) / 1e6 AS mean_span_s
FROM (
    SELECT queue_name, message_id, count(DISTINCT receipt_handle) AS deliveries,
        epoch_us(max(received_at)) - epoch_us(min(received_at)) AS span_us
    FROM queue_messages GROUP BY ALL)
GROUP BY queue_name, deliveries
"""


def message_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of up to ten messages per queue and hour, unbiased by redeliveries.

    The hour and body come from each message's first delivery. ``population`` is the group size before sampling.
    Columns: queue_name, message_id, hour_start, body, population.
    """
    return messages.sample_messages(read_deliveries(spark, data_dir))


MESSAGE_SAMPLE_SQL = f"""
SELECT queue_name, message_id, {sql.floor_time("received_at", 3600)} AS hour_start, body,
    count(*) OVER (PARTITION BY queue_name, hour_start) AS population
FROM {sql.FIRST_DELIVERIES}
QUALIFY row_number() OVER (PARTITION BY queue_name, hour_start ORDER BY md5(message_id), message_id) <= 10
"""


def message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one row per unexpired message, and return reconciliation counts by queue and date.

    Each input row is counted as kept, expired (a first delivery past its queue's retention period) or a duplicate.
    Columns: queue_name, received_date, kept, expired, repeats.
    """
    archive = MessageArchive(spark, new_work_dir_path(spark, "archive"))
    return archive.rebuild(
        read_deliveries(spark, data_dir), read_table(spark, data_dir, "queues")
    )


ARCHIVE_SUMMARY_SQL = f"""
SELECT queue_name, {sql.utc_date("received_at")} AS received_date, count(*) FILTER (is_first AND NOT too_old) AS kept,
    count(*) FILTER (is_first AND too_old) AS expired, count(*) FILTER (NOT is_first) AS repeats
FROM (
    SELECT *, row_number() OVER (PARTITION BY queue_name, message_id ORDER BY received_at, delivery_id) = 1 AS is_first,
        coalesce(received_at + to_seconds(retention_s) < max(received_at) OVER (), false) AS too_old
    FROM queue_messages LEFT JOIN queues USING (queue_name))
GROUP BY ALL
"""


def forward_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each message to the root of its forwarding chain, so that each chain can be counted once.

    Chains may have any depth. ``root_seen`` is false if the root is missing from the table; cycles produce nulls.
    Columns: message_id, root_id, hops, root_seen.
    """
    return resolve_forward_roots(read_deliveries(spark, data_dir))


FORWARD_ROOTS_SQL = """
WITH RECURSIVE links AS (
    SELECT message_id, min(message_attributes['ForwardedFrom'].string_value) AS parent
    FROM queue_messages GROUP BY ALL),
rooted AS (
    SELECT message_id, coalesce(parent, message_id) AS root_id, (parent IS NOT NULL)::INT AS hops,
        parent IS NULL AS root_seen
    FROM links WHERE parent IS NULL OR parent NOT IN (SELECT message_id FROM links)
    UNION ALL
    SELECT links.message_id, root_id, hops + 1, root_seen FROM links JOIN rooted ON parent = rooted.message_id)
SELECT message_id, root_id, hops, root_seen FROM links LEFT JOIN rooted USING (message_id)
"""
