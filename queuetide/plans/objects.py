"""Queries over object-store event notifications."""

from pyspark.sql import DataFrame, SparkSession

from queuetide.functions.json_values import reads_json
from queuetide.operators import notifications
from queuetide.plans import sql
from queuetide.session import new_work_dir_path
from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_deliveries, read_table
from queuetide.streaming.monitors import ObjectInventoryJob


@reads_json
def object_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the object-store notifications in message bodies into one typed row per record.

    Object keys are URL-decoded. Missing or invalid fields become null, and non-notification bodies are skipped.
    Columns: delivery_id, record_no, event_name, event_time, bucket_name, object_key, size_bytes, sequencer.
    """
    return notifications.parse_typed_records(read_deliveries(spark, data_dir))


TYPED_RECORDS_SQL = rf"""
SELECT delivery_id, record_no, event_name,
    CASE WHEN regexp_full_match(raw_time, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}Z')
        THEN timezone('UTC', try_strptime(raw_time, '%Y-%m-%dT%H:%M:%S.%gZ')) END AS event_time,
    bucket_name,
    CASE WHEN regexp_full_match(raw_key, '([^%]|%[0-9A-Fa-f]{{2}})*')
        THEN coalesce(try(url_decode(replace(raw_key, '+', ' '))), raw_key) ELSE raw_key END AS object_key,
    size_bytes, sequencer
FROM {sql.unnest_records("queue_messages", "body")}
"""


@reads_json
def object_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an object inventory from notifications that may be duplicated or arrive out of order.

    The change with the highest sequencer takes precedence. Removed objects are kept as tombstones, so that a
    late-arriving, older create event cannot restore them.
    Columns: bucket_name, raw_key, present, sequencer, size_bytes.
    """
    return (
        ObjectInventoryJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "inventory")
        )
        .drain()
        .result()
    )


OBJECT_INVENTORY_SQL = f"""
SELECT bucket_name, raw_key, event_name LIKE 'ObjectCreated:%' AS present, sequencer, size_bytes
FROM {sql.unnest_records("queue_messages", "body")}
WHERE regexp_matches(event_name, '^Object(Created|Removed):') AND regexp_full_match(sequencer, '[0-9A-Fa-f]+')
    AND bucket_name IS NOT NULL AND raw_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bucket_name, raw_key
    ORDER BY (length(ltrim(sequencer, '0')), upper(ltrim(sequencer, '0')), delivery_id, record_no) DESC) = 1
"""


@reads_json
def bucket_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the object changes received by the publisher by bucket, event name and hour.

    Notifications are deduplicated, so each change counts once, in the hour of its first notification.
    Columns: bucket_name, event_name, hour_start, changes, objects, total_bytes.
    """
    return notifications.summarize_bucket_activity(
        read_table(spark, data_dir, "object_events")
    )


BUCKET_ACTIVITY_SQL = f"""
SELECT bucket_name, event_name, {sql.floor_time("changed_at", 3600)} AS hour_start, count(*) AS changes,
    count(DISTINCT raw_key) AS objects, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM (
    SELECT bucket_name, event_name, raw_key, sequencer, min(invoked_at) AS changed_at, max(size_bytes) AS size_bytes
    FROM {sql.unnest_records("object_events", "event_json")}
    WHERE bucket_name IS NOT NULL AND event_name IS NOT NULL AND raw_key IS NOT NULL
    GROUP BY ALL)
GROUP BY ALL
"""


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields of published events, which the publisher forwards without schema validation.

    Paths look like ``$.Records[].eventName``. For each path and type, ``n`` counts the values and ``invocations``
    counts the events that contain at least one.
    Columns: json_path, json_type, n, invocations.
    """
    return notifications.profile_json_fields(
        read_table(spark, data_dir, "object_events")
    )


FIELD_PROFILE_SQL = """
WITH RECURSIVE nodes AS (
    SELECT invocation_id, '$' AS json_path, event_json::JSON AS node
    FROM (SELECT DISTINCT invocation_id, event_json FROM object_events WHERE json_valid(event_json))
    UNION ALL
    SELECT invocation_id, json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes)
SELECT json_path,
    CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(json_type(node), 'null')) END AS json_type,
    count(*) AS n, count(DISTINCT invocation_id) AS invocations
FROM nodes
GROUP BY ALL
"""
