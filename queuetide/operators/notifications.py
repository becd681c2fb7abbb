"""Parse object-store notifications: JSON objects whose ``Records`` array has one element per changed object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    ltrim,
    max_by,
    posexplode,
    regexp_replace,
    struct,
    try_url_decode,
    try_validate_utf8,
    upper,
    when,
)

from queuetide.functions import json_text, json_values, times

OBJECT_KEY_COLUMNS = ["raw_key", "bucket_name"]

CREATED_EVENT_PREFIX = "ObjectCreated:"
REMOVED_EVENT_PREFIX = "ObjectRemoved:"

_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"
_REPLACEMENT_CHAR = "\ufffd"


def explode_records(
    df: DataFrame, json_column: str, *passthrough_columns: str
) -> DataFrame:
    """Explode ``json_column`` into one row per record. Fields that are missing or have the wrong type become null.

    Rows are dropped unless the value is exactly one JSON object with a ``Records`` array.
    """
    raw_json = col(json_column)
    record = col("record")
    # Each failed parse incurs the cost of an exception, so filter out plain text first.
    candidates = df.filter(raw_json.contains("{") & raw_json.contains("["))
    records = json_values.unwrap_json(
        col("box"), raw_json, "$.Records", "array<variant>"
    )
    return (
        json_values.with_parsed_json(
            candidates, box=json_values.parse_wrapped_json(raw_json)
        )
        .select(*passthrough_columns, posexplode(records).alias("record_no", "record"))
        .filter(json_values.is_object(record))
        .select(
            *passthrough_columns,
            "record_no",
            json_values.string_at(record, "$.eventName").alias("event_name"),
            json_values.string_at(record, "$.eventTime").alias("raw_time"),
            json_values.string_at(record, "$.s3.bucket.name").alias("bucket_name"),
            json_values.string_at(record, "$.s3.object.key").alias("raw_key"),
            json_values.integer_at(record, "$.s3.object.size").alias("size_bytes"),
            json_values.string_at(record, "$.s3.object.sequencer").alias("sequencer"),
        )
    )


def parse_typed_records(deliveries: DataFrame) -> DataFrame:
    """Extract records from message bodies, parsing their timestamps and decoding their object keys."""
    raw_time = col("raw_time")
    return explode_records(deliveries, "body", "delivery_id").select(
        "delivery_id",
        "record_no",
        "event_name",
        when(
            raw_time.rlike(_UTC_TIMESTAMP_PATTERN), raw_time.try_cast("timestamp")
        ).alias("event_time"),
        "bucket_name",
        decoded_key(col("raw_key")).alias("object_key"),
        "size_bytes",
        "sequencer",
    )


def decoded_key(key: Column) -> Column:
    """URL-decode a key once, or return it unchanged if its escape sequences are malformed or not valid UTF-8."""
    # The decoder replaces invalid bytes with U+FFFD, so mask any U+FFFD already in the key before checking for it.
    masked_key = regexp_replace(key, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}", "_")
    is_malformed = key.rlike("%(?![0-9A-Fa-f]{2})") | try_url_decode(
        masked_key
    ).contains(_REPLACEMENT_CHAR)
    return when(key.contains("%") & is_malformed, key).otherwise(try_url_decode(key))


def extract_object_changes(deliveries: DataFrame) -> DataFrame:
    """Extract object creation and removal records that have a valid hexadecimal sequencer to order them by."""
    event_name = col("event_name")
    return (
        explode_records(deliveries, "body", "delivery_id")
        .filter(
            event_name.startswith(CREATED_EVENT_PREFIX)
            | event_name.startswith(REMOVED_EVENT_PREFIX)
        )
        .filter(col("sequencer").rlike(r"\A[0-9A-Fa-f]+\z"))
        .dropna(subset=OBJECT_KEY_COLUMNS)
        .select(
            *OBJECT_KEY_COLUMNS,
            event_name.startswith(CREATED_EVENT_PREFIX).alias("present"),
            "sequencer",
            "size_bytes",
            "delivery_id",
            "record_no",
        )
    )


def newest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest :func:`extract_object_changes` row per object, by sequencer and then by storage order."""
    # With leading zeros stripped, hex numbers of any size can be ordered by length and then lexicographically.
    hex_digits = ltrim(upper("sequencer"), lit("0"))
    sort_key = struct(length(hex_digits), hex_digits, "delivery_id", "record_no")
    change = struct(
        *(name for name in changes.columns if name not in OBJECT_KEY_COLUMNS)
    )
    return (
        changes.groupBy(*OBJECT_KEY_COLUMNS)
        .agg(max_by(change, sort_key).alias("newest"))
        .select(*OBJECT_KEY_COLUMNS, "newest.*")
    )


def summarize_bucket_activity(events: DataFrame) -> DataFrame:
    """Count changes, objects and bytes per bucket, event type and hour, after deduplicating notifications."""
    event_keys = [*OBJECT_KEY_COLUMNS, "event_name"]
    return (
        explode_records(events, "event_json", "invoked_at")
        .dropna(subset=event_keys)
        .groupBy(*event_keys, "sequencer")
        .agg(
            F.min("invoked_at").alias("changed_at"),
            F.max("size_bytes").alias("size_bytes"),
        )
        .groupBy(
            "bucket_name",
            "event_name",
            times.floor_time(col("changed_at"), times.SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
        )
        .agg(
            count("*").alias("changes"),
            count_distinct("raw_key").alias("objects"),
            coalesce(F.sum("size_bytes"), lit(0)).alias("total_bytes"),
        )
    )


def profile_json_fields(events: DataFrame) -> DataFrame:
    """Count the occurrences of each JSON path and type, and the number of events that contain it."""
    return (
        events.select("invocation_id", "event_json")
        .distinct()
        .select(try_validate_utf8("event_json").alias("text"))
        .mapInArrow(json_text.count_paths, json_text.PATH_COUNTS_SCHEMA)
        .groupBy("json_path", "json_type")
        .agg(F.sum("n").alias("n"), F.sum("texts").alias("invocations"))
    )
