"""Encode and validate envelopes: full messages stored as JSON objects by receivers that defer deletion downstream.

An envelope is valid if it starts with a strict JSON object containing only the seven fields below, each of which is
missing, null or of the expected type. Trailing text after the object is ignored.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_keys,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from queuetide.functions import json_values
from queuetide.functions.text import checksum_matches

# Scalar envelope fields mapped to their output columns, followed by the object-valued fields.
SCALAR_MEMBERS = {
    "messageId": "message_id",
    "receiptHandle": "receipt_handle",
    "body": "body",
    "md5OfBody": "md5_of_body",
    "md5OfMessageAttributes": "md5_of_message_attributes",
}
OBJECT_MEMBERS = ["attributes", "messageAttributes"]

QUARANTINE_SCHEMA = "envelope_id bigint, queue_name string, received_at timestamp, envelope string, reason string"


def encode(deliveries: DataFrame) -> DataFrame:
    """Serialize deliveries as JSON envelopes keyed by delivery id. Null fields are written at every nesting level."""
    custom_attributes = col("message_attributes").cast(
        "map<string, struct<stringValue: string, dataType: string>>"
    )
    message = struct(
        col("message_id").alias("messageId"),
        col("receipt_handle").alias("receiptHandle"),
        "body",
        "attributes",
        custom_attributes.alias("messageAttributes"),
        col("md5_of_body").alias("md5OfBody"),
        col("md5_of_message_attributes").alias("md5OfMessageAttributes"),
    )
    envelope = to_json(message, {"ignoreNullFields": "false"}).alias("envelope")
    return deliveries.select(
        col("delivery_id").alias("envelope_id"), "queue_name", "received_at", envelope
    )


def decode(envelopes: DataFrame, allow_unknown_members: bool = False) -> DataFrame:
    """Add the scalar fields as string columns, plus a rejection ``reason`` that is null for valid envelopes.

    The reason is the first match of: ``empty``, ``not_object``, ``unknown_member``, ``wrong_type``.
    """
    return _decode_envelopes(envelopes, allow_unknown_members).drop(
        "parsed", "objects", "arrays"
    )


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that passed validation."""
    return decoded.filter(col("reason").isNull())


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected rows for quarantine, preserving the raw envelope text."""
    rejected = decoded.filter(col("reason").isNotNull())
    return rejected.select(
        "envelope_id", "queue_name", "received_at", "envelope", "reason"
    )


def select_cache_columns(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns to cache, keeping the raw envelope text only for rejected rows."""
    raw_envelope = when(col("reason").isNotNull(), col("envelope")).alias("envelope")
    return decoded.select(
        "envelope_id",
        "queue_name",
        "received_at",
        "receipt_handle",
        "body",
        "reason",
        raw_envelope,
        *extra_columns,
    )


def verify_envelopes(decoded: DataFrame) -> DataFrame:
    """Reject otherwise valid envelopes with a missing message id, body or checksum, or a checksum mismatch."""
    failure_reason = (
        when(col("message_id").isNull(), "no_message_id")
        .when(col("body").isNull(), "no_body")
        .when(col("md5_of_body").isNull(), "no_checksum")
        .when(~checksum_matches(col("body"), col("md5_of_body")), "mismatch")
    )
    input_columns = {
        name: col(name) for name in ("message_id", "body", "md5_of_body", "reason")
    }
    return json_values.with_columns_computed_once(decoded, **input_columns).withColumn(
        "reason", coalesce("reason", failure_reason)
    )


def messages(envelopes: DataFrame) -> DataFrame:
    """Return valid envelopes as typed rows, with system and custom attribute counts and the checksum result."""

    def count_fields(name: str) -> Column:
        return coalesce(
            array_size(json_values.member_names(col("parsed"), f"$.{name}")), lit(0)
        )

    return filter_valid(_decode_envelopes(envelopes)).select(
        "envelope_id",
        "queue_name",
        *SCALAR_MEMBERS.values(),
        count_fields("attributes").alias("attribute_count"),
        count_fields("messageAttributes").alias("custom_count"),
        checksum_matches(col("body"), col("md5_of_body")).alias("md5_ok"),
    )


def explode_custom_attributes(envelopes: DataFrame) -> DataFrame:
    """Explode valid envelopes into one row per sender-defined message attribute."""
    path = "$.messageAttributes"
    schema = "map<string, struct<stringValue: string, dataType: string>>"
    has_attributes = array_size(json_values.member_names(col("parsed"), path)) > 0
    attributes = try_variant_get(
        json_values.parse_numbers_as_strings(col("envelope")), path, schema
    )
    entries = (
        filter_valid(_decode_envelopes(envelopes))
        .filter(has_attributes)
        .select("envelope_id", explode(attributes).alias("attr_name", "attribute"))
    )
    return entries.select(
        "envelope_id",
        "attr_name",
        col("attribute.stringValue").alias("string_value"),
        col("attribute.dataType").alias("data_type"),
    )


def summarize_unknown_fields(envelopes: DataFrame) -> DataFrame:
    """Count envelopes per queue and unknown field, with first-seen and last-seen timestamps."""
    unknown_fields = _unknown_field_names(json_values.member_names(col("parsed")))
    return (
        _parse_envelopes(envelopes)
        .select(
            "queue_name", "received_at", explode(unknown_fields).alias("member_name")
        )
        .groupBy("queue_name", "member_name")
        .agg(
            count("*").alias("n"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _parse_envelopes(envelopes: DataFrame) -> DataFrame:
    return json_values.with_parsed_json(envelopes, parsed=try_parse_json("envelope"))


def _decode_envelopes(
    envelopes: DataFrame, allow_unknown_members: bool = False
) -> DataFrame:
    envelope = col("envelope")
    parsed = col("parsed")
    non_object_reason = when(envelope.rlike(r"[^ \t\r\n]"), "not_object").otherwise(
        "empty"
    )
    reason = when(col("objects").isNull(), non_object_reason)
    if not allow_unknown_members:
        reason = reason.when(
            array_size(_unknown_field_names(map_keys("objects"))) > 0, "unknown_member"
        )
    reason = reason.when(_has_wrong_type(), "wrong_type")
    scalar_columns = {
        column: json_values.raw_text_at(parsed, envelope, f"$.{field}")
        for field, column in SCALAR_MEMBERS.items()
    }
    fields_by_type = {
        "objects": json_values.object_members(parsed),
        "arrays": json_values.array_members(parsed),
    }
    return json_values.with_columns_computed_once(
        _parse_envelopes(envelopes), **fields_by_type
    ).withColumns({**scalar_columns, "reason": reason})


def _unknown_field_names(field_names: Column) -> Column:
    return array_except(field_names, lit([*SCALAR_MEMBERS, *OBJECT_MEMBERS]))


def _has_wrong_type() -> Column:
    objects = col("objects")
    arrays = col("arrays")
    scalar_mismatches = [
        objects[field].isNotNull() | arrays[field].isNotNull()
        for field in SCALAR_MEMBERS
    ]
    object_mismatches = [
        objects[field].isNull()
        & json_values.text_at(col("parsed"), f"$.{field}").isNotNull()
        for field in OBJECT_MEMBERS
    ]
    return reduce(or_, scalar_mismatches + object_mismatches)
