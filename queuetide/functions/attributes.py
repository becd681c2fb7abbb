"""Typed accessors for message attributes set by the queue or the sender."""

from pyspark.sql import Column
from pyspark.sql.functions import timestamp_millis, when


def sent_at(attributes: Column) -> Column:
    """Return the send timestamp, or null unless ``SentTimestamp`` is 1 to 13 digits of epoch milliseconds."""
    raw_timestamp = attributes["SentTimestamp"]
    return timestamp_millis(
        when(raw_timestamp.rlike(r"\A[0-9]{1,13}\z"), raw_timestamp).cast("bigint")
    )


def sender_id(attributes: Column) -> Column:
    """Return the sender id, or null if the attribute is missing."""
    return attributes["SenderId"]


def receive_count(attributes: Column) -> Column:
    """Return the approximate receive count reported by the queue, or null if it isn't numeric."""
    return attributes["ApproximateReceiveCount"].try_cast("bigint")


def forwarded_from(message_attributes: Column) -> Column:
    """Return the id of the message this one was forwarded from, or null if it wasn't forwarded."""
    return message_attributes["ForwardedFrom"]["string_value"]
