"""Sessionize deliveries per queue and sender, starting a new session after a gap of more than one minute.

Deliveries in the same clock minute always share a session, so sessions are built from per-minute aggregates regardless
of sender volume. Distinct message counts are not additive, so for a message also seen in other minutes, a partial
session records the nearest such minute before and after. The message is counted in that partial session until a merged
session covers either minute. This allows sessions to be merged in any order without rereading their deliveries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    inline,
    lit,
    struct,
    when,
)

from queuetide.functions import attributes, times

SENDER_KEYS = ["queue_name", "sender_id"]
SESSION_KEYS = [*SENDER_KEYS, "session_start", "session_end"]
SENDER_MESSAGE_KEYS = [*SENDER_KEYS, "message_id"]
ADJACENT_SEEN_COLUMNS = ["seen_before", "seen_after"]

PARTIAL_SESSION_SCHEMA = """
    queue_name string, sender_id string, session_start timestamp, session_end timestamp,
    seen_before timestamp, seen_after timestamp, deliveries bigint, messages bigint
"""


def extract_sender_activity(deliveries: DataFrame) -> DataFrame:
    """Return deliveries that have a sender id, adding the receive time truncated to the ``minute``."""
    return deliveries.select(
        "queue_name",
        attributes.sender_id(col("attributes")).alias("sender_id"),
        "message_id",
        times.floor_time(col("received_at"), times.SECONDS_PER_MINUTE).alias("minute"),
        "received_at",
    ).filter(col("sender_id").isNotNull())


def sightings(activity: DataFrame) -> DataFrame:
    """Count ``rows_so_far`` per message and minute, plus a null-minute rollup row with all the message's ``minutes``."""
    exploded = activity.withColumnRenamed("minute", "seen").withColumn(
        "minute", explode(array("seen", lit(None)))
    )
    agg_exprs = [count("*").alias("rows_so_far"), collect_set("seen").alias("minutes")]
    return exploded.groupBy(*SENDER_MESSAGE_KEYS, "minute").agg(*agg_exprs)


def build_partial_sessions(batch: DataFrame) -> DataFrame:
    """Build per-minute partial sessions matching ``PARTIAL_SESSION_SCHEMA``.

    ``batch`` is the union of new :func:`extract_sender_activity` rows and the :func:`sightings` of their messages.
    """
    minute, is_new = col("minute"), col("is_new")
    per_minute = batch.groupBy(*SENDER_MESSAGE_KEYS, "minute").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        count("received_at").alias("deliveries"),
        (count("received_at") == F.max("rows_so_far")).alias("is_new"),
        first("minutes", ignorenulls=True).alias("minutes"),
    )
    minute_stats = struct("minute", "first_at", "last_at", "deliveries", "is_new")
    per_message = per_minute.groupBy(*SENDER_MESSAGE_KEYS).agg(
        collect_list(when(minute.isNotNull(), minute_stats)).alias("spans"),
        collect_list(when(is_new, minute)).alias("new_minutes"),
        first(when(minute.isNull(), col("minutes")), ignorenulls=True).alias("minutes"),
    )
    old_minutes = array_except("minutes", "new_minutes").alias("old_minutes")
    # Treat new minutes as added in ascending order: look back over all minutes, but look ahead over old ones only.
    seen_before = when(
        is_new, array_max(F.filter("minutes", lambda other: other < minute))
    )
    seen_after = when(
        is_new, array_min(F.filter("old_minutes", lambda other: other > minute))
    )
    return (
        per_message.select(*SENDER_KEYS, "minutes", old_minutes, inline("spans"))
        .groupBy(
            *SENDER_KEYS,
            "minute",
            seen_before.alias("seen_before"),
            seen_after.alias("seen_after")
        )
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("deliveries").alias("deliveries"),
            count_if(is_new).alias("messages"),
        )
        .drop("minute")
    )


def merge_sessions(parts: DataFrame) -> DataFrame:
    """Merge partial sessions at most one minute apart. Merging incrementally gives the same result as a full merge."""
    sender_window = Window.partitionBy(*SENDER_KEYS).orderBy(
        "session_start", "session_end"
    )
    preceding_rows = sender_window.rowsBetween(Window.unboundedPreceding, -1)
    timeout_at = times.add_seconds(
        F.max("session_end").over(preceding_rows), times.SECONDS_PER_MINUTE
    )
    session_window = Window.partitionBy(*SENDER_KEYS, "session_no")
    sessionized = (
        parts.withColumn("opens", col("session_start") > timeout_at)
        .withColumn("session_no", count_if("opens").over(sender_window))
        .withColumn("session_start", F.min("session_start").over(session_window))
        .withColumn("session_end", F.max("session_end").over(session_window))
    )
    should_count = ~(_in_session("seen_before") | _in_session("seen_after"))
    adjacent_minutes = [
        when(should_count, col(name)).alias(name) for name in ADJACENT_SEEN_COLUMNS
    ]
    message_count = F.sum(when(should_count, col("messages")).otherwise(0)).alias(
        "messages"
    )
    return sessionized.groupBy(*SESSION_KEYS, *adjacent_minutes).agg(
        F.sum("deliveries").alias("deliveries"), message_count
    )


def summarize_sessions(merged: DataFrame) -> DataFrame:
    """Aggregate :func:`merge_sessions` output into per-session counts of ``deliveries`` and distinct ``messages``."""
    return merged.groupBy(*SESSION_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("deliveries", "messages"))
    )


def _in_session(minute_column: str) -> Column:
    first_minute = times.floor_time(col("session_start"), times.SECONDS_PER_MINUTE)
    return col(minute_column).between(first_minute, col("session_end")).eqNullSafe(True)
