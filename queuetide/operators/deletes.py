"""Reconcile deliveries with the delete request log to determine acknowledgement status and failure reasons.

Each request references a receipt handle. A message is deleted once a request succeeds for any of its handles.
Requests are always aggregated to one row per handle before being joined onto deliveries, which avoids join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from queuetide.functions import times
from queuetide.operators.messages import (
    MESSAGE_KEYS,
    get_first_deliveries,
    first_delivery_value,
)
from queuetide.operators.skew import lookup_join, with_exclusive_running_agg
from queuetide.session import materialize

HANDLE_KEYS = ["receipt_handle"]

DEFAULT_VISIBILITY_TIMEOUT_S = 30


def successful_deletes(requests: DataFrame) -> DataFrame:
    """Return the receipt handle and timestamp of each successful delete request."""
    is_successful = col("error_code").isNull() & col("receipt_handle").isNotNull()
    return requests.filter(is_successful).select(
        "receipt_handle", col("requested_at").alias("deleted_at")
    )


def deduplicate_receipts(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by queue and receipt handle, keeping the earliest ``received_at``."""
    return deliveries.groupBy(*HANDLE_KEYS, "queue_name").agg(
        F.min("received_at").alias("received_at")
    )


def with_deleted_at(deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``deleted_at``: the time of the first successful delete for the row's handle, or null."""
    first_deletes = (
        successful_deletes(requests)
        .groupBy(*HANDLE_KEYS)
        .agg(F.min("deleted_at").alias("deleted_at"))
    )
    return lookup_join(deliveries, first_deletes, HANDLE_KEYS)


def pending_messages(deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """Return undeleted messages with their latest receipt handle and failed delete count."""
    is_failed = col("error_code").isNotNull()
    delete_stats = requests.groupBy(*HANDLE_KEYS).agg(
        bool_or(~is_failed).alias("deleted"),
        count_distinct(when(is_failed, col("request_id"))).alias("failures"),
    )
    handles = deliveries.groupBy(*MESSAGE_KEYS, *HANDLE_KEYS).agg(
        F.max(struct("received_at", "delivery_id")).alias("latest")
    )
    return (
        lookup_join(handles, delete_stats, HANDLE_KEYS)
        .groupBy(*MESSAGE_KEYS)
        .agg(
            count("*").alias("deliveries"),
            F.max("latest.received_at").alias("last_received_at"),
            max_by("receipt_handle", "latest").alias("last_handle"),
            coalesce(F.sum("failures"), lit(0)).alias("failed_deletes"),
            count_if("deleted").alias("deleted"),
        )
        .filter(col("deleted") == 0)
        .select(
            "queue_name",
            "message_id",
            "deliveries",
            "last_received_at",
            "last_handle",
            "failed_deletes",
        )
    )


def partially_deleted_polls(deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """Return polls with deleted and undeleted handles. ``first_only`` is true if only the first message was deleted."""
    poll_keys = ["queue_name", "poll_id"]
    return (
        with_deleted_at(deliveries, requests)
        .groupBy(*poll_keys, *HANDLE_KEYS)
        .agg(
            F.min("received_at").alias("received_at"),
            bool_or(col("poll_pos") == 0).alias("is_first"),
            bool_or(col("deleted_at").isNotNull()).alias("is_deleted"),
        )
        .groupBy(*poll_keys)
        .agg(
            F.min("received_at").alias("received_at"),
            count("*").alias("handles"),
            count_if("is_deleted").alias("deleted"),
            bool_and(col("is_first") == col("is_deleted")).alias("first_only"),
        )
        .filter((col("deleted") > 0) & (col("deleted") < col("handles")))
    )


def poison_messages(
    deliveries: DataFrame, requests: DataFrame, queues: DataFrame
) -> DataFrame:
    """Return undeleted messages that hit ``max_receive_count``, flagging those that reached the dead-letter queue."""
    redrive_policies = queues.filter(col("max_receive_count").isNotNull())
    exhausted = (
        with_deleted_at(
            deliveries.join(redrive_policies, "queue_name", "left_semi"), requests
        )
        .groupBy(*MESSAGE_KEYS)
        .agg(
            count_distinct("receipt_handle").alias("deliveries"),
            count("deleted_at").alias("deleted"),
            first_delivery_value("delivery_id").alias("delivery_id"),
        )
        .join(redrive_policies, "queue_name")
        .filter((col("deleted") == 0) & (col("deliveries") >= col("max_receive_count")))
    )
    dlq_arrivals = (
        deliveries.select("message_id", col("queue_name").alias("dead_letter_queue"))
        .join(redrive_policies, "dead_letter_queue", "left_semi")
        .distinct()
        .withColumn("arrived", lit(True))
    )
    with_bodies = exhausted.join(
        deliveries.select("delivery_id", "body"), "delivery_id"
    )
    return lookup_join(
        with_bodies, dlq_arrivals, ["message_id", "dead_letter_queue"]
    ).select(
        "queue_name",
        "message_id",
        "deliveries",
        "body",
        "dead_letter_queue",
        col("arrived").isNotNull().alias("arrived"),
    )


def dead_letters(
    deliveries: DataFrame, requests: DataFrame, queues: DataFrame
) -> DataFrame:
    """Return each message's first delivery on a dead-letter queue (DLQ), with its source queue and ``status``.

    Prior deliveries are those at or before the DLQ arrival, on other queues configured to use that DLQ. The source
    is the queue of the latest one. The status is the first match of: ``no_source``, ``already_handled`` (a prior
    delivery was deleted), ``no_body``, ``redriven``.
    """
    dlq_names = queues.select(col("dead_letter_queue").alias("queue_name"))
    dlq_deliveries = deliveries.join(dlq_names, "queue_name", "left_semi")
    dlq_arrivals = materialize(
        get_first_deliveries(
            dlq_deliveries, "received_at", "body", "message_attributes"
        ),
        "dead-letters",
    )
    source_queues = queues.filter(col("dead_letter_queue") != col("queue_name"))
    join_keys = ["message_id", "dead_letter_queue"]
    arrival_times = dlq_arrivals.select("message_id", "queue_name", "received_at").toDF(
        *join_keys, "arrived_at"
    )
    source_deliveries = lookup_join(
        deliveries.join(source_queues, "queue_name"), arrival_times, join_keys, "inner"
    )
    latest_source = max_by(
        struct("queue_name", "queue_url"), struct("received_at", "delivery_id")
    )
    sources = (
        with_deleted_at(
            source_deliveries.filter(col("received_at") <= col("arrived_at")), requests
        )
        .groupBy(*join_keys)
        .agg(latest_source.alias("source"), count("deleted_at").alias("deletes"))
        .withColumnRenamed("dead_letter_queue", "queue_name")
    )
    status = (
        when(col("source").isNull(), "no_source")
        .when(col("deletes") > 0, "already_handled")
        .when(col("body").isNull(), "no_body")
        .otherwise("redriven")
    )
    source_columns = [
        col("source.queue_name").alias("source_queue"),
        col("source.queue_url").alias("source_url"),
    ]
    joined = dlq_arrivals.join(sources, MESSAGE_KEYS, "left")
    return joined.select(
        "queue_name",
        "message_id",
        "body",
        *source_columns,
        status.alias("status"),
        "message_attributes"
    )


def audit_deletes(
    requests: DataFrame, deliveries: DataFrame, queues: DataFrame
) -> DataFrame:
    """Match each delete request to its delivery and assign a status.

    The status is the first match of: ``no_handle``, ``unknown_handle``, ``wrong_queue``, ``failed``, ``stale`` (the
    message had been redelivered with a different handle), ``late`` (past the visibility timeout), ``ok``.
    """
    delivery = struct("delivery_id", "queue_name", "received_at", "superseded_at")
    deliveries_by_handle = (
        with_superseded_at(deliveries)
        .groupBy(*HANDLE_KEYS)
        .agg(min_by(delivery, "delivery_id").alias("delivery"))
        .select(*HANDLE_KEYS, "delivery.*")
    )
    queue_settings = queues.select(
        "queue_name", col("queue_url").alias("listed_url"), "visibility_timeout_s"
    )
    status = (
        when(col("receipt_handle").isNull(), "no_handle")
        .when(col("delivery_id").isNull(), "unknown_handle")
        .when(col("queue_url") != col("listed_url"), "wrong_queue")
        .when(col("error_code").isNotNull(), "failed")
        .when(col("superseded_at") <= col("requested_at"), "stale")
        .when(
            col("requested_at") > visibility_expires_at(col("visibility_timeout_s")),
            "late",
        )
        .otherwise("ok")
    )
    matched = lookup_join(requests.distinct(), deliveries_by_handle, HANDLE_KEYS).join(
        queue_settings, "queue_name", "left"
    )
    return matched.select("request_id", "delivery_id", status.alias("status"))


def with_superseded_at(deliveries: DataFrame) -> DataFrame:
    """Add ``superseded_at``: the next time the message was redelivered with a different receipt handle.

    Looks ahead through each message's receive timestamps to avoid a pairwise self-join. Uses the next timestamp if it
    has any handle other than the row's own, and otherwise the first handle change after it.
    """
    min_handle = F.min("receipt_handle")
    max_handle = F.max("receipt_handle")
    timeline = deliveries.groupBy(*MESSAGE_KEYS, "received_at").agg(
        when(min_handle == max_handle, min_handle).alias("only_handle")
    )
    descending_time = -unix_micros("received_at")
    timeline = with_exclusive_running_agg(
        timeline,
        MESSAGE_KEYS,
        descending_time,
        "next",
        F.min,
        struct("received_at", "only_handle"),
    )
    next_received_at = col("next.received_at")
    next_handle = col("next.only_handle")
    handle_changed_at = when(col("only_handle") == next_handle, None).otherwise(
        next_received_at
    )
    timeline = materialize(
        timeline.filter(next_received_at.isNotNull()), "returning-messages"
    )
    timeline = with_exclusive_running_agg(
        timeline,
        MESSAGE_KEYS,
        descending_time,
        "later_change_at",
        F.min,
        handle_changed_at,
    )
    superseded_at = when(
        col("receipt_handle") == next_handle, col("later_change_at")
    ).otherwise(next_received_at)
    return lookup_join(deliveries, timeline, [*MESSAGE_KEYS, "received_at"]).select(
        *deliveries.columns, superseded_at.alias("superseded_at")
    )


def visibility_expires_at(timeout_s: Column) -> Column:
    """Return the timestamp at which a delivery's visibility timeout expires."""
    return times.add_seconds(col("received_at"), timeout_s)


def with_visibility_deadline(deliveries: DataFrame, queues: DataFrame) -> DataFrame:
    """Add ``deadline``: the visibility timeout expiry, using the default timeout for unlisted queues."""
    timeout_s = coalesce("visibility_timeout_s", lit(DEFAULT_VISIBILITY_TIMEOUT_S))
    joined = deliveries.join(
        queues.select("queue_name", "visibility_timeout_s"), "queue_name", "left"
    )
    return joined.select(
        *deliveries.columns, visibility_expires_at(timeout_s).alias("deadline")
    )


def is_between_deletes() -> Column:
    """Return a null-safe predicate for ``first_delete < received_at <= last_delete``."""
    received_at = col("received_at")
    return (
        (col("first_delete") < received_at) & (received_at <= col("last_delete"))
    ).eqNullSafe(True)


def match_timely_deletes(deliveries: DataFrame, deletes: DataFrame) -> DataFrame:
    """Add ``deleted_at``: the handle's first delete between ``received_at`` and ``deadline``, inclusive.

    ``deliveries`` must include the handle's ``first_delete`` and ``last_delete``. It is read several times, so cache
    it. Those bounds resolve nearly every delivery; only rows received between two deletes of their handle need an
    as-of join. ``deletes`` must contain all deletes for those handles and may omit the rest.
    """
    received_at = col("received_at")
    first_delete = col("first_delete")
    next_delete = col("next_delete")
    needs_asof_join = is_between_deletes()
    matched = deliveries.filter(~needs_asof_join).withColumn(
        "next_delete", first_delete
    )
    if deliveries.filter(needs_asof_join).count():
        matched = matched.unionByName(
            _with_next_delete(deliveries.filter(needs_asof_join), deletes)
        )
    deleted_at = when(next_delete.between(received_at, col("deadline")), next_delete)
    return matched.withColumn("deleted_at", deleted_at).drop(
        "first_delete", "last_delete", "next_delete"
    )


def _with_next_delete(deliveries: DataFrame, deletes: DataFrame) -> DataFrame:
    """Add ``next_delete`` with a forward as-of join over a per-handle timeline, avoiding a many-to-many join."""
    timeline = (
        deliveries.select(*HANDLE_KEYS, "received_at")
        .unionByName(
            deletes.withColumn("received_at", col("deleted_at")),
            allowMissingColumns=True,
        )
        .groupBy(*HANDLE_KEYS, "received_at")
        .agg(F.min("deleted_at").alias("deleted_at"))
    )
    next_deletes = with_exclusive_running_agg(
        timeline,
        HANDLE_KEYS,
        -unix_micros("received_at"),
        "later",
        F.min,
        col("deleted_at"),
    )
    return lookup_join(deliveries, next_deletes, [*HANDLE_KEYS, "received_at"]).select(
        *deliveries.columns, coalesce("deleted_at", "later").alias("next_delete")
    )
