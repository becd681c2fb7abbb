"""Throughput, backlog, receive gap and ordering metrics for queue traffic over time.

Rows are pre-aggregated into time buckets before any window runs over a whole queue or sender, so those window
partitions grow with the time range rather than the traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    posexplode,
    shiftright,
    struct,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from queuetide.functions import attributes, times
from queuetide.operators.counting import with_batch_start
from queuetide.operators.deletes import (
    deduplicate_receipts,
    visibility_expires_at,
    with_deleted_at,
)
from queuetide.operators.messages import (
    MESSAGE_KEYS,
    get_first_deliveries,
    first_delivery_value,
)
from queuetide.operators.skew import BLOCK_BITS, lookup_join, with_exclusive_running_agg
from queuetide.session import materialize

SPIKE_MIN_DELIVERIES = 10
SPIKE_FACTOR = 5
SPIKE_LOOKBACK_MINUTES = 10

_EXCLUSIVE_FRAME = (Window.unboundedPreceding, -1)
_INCLUSIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def compute_batch_throughput(deliveries: DataFrame) -> DataFrame:
    """Count deliveries, polls, messages and bytes per 5-second batch, zero-filling gaps in hours with traffic."""
    throughput = (
        with_batch_start(deliveries.withColumn("body_bytes", octet_length("body")))
        .groupBy("batch_start")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("queue_name", "poll_id").alias("polls"),
            count_distinct(*MESSAGE_KEYS).alias("messages"),
            F.sum("body_bytes").alias("body_bytes"),
        )
    )
    hours = deliveries.select(
        times.floor_time(col("received_at"), times.SECONDS_PER_HOUR).alias("hour_start")
    ).distinct()
    last_batch = times.add_seconds(
        col("hour_start"), times.SECONDS_PER_HOUR - times.BATCH_SECONDS
    )
    time_spine = hours.select(
        explode(
            times.time_sequence(col("hour_start"), last_batch, times.BATCH_SECONDS)
        ).alias("batch_start")
    )
    return time_spine.join(throughput, "batch_start", "left").fillna(0)


def compute_backlog_by_minute(
    deliveries: DataFrame, delete_requests: DataFrame
) -> DataFrame:
    """Count enqueued messages, deleted messages and the remaining backlog per queue and minute.

    A message's enqueue time is the earlier of its send time and its first receipt. Its removal time is clamped so that
    it never precedes the enqueue time.
    """
    enqueued_at = least(attributes.sent_at(col("attributes")), "received_at")
    message_lifetimes = (
        with_deleted_at(
            deliveries.withColumn("entered_at", enqueued_at), delete_requests
        )
        .groupBy(*MESSAGE_KEYS)
        .agg(
            first_delivery_value("entered_at").alias("entered_at"),
            F.min("deleted_at").alias("deleted_at"),
        )
    )
    removed_at = when(
        col("deleted_at").isNotNull(), greatest("entered_at", "deleted_at")
    )
    events = message_lifetimes.select(
        "queue_name", posexplode(array("entered_at", removed_at)).alias("leaves", "at")
    )
    running_window = (
        Window.partitionBy("queue_name")
        .orderBy("minute_start")
        .rowsBetween(*_INCLUSIVE_FRAME)
    )
    return (
        events.filter(col("at").isNotNull())
        .groupBy(
            "queue_name",
            times.floor_time(col("at"), times.SECONDS_PER_MINUTE).alias("minute_start"),
        )
        .agg(
            F.sum(1 - col("leaves")).alias("entered"), F.sum("leaves").alias("removed")
        )
        .withColumn(
            "backlog", F.sum(col("entered") - col("removed")).over(running_window)
        )
    )


def compute_in_flight_peaks(
    deliveries: DataFrame, delete_requests: DataFrame, queues: DataFrame
) -> DataFrame:
    """Return the peak number of in-flight deliveries, and when it occurred, for each queue in ``queues``.

    A delivery is in flight until it is deleted or times out. The sweep over start and end events runs in blocks of a
    few seconds. Each block is reduced to its net change and local peak, and only those summaries are sorted per queue.
    """
    in_flight_intervals = (
        with_deleted_at(deduplicate_receipts(deliveries), delete_requests)
        .join(queues, "queue_name")
        .withColumn(
            "ended_at",
            least(visibility_expires_at(col("visibility_timeout_s")), "deleted_at"),
        )
        .filter(col("ended_at") > col("received_at"))
    )
    deltas = (
        in_flight_intervals.select(
            "queue_name",
            posexplode(array("received_at", "ended_at")).alias("ends", "peak_at"),
        )
        .groupBy("queue_name", "peak_at")
        .agg(
            F.sum(1 - col("ends")).alias("deliveries"),
            F.sum(1 - 2 * col("ends")).alias("change"),
        )
        .withColumns(
            {
                "peak": col("change"),
                "block": shiftright(unix_micros("peak_at"), BLOCK_BITS),
            }
        )
    )
    return _merge_intervals(
        _merge_intervals(deltas, "block", "queue_name"), "queue_name"
    ).drop("change")


def _merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive time intervals, each with a net ``change`` and a ``peak`` relative to its starting level."""
    preceding_window = (
        Window.partitionBy(*keys).orderBy("peak_at").rowsBetween(*_EXCLUSIVE_FRAME)
    )
    return (
        intervals.withColumn(
            "level",
            col("peak") + coalesce(F.sum("change").over(preceding_window), lit(0)),
        )
        .groupBy(*keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.max("level").alias("peak"),
            min_by("peak_at", struct(-col("level"), "peak_at")).alias("peak_at"),
            F.sum("change").alias("change"),
        )
    )


def find_receive_gaps(deliveries: DataFrame) -> DataFrame:
    """Find gaps of over a minute between a queue's receipts and count the messages sent during each.

    Such a gap always crosses a minute boundary, so each minute bucket needs only its first and last receipt and the
    nearest receipts outside it. Sent messages are then matched to gaps with an equi-join on the minute.
    """
    bucket_keys = ["queue_name", "minute"]
    with_sent_at = deliveries.withColumn(
        "sent_at", attributes.sent_at(col("attributes"))
    )
    received_at = when(col("is_send") == 0, col("at"))
    queue_window = Window.partitionBy("queue_name").rowsBetween(*_EXCLUSIVE_FRAME)
    minute_buckets = (
        with_sent_at.select(
            "queue_name",
            posexplode(array("received_at", "sent_at")).alias("is_send", "at"),
        )
        .groupBy(
            "queue_name",
            times.floor_time(col("at"), times.SECONDS_PER_MINUTE).alias("minute"),
        )
        .agg(F.min(received_at).alias("first"), F.max(received_at).alias("last"))
        .withColumn("previous", F.max("last").over(queue_window.orderBy("minute")))
        .withColumn("next", F.min("first").over(queue_window.orderBy(desc("minute"))))
        .transform(materialize, "receipt-minutes")
    )
    sent_at = col("sent_at")
    enclosing_gap = (
        when(col("first").isNull(), array("previous", "next"))
        .when(sent_at < col("first"), array("previous", "first"))
        .when(sent_at > col("last"), array("last", "next"))
    )
    sends = with_sent_at.filter(sent_at.isNotNull()).withColumn(
        "minute", times.floor_time(sent_at, times.SECONDS_PER_MINUTE)
    )
    waiting_messages = lookup_join(sends, minute_buckets, bucket_keys).select(
        "queue_name", enclosing_gap.alias("gap"), "message_id", "sent_at"
    )
    gaps = minute_buckets.select("queue_name", array("previous", "first").alias("gap"))
    start, end = col("gap")[0], col("gap")[1]
    return (
        waiting_messages.unionByName(gaps, allowMissingColumns=True)
        .filter(end > times.add_seconds(start, times.SECONDS_PER_MINUTE))
        .groupBy("queue_name", start.alias("gap_start"), end.alias("gap_end"))
        .agg(
            count_distinct("message_id").alias("waiting"),
            F.min("sent_at").alias("oldest_sent_at"),
        )
    )


def count_out_of_order_messages(deliveries: DataFrame) -> DataFrame:
    """Per queue and sender, count the messages that arrived after one sent later, and report the maximum lag."""
    sender_keys = ["queue_name", "sender_id"]
    enriched = deliveries.withColumns(
        {
            "sender_id": attributes.sender_id(col("attributes")),
            "sent_ms": unix_millis(attributes.sent_at(col("attributes"))),
        }
    )
    messages = get_first_deliveries(
        enriched, "received_at", "sender_id", "sent_ms"
    ).dropna()
    max_sent_by_arrival = messages.groupBy(*sender_keys, "received_at").agg(
        F.max("sent_ms").alias("newest_ms")
    )
    high_water_marks = with_exclusive_running_agg(
        max_sent_by_arrival,
        sender_keys,
        unix_micros("received_at"),
        "ahead_ms",
        F.max,
        col("newest_ms"),
    )
    lag = col("ahead_ms") - col("sent_ms")
    return (
        lookup_join(messages, high_water_marks, [*sender_keys, "received_at"])
        .groupBy(*sender_keys)
        .agg(
            count("*").alias("messages"),
            count_if(lag > 0).alias("overtaken"),
            greatest(F.max(lag), lit(0)).alias("max_lag_ms"),
        )
    )


def count_deliveries_per_minute(deliveries: DataFrame) -> DataFrame:
    """Return the delivery count ``n`` per queue and clock minute."""
    minute = times.floor_time(col("received_at"), times.SECONDS_PER_MINUTE)
    return deliveries.groupBy("queue_name", minute.alias("minute_start")).agg(
        count("*").alias("n")
    )


def flag_spikes(minute_counts: DataFrame) -> DataFrame:
    """Add the preceding ten minutes' count and ``is_spike`` to the output of :func:`count_deliveries_per_minute`.

    Only minutes with at least ``SPIKE_MIN_DELIVERIES`` deliveries are returned.
    """
    lookback_window = (
        Window.partitionBy("queue_name")
        .orderBy(unix_seconds("minute_start"))
        .rangeBetween(-SPIKE_LOOKBACK_MINUTES * times.SECONDS_PER_MINUTE, -1)
    )
    return (
        minute_counts.withColumn(
            "previous_n", coalesce(F.sum("n").over(lookback_window), lit(0))
        )
        .filter(col("n") >= SPIKE_MIN_DELIVERIES)
        .withColumn(
            "is_spike",
            col("n") * SPIKE_LOOKBACK_MINUTES > col("previous_n") * SPIKE_FACTOR,
        )
    )
