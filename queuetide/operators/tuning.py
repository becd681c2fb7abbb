"""Evaluate queue and receiver settings against observed traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    unix_millis,
    when,
)

from queuetide.functions import times
from queuetide.operators.deletes import deduplicate_receipts, with_deleted_at
from queuetide.operators.quantiles import exact_percentiles
from queuetide.sources.client import MAX_MESSAGES_PER_CALL

# The recommended visibility timeout is the p99 handling time multiplied by this factor.
TIMEOUT_MARGIN = 2

PERCENTILES = {"p50_ms": 50, "p99_ms": 99, "max_ms": 100}

# Handling times are in milliseconds, so this ranks them in blocks of about a second.
HANDLING_BLOCK_BITS = 10


def recommend_visibility_timeouts(
    deliveries: DataFrame, delete_requests: DataFrame, queues: DataFrame
) -> DataFrame:
    """Compute exact handling time percentiles and a recommended visibility timeout for each queue in ``queues``.

    Handling time runs from receipt to first delete. It is null for deliveries that were never deleted, or were deleted
    before their recorded receipt.
    """
    handling_ms = unix_millis("deleted_at") - unix_millis("received_at")
    handling_percentiles = (
        with_deleted_at(deduplicate_receipts(deliveries), delete_requests)
        .select("queue_name", when(handling_ms >= 0, handling_ms).alias("handling_ms"))
        .transform(
            exact_percentiles,
            ["queue_name"],
            "handling_ms",
            PERCENTILES,
            HANDLING_BLOCK_BITS,
        )
    )
    p99_s = col("p99_ms") / 1000
    return handling_percentiles.join(
        queues.select("queue_name", "visibility_timeout_s"), "queue_name"
    ).withColumns(
        {
            "too_short": p99_s > col("visibility_timeout_s"),
            "advised_timeout_s": greatest(ceil(p99_s * TIMEOUT_MARGIN), lit(1)),
        }
    )


def compute_poll_utilization(deliveries: DataFrame) -> DataFrame:
    """Count non-empty, single-message and full polls per queue and hour, and compute the mean poll size."""
    poll_size = col("size")
    return (
        deliveries.groupBy("poll_id", "queue_name")
        .agg(
            F.min("received_at").alias("polled_at"),
            count_distinct("receipt_handle").alias("size"),
        )
        .groupBy(
            "queue_name",
            times.floor_time(col("polled_at"), times.SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
        )
        .agg(
            count("*").alias("polls"),
            count_if(poll_size == 1).alias("single_polls"),
            count_if(poll_size >= MAX_MESSAGES_PER_CALL).alias("full_polls"),
            avg(poll_size).alias("mean_size"),
        )
    )
