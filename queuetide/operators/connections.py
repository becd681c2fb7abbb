"""Health metrics for the TCP connections that produced the captured reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    max_by,
    substring,
    unix_micros,
    when,
)

from queuetide.operators.skew import with_exclusive_running_agg

PEER_KEYS = ["host_name", "port_no"]

_MAX_TIME = 1 << 62


def summarize_reconnects(chunks: DataFrame) -> DataFrame:
    """Aggregate connection count, total bytes, mid-line disconnects and downtime per peer.

    A connection is considered open from its first read to its last. Connections to the same peer may overlap.
    """
    connections_by_open_time = (
        _aggregate_connections(chunks)
        .groupBy(*PEER_KEYS, "opened_us")
        .agg(
            count("*").alias("connections"),
            F.sum("total_bytes").alias("total_bytes"),
            count_if("in_mid_line").alias("cut_lines"),
            F.max("closed_us").alias("closed_us"),
        )
    )
    downtime_us = greatest(col("opened_us") - col("covered_until_us"), lit(0))
    return (
        with_exclusive_running_agg(
            connections_by_open_time,
            PEER_KEYS,
            col("opened_us"),
            "covered_until_us",
            F.max,
            col("closed_us"),
        )
        .groupBy(*PEER_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("connections", "total_bytes", "cut_lines")
            ),
            F.sum(downtime_us).alias("down_us"),
            F.max(downtime_us).alias("longest_down_us"),
        )
    )


def summarize_availability(attempts: DataFrame) -> DataFrame:
    """Aggregate attempt outcomes and outages per peer from the connection attempt log.

    A peer's observation window runs from its first attempt to its last logged timestamp. An outage is an interval in
    that window with no open connection. A connection with a null ``closed_at`` is treated as still open, and one that
    closes before it opens has zero duration.
    """
    reason = col("close_reason")
    opened_us = unix_micros("opened_at")
    is_refused = reason.eqNullSafe("refused")
    ended_us = greatest(opened_us, unix_micros("closed_at"))
    open_until_us = when(
        ~is_refused, when(col("closed_at").isNull(), _MAX_TIME).otherwise(ended_us)
    )
    attempts_by_open_time = (
        attempts.distinct()
        .groupBy(*PEER_KEYS, opened_us.alias("opened_us"))
        .agg(
            count("*").alias("attempts"),
            count_if(is_refused).alias("refusals"),
            count_if(reason == "read_error").alias("read_errors"),
            F.max(open_until_us).alias("open_until_us"),
            F.max(ended_us).alias("ended_us"),
        )
    )
    connected_us = when(col("open_until_us").isNotNull(), col("opened_us"))
    gap_us = greatest(connected_us - col("covered_until_us"), lit(0))
    leading_gap_us = coalesce(F.min(connected_us), F.max("ended_us")) - F.min(
        "opened_us"
    )
    trailing_gap_us = greatest(F.max("ended_us") - F.max("open_until_us"), lit(0))
    return (
        with_exclusive_running_agg(
            attempts_by_open_time,
            PEER_KEYS,
            col("opened_us"),
            "covered_until_us",
            F.max,
            col("open_until_us"),
        )
        .groupBy(*PEER_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "refusals", "read_errors")
            ),
            (
                count_if(gap_us > 0)
                + (leading_gap_us > 0).cast("int")
                + (trailing_gap_us > 0).cast("int")
            ).alias("outages"),
            (F.sum(gap_us) + leading_gap_us + trailing_gap_us).alias("down_us"),
            greatest(F.max(gap_us), leading_gap_us, trailing_gap_us).alias(
                "longest_down_us"
            ),
        )
    )


def _aggregate_connections(chunks: DataFrame) -> DataFrame:
    """Return one row per connection. Payloads are reduced to a size and line-ending flag before deduplication."""
    reads = chunks.select(
        "connection_id",
        "chunk_no",
        *PEER_KEYS,
        unix_micros("received_at").alias("read_us"),
        length("payload").alias("size"),
        substring("payload", -1, 1).isin(b"\n", b"\r").alias("ends_line"),
    )
    return (
        reads.distinct()
        .groupBy("connection_id", *PEER_KEYS)
        .agg(
            F.min("read_us").alias("opened_us"),
            F.max("read_us").alias("closed_us"),
            F.sum("size").alias("total_bytes"),
            max_by(~col("ends_line"), when(col("size") > 0, col("chunk_no"))).alias(
                "in_mid_line"
            ),
        )
    )
