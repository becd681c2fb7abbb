"""Derive message-level data from deliveries.

A message is identified by queue name and message id. It may be delivered many times, each with a new receipt handle,
and a delivery may be stored twice. The first delivery is the earliest received, with ties broken by storage order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    md5,
    min_by,
    struct,
    when,
)

from queuetide.functions import times
from queuetide.functions.text import checksum_matches, format_map_entries
from queuetide.operators.skew import lookup_join, top_k_per_group
from queuetide.session import materialize

# The id comes first because Spark sorts compare a prefix of the first column, and ids have much higher cardinality.
MESSAGE_KEYS = ["message_id", "queue_name"]

SAMPLE_SIZE = 10


def first_delivery_value(value: Column | str) -> Column:
    """Return an aggregate expression that selects ``value`` from the group's first delivery."""
    return min_by(value, struct("received_at", "delivery_id"))


def get_first_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return the first delivery of each message, with the given columns (all by default).

    Partial aggregation deduplicates within each task before the shuffle, so frequent redeliveries don't cause skew.
    """
    columns = columns or [
        name for name in deliveries.columns if name not in MESSAGE_KEYS
    ]
    first_deliveries = deliveries.groupBy(*MESSAGE_KEYS).agg(
        first_delivery_value(struct(*columns)).alias("first")
    )
    return first_deliveries.select(*MESSAGE_KEYS, "first.*")


def build_log_entries(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to message log entries with a UTC date and attributes flattened to a searchable string."""
    return deliveries.select(
        "delivery_id",
        "queue_name",
        times.utc_date(col("received_at")).alias("log_date"),
        "message_id",
        "receipt_handle",
        "md5_of_body",
        "body",
        format_map_entries(col("attributes")).alias("attribute_text"),
    )


def explode_system_attributes(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery and system attribute."""
    return deliveries.select(
        "delivery_id",
        "message_id",
        explode("attributes").alias("attr_name", "attr_value"),
    )


def find_unverified_bodies(deliveries: DataFrame) -> DataFrame:
    """Return deliveries whose body cannot be verified against its checksum, with the reason in ``status``."""
    body = col("body")
    checksum = col("md5_of_body")
    status = (
        when(body.isNull(), "no_body")
        .when(checksum.isNull(), "no_checksum")
        .otherwise("mismatch")
    )
    return deliveries.filter(~checksum_matches(body, checksum).eqNullSafe(True)).select(
        "delivery_id",
        "queue_name",
        checksum,
        md5(body).alias("actual_md5"),
        status.alias("status"),
    )


def compute_redelivery_histogram(deliveries: DataFrame) -> DataFrame:
    """Count messages per queue and delivery count, with their share of the queue and mean first-to-last receipt time."""
    span_seconds = (
        times.micros_between(F.min("received_at"), F.max("received_at"))
        / times.MICROS_PER_SECOND
    )
    histogram = (
        deliveries.groupBy(*MESSAGE_KEYS)
        .agg(
            count_distinct("receipt_handle").alias("deliveries"),
            span_seconds.alias("span_s"),
        )
        .groupBy("queue_name", "deliveries")
        .agg(count("*").alias("messages"), avg("span_s").alias("mean_span_s"))
    )
    share = col("messages") / F.sum("messages").over(Window.partitionBy("queue_name"))
    return histogram.select(
        "queue_name", "deliveries", "messages", share.alias("share"), "mean_span_s"
    )


def sample_messages(deliveries: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample messages deterministically per queue and hour by lowest id hash, and add each stratum's population size.

    The sample is selected without bodies and materialized so that Spark knows its size. If it is small enough to
    broadcast, the sampled bodies are joined back without shuffling the deliveries.
    """
    stratum_keys = ["queue_name", "hour_start"]
    hour = times.floor_time(col("received_at"), times.SECONDS_PER_HOUR)
    messages = get_first_deliveries(
        deliveries, "received_at", "delivery_id"
    ).withColumn("hour_start", hour)
    population = messages.groupBy(*stratum_keys).agg(count("*").alias("population"))
    sampled = lookup_join(
        top_k_per_group(
            messages, stratum_keys, [md5("message_id"), "message_id"], sample_size
        ),
        population,
        stratum_keys,
    )
    return (
        materialize(sampled, "message-sample")
        .join(deliveries.select("delivery_id", "body"), "delivery_id")
        .select("queue_name", "message_id", "hour_start", "body", "population")
    )
