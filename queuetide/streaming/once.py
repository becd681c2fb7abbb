"""Jobs that deduplicate messages, regardless of the time between deliveries.

Spark's state store keeps one counter per message. A message is new if its counter equals its row count in the current
batch. Unlike ``dropDuplicates``, this uses only aggregations, which combine rows before the shuffle, so a heavily
duplicated message doesn't cause task skew. State never expires; the counters are stored on disk in RocksDB.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from queuetide.operators import envelopes
from queuetide.operators.counting import count_words
from queuetide.operators.messages import MESSAGE_KEYS
from queuetide.sinks.merge_tables import LogTable, build_count_table
from queuetide.sources.queues import QueueSource
from queuetide.streaming.job import ROCKSDB_STATE_STORE_OPTIONS, QueueJob
from queuetide.streaming.retained import EnvelopeJob


class DeduplicationJob(QueueJob):
    """Append each message to a table once, and acknowledge all its deliveries."""

    output_mode = "update"
    cache_batches = True
    query_settings = ROCKSDB_STATE_STORE_OPTIONS

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        schema = "queue_name string, message_id string, delivery_id bigint, received_at timestamp, body string"
        self.messages = LogTable(self.spark, f"{self.output}/messages", schema)

    def stream(self) -> DataFrame:
        deliveries = self.source.deliveries(
            *MESSAGE_KEYS, "delivery_id", "received_at", "body", "receipt_handle"
        )
        return _with_occurrence_counts(deliveries, deliveries, MESSAGE_KEYS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.append(
            _get_first_seen_rows(
                batch_df, MESSAGE_KEYS, "delivery_id", "received_at", "body"
            ),
            batch_id,
        )
        self.acknowledge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.messages.read()


class VerifiedWordCountJob(EnvelopeJob):
    """Count words per queue in envelopes with a valid checksum, deduplicated by message and body."""

    output_mode = "update"
    query_settings = ROCKSDB_STATE_STORE_OPTIONS

    _KEYS = (*MESSAGE_KEYS, "digest")

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        self.totals = build_count_table(
            self.spark, f"{self.output}/totals", "queue_name string, word string"
        )

    def stream(self) -> DataFrame:
        checked_df = envelopes.select_cache_columns(
            envelopes.verify_envelopes(envelopes.decode(self.source.envelopes())),
            "message_id",
        )
        # Store a digest in the state instead of the body. MD5 is unsafe here because a sender can craft collisions.
        hashed_df = checked_df.withColumn("digest", unhex(sha2("body", 256)))
        return _with_occurrence_counts(
            hashed_df, envelopes.filter_valid(hashed_df), self._KEYS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        verified_df = self.sort_out(batch_df, batch_id)
        self.totals.upsert_merged(
            count_words(
                _get_first_seen_rows(verified_df, self._KEYS, "body"), "queue_name"
            ),
            batch_id,
        )
        self.acknowledge(verified_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


def _with_occurrence_counts(
    df: DataFrame, rows_to_count: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union ``df`` with one running-count row (``sightings``) for each key of ``rows_to_count`` in a batch."""
    return df.unionByName(
        rows_to_count.groupBy(*keys).agg(count("*").alias("sightings")),
        allowMissingColumns=True,
    )


def _get_first_seen_rows(
    batch_df: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return the earliest row for each previously unseen key in a batch from :func:`_with_occurrence_counts`."""
    is_delivery = col("sightings").isNull()
    earliest_row = min_by(
        struct(*columns), when(is_delivery, struct("received_at", "delivery_id"))
    )
    return (
        batch_df.groupBy(*keys)
        .agg(
            earliest_row.alias("earliest"),
            (count_if(is_delivery) == F.max("sightings")).alias("is_new"),
        )
        .filter("is_new")
        .select(*keys, "earliest.*")
    )
