"""Compact landed deliveries into an archive with one row per message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from queuetide import schemas
from queuetide.functions import times
from queuetide.functions.text import folder_name
from queuetide.operators.messages import MESSAGE_KEYS, get_first_deliveries
from queuetide.sinks.batch_tables import SnapshotTable, write_snapshot

_GROUP_KEYS = ["queue_name", "received_date"]
_PARTITION_COLUMNS = ["received_date", "queue"]


class ArchiveMismatchError(RuntimeError):
    """Raised when the archive's row counts don't match the expected counts."""


class MessageArchive:
    """Stores the first delivery of each message within its queue's retention period, partitioned by date and queue."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        schema = f"{schemas.DELIVERIES}, received_date date, queue string"
        self.table = SnapshotTable(
            spark, f"{output}/messages", schema, _PARTITION_COLUMNS
        )

    def rebuild(self, deliveries: DataFrame, queues: DataFrame) -> DataFrame:
        """Overwrite and validate the archive. Return retained, expired and duplicate row counts per queue and date.

        Retention is measured from the latest delivery rather than wall-clock time, so reruns are deterministic.
        """
        (latest_received_us,) = deliveries.agg(
            unix_micros(F.max("received_at"))
        ).first()

        def with_date_and_expiry(df: DataFrame) -> DataFrame:
            expires_at = times.add_seconds(col("received_at"), col("retention_s"))
            return df.join(
                queues.select("queue_name", "retention_s"), "queue_name", "left"
            ).withColumns(
                {
                    "received_date": times.utc_date(col("received_at")),
                    "expired": (
                        unix_micros(expires_at) < lit(latest_received_us)
                    ).eqNullSafe(True),
                }
            )

        retained_df = with_date_and_expiry(get_first_deliveries(deliveries)).filter(
            ~col("expired")
        )
        # Rebalance to limit the number of files per partition and to split skewed queues across tasks.
        rebalanced_df = retained_df.withColumn(
            "queue", folder_name(col("queue_name"))
        ).hint("rebalance", *_PARTITION_COLUMNS)
        written_df = self.table.replace(rebalanced_df)
        first_receipts = deliveries.groupBy(*MESSAGE_KEYS).agg(
            F.min("received_at").alias("received_at")
        )
        summary_df = write_snapshot(
            _summarize_deliveries(
                with_date_and_expiry(deliveries), with_date_and_expiry(first_receipts)
            ),
            f"{self._output}/summary",
        )
        _validate_row_counts(written_df, summary_df)
        return summary_df


def _summarize_deliveries(
    deliveries: DataFrame, first_receipts: DataFrame
) -> DataFrame:
    delivery_counts = deliveries.groupBy(*_GROUP_KEYS).agg(count("*").alias("rows"))
    message_counts = first_receipts.groupBy(*_GROUP_KEYS).agg(
        count_if(~col("expired")).alias("kept"), count_if("expired").alias("expired")
    )
    duplicate_count = col("rows") - col("kept") - col("expired")
    return (
        delivery_counts.join(message_counts, _GROUP_KEYS, "left")
        .fillna(0)
        .select(*_GROUP_KEYS, "kept", "expired", duplicate_count.alias("repeats"))
    )


def _validate_row_counts(written_df: DataFrame, summary_df: DataFrame) -> None:
    written_counts = written_df.groupBy(*_GROUP_KEYS).agg(count("*").alias("written"))
    mismatch = (
        summary_df.join(written_counts, _GROUP_KEYS, "full")
        .fillna(0)
        .filter(col("written") != col("kept"))
        .first()
    )
    if mismatch is not None:
        raise ArchiveMismatchError(
            f"{mismatch.queue_name} on {mismatch.received_date}: wrote {mismatch.written} of {mismatch.kept}"
        )
