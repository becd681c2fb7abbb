"""Jobs that incrementally maintain an object inventory, sessions and traffic spike alerts from the delivery stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from queuetide.functions import times
from queuetide.operators import notifications, sessions, traffic
from queuetide.operators.sessions import PARTIAL_SESSION_SCHEMA
from queuetide.sinks.merge_tables import UpsertTable, MergeTable, build_count_table
from queuetide.sources.queues import QueueSource
from queuetide.streaming.job import ROCKSDB_STATE_STORE_OPTIONS, QueueJob


class ObjectInventoryJob(QueueJob):
    """Maintain an object inventory from notifications that may be duplicated or out of order."""

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        schema = """bucket_name string, raw_key string, present boolean, sequencer string, size_bytes bigint,
            delivery_id bigint, record_no int"""
        self.inventory = MergeTable(
            self.spark, f"{self.output}/inventory", schema, notifications.newest_changes
        )

    def stream(self) -> DataFrame:
        return self.source.deliveries("delivery_id", "body")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.inventory.upsert(notifications.extract_object_changes(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.inventory.read().drop("delivery_id", "record_no")


class SenderSessionsJob(QueueJob):
    """Sessionize deliveries by sender. A late delivery can extend a session or merge two sessions.

    Each batch writes only its partial sessions, which the table merges with existing ones. Spark's state store tracks
    the minutes in which each message was received, so a redelivered message is counted once per session.
    """

    output_mode = "update"
    cache_batches = True
    query_settings = ROCKSDB_STATE_STORE_OPTIONS

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        self.sessions = MergeTable(
            self.spark,
            f"{self.output}/sessions",
            PARTIAL_SESSION_SCHEMA,
            sessions.merge_sessions,
        )

    def stream(self) -> DataFrame:
        deliveries = self.source.deliveries(
            "queue_name", "received_at", "message_id", "attributes"
        )
        activity = sessions.extract_sender_activity(deliveries)
        return activity.unionByName(
            sessions.sightings(activity), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.upsert(sessions.build_partial_sessions(batch_df), batch_id)

    def result(self) -> DataFrame:
        return sessions.summarize_sessions(self.sessions.read())


class SpikeAlertJob(QueueJob):
    """Maintain traffic spike alerts per queue and minute. Late deliveries can raise or retract an alert."""

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        key_fields = "queue_name string, minute_start timestamp"
        self.minutes = build_count_table(
            self.spark, f"{self.output}/minutes", key_fields
        )
        alert_schema = f"{key_fields}, n bigint, previous_n bigint"
        self.alerts = UpsertTable(
            self.spark,
            f"{self.output}/alerts",
            alert_schema,
            ["queue_name", "minute_start"],
        )

    def stream(self) -> DataFrame:
        return self.source.deliveries("queue_name", "received_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_counts = self.minutes.upsert_merged(
            traffic.count_deliveries_per_minute(batch_df), batch_id
        )
        earliest_updates = updated_counts.groupBy("queue_name").agg(
            F.min("minute_start").alias("since")
        )
        lookback_start = times.add_seconds(
            col("since"), -traffic.SPIKE_LOOKBACK_MINUTES * times.SECONDS_PER_MINUTE
        )
        stored_counts = self.minutes.read(
            where=col("minute_start")
            >= earliest_updates.agg(F.min(lookback_start)).scalar()
        )
        recent_counts = stored_counts.join(earliest_updates, "queue_name").filter(
            col("minute_start") >= lookback_start
        )
        flagged_counts = traffic.flag_spikes(recent_counts).filter(
            col("minute_start") >= col("since")
        )
        self.alerts.upsert(
            flagged_counts.filter("is_spike"),
            batch_id,
            remove=flagged_counts.filter(~col("is_spike")),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
