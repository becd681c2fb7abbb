"""Jobs that match the delivery stream with the stream of delete requests.

Either side may arrive arbitrarily late. A stream-stream join would have to drop late rows or buffer every row for a
receipt handle. These jobs instead keep a fixed-size summary per handle in Spark's state store, so cost is proportional
to batch size. The summary is sufficient for normal queue usage. Stored rows are scanned only when a batch contains a
handle that was reused across deliveries, or deleted both before and after it was received.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from queuetide.operators import deletes
from queuetide.operators.deletes import HANDLE_KEYS
from queuetide.operators.messages import MESSAGE_KEYS
from queuetide.operators.skew import lookup_join
from queuetide.session import cached
from queuetide.sinks.merge_tables import ChangeTable, LogTable, MergeTable, merge_by
from queuetide.sources.queues import QueueSource
from queuetide.streaming.job import ROCKSDB_STATE_STORE_OPTIONS, QueueJob

DELETE_SCHEMA = "receipt_handle string, deleted_at timestamp"


class _ReceiptHandleJob(QueueJob):
    """Base class for jobs whose batches contain new deliveries, new deletes and a summary of each of their handles.

    ``use`` lists the columns that identify the delivery or message a receipt handle was issued for.
    """

    output_mode = "update"
    cache_batches = True
    query_settings = ROCKSDB_STATE_STORE_OPTIONS
    use: list[str]

    def __init__(self, source: QueueSource, output: str, delete_requests: DataFrame):
        super().__init__(source, output)
        self._requests = delete_requests

    @abstractmethod
    def deliveries(self) -> DataFrame:
        """Return the delivery stream, including the receipt handle, ``received_at`` and the ``use`` columns."""

    @abstractmethod
    def match(
        self,
        new_deliveries: DataFrame,
        new_deletes: DataFrame,
        handle_summaries: DataFrame,
        batch_id: int,
    ) -> None:
        """Match and write one batch. ``handle_summaries`` has each handle's minimum ``use`` and a ``reused`` flag."""

    def stream(self) -> DataFrame:
        events = self.deliveries().unionByName(
            deletes.successful_deletes(self._requests), allowMissingColumns=True
        )
        usage_key = when(col("received_at").isNotNull(), struct(*self.use))
        summary = struct(
            F.min(usage_key).alias("use"),
            (~F.min(usage_key).eqNullSafe(F.max(usage_key))).alias("reused"),
            count("received_at").alias("receipts"),
            F.min("deleted_at").alias("first_delete"),
            F.max("deleted_at").alias("last_delete"),
        )
        return events.unionByName(
            events.groupBy(*HANDLE_KEYS).agg(summary.alias("summary")),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_deliveries = batch_df.filter(col("received_at").isNotNull()).drop(
            "deleted_at", "summary"
        )
        new_deletes = batch_df.filter(col("deleted_at").isNotNull()).select(
            *HANDLE_KEYS, "deleted_at"
        )
        handle_summaries = batch_df.filter(col("summary").isNotNull()).select(
            *HANDLE_KEYS, "summary.*"
        )
        self.match(new_deliveries, new_deletes, handle_summaries, batch_id)


class DeleteMatchJob(_ReceiptHandleJob):
    """Match each delivery with its first delete within the visibility timeout, and flag unmatched deliveries."""

    use = ["received_at", "deadline"]

    def __init__(
        self,
        source: QueueSource,
        output: str,
        delete_requests: DataFrame,
        queues: DataFrame,
    ):
        super().__init__(source, output, delete_requests)
        self._queues = queues
        visibility_fields = "received_at timestamp, deadline timestamp"
        arrival_schema = f"delivery_id bigint, queue_name string, receipt_handle string, {visibility_fields}"
        self.arrivals = LogTable(self.spark, f"{self.output}/arrivals", arrival_schema)
        self.deletes = ChangeTable(
            self.spark, f"{self.output}/deletes", DELETE_SCHEMA, DataFrame.distinct
        )
        keep_earliest_delete = merge_by(*HANDLE_KEYS, *self.use, deleted_at=F.min)
        self.matches = MergeTable(
            self.spark,
            f"{self.output}/matches",
            f"{visibility_fields}, {DELETE_SCHEMA}",
            keep_earliest_delete,
        )

    def deliveries(self) -> DataFrame:
        df = self.source.deliveries(
            "delivery_id", "queue_name", "received_at", *HANDLE_KEYS
        )
        return deletes.with_visibility_deadline(df, self._queues)

    def match(
        self,
        new_deliveries: DataFrame,
        new_deletes: DataFrame,
        handle_summaries: DataFrame,
        batch_id: int,
    ) -> None:
        self.arrivals.append(new_deliveries, batch_id)
        self.deletes.append(new_deletes, batch_id)
        candidates = handle_summaries.dropna(subset=["use", "first_delete"]).select(
            "*", "use.*"
        )
        is_ambiguous = col("reused") | deletes.is_between_deletes()
        delete_range_columns = [*HANDLE_KEYS, "first_delete", "last_delete"]
        receipts = candidates.filter(~is_ambiguous).select(
            *self.use, *delete_range_columns
        )
        ambiguous_handles = candidates.filter(is_ambiguous).select(
            *delete_range_columns
        )
        if not ambiguous_handles.isEmpty():
            stored_receipts = (
                self.arrivals.changes(matching=ambiguous_handles.select(*HANDLE_KEYS))
                .select(*HANDLE_KEYS, *self.use)
                .distinct()
            )
            receipts = receipts.unionByName(
                lookup_join(stored_receipts, ambiguous_handles, HANDLE_KEYS, "inner")
            )
            new_deletes = self.deletes.changes(
                matching=ambiguous_handles.select(*HANDLE_KEYS)
            )
        with cached(receipts):
            matched_df = deletes.match_timely_deletes(receipts, new_deletes)
            self.matches.upsert_merged(
                matched_df.filter(col("deleted_at").isNotNull()), batch_id
            )

    def result(self) -> DataFrame:
        is_unacknowledged = col("deleted_at").isNull().alias("unacknowledged")
        matched_df = lookup_join(
            self.arrivals.read(), self.matches.read(), [*HANDLE_KEYS, *self.use]
        )
        return matched_df.select(
            "delivery_id", "queue_name", "deleted_at", is_unacknowledged
        )


class MessageStateJob(_ReceiptHandleJob):
    """Maintain one row per message with its delivery count, first and last receive times, and deletion status."""

    use = MESSAGE_KEYS

    def __init__(self, source: QueueSource, output: str, delete_requests: DataFrame):
        super().__init__(source, output, delete_requests)
        key_fields = "queue_name string, message_id string"
        receive_time_fields = "first_received_at timestamp, last_received_at timestamp"
        self.uses = LogTable(
            self.spark, f"{self.output}/uses", f"receipt_handle string, {key_fields}"
        )
        self.states = MergeTable(
            self.spark,
            f"{self.output}/states",
            f"{key_fields}, deliveries bigint, {receive_time_fields}, deleted_at timestamp",
            merge_by(
                *MESSAGE_KEYS,
                deliveries=F.sum,
                first_received_at=F.min,
                last_received_at=F.max,
                deleted_at=F.min,
            ),
        )

    def deliveries(self) -> DataFrame:
        return self.source.deliveries(*MESSAGE_KEYS, "received_at", *HANDLE_KEYS)

    def match(
        self,
        new_deliveries: DataFrame,
        new_deletes: DataFrame,
        handle_summaries: DataFrame,
        batch_id: int,
    ) -> None:
        self.uses.append(new_deliveries, batch_id)
        reused_handles = handle_summaries.filter("reused").select(
            *HANDLE_KEYS, "first_delete"
        )
        has_reused_handles = not reused_handles.isEmpty()
        handle_mappings = handle_summaries.filter(
            col("use").isNotNull() & ~col("reused")
        ).select("*", "use.*")
        if has_reused_handles:
            stored_mappings = self.uses.changes(
                batch_id, reused_handles.select(*HANDLE_KEYS)
            )
            handle_mappings = handle_mappings.unionByName(
                stored_mappings.withColumn("reused", lit(True)),
                allowMissingColumns=True,
            )
        # Count each (handle, message) pair as a delivery only in the first batch it appears in.
        seen_before = bool_or("reused") | (F.max("receipts") > count("received_at"))
        state_updates = (
            new_deliveries.unionByName(handle_mappings, allowMissingColumns=True)
            .groupBy(*HANDLE_KEYS, *MESSAGE_KEYS)
            .agg(
                when(seen_before, 0).otherwise(1).alias("deliveries"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
                F.min("first_delete").alias("deleted_at"),
            )
        )
        if has_reused_handles:
            state_updates = lookup_join(
                state_updates, reused_handles, HANDLE_KEYS
            ).withColumn("deleted_at", coalesce("deleted_at", "first_delete"))
        self.states.upsert(state_updates, batch_id)

    def result(self) -> DataFrame:
        state = when(col("deleted_at").isNull(), "open").otherwise("deleted")
        return self.states.read().withColumn("state", state)
