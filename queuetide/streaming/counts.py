"""Streaming jobs that count words or whole message bodies in raw deliveries.

These jobs use neither watermarks nor Spark's state store. Each batch's counts are added to a table, so late data is
always counted in the correct time bucket.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from queuetide.functions import attributes, times
from queuetide.operators import sketches
from queuetide.operators.counting import (
    count_bodies,
    count_words,
    explode_words,
    with_batch_start,
    explode_sliding_windows,
)
from queuetide.sinks.batch_tables import BatchTable
from queuetide.sinks.console import DisplayFn, show_counts, to_stderr
from queuetide.sinks.merge_tables import MergeTable, build_count_table, merge_by
from queuetide.sources.queues import QueueSource
from queuetide.streaming.job import QueueJob

LATENESS_THRESHOLD_S = 60


class BatchCountJob(QueueJob):
    """Count per queue and 5-second batch, display the top counts, then acknowledge every delivery."""

    counted: str

    def __init__(
        self, source: QueueSource, output: str, display: DisplayFn = to_stderr
    ):
        super().__init__(source, output)
        key_schema = f"queue_name string, batch_start timestamp, {self.counted} string"
        self.counts = build_count_table(self.spark, f"{self.output}/counts", key_schema)
        self._display = display

    @abstractmethod
    def count(self, deliveries: DataFrame, *keys: str) -> DataFrame:
        """Return the counts for one batch, grouped by ``keys`` and the counted column."""

    def stream(self) -> DataFrame:
        return self.source.deliveries(
            "delivery_id", "queue_name", "received_at", "receipt_handle", "body"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        merged_df = self.counts.upsert_merged(
            self.count(with_batch_start(batch), "queue_name", "batch_start"), batch_id
        )
        show_counts(merged_df, batch_id, self._display)
        self.acknowledge(batch, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class WordCountJob(BatchCountJob):
    """Count colon-separated words per queue and 5-second batch."""

    counted = "word"
    count = staticmethod(count_words)


class BodyCountJob(BatchCountJob):
    """Count occurrences of each message body per queue and 5-second batch."""

    counted = "body"
    count = staticmethod(count_bodies)


class MicroBatchWordCountJob(QueueJob):
    """Count words per micro-batch (processing time) and store the counts by batch ID."""

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        self.counts = BatchTable(
            self.spark, f"{self.output}/counts", "word string, n bigint"
        )

    def stream(self) -> DataFrame:
        return self.source.deliveries("body")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(count_words(batch), batch_id)

    def result(self) -> DataFrame:
        aggregations = [
            F.sum("n").alias("n"),
            F.count("*").alias("batches"),
            F.max("n").alias("largest_n"),
        ]
        return self.counts.read().groupBy("word").agg(*aggregations)


class SlidingWordCountJob(QueueJob):
    """Count words per queue in 5-second windows that slide every 3 seconds."""

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        key_schema = "queue_name string, window_start timestamp, word string"
        self.counts = build_count_table(self.spark, f"{self.output}/counts", key_schema)

    def stream(self) -> DataFrame:
        return self.source.deliveries("queue_name", "received_at", "body")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(
            explode_sliding_windows(explode_words(batch)).withColumn("n", lit(1)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class SentTimeWordCountJob(QueueJob):
    """Count words in 5-second windows by send time, counting rows received over a minute later separately as late."""

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        key_schema = "queue_name string, window_start timestamp, word string"
        self.counts = build_count_table(
            self.spark, f"{self.output}/counts", key_schema, ["n_on_time", "n_late"]
        )

    def stream(self) -> DataFrame:
        return self.source.deliveries("queue_name", "received_at", "body", "attributes")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sent_at = col("sent_at")
        is_late = (
            col("received_at") > times.add_seconds(sent_at, LATENESS_THRESHOLD_S)
        ).cast("int")
        timestamped_df = batch.withColumn(
            "sent_at", coalesce(attributes.sent_at(col("attributes")), "received_at")
        )
        windowed_df = timestamped_df.withColumns(
            {
                "window_start": times.floor_time(sent_at, times.WINDOW_SECONDS),
                "n_on_time": 1 - is_late,
                "n_late": is_late,
            }
        )
        self.counts.upsert(explode_words(windowed_df), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class RunningWordTotalsJob(QueueJob):
    """Maintain running word counts per queue, with the time each word was last seen."""

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        self.totals = MergeTable(
            self.spark,
            f"{self.output}/totals",
            "queue_name string, word string, n bigint, last_seen timestamp",
            merge_by("queue_name", "word", n=F.sum, last_seen=F.max),
        )

    def stream(self) -> DataFrame:
        return self.source.deliveries("queue_name", "received_at", "body")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        occurrences_df = explode_words(batch).withColumns(
            {"n": lit(1), "last_seen": col("received_at")}
        )
        self.totals.upsert(occurrences_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class HeavyWordsJob(QueueJob):
    """Track words that account for at least 0.5% of all occurrences, using a bounded-size sketch."""

    def __init__(self, source: QueueSource, output: str):
        super().__init__(source, output)
        summary_schema = "word string, n bigint"
        self.summary = MergeTable(
            self.spark,
            f"{self.output}/summary",
            summary_schema,
            sketches.shrink_tallies,
        )

    def stream(self) -> DataFrame:
        return self.source.deliveries("body")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.summary.upsert(sketches.count_words_with_total(batch), batch_id)

    def result(self) -> DataFrame:
        return sketches.heavy_words(self.summary.read())
