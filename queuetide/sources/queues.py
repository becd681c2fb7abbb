"""Queue sources that let jobs stream and acknowledge deliveries."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from queuetide.operators import envelopes
from queuetide.sinks.queue_calls import delete_messages
from queuetide.sources.client import QueueOptions
from queuetide.sources.tables import read_table, stream_table


class QueueSource(ABC):
    """A replayable stream of deliveries. ``upstream`` lists the jobs that must run to populate it."""

    def __init__(self, spark: SparkSession, upstream: Sequence = ()):
        self.spark = spark
        self.upstream = upstream

    @abstractmethod
    def deliveries(self, *columns: str) -> DataFrame:
        """Return the stream with the given columns of ``schemas.DELIVERIES``, or all columns by default."""

    def envelopes(self) -> DataFrame:
        """Return the stream as JSON envelopes with the ``schemas.ENVELOPES`` schema."""
        return envelopes.encode(self.deliveries())

    @abstractmethod
    def delete(self, requests: DataFrame) -> DataFrame:
        """Acknowledge messages by ``queue_name`` and ``receipt_handle``, adding ``queue_url`` and ``error`` columns.

        Deletes are lazy and run when the result is evaluated.
        """

    def pause(self) -> None:
        """Hook called after every batch so that a source can throttle itself."""


class StoredQueues(QueueSource):
    """Replay recorded traffic from the ``queue_messages``, ``envelopes`` and ``queues`` tables in a data directory.

    ``options`` filters by queue or region. Each batch simulates one poll, so the poll delay applies after each batch.
    Without a ``client_factory``, acknowledgements are only recorded, using the URL from the ``queues`` table.
    ``files_per_batch`` is passed to :func:`~queuetide.sources.tables.stream_files`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        options: QueueOptions | None = None,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark)
        self._data_dir = data_dir
        self._options = options or QueueOptions()
        self._files_per_batch = files_per_batch

    def deliveries(self, *columns: str) -> DataFrame:
        if columns and "queue_name" not in columns:
            return self._stream("queue_messages", "queue_name", *columns).drop(
                "queue_name"
            )
        return self._stream("queue_messages", *columns)

    def envelopes(self) -> DataFrame:
        return self._stream("envelopes")

    def delete(self, requests: DataFrame) -> DataFrame:
        if self._options.client_factory is not None:
            return delete_messages(requests, self._options)
        return simulate_deletes(requests, self._catalog())

    def pause(self) -> None:
        self._options.pause_after_poll()

    def _catalog(self) -> DataFrame:
        return read_table(self.spark, self._data_dir, "queues")

    def _stream(self, table: str, *columns: str) -> DataFrame:
        df = stream_table(
            self.spark,
            self._data_dir,
            table,
            *columns,
            files_per_batch=self._files_per_batch
        )
        if self._options.queues:
            df = df.filter(col("queue_name").isin(*self._options.queues))
        if self._options.region is not None:
            region_queues_df = self._catalog().filter(
                col("region_name") == self._options.region
            )
            df = df.join(
                region_queues_df,
                df["queue_name"] == region_queues_df["queue_name"],
                "left_semi",
            )
        return df


def list_queue_names(queues: DataFrame, region: str | None) -> list[str]:
    """Return the sorted names in ``queues``, optionally filtered by region, for use in :class:`QueueOptions`."""
    if region is not None:
        queues = queues.filter(col("region_name") == region)
    return sorted(name for (name,) in queues.select("queue_name").collect())


def simulate_deletes(requests: DataFrame, queues: DataFrame) -> DataFrame:
    """Simulate acknowledgements without service calls, adding ``queue_url`` (null if unknown) and a null ``error``."""
    joined_df = requests.join(
        queues.select("queue_name", "queue_url"), "queue_name", "left"
    )
    return joined_df.withColumn("error", lit(None).cast("string"))
