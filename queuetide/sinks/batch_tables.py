"""Parquet tables with atomic batch writes that are safe to interrupt at any point.

Each write goes to a new ``batch_id=N/attempt=K`` directory and is committed by Spark's ``_SUCCESS`` marker.
Readers use the latest committed attempt of each batch, so partial writes are invisible, a retry atomically replaces
the previous attempt, and no file is ever overwritten. Each table supports only one writer at a time.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from queuetide import storage
from queuetide.operators.skew import lookup_join
from queuetide.schemas import select_columns

_ATTEMPT_PATH_PATTERN = re.compile(r"/batch_id=(\d+)/attempt=(\d+)$")
_PARTITION_FIELDS = [
    StructField("batch_id", LongType()),
    StructField("attempt", LongType()),
]


class BatchTable:
    """A table that is the union of its committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)

    def batches(self) -> dict[int, str]:
        """Return the directory of each committed batch, keyed by batch ID in ascending order."""
        return self._finished("*")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return bool(self._finished(batch_id))

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def batch_path(self, batch_id: int | str) -> str:
        """Return the directory containing all write attempts for a batch."""
        return f"{self.path}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the given batch, superseding any previous attempt, and return the stored rows."""
        attempt_dirs = storage.glob(
            self.spark, f"{self.batch_path(batch_id)}/attempt=*"
        )
        attempt = max((_numbers(folder)[1] for folder in attempt_dirs), default=-1) + 1
        folder = f"{self.batch_path(batch_id)}/attempt={attempt}"
        writer = select_columns(df, self.schema.names).write.partitionBy(
            *self.partition_by
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        return self.read_folders([folder])

    def write_once(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Like :meth:`write`, but return an already committed batch without evaluating ``df``.

        Use this for data that cannot be reproduced, such as polled messages and send results.
        """
        committed = self._finished(batch_id)
        return (
            self.read_folders(committed.values())
            if committed
            else self.write(df, batch_id)
        )

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append and return only the rows whose keys are not yet stored, making reruns idempotent."""
        return self.write(self.not_stored(df, keys), self.next_batch_id())

    def not_stored(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table."""
        return lookup_join(df, self.read().select(*keys), keys, "left_anti")

    def read(self, with_batch_id: bool = False) -> DataFrame:
        """Read all committed batches."""
        return self.read_folders(self.batches().values(), with_batch_id)

    def read_folders(
        self, folders: Collection[str], with_batch_id: bool = False
    ) -> DataFrame:
        """Read the given directories of this table."""
        schema = StructType([*self.schema, *_PARTITION_FIELDS])
        if folders:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        else:
            df = (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("blank"))
                .select("blank.*")
                .limit(0)
            )
        return select_columns(
            df, [*self.schema.names, *(["batch_id"] if with_batch_id else [])]
        )

    def _finished(self, batch_id: int | str) -> dict[int, str]:
        markers = storage.glob(
            self.spark, f"{self.batch_path(batch_id)}/attempt=*/_SUCCESS"
        )
        folders = sorted(
            (marker.removesuffix("/_SUCCESS") for marker in markers), key=_numbers
        )
        return {_numbers(folder)[0]: folder for folder in folders}


class SnapshotTable:
    """A table that is fully replaced on each run. Readers see the previous version until the new one is committed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.versions = BatchTable(spark, path, schema, partition_by)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return the resulting snapshot."""
        self.versions.write(df, self.versions.next_batch_id())
        return self.read()

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.versions.read_folders(self.current_folders())

    def current_folders(self) -> list[str]:
        """Return the directories of the current snapshot; all others under the table path are historical."""
        return list(self.versions.batches().values())[-1:]


class PartitionedSnapshotTable(SnapshotTable):
    """A table with dynamic partition overwrite semantics: each run replaces only the partitions it has rows for."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str,
    ):
        super().__init__(spark, path, schema, [partition_by])

    def current_folders(self) -> list[str]:
        (partition_col,) = self.versions.partition_by
        latest_by_partition = {
            folder.rpartition("/")[2]: folder
            for version_dir in self.versions.batches().values()
            for folder in storage.glob(
                self.versions.spark, f"{version_dir}/{partition_col}=*"
            )
        }
        return list(latest_by_partition.values())


def write_snapshot(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the contents of the snapshot table at ``path`` with ``df`` and return the stored rows."""
    return SnapshotTable(df.sparkSession, path, df.schema, partition_by).replace(df)


def _numbers(folder: str) -> tuple[int, int]:
    batch_id, attempt = _ATTEMPT_PATH_PATTERN.search(folder).groups()
    return int(batch_id), int(attempt)
