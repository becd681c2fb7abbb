"""Keyed merge-on-read tables for streaming upserts, backed by plain Parquet.

Rewriting a table on every micro-batch has a cost proportional to its size. Instead, an upsert writes only the
batch's changes, which are merged by key on read. Every ``fan_in`` batches are compacted into one batch at the
next level, which keeps the file count low while rewriting each row at most ``COMPACTION_LEVELS - 1`` times.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from queuetide.operators.skew import AggregateFn, prefilter_by_keys
from queuetide.sinks.batch_tables import BatchTable
from queuetide.storage import OwnedDirectories

COMPACTION_LEVELS = 4

MergeFn = Callable[[DataFrame], DataFrame]


def merge_by(*keys: str, **aggregates: AggregateFn) -> MergeFn:
    """Build a merge function from one aggregate per column, e.g. ``merge_by("word", n=F.sum, last_seen=F.max)``."""
    return lambda df: df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )


class ChangeTable:
    """A change log of all batches written so far, for jobs that apply their own aggregation.

    ``merge_fn`` is applied during compaction, so it must not change the result of the job's aggregation.
    """

    fan_in = 16

    def __init__(self, spark: SparkSession, path: str, schema: str, merge_fn: MergeFn):
        self._merge = merge_fn
        self._columns = StructType.fromDDL(schema)
        self._levels = [
            BatchTable(spark, f"{path}/level-{level}", self._columns)
            for level in range(COMPACTION_LEVELS)
        ]
        self._own = OwnedDirectories(spark)
        self._compacted: list[str] = []

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch without merging and return the stored rows. Replaying a batch is idempotent."""
        self._compact(before=batch_id)
        return self._write(0, df, batch_id)

    def changes(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the stored changes.

        :param before: read the table as of the start of this batch, which is the state a replay must see
        :param matching: key values to prefilter by; see :func:`~queuetide.operators.skew.prefilter_by_keys`
        :param where: predicate on the stored rows; a time predicate can skip old files using Parquet statistics
        """
        return self._rows(self._parts(before), matching, where)

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return self._levels[0].next_batch_id()

    def _rows(
        self,
        batches_by_level: list[dict[int, str]],
        matching: DataFrame | None,
        where: Column | None,
    ) -> DataFrame:
        level_dfs = [
            table.read_folders(batches.values())
            for table, batches in zip(self._levels, batches_by_level)
            if batches
        ]
        if not level_dfs:
            return self._levels[0].read_folders([])
        df = reduce(DataFrame.unionByName, level_dfs)
        if where is not None:
            df = df.filter(where)
        return df if matching is None else prefilter_by_keys(df, matching)

    def _parts(self, before: int | None) -> list[dict[int, str]]:
        """Return, for each level, the batches not yet compacted into a higher level.

        A compacted batch takes the highest batch ID it covers.
        """
        batches_by_level, max_covered_id = [], -1
        for table in reversed(self._levels):
            batches = {
                batch_id: folder
                for batch_id, folder in table.batches().items()
                if batch_id > max_covered_id and (before is None or batch_id < before)
            }
            max_covered_id = max(batches, default=max_covered_id)
            batches_by_level.insert(0, batches)
        return batches_by_level

    def _write(self, level: int, df: DataFrame, batch_id: int) -> DataFrame:
        self._own.create(self._levels[level].batch_path(batch_id))
        return self._levels[level].write(df, batch_id)

    def _compact(self, before: int) -> None:
        """Compact batches with IDs below ``before``, which the stream will never replay."""
        if before < self.fan_in:
            return
        compacted_dirs = []
        for level, table in enumerate(self._levels[:-1]):
            batches = self._parts(before)[level]
            if len(batches) < self.fan_in:
                break
            self._write(
                level + 1,
                self._merge(table.read_folders(batches.values())),
                max(batches),
            )
            compacted_dirs += [table.batch_path(batch_id) for batch_id in batches]
        if compacted_dirs:
            # Defer deletion by one compaction so that queries still reading these directories can finish.
            for folder in self._compacted:
                self._own.discard(folder)
            self._compacted = compacted_dirs


class LogTable(ChangeTable):
    """An append-only log. Unlike a plain :class:`BatchTable`, compaction limits reads to a few dozen directories."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, lambda df: df)

    def has(self, batch_id: int) -> bool:
        """Return whether a recent, not yet compacted batch is committed."""
        return self._levels[0].has(batch_id)

    def write_once(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Like :meth:`append`, but never replace a committed batch; see :meth:`BatchTable.write_once`."""
        return (
            self._levels[0].write_once(df, batch_id)
            if self.has(batch_id)
            else self.append(df, batch_id)
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.changes()


class MergeTable(ChangeTable):
    """A merge-on-read table. ``merge_fn`` must give the same result regardless of how its input is batched."""

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Merge ``df`` into the table and return the batch's merged changes. Replaying a batch is idempotent."""
        return self.append(self._merge(df), batch_id)

    def upsert_merged(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Like :meth:`upsert`, but for input that is already merged, which avoids a shuffle."""
        return self.append(df, batch_id)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the merged table. Accepts the same filters as :meth:`changes` and applies them before any shuffle."""
        batches_by_level = self._parts(before)
        df = self._rows(batches_by_level, matching, where)
        return (
            self._merge(df).select(*self._columns.names)
            if sum(map(len, batches_by_level)) > 1
            else df
        )


def build_count_table(
    spark: SparkSession, path: str, key_schema: str, counters: Sequence[str] = ("n",)
) -> MergeTable:
    """Build a table that sums ``counters`` per key; ``key_schema`` is the DDL schema of the key columns."""
    schema = ", ".join([key_schema, *(f"{name} bigint" for name in counters)])
    return MergeTable(
        spark,
        path,
        schema,
        merge_by(
            *StructType.fromDDL(key_schema).names, **dict.fromkeys(counters, F.sum)
        ),
    )


class UpsertTable:
    """A keyed, last-write-wins table in which later batches replace or delete rows from earlier ones."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._keys = list(keys)
        self._changes = MergeTable(
            spark, path, f"{schema}, version bigint, kept boolean", self._latest
        )

    def upsert(
        self, df: DataFrame, batch_id: int, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, which must have unique keys, and delete any keys in ``remove`` that are not in ``df``."""
        version = lit(batch_id).cast("bigint")
        changes = df.withColumns({"version": version, "kept": lit(True)})
        if remove is not None:
            tombstones = remove.select(*self._keys).withColumns(
                {"version": version, "kept": lit(False)}
            )
            changes = self._latest(
                changes.unionByName(tombstones, allowMissingColumns=True)
            )
        self._changes.upsert_merged(changes, batch_id)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row for each key, excluding deleted keys; see :meth:`MergeTable.read`."""
        return (
            self._changes.read(before, matching).filter("kept").drop("version", "kept")
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        value_struct = struct(
            *(name for name in changes.columns if name not in self._keys)
        )
        latest = changes.groupBy(*self._keys).agg(
            max_by(value_struct, struct("version", "kept")).alias("latest")
        )
        return latest.select(*self._keys, "latest.*")
