"""Global ordering for a table of any size, using sorted shards and their start offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id


def sort_into_shards(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id as ``shard``."""
    return (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("shard", spark_partition_id())
    )


def compute_shard_offsets(df: DataFrame, size: Column) -> DataFrame:
    """Return ``shard_start`` for each ``shard``: the total ``size`` of all preceding shards.

    There is one row per sort partition, so the result is small enough for a single-partition window and a broadcast.
    """
    preceding = (
        Window.partitionBy(lit(0))
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shard_sizes = df.groupBy("shard").agg(F.sum(size).alias("size"))
    return shard_sizes.select(
        "shard", coalesce(F.sum("size").over(preceding), lit(0)).alias("shard_start")
    )
