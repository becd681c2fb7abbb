"""Skew-resistant joins, running aggregates and rankings for data with hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, broadcast, col, shiftright, xxhash64

# For positions in microseconds, each block covers about eight seconds.
BLOCK_BITS = 23

# Limits a broadcast of 64-bit key hashes to about 250 MB.
MAX_BROADCAST_KEYS = 4_000_000

AggregateFn = Callable[[str], Column]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key. Join key types must match on both sides.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits skewed partitions. It only
    does so for joins directly over two shuffles, which a lookup table just aggregated by the same keys would prevent.
    Adding the key hash to the join keys forces a shuffle on both sides and provides a cheap leading sort column.
    """
    key_hash = xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, which may contain duplicates.

    Only hashes are compared, so long keys cost no more than short ones, but a rare hash collision can keep extra rows.
    The keys are counted first: up to ``max_broadcast_keys`` hashes are broadcast, so that ``df`` is filtered without
    a shuffle; larger key sets use a shuffle join.
    """
    key_hash = xxhash64(*keys_df.columns)
    hashed_df = df.withColumn("_wanted", key_hash)
    key_hashes = keys_df.select(key_hash.alias("_wanted"))
    if keys_df.count() <= max_broadcast_keys:
        return hashed_df.join(broadcast(key_hashes), "_wanted", "left_semi").drop(
            "_wanted"
        )
    return lookup_join(hashed_df, key_hashes.distinct(), ["_wanted"], "left_semi").drop(
        "_wanted"
    )


def with_exclusive_running_agg(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    output_column: str,
    agg_fn: AggregateFn,
    value: Column,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``output_column`` with ``agg_fn`` (sum, min or max) of ``value`` over the preceding rows of the same key.

    ``position`` orders the rows and must be a non-null integer that is unique within a key; negate it to aggregate
    over the following rows instead. The first row gets null.

    A window partitioned by key alone would put all of a key's rows in one task. Instead, positions are split into
    blocks of ``2 ** block_bits`` and the per-key window runs over one aggregate per block. Each block then starts from
    a seed row that holds the aggregate of all preceding blocks.
    """
    blocked_df = df.withColumns(
        {
            "_position": position,
            "_block": shiftright(position, block_bits),
            output_column: value,
        }
    )
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first("_position"))
        .rowsBetween(*frame_bounds)
    )
    seed_rows = (
        blocked_df.groupBy(*keys, "_block")
        .agg(agg_fn(output_column).alias(output_column))
        .withColumn(output_column, agg_fn(output_column).over(preceding_blocks))
        .filter(col(output_column).isNotNull())
    )
    return (
        blocked_df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(output_column, agg_fn(output_column).over(preceding_rows))
        .filter(col("_position").isNotNull())
        .drop("_position", "_block")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies this limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
