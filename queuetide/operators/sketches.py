"""Data sketches of words and receipt handles. Each is a plain DataFrame that is built, merged and queried in Spark."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from queuetide.functions import times
from queuetide.operators.counting import count_words, explode_words
from queuetide.operators.skew import lookup_join

# HyperLogLog with 2^13 registers: about 4 KB per sketch, with a standard error of 1.2%.
DISTINCT_LG_K = 13

# Misra-Gries: with this many counters, an estimate undercounts by less than 0.05% of the total word count.
HEAVY_HITTER_COUNTERS = 2_000
HEAVY_HITTER_MIN_SHARE = 0.005

# Count-min: a row overcounts by more than 0.01% of all words with probability below 1 / (0.0001 * width), here 8%.
COUNT_MIN_DEPTH = 3
COUNT_MIN_WIDTH = 1 << 17

# Blocked Bloom filter: four handles per 64-bit block and six bits per handle give about 0.4% false positives.
HANDLES_PER_BLOCK = 4
BITS_PER_HANDLE = 6


def build_hll_sketches(deliveries: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of words per queue and hour."""
    hour = times.floor_time(col("received_at"), times.SECONDS_PER_HOUR).alias(
        "hour_start"
    )
    # Hash words first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("word"), DISTINCT_LG_K)
    return (
        explode_words(deliveries)
        .groupBy("queue_name", hour)
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_words(sketches: DataFrame) -> DataFrame:
    """Estimate distinct word counts over the cube of queue and hour. Null marks a rolled-up dimension."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("queue_name", "hour_start").agg(
        estimate.alias("distinct_words")
    )


def count_words_with_total(deliveries: DataFrame) -> DataFrame:
    """Count words for :func:`shrink_tallies`, repeating each count under a null word so those rows sum to the total."""
    counts = count_words(deliveries)
    return counts.select(explode(array("word", lit(None))).alias("word"), "n")


def shrink_tallies(
    tallies: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Merge word counts into a Misra-Gries summary of at most ``counters`` words, plus the total under a null word.

    The ``counters + 1``-th largest count is subtracted from each word's count. The error bound holds in any merge order
    (Agarwal et al., "Mergeable Summaries", 2012).
    """
    merged = tallies.groupBy("word").agg(F.sum("n").alias("n"))
    # Rank only the largest distinct counts to avoid sorting all the words.
    top_counts = (
        merged.groupBy("n")
        .agg(count("word").alias("words"))
        .orderBy(desc("n"))
        .limit(counters + 2)
    )
    ranked = top_counts.withColumn(
        "rank", F.sum("words").over(Window.orderBy(desc("n")))
    )
    decrement = ranked.agg(
        F.max(when(col("rank") > counters, col("n")).otherwise(0))
    ).scalar()
    adjusted_count = col("n") - when(col("word").isNull(), 0).otherwise(decrement)
    return merged.withColumn("n", adjusted_count).filter(col("n") > 0)


def heavy_words(
    summary: DataFrame,
    min_share: float = HEAVY_HITTER_MIN_SHARE,
    counters: int = HEAVY_HITTER_COUNTERS,
) -> DataFrame:
    """Return candidate heavy hitters that may make up at least ``min_share`` of all words, with no false negatives."""
    total = summary.filter(col("word").isNull()).agg(F.sum("n")).scalar()
    return (
        summary.filter(col("word").isNotNull())
        .select("word", col("n").alias("estimate"), total.alias("total"))
        .filter(col("estimate") >= col("total") * (min_share - 1 / counters))
    )


def build_count_min_sketch(deliveries: DataFrame) -> DataFrame:
    """Build a count-min sketch of words as a count ``n`` per non-empty ``cell``. Merge sketches by summing per cell."""
    cells = array(*(_cell_index(row) for row in range(COUNT_MIN_DEPTH)))
    return (
        explode_words(deliveries)
        .select(explode(cells).alias("cell"))
        .groupBy("cell")
        .agg(count("*").alias("n"))
    )


def estimate_frequencies(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Return a frequency ``estimate`` per ``word`` that never undercounts, and the exact ``total`` word count."""
    counters = []
    for row in range(COUNT_MIN_DEPTH):
        # Safe to broadcast: the sketch has at most COUNT_MIN_DEPTH * COUNT_MIN_WIDTH rows of two integers.
        cells = broadcast(sketch.toDF("cell", f"n{row}"))
        words = words.withColumn("cell", _cell_index(row)).join(cells, "cell", "left")
        counters.append(coalesce(f"n{row}", lit(0)))
    total = (
        sketch.filter(col("cell") < COUNT_MIN_WIDTH)
        .agg(coalesce(F.sum("n"), lit(0)))
        .scalar()
    )
    return words.select(
        "word", least(*counters).alias("estimate"), total.alias("total")
    )


def _cell_index(row: int) -> Column:
    return row * COUNT_MIN_WIDTH + pmod(
        xxhash64(lit(row), "word"), lit(COUNT_MIN_WIDTH)
    )


def build_bloom_filter(handles: DataFrame) -> DataFrame:
    """Build a Bloom filter of ``receipt_handle``: the ``bits`` per non-empty ``block``, and the number of ``blocks``.

    All bits of a handle fall in one block (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007), so
    the filter is built with an aggregation, probed with an equi-join, and never has to fit on one machine.
    """
    (estimated_handles,) = handles.agg(approx_count_distinct("receipt_handle")).first()
    num_blocks = lit(math.ceil(estimated_handles / HANDLES_PER_BLOCK) + 1).cast(
        "bigint"
    )
    bloom = handles.groupBy(_block(num_blocks).alias("block")).agg(
        bit_or(_bloom_bitmask()).alias("bits")
    )
    return bloom.withColumn("blocks", num_blocks)


def probe_bloom_filter(deliveries: DataFrame, bloom: DataFrame) -> DataFrame:
    """Return ``maybe_deleted`` per delivery, which is false only if its handle is definitely not in the filter."""
    num_blocks = bloom.agg(F.max("blocks")).scalar()
    probes = deliveries.select(
        "delivery_id", _block(num_blocks).alias("block"), _bloom_bitmask().alias("mask")
    )
    might_contain = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return lookup_join(probes, bloom.drop("blocks"), ["block"]).select(
        "delivery_id", might_contain.alias("maybe_deleted")
    )


def _block(num_blocks: Column) -> Column:
    return pmod(xxhash64("receipt_handle"), num_blocks)


def _bloom_bitmask() -> Column:
    digest = xxhash64(lit("bits"), "receipt_handle")
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_HANDLE)
    ]
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
