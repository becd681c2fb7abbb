"""Reports on the words, bodies and lines of stored traffic."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    struct,
    unix_seconds,
    when,
)

from queuetide.functions import times
from queuetide.functions.text import lines, words
from queuetide.operators.counting import count_words, explode_words, with_batch_start
from queuetide.operators.messages import get_first_deliveries
from queuetide.operators.skew import lookup_join, top_k_per_group

DEFAULT_TOP_K = 10


def explode_words_with_position(deliveries: DataFrame) -> DataFrame:
    """Return one row per word of each delivery, with its zero-based position."""
    return deliveries.select(
        "delivery_id", posexplode(words(col("body"))).alias("word_no", "word")
    )


def word_totals(deliveries: DataFrame) -> DataFrame:
    """Count each word's occurrences and the deliveries containing it, with its first and last seen timestamps."""
    return (
        _explode_occurrences(deliveries, words(col("body")), "word", "received_at")
        .groupBy("word")
        .agg(
            count_if("occurs").alias("n"),
            count_if("held").alias("deliveries"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def compute_line_totals(documents: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct line of ``text`` and the documents containing it."""
    occurrences = _explode_occurrences(documents, lines(col("text")), "line")
    return occurrences.groupBy("line").agg(
        count_if("occurs").alias("n"), count_if("held").alias("docs")
    )


def compute_body_totals(deliveries: DataFrame) -> DataFrame:
    """Count the deliveries, distinct messages and queues for each distinct body."""
    return (
        deliveries.groupBy("body", "queue_name")
        .agg(count("*").alias("n"), count_distinct("message_id").alias("messages"))
        .groupBy("body")
        .agg(
            F.sum("n").alias("n"),
            F.sum("messages").alias("messages"),
            count("*").alias("queue_count"),
        )
    )


def top_words(deliveries: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` most frequent words, each with its share of all word occurrences."""
    counts = count_words(deliveries)
    sort_order = [desc("n"), asc("word")]
    # This unpartitioned window runs after the limit, so it sees at most k rows.
    rank = row_number().over(Window.orderBy(*sort_order))
    share = col("n") / counts.agg(F.sum("n")).scalar()
    return (
        counts.orderBy(*sort_order)
        .limit(k)
        .select(rank.alias("place"), "word", "n", share.alias("share"))
    )


def get_top_words_per_batch(deliveries: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` most frequent words per queue and 5-second batch."""
    batch_keys = ["queue_name", "batch_start"]
    counts = count_words(with_batch_start(deliveries), *batch_keys)
    return top_k_per_group(counts, batch_keys, [desc("n"), "word"], k).select(
        *batch_keys, "place", "word", "n"
    )


def find_trending_words(deliveries: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """For each minute, return the ``k`` words whose counts increased most from the previous clock minute."""
    minute = times.floor_time(col("received_at"), times.SECONDS_PER_MINUTE)
    counts = count_words(deliveries.withColumn("minute_start", minute), "minute_start")
    # Skew is bounded: even a very frequent word has only one row per minute here.
    previous_minute_window = (
        Window.partitionBy("word")
        .orderBy(unix_seconds("minute_start"))
        .rangeBetween(-times.SECONDS_PER_MINUTE, -times.SECONDS_PER_MINUTE)
    )
    with_previous = counts.withColumn(
        "previous_n", coalesce(F.sum("n").over(previous_minute_window), lit(0))
    )
    increase = col("n") - col("previous_n")
    trending = top_k_per_group(
        with_previous.filter(increase > 0),
        ["minute_start"],
        [increase.desc(), "word"],
        k,
    )
    return trending.select("minute_start", "place", "word", "n", "previous_n")


def count_bigrams(deliveries: DataFrame) -> DataFrame:
    """Count each bigram in the bodies and compute its share of all bigrams with the same first word."""
    body_words = col("words")
    bigram_counts = (
        deliveries.select(words(col("body")).alias("words"))
        .select(body_words, posexplode_outer(body_words).alias("place", "next_word"))
        .filter(col("place") > 0)
        .groupBy(body_words[col("place") - 1].alias("word"), "next_word")
        .agg(count("*").alias("n"))
        .filter(col("word").isNotNull())
    )
    first_word_totals = bigram_counts.groupBy("word").agg(F.sum("n").alias("followers"))
    share = col("n") / col("followers")
    return lookup_join(bigram_counts, first_word_totals, ["word"]).select(
        "word", "next_word", "n", share.alias("share")
    )


def word_rollup(deliveries: DataFrame) -> DataFrame:
    """Roll up word counts by hour and by day, both per queue and across all queues (null ``queue_name``)."""
    hour = times.floor_time(col("received_at"), times.SECONDS_PER_HOUR)
    hourly_counts = count_words(
        deliveries.withColumn("hour_start", hour), "queue_name", "hour_start"
    )
    periods = {
        "hour": col("hour_start"),
        "day": times.floor_time(col("hour_start"), times.SECONDS_PER_DAY),
    }
    grouping_sets = [
        struct(
            lit(grain).alias("grain"),
            start.alias("period_start"),
            queue.alias("queue_name"),
        )
        for grain, start in periods.items()
        for queue in (col("queue_name"), lit(None).cast("string"))
    ]
    return (
        hourly_counts.select(inline(array(*grouping_sets)), "word", "n")
        .groupBy("grain", "period_start", "queue_name", "word")
        .agg(F.sum("n").alias("n"))
    )


def compute_redelivery_overcount(deliveries: DataFrame) -> DataFrame:
    """Count words per queue over all deliveries and over first deliveries only, and compute the difference."""
    sources = {"n_all": deliveries, "n_once": get_first_deliveries(deliveries, "body")}
    return count_words_by_source(sources, "queue_name").withColumn(
        "excess", col("n_all") - col("n_once")
    )


def count_words_by_source(sources: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Count words across several sources in a single aggregation, with one count column per source."""
    tagged_dfs = [
        df.select(*keys, "body", lit(tag).alias("source"))
        for tag, df in enumerate(sources.values())
    ]
    count_exprs = [
        count_if(col("source") == tag).alias(name) for tag, name in enumerate(sources)
    ]
    return (
        explode_words(reduce(DataFrame.unionByName, tagged_dfs))
        .groupBy(*keys, "word")
        .agg(*count_exprs)
    )


def _explode_occurrences(
    df: DataFrame, items: Column, output_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode an array so that ``occurs`` is true once per element, and ``held`` once per distinct element of a row.

    This lets callers count the rows containing an item without shuffling row ids. The distinct elements are emitted
    first, followed by the full array only if it contains duplicates.
    """
    all_items = col("every")
    distinct_items = col("distinct")
    emitted_items = when(size(distinct_items) == size(all_items), all_items).otherwise(
        concat(distinct_items, all_items)
    )
    exploded = (
        df.select(*passthrough_cols, items.alias("every"))
        .withColumn("distinct", array_distinct(all_items))
        .withColumns(
            {
                "distinct_count": size(distinct_items),
                "has_repeats": size(distinct_items) < size(all_items),
            }
        )
        .select(
            *passthrough_cols,
            "distinct_count",
            "has_repeats",
            posexplode(emitted_items).alias("place", output_col)
        )
    )
    in_distinct_prefix = col("place") < col("distinct_count")
    return exploded.select(
        *passthrough_cols,
        output_col,
        in_distinct_prefix.alias("held"),
        (~in_distinct_prefix | ~col("has_repeats")).alias("occurs")
    )
