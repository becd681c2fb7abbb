"""Approximate queries backed by compact sketches of the queue traffic."""

from pyspark.sql import DataFrame, SparkSession

from queuetide.operators import deletes, quantiles, sketches
from queuetide.operators.counting import explode_words
from queuetide.session import new_work_dir_path
from queuetide.sinks.batch_tables import write_snapshot
from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_deliveries, read_table
from queuetide.streaming.counts import HeavyWordsJob


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts and their rollups from one stored HyperLogLog sketch per queue and hour.

    A null queue or hour marks a total across that dimension. The standard error is about 1.2%.
    Columns: queue_name, hour_start, distinct_words.
    """
    hourly_sketches = sketches.build_hll_sketches(read_deliveries(spark, data_dir))
    return sketches.estimate_distinct_words(
        write_snapshot(hourly_sketches, new_work_dir_path(spark, "distinct-words"))
    )


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the stream's most frequent words (heavy hitters) in bounded memory, regardless of vocabulary size.

    Every word with at least 0.5% of ``total`` is reported, and none below 0.45%. Estimates undercount by less than
    0.05% of ``total``.
    Columns: word, estimate, total.
    """
    return (
        HeavyWordsJob(
            StoredQueues(spark, data_dir), new_work_dir_path(spark, "heavy-words")
        )
        .drain()
        .result()
    )


def approx_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each word's frequency from a stored, fixed-size Count-Min sketch.

    Estimates never undercount, and for 99.9% of words they overcount by at most 0.01% of ``total``.
    Columns: word, estimate, total.
    """
    deliveries = read_deliveries(spark, data_dir)
    sketch = write_snapshot(
        sketches.build_count_min_sketch(deliveries),
        new_work_dir_path(spark, "word-frequencies"),
    )
    return sketches.estimate_frequencies(
        sketch, explode_words(deliveries).select("word").distinct()
    )


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-queue quantiles of the wait time between sending a message and each of its deliveries.

    Rows without a valid send timestamp are excluded. The rank error is at most 0.05%.
    Columns: queue_name, n, p50_ms, p95_ms, p99_ms.
    """
    return quantiles.estimate_wait_quantiles(read_deliveries(spark, data_dir))


def approx_deleted_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe a stored Bloom filter of deleted receipt handles to find deliveries that still need to be deleted.

    There are no false negatives, and the false positive rate is well under 1%.
    Columns: delivery_id, maybe_deleted.
    """
    deleted = deletes.successful_deletes(read_table(spark, data_dir, "delete_requests"))
    bloom_filter = write_snapshot(
        sketches.build_bloom_filter(deleted),
        new_work_dir_path(spark, "deleted-handles"),
    )
    return sketches.probe_bloom_filter(read_deliveries(spark, data_dir), bloom_filter)
