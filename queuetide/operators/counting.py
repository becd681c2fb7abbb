"""The counting flow: split bodies into words, place rows in time, count per key.

Counts are plain aggregations, so each task combines its own rows before the shuffle and a dominant word or body
costs one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, window

from queuetide.functions import times
from queuetide.functions.text import words


def explode_words(rows: DataFrame) -> DataFrame:
    """One row per ``word`` of ``body``, with the other columns kept."""
    return rows.withColumn("word", explode(words(col("body")))).drop("body")


def count_words(rows: DataFrame, *keys: str) -> DataFrame:
    """The occurrences ``n`` of each word within the given keys."""
    return explode_words(rows).groupBy(*keys, "word").agg(count("*").alias("n"))


def count_bodies(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows ``n`` of each whole body within the given keys. Null bodies are counted together."""
    return rows.groupBy(*keys, "body").agg(count("*").alias("n"))


def with_batch_start(rows: DataFrame) -> DataFrame:
    """Add ``batch_start``: the 5-second batch in which the row was received."""
    return rows.withColumn(
        "batch_start", times.floor_time(col("received_at"), times.BATCH_SECONDS)
    )


def explode_sliding_windows(
    rows: DataFrame,
    length_s: int = times.WINDOW_SECONDS,
    slide_s: int = times.SLIDE_SECONDS,
) -> DataFrame:
    """Repeat each row for every window that holds its ``received_at``, adding ``window_start``."""
    windowed = rows.withColumn(
        "window", window("received_at", f"{length_s} seconds", f"{slide_s} seconds")
    )
    return windowed.withColumn("window_start", col("window.start")).drop("window")
