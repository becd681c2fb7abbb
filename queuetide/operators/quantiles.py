"""Exact and approximate percentiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    unix_millis,
    when,
)

from queuetide.functions import attributes
from queuetide.operators.skew import BLOCK_BITS, lookup_join, with_exclusive_running_agg

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Compute each group's row count ``n`` and one exact nearest-rank percentile column per entry in ``percents``.

    ``value`` must be an integer column; rows with a null value or key are excluded. Spark's exact percentile holds a
    whole group in one task's memory, so this ranks a histogram with a distributed running total instead. A task sorts
    at most ``2 ** block_bits`` values of a group at once.
    """
    histogram = rows.groupBy(*keys, value).agg(count("*").alias("here"))
    for name in (*keys, value):
        histogram = histogram.filter(col(name).isNotNull())
    group_sizes = histogram.groupBy(*keys).agg(F.sum("here").alias("n"))
    ranked = with_exclusive_running_agg(
        histogram, keys, col(value), "below", F.sum, col("here"), block_bits
    )
    cumulative_count = col("here") + coalesce("below", lit(0))
    percentile_exprs = [
        F.min(when(cumulative_count * 100 >= col("n") * percent, col(value))).alias(
            name
        )
        for name, percent in percents.items()
    ]
    return (
        lookup_join(ranked, group_sizes, keys)
        .groupBy(*keys, "n")
        .agg(*percentile_exprs)
    )


def estimate_wait_quantiles(deliveries: DataFrame) -> DataFrame:
    """Compute approximate wait time percentiles per queue, in milliseconds from send to each delivery."""
    wait_ms = unix_millis("received_at") - unix_millis(
        attributes.sent_at(col("attributes"))
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx("wait_ms", list(quantiles.values()), RANK_ACCURACY)
    return (
        deliveries.select("queue_name", wait_ms.alias("wait_ms"))
        .groupBy("queue_name")
        .agg(
            count("wait_ms").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .filter(col("n") > 0)
    )
