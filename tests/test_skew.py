"""Tests for data skew helpers and physical plans: correct results, balanced partitions and minimal scans."""

import re
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, spark_partition_id, when

from queuetide.operators import envelopes, skew
from queuetide.operators.counting import count_words
from queuetide.operators.quantiles import exact_percentiles
from queuetide.plans import deletes, messages, words
from queuetide.sources.tables import read_deliveries, read_table
from tests.support import assert_rows, frame, collect_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("fold", "step"), [(F.sum, int.__add__), (F.min, min), (F.max, max)]
)
def test_running_aggregate_carries_across_blocks(spark, fold, step):
    rng, rows, expected = Random(5), [], []
    for key in "ab":
        positions = sorted(
            rng.sample(range(-3 << skew.BLOCK_BITS, 3 << skew.BLOCK_BITS), 50)
        )
        values = [rng.randrange(-99, 99) for _ in positions]
        rows += [(key, *pair) for pair in zip(positions, values)]
        expected += [
            (key, *pair) for pair in zip(positions, [None, *accumulate(values, step)])
        ]
    df = frame(spark, "key string, position bigint, value bigint", rows)
    result_df = skew.with_exclusive_running_agg(
        df, ["key"], col("position"), "before", fold, col("value")
    )
    assert_rows(result_df.drop("value"), expected)


def test_exact_percentiles_do_not_interpolate(spark):
    values = [-(1 << 40), *range(1, 97), 96, 1 << 30, 1 << 50, None]
    df = frame(
        spark,
        "key string, value bigint",
        [("a", value) for value in values] + [("b", 7)],
    )
    result_df = exact_percentiles(
        df, ["key"], "value", {"p1": 1, "p50": 50, "p98": 98, "p99": 99, "p100": 100}
    )
    assert_rows(
        result_df,
        [("a", 100, -(1 << 40), 49, 96, 1 << 30, 1 << 50), ("b", 1, 7, 7, 7, 7, 7)],
    )


def test_lookup_join_splits_skewed_partition(spark):
    # Scale the size thresholds down to the test data so that Spark plans as it would for a large table.
    scaled_spark = spark.newSession()
    scaled_spark.conf.set("spark.sql.shuffle.partitions", "32")
    scaled_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scaled_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scaled_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    scaled_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    text = sha2(col("id").cast("string"), 512)
    df = scaled_spark.range(30_000, numPartitions=8).select(
        skewed_key.alias("key"), text.alias("text")
    )
    joined_df = skew.lookup_join(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        row[1]
        for row in collect_rows(
            joined_df.groupBy("task").agg(count("count"), F.max("text"))
        )
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


@pytest.mark.parametrize(
    ("max_broadcast", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_prefilter_broadcasts_keys_only_within_limit(spark, max_broadcast, join):
    no_auto_broadcast_spark = spark.newSession()
    no_auto_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = frame(no_auto_broadcast_spark, "n int, key string", enumerate("abac"))
    filtered_df = skew.prefilter_by_keys(
        df,
        frame(no_auto_broadcast_spark, "key string", [("a",), ("a",), ("z",)]),
        max_broadcast,
    )
    assert join in get_executed_plan(filtered_df)
    assert_rows(filtered_df, [(0, "a"), (2, "a")])


def test_word_count_partially_aggregates_before_single_shuffle(spark, sample_dir):
    post_shuffle, pre_shuffle = get_executed_plan(
        count_words(read_deliveries(spark, sample_dir))
    ).split("Exchange")
    assert (
        "partial_count" in pre_shuffle
        and "ReadSchema: struct<body:string>" in pre_shuffle
    )
    assert "Python" not in post_shuffle + pre_shuffle


def test_top_words_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(words.batch_top_words(spark, sample_dir)),
    )


def test_envelope_validation_parses_once_and_decoding_avoids_shuffle(spark, sample_dir):
    decoded_df = envelopes.messages(read_table(spark, sample_dir, "envelopes"))
    assert (
        get_executed_plan(
            decoded_df.select("envelope_id", "attribute_count", "custom_count")
        ).count("parseJson")
        == 1
    )
    assert "Exchange" not in get_executed_plan(decoded_df)


@pytest.mark.parametrize(
    "query",
    [deletes.pending_messages, deletes.delete_audit, messages.redelivery_histogram],
)
def test_receipt_handle_reports_prune_body_column(spark, sample_dir, query):
    assert "body#" not in get_executed_plan(query(spark, sample_dir))


def test_failed_delete_filter_is_pushed_down(spark, sample_dir):
    assert "PushedFilters: [IsNull(error_code)" in get_executed_plan(
        deletes.poll_delete_gaps(spark, sample_dir)
    )
