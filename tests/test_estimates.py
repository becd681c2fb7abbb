"""Tests that approximate queries stay within their documented error bounds."""

import math
import re
from collections import defaultdict
from pathlib import Path

import pytest

from queuetide.operators import deletes, sketches
from queuetide.plans import estimates
from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_deliveries, read_table
from queuetide.streaming.counts import HeavyWordsJob
from tests import brute_force
from tests.support import assert_rows, frame, load_rows, collect_rows

parametrize_traffic_datasets = pytest.mark.parametrize(
    "data", ["long_tail", "tangled", "empty"]
)


def exact_word_counts(data_dir):
    return brute_force.word_counts(
        row["body"] for row in load_rows(data_dir, "queue_messages")
    )


def assert_heavy_hitters(result, exact_counts):
    total = exact_counts.total()
    rows = collect_rows(result)
    assert {word for word, n in exact_counts.items() if n >= 0.005 * total} <= {
        word for word, _, _ in rows
    }
    for word, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[word] >= 0.0045 * total
        assert 0 <= exact_counts[word] - estimate <= 0.0005 * total


@parametrize_traffic_datasets
def test_approx_distinct_words_within_error_bounds(spark, data_dirs, data):
    words_by_group = defaultdict(set)
    for row in load_rows(data_dirs[data], "queue_messages"):
        hour = brute_force.floor_time(row["received_at"], 3600)
        for word in brute_force.words(row["body"]):
            for group_key in [
                (row["queue_name"], hour),
                (row["queue_name"], None),
                (None, hour),
                (None, None),
            ]:
                words_by_group[group_key].add(word)
    result = collect_rows(estimates.approx_distinct_words(spark, data_dirs[data]))
    assert len(result) == len(words_by_group) and {row[:2] for row in result} == set(
        words_by_group
    )
    for queue_name, hour, estimate in result:
        assert estimate == pytest.approx(
            len(words_by_group[queue_name, hour]), rel=0.05, abs=2
        )


@parametrize_traffic_datasets
def test_heavy_hitters_within_error_bounds(spark, data_dirs, data):
    assert_heavy_hitters(
        estimates.approx_heavy_words(spark, data_dirs[data]),
        exact_word_counts(data_dirs[data]),
    )


def test_merged_summary_retains_heavy_hitters_with_bounded_size(
    spark, data_dirs, tmp_path
):
    job = HeavyWordsJob(
        StoredQueues(spark, data_dirs["long_tail"], files_per_batch=1), str(tmp_path)
    )
    job.summary.fan_in = 2
    assert_heavy_hitters(
        job.drain().result(), exact_word_counts(data_dirs["long_tail"])
    )
    assert job.summary.read().count() <= sketches.HEAVY_HITTER_COUNTERS + 1


@parametrize_traffic_datasets
def test_approx_word_frequencies_within_error_bounds(spark, data_dirs, data):
    exact_counts = exact_word_counts(data_dirs[data])
    total = exact_counts.total()
    result = collect_rows(estimates.approx_word_frequencies(spark, data_dirs[data]))
    assert [word for word, _, _ in result] == sorted(exact_counts)
    assert all(
        exact_counts[word] <= estimate <= total == reported_total
        for word, estimate, reported_total in result
    )
    out_of_bounds = [
        word
        for word, estimate, _ in result
        if estimate - exact_counts[word] > math.ceil(total / 10_000)
    ]
    assert len(out_of_bounds) <= len(exact_counts) / 1000


def test_count_min_sketch_estimates_zero_for_unseen_word(spark, tangled_dir):
    sketch = sketches.build_count_min_sketch(read_deliveries(spark, tangled_dir))
    result = sketches.estimate_frequencies(
        sketch, frame(spark, "word string", [("unheard of",)])
    )
    assert_rows(result, [("unheard of", 0, exact_word_counts(tangled_dir).total())])


@parametrize_traffic_datasets
def test_approx_wait_quantiles_within_error_bounds(spark, data_dirs, data):
    waits_by_queue = defaultdict(list)
    for row in load_rows(data_dirs[data], "queue_messages"):
        sent_ms = (row["attributes"] or {}).get("SentTimestamp") or ""
        if re.fullmatch("[0-9]{1,13}", sent_ms):
            waits_by_queue[row["queue_name"]].append(
                brute_force.epoch_ms(row["received_at"]) - int(sent_ms)
            )
    result = collect_rows(estimates.approx_wait_quantiles(spark, data_dirs[data]))
    assert [row[:2] for row in result] == sorted(
        (queue_name, len(waits)) for queue_name, waits in waits_by_queue.items()
    )
    for queue_name, n, *quantiles in result:
        sorted_waits = sorted(waits_by_queue[queue_name])
        for per_mille, estimate in zip([500, 950, 990], quantiles, strict=True):
            low, high = (
                sorted_waits[math.ceil((per_mille + margin) * n / 1000) - 1]
                for margin in (-5, 5)
            )
            assert low <= estimate <= high


@parametrize_traffic_datasets
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, data_dirs, data
):
    requests = load_rows(data_dirs[data], "delete_requests")
    deleted_handles = {
        row["receipt_handle"] for row in requests if row["error_code"] is None
    }
    handles_by_id = {
        row["delivery_id"]: row["receipt_handle"]
        for row in load_rows(data_dirs[data], "queue_messages")
    }
    result = collect_rows(estimates.approx_deleted_filter(spark, data_dirs[data]))
    assert [delivery_id for delivery_id, _ in result] == sorted(handles_by_id)
    positives = {
        handles_by_id[delivery_id]
        for delivery_id, maybe_deleted in result
        if maybe_deleted is True
    }
    negatives = {
        handles_by_id[delivery_id]
        for delivery_id, maybe_deleted in result
        if maybe_deleted is False
    }
    assert (
        positives | negatives == set(handles_by_id.values())
        and not positives & negatives
    )
    assert not negatives & deleted_handles
    assert (
        len(positives - deleted_handles)
        <= 0.01 * len(set(handles_by_id.values()) - deleted_handles) + 5
    )


def test_bloom_filter_is_much_smaller_than_raw_handles(spark, sample_dir, tmp_path):
    def measure_parquet_size(df, name):
        df.coalesce(1).write.parquet(str(tmp_path / name))
        return sum(
            file.stat().st_size for file in Path(tmp_path, name).glob("*.parquet")
        )

    handles = (
        deletes.successful_deletes(read_table(spark, sample_dir, "delete_requests"))
        .select("receipt_handle")
        .distinct()
    )
    assert (
        measure_parquet_size(sketches.build_bloom_filter(handles), "filter")
        < measure_parquet_size(handles, "handles") / 5
    )
