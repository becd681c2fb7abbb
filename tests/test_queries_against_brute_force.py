"""Compare exact queries that cannot be expressed in SQL with plain Python reference implementations."""

import json
from collections import Counter
from datetime import datetime

import pytest

from queuetide.operators import socket_lines
from queuetide.plans import consuming, publishing, sql, text_sources
from queuetide.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_rows,
    load_rows,
    parametrize_datasets,
    collect_rows,
    run_sql,
    write_tables,
)


@parametrize_datasets
def test_socket_lines(spark, data_dirs, data):
    data_dir = data_dirs[data]
    expected = brute_force.socket_lines(load_rows(data_dir, "socket_chunks"))
    assert_rows(text_sources.socket_line_scan(spark, data_dir), expected)


@pytest.mark.alone
@pytest.mark.parametrize("block_bits", [0, 2])
def test_socket_lines_are_independent_of_block_boundaries(
    spark, tangled_dir, monkeypatch, block_bits
):
    monkeypatch.setattr(socket_lines, "BLOCK_BITS", block_bits)
    lines = socket_lines.assign_line_numbers(
        socket_lines.assemble_lines(read_table(spark, tangled_dir, "socket_chunks"))
    )
    assert_rows(
        lines, brute_force.socket_lines(load_rows(tangled_dir, "socket_chunks"))
    )


@parametrize_datasets
def test_socket_word_counts(spark, data_dirs, data):
    data_dir = data_dirs[data]
    counts = Counter(
        (brute_force.floor_time(received_at, 5), word)
        for _, _, received_at, line in brute_force.socket_lines(
            load_rows(data_dir, "socket_chunks")
        )
        for word in brute_force.words(line)
    )
    assert_rows(
        text_sources.socket_word_count(spark, data_dir),
        [(*key, n) for key, n in counts.items()],
    )


@parametrize_datasets
def test_all_sources_word_counts(spark, data_dirs, data):
    data_dir = data_dirs[data]
    source_counts = [
        brute_force.word_counts(
            row["body"] for row in load_rows(data_dir, "queue_messages")
        ),
        brute_force.word_counts(
            run_sql(f"FROM {sql.VALID_ENVELOPES}", data_dir)["body"].to_pylist()
        ),
        brute_force.word_counts(
            row[-1]
            for row in brute_force.socket_lines(load_rows(data_dir, "socket_chunks"))
        ),
    ]
    expected = [
        (word, *(counts[word] for counts in source_counts))
        for word in set().union(*source_counts)
    ]
    assert_rows(text_sources.all_sources_word_count(spark, data_dir), expected)


@parametrize_datasets
def test_published_messages(spark, data_dirs, data):
    data_dir = data_dirs[data]
    messages = brute_force.published(
        load_rows(data_dir, "object_events"), load_rows(data_dir, "queues")
    )
    expected = [
        (message["invocation_id"], message["queue_url"], message["body"])
        for message in messages
    ]
    assert_rows(publishing.event_publish_job(spark, data_dir), expected)


@parametrize_datasets
def test_published_message_word_counts(spark, data_dirs, data):
    data_dir = data_dirs[data]
    messages = brute_force.published(
        load_rows(data_dir, "object_events"), load_rows(data_dir, "queues")
    )
    assert_rows(
        publishing.event_to_word_count_job(spark, data_dir),
        brute_force.published_word_counts(messages),
    )


@parametrize_datasets
def test_micro_batch_counts_sum_to_totals(spark, data_dirs, data):
    data_dir = data_dirs[data]
    counts = brute_force.word_counts(
        row["body"] for row in load_rows(data_dir, "queue_messages")
    )
    result = collect_rows(consuming.trigger_word_count(spark, data_dir))
    assert [(word, n) for word, n, _, _ in result] == sorted(counts.items())
    assert all(
        max_count + num_batches - 1 <= n <= max_count * num_batches
        for _, n, num_batches, max_count in result
    )


@parametrize_datasets
def test_each_run_attempts_only_unsent_messages(spark, data_dirs, data):
    events = {
        event["invocation_id"]: event
        for event in load_rows(data_dirs[data], "object_events")
    }.values()
    known_queues = {
        queue["queue_name"] for queue in load_rows(data_dirs[data], "queues")
    }
    expected = []
    for message in brute_force.published(
        events, [event | {"queue_url": None} for event in events]
    ):
        errors = ["MessageTooLong"] * (len(message["body"].encode()) > 1024) + [None]
        for run_no, error in enumerate(
            errors if message["queue_name"] in known_queues else ["QueueNotFound"] * 3,
            1,
        ):
            expected.append(
                (
                    message["invocation_id"],
                    run_no,
                    message["queue_name"],
                    error is None,
                    error,
                )
            )
    ledger = publishing.send_outcome_ledger(spark, data_dirs[data])
    assert_rows(
        ledger.withColumn("message_id", ledger["message_id"].isNotNull()), expected
    )


@parametrize_datasets
def test_deduplication_keeps_first_deliveries_within_one_batch(spark, data_dirs, data):
    data_dir = data_dirs[data]
    first_deliveries_sql = f"SELECT queue_name, message_id, delivery_id, received_at, body FROM {sql.FIRST_DELIVERIES}"
    assert_rows(
        consuming.dedup_messages(spark, data_dir),
        collect_rows(run_sql(first_deliveries_sql, data_dir)),
    )


def test_published_table_rows_round_trip_through_json(spark, sample_dir):
    expected = [
        json.dumps(
            {**event, "ts": event["ts"].isoformat(timespec="milliseconds") + "Z"}
        )
        for event in load_rows(sample_dir, "events")
    ]
    result = collect_rows(publishing.table_rows_publish(spark, sample_dir))
    assert sorted(json.dumps(json.loads(body)) for _, body in result) == sorted(
        expected
    )


def test_edge_case_rows_are_published_with_all_fields(spark, tmp_path):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    populated_row = {
        "event_id": 1,
        "ts": before_epoch,
        "value": float("nan"),
        "props": '{"k": 1}',
    }
    sparse_row = {"event_id": 2, "value": float("-inf")}
    populated_body = (
        '{"event_id":1,"ts":"1969-12-31T23:59:59.999Z","user_id":null,"event_type":null,"value":null,'
        '"props":"{\\"k\\": 1}"}'
    )
    sparse_body = '{"event_id":2,"ts":null,"user_id":null,"event_type":null,"value":null,"props":null}'
    result = publishing.table_rows_publish(
        spark, write_tables(tmp_path, events=[populated_row, sparse_row, sparse_row])
    )
    assert_rows(result, [(1, populated_body), (2, sparse_body), (2, sparse_body)])
