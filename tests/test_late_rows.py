"""Tests that late-arriving rows correct the output of earlier micro-batches."""

from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_table, stream_table
from queuetide.streaming.lines import SocketLineJob
from queuetide.streaming.matching import DeleteMatchJob, MessageStateJob
from queuetide.streaming.monitors import SenderSessionsJob, SpikeAlertJob
from tests.support import assert_rows, at, delivery, write_tables


def delete(request_id, offset_s):
    return {
        "request_id": request_id,
        "queue_url": "u",
        "receipt_handle": f"h{request_id}",
        "requested_at": at(offset_s),
    }


def test_late_delivery_merges_two_sessions(spark, tmp_path):
    def append_and_drain(*arrivals):
        rows = [
            delivery(
                0,
                message_id=message_id,
                received_at=at(s),
                attributes={"SenderId": "s"},
            )
            for message_id, s in arrivals
        ]
        source = StoredQueues(
            spark, write_tables(tmp_path / "data", queue_messages=rows)
        )
        return (
            SenderSessionsJob(source, str(tmp_path / "job"))
            .drain()
            .result()
            .drop("queue_name", "sender_id")
        )

    unmerged_session = (at(180.000001), at(180.000001), 1, 1)
    initial_sessions = append_and_drain(("m1", 0), ("m1", 120), ("m2", 180.000001))
    assert_rows(
        initial_sessions,
        [(at(0), at(0), 1, 1), (at(120), at(120), 1, 1), unmerged_session],
    )
    assert_rows(
        append_and_drain(("m2", 60)), [(at(0), at(120), 3, 2), unmerged_session]
    )


def test_late_chunk_between_cr_and_lf_splits_line_terminator(spark, tmp_path):
    def append_and_drain(payloads):
        rows = [
            {
                "connection_id": 1,
                "chunk_no": n,
                "received_at": at(n),
                "payload": payloads[n],
            }
            for n in payloads
        ]
        chunks = stream_table(
            spark, write_tables(tmp_path / "data", socket_chunks=rows), "socket_chunks"
        )
        return (
            SocketLineJob(chunks, str(tmp_path / "job"))
            .drain()
            .result()
            .select("line_no", "line")
        )

    assert_rows(
        append_and_drain({0: b"a\r", 1: b"\n\nb\r", 3: b"\nd"}),
        enumerate(["a", "", "b", "d"]),
    )
    assert_rows(
        append_and_drain({1: b"\n\nb\r", 2: b"c", 3: b"\nd"}),
        enumerate(["a", "", "b", "c", "d"]),
    )


def test_late_deliveries_retract_spike_alert(spark, tmp_path):
    def append_and_drain(count, seconds):
        rows = [
            delivery(delivery_id, received_at=at(seconds))
            for delivery_id in range(count)
        ]
        source = StoredQueues(
            spark, write_tables(tmp_path / "data", queue_messages=rows)
        )
        return SpikeAlertJob(source, str(tmp_path / "job")).drain().result()

    assert_rows(append_and_drain(10, seconds=600), [("jobs", at(600), 10, 0)])
    assert_rows(append_and_drain(20, seconds=0), [("jobs", at(0), 20, 0)])


def test_delete_matches_delivery_regardless_of_arrival_order(spark, tmp_path):
    def append_and_drain(deliveries, deletes):
        data_dir = write_tables(
            tmp_path / "data",
            queue_messages=deliveries,
            delete_requests=deletes,
            queues=[],
        )
        requests = stream_table(spark, data_dir, "delete_requests")
        queues = read_table(spark, data_dir, "queues")
        job = DeleteMatchJob(
            StoredQueues(spark, data_dir), str(tmp_path / "job"), requests, queues
        )
        return (
            job.drain().result().select("delivery_id", "deleted_at", "unacknowledged")
        )

    assert_rows(
        append_and_drain([delivery(1), delivery(2)], [delete(3, 0)]),
        [(1, None, True), (2, None, True)],
    )
    expected = [(1, at(30), False), (2, None, True), (3, at(0), False)]
    assert_rows(
        append_and_drain([delivery(3)], [delete(1, 30), delete(2, 30.000001)]), expected
    )


def test_receipt_handle_state_never_expires_and_supports_handle_reuse(spark, tmp_path):
    def append_and_drain(deliveries, deletes):
        data_dir = write_tables(
            tmp_path / "data", queue_messages=deliveries, delete_requests=deletes
        )
        requests = stream_table(spark, data_dir, "delete_requests")
        job = MessageStateJob(
            StoredQueues(spark, data_dir), str(tmp_path / "job"), requests
        )
        return job.drain().result().select("message_id", "deliveries", "deleted_at")

    year_s = 365 * 86_400
    append_and_drain([delivery(1), delivery(3)], [delete(2, 0)])
    append_and_drain(
        [
            delivery(1),
            delivery(2, received_at=at(year_s)),
            delivery(4, receipt_handle="h3"),
        ],
        [delete(1, year_s)],
    )
    expected = [
        ("m1", 1, at(year_s)),
        ("m2", 1, at(0)),
        ("m3", 1, at(5)),
        ("m4", 1, at(5)),
    ]
    assert_rows(append_and_drain([delivery(3)], [delete(3, 5)]), expected)
