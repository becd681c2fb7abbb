"""Test reports against hand-computed results on small inputs, covering both sides of every boundary."""

from queuetide.plans import deletes, messages, publishing, text_sources, traffic
from tests.support import assert_rows, at, delivery, write_tables

MICROSECOND = 0.000001
QUEUES = [{"queue_name": "jobs", "queue_url": "u", "visibility_timeout_s": 30}]


def make_delete_request(request_id, handle, seconds, **overrides):
    return {
        "request_id": request_id,
        "queue_url": "u",
        "receipt_handle": handle,
        "requested_at": at(seconds),
    } | overrides


def attempt(
    invocation_id, seconds, message_id=None, error_code=None, queue_name="jobs"
):
    outcome = {"message_id": message_id, "error_code": error_code}
    return {
        "invocation_id": invocation_id,
        "queue_name": queue_name,
        "attempted_at": at(seconds),
        **outcome,
    }


def test_delete_audit(spark, tmp_path):
    deliveries = [
        delivery(1),
        delivery(1) | {"delivery_id": 9, "received_at": at(1)},
        delivery(2),
        delivery(3, message_id="m2", received_at=at(10)),
        delivery(4, queue_name="unlisted"),
        delivery(5, message_id="m1"),
    ]
    cases = [
        (make_delete_request(0, None, 0, error_code="Denied"), None, "no_handle"),
        (make_delete_request(1, "H1", 0), None, "unknown_handle"),
        (
            make_delete_request(2, "h1", 0, queue_url="other", error_code="Denied"),
            1,
            "wrong_queue",
        ),
        (make_delete_request(3, "h2", 99, error_code="Denied"), 2, "failed"),
        (make_delete_request(4, "h2", 10 - MICROSECOND), 2, "ok"),
        (make_delete_request(5, "h2", 10), 2, "stale"),
        (make_delete_request(6, "h2", 99), 2, "stale"),
        (make_delete_request(7, "h1", 30), 1, "ok"),
        (make_delete_request(8, "h1", 30 + MICROSECOND), 1, "late"),
        (make_delete_request(9, "h4", 9999, queue_url="other"), 4, "ok"),
    ]
    requests = [request for request, _, _ in cases] * 2
    data_dir = write_tables(
        tmp_path, queue_messages=deliveries, delete_requests=requests, queues=QUEUES
    )
    assert_rows(
        deletes.delete_audit(spark, data_dir),
        [(request["request_id"], *expected) for request, *expected in cases],
    )


def test_in_flight_peak(spark, tmp_path):
    # In flight: 1 from 0 to 30, 2 from 30 to 60, 3 from 35 to 40, 4 from 40 to 70. Delivery 5 has zero duration.
    start_times = {1: 0, 2: 30, 3: 35, 4: 40, 5: 36}
    deliveries = [
        delivery(delivery_id, received_at=at(second))
        for delivery_id, second in start_times.items()
    ]
    deliveries += [delivery(3, received_at=at(37)), delivery(6, queue_name="unlisted")]
    requests = [
        make_delete_request(1, "h3", 40),
        make_delete_request(2, "h3", 50),
        make_delete_request(3, "h5", 36),
        make_delete_request(4, "h2", 31, error_code="No"),
    ]
    data_dir = write_tables(
        tmp_path, queue_messages=deliveries, delete_requests=requests, queues=QUEUES
    )
    assert_rows(traffic.in_flight_peak(spark, data_dir), [("jobs", 4, 2, at(35))])


def test_receiver_outages(spark, tmp_path):
    def make_delivery(delivery_id, received_s, sent_s):
        sent_timestamp = str(round(at(sent_s).timestamp() * 1000))
        return delivery(
            delivery_id,
            received_at=at(received_s),
            attributes={"SentTimestamp": sent_timestamp},
        )

    deliveries = [
        make_delivery(1, 0, -500),
        make_delivery(2, 60, 30),
        delivery(
            3, received_at=at(120 + MICROSECOND), attributes={"SentTimestamp": "soon"}
        ),
        make_delivery(4, 121, 200),
        *[make_delivery(5, 300, 121.001)] * 2,
        make_delivery(6, 300, 121),
        make_delivery(7, 300, 300),
    ]
    result_df = traffic.receiver_outages(
        spark, write_tables(tmp_path, queue_messages=deliveries)
    )
    assert_rows(
        result_df,
        [
            ("jobs", at(60), at(120 + MICROSECOND), 0, None),
            ("jobs", at(121), at(300), 2, at(121.001)),
        ],
    )


def test_forward_chain_roots(spark, tmp_path):
    parent_links = [("a", None), ("b", "a"), ("c", "b"), ("c", "z"), ("d", "gone")]
    parent_links += [("e", "e"), ("f", "g"), ("g", "f"), ("h", "g")]
    deliveries = [
        delivery(
            delivery_id,
            message_id=message_id,
            message_attributes={"ForwardedFrom": {"string_value": parent_id}},
        )
        for delivery_id, (message_id, parent_id) in enumerate(parent_links)
    ]
    resolved_rows = [
        ("a", "a", 0, True),
        ("b", "a", 1, True),
        ("c", "a", 2, True),
        ("d", "gone", 1, False),
    ]
    result_df = messages.forward_chain_roots(
        spark, write_tables(tmp_path, queue_messages=deliveries)
    )
    assert_rows(
        result_df,
        resolved_rows + [(message_id, None, None, None) for message_id in "efgh"],
    )


def test_publish_funnel(spark, tmp_path):
    attempts = [
        attempt(1, 0, "m1", "Throttled"),
        attempt(2, 0),
        attempt(3, 0, "m3"),
        *[attempt(4, 0, "m4")] * 2,
        attempt(5, 0, "m5"),
        attempt(5, 1, "m6"),
        attempt(6, 0, error_code="Denied", queue_name="Jobs"),
    ]
    deliveries = [
        delivery(1),
        delivery(3, queue_name="Jobs"),
        delivery(4),
        delivery(6),
        delivery(7, message_id="m6"),
    ]
    requests = [
        make_delete_request(1, "h1", 0),
        make_delete_request(2, "h4", 0, error_code="Denied"),
        make_delete_request(3, "h7", 0),
    ]
    data_dir = write_tables(
        tmp_path,
        send_results=attempts,
        queue_messages=deliveries,
        delete_requests=requests,
    )
    assert_rows(
        publishing.publish_funnel(spark, data_dir),
        [("jobs", 5, 3, 2, 1, 1), ("Jobs", 1, 0, 0, 0, 0)],
    )


def test_send_failures(spark, tmp_path):
    attempts = [
        *[attempt(1, 0, error_code="Throttled")] * 2,
        attempt(1, 5, error_code="Throttled"),
        attempt(1, 6, "m1", queue_name="other"),
        attempt(2, 9, "m2", "Throttled"),
        attempt(3, 7),
    ]
    result_df = publishing.send_failures(
        spark, write_tables(tmp_path, send_results=attempts)
    )
    assert_rows(
        result_df,
        [
            ("jobs", "Throttled", 3, 2, 1, at(0), at(9)),
            ("jobs", None, 1, 1, 1, at(7), at(7)),
        ],
    )


def test_poll_utilization(spark, tmp_path):
    polls = {1: (0, 10), 2: (1, 9), 3: (3600 - MICROSECOND, 2), 4: (3600, 1)}
    deliveries = [
        delivery(100 * poll_id + position, poll_id=poll_id, received_at=at(second))
        for poll_id, (second, size) in polls.items()
        for position in [0, *range(size)]
    ]
    result_df = traffic.poll_fill(
        spark, write_tables(tmp_path, queue_messages=deliveries)
    )
    assert_rows(
        result_df, [("jobs", at(0), 3, 0, 1, 7.0), ("jobs", at(3600), 1, 1, 0, 1.0)]
    )


def test_visibility_timeout_advice(spark, tmp_path):
    # 100 processing times: 50 of 1 s, 48 of 2 s, then 30 s and 500 s. Two more deliveries have no valid time.
    processing_times = [1] * 50 + [2] * 48 + [30, 500, -1]
    deliveries = [*map(delivery, range(102)), delivery(200, queue_name="slow")]
    requests = [
        make_delete_request(request_id, f"h{request_id}", second)
        for request_id, second in enumerate(processing_times)
    ]
    requests += [
        make_delete_request(200, "h200", 30.001),
        make_delete_request(201, "h200", 90),
    ]
    queues = [*QUEUES, QUEUES[0] | {"queue_name": "slow"}]
    data_dir = write_tables(
        tmp_path, queue_messages=deliveries, delete_requests=requests, queues=queues
    )
    expected = [
        ("jobs", 100, 1000, 30_000, 500_000, 30, False, 60),
        ("slow", 1, 30_001, 30_001, 30_001, 30, True, 61),
    ]
    assert_rows(deletes.visibility_timeout_advice(spark, data_dir), expected)


def test_socket_reconnects(spark, tmp_path):
    # Connections are open from 0 to 10, from 2 to 4, from 10 to 11, at 14 and at 15. The second and fourth end mid-line.
    connections = [
        [(0, b"a"), (10, b"\r")],
        [(2, b"b\n"), (4, b"c")],
        [(10, b"d\n"), (11, b"")],
        [(14, b"e")],
        [(15, b"")],
    ]
    peer = {"host_name": "h", "port_no": 1}
    chunks = [
        peer
        | {
            "connection_id": connection_id,
            "chunk_no": chunk_no,
            "received_at": at(second),
            "payload": payload,
        }
        for connection_id, reads in enumerate(connections)
        for chunk_no, (second, payload) in enumerate(reads)
    ]
    result_df = text_sources.socket_reconnects(
        spark, write_tables(tmp_path, socket_chunks=chunks * 2)
    )
    assert_rows(result_df, [("h", 1, 5, 8, 2, 4_000_000, 3_000_000)])


def test_socket_peer_outages(spark, tmp_path):
    # Port 1 is down from 0 to 4, from 20 to 30 and from 30 to 41. Port 2 never accepts, and port 3 stays connected.
    attempts_by_port = {
        1: [
            (0, 1, "refused"),
            (4, 10, "read_error"),
            (10, 20, "stopped"),
            (30, 25, None),
            (40, 41, "refused"),
        ],
        2: [(0, 1, "refused"), (2, 3, "refused")],
        3: [(0, None, None), (5, 6, "refused")],
    }
    attempts = [
        {"connection_id": 10 * port + attempt_index, "host_name": "h", "port_no": port}
        | {
            "opened_at": at(opened_s),
            "closed_at": closed_s and at(closed_s),
            "close_reason": reason,
        }
        for port, port_attempts in attempts_by_port.items()
        for attempt_index, (opened_s, closed_s, reason) in enumerate(port_attempts)
    ]
    result_df = text_sources.socket_peer_outages(
        spark, write_tables(tmp_path, socket_connections=attempts * 2)
    )
    expected = [
        (1, 5, 2, 1, 3, 25_000_000, 11_000_000),
        (2, 2, 2, 0, 1, 3_000_000, 3_000_000),
        (3, 2, 1, 0, 0, 0, 0),
    ]
    assert_rows(result_df.drop("host_name"), expected)
