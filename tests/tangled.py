"""Random low-cardinality tables in which ties, shared receipt handles, boundary values and duplicates are common.

All data is synthetic, including the deliberately invalid JSON, checksums and byte sequences.
"""

import hashlib
import json
from random import Random

from tests.support import at

QUEUE_NAMES = ["jobs", "jobs", "Jobs", "dead", "un/listed é", ""]
BODIES = [
    None,
    "",
    ":",
    ":::",
    "beat:alive",
    "beat:alive",
    ":x::y::",
    "a:a:a",
    " a :A",
    "é:e\u0301:😀:\uffff",
    "one\ntwo:\r\nthree\r",
    "no separator：here",
    'q"uote\\:\x1f',
    "temp:1.5:-2:hum:0.1234::7",
    "n:1234567890:5\n:999999999.999",
]
TIME_OFFSETS_S = [
    0,
    0.000001,
    2.999999,
    3,
    5,
    10,
    30,
    40,
    59.999999,
    60,
    120,
    180.000001,
    600,
    660,
    3599,
    3600,
    3661,
    7300,
]
PAYLOAD_BYTES = [
    b"\r",
    b"\n",
    b"\r\n",
    b"a",
    b"b:",
    b":",
    "é".encode(),
    "😀".encode(),
    b"\xff",
    b"\xe2\x82",
    b"\x85",
]

QUEUES = [
    ("jobs", "url/jobs", "north", 30, 3700, 2, "dead"),
    ("Jobs", "url/Jobs", "south", 10, 100_000, 1, None),
    ("dead", "url/dead", "north", 0, 0, None, None),
    ("idle", "url/idle", "south", 60, 60, 3, "dead"),
]
QUEUE_COLUMNS = "queue_name queue_url region_name visibility_timeout_s retention_s max_receive_count dead_letter_queue"


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, in no particular order."""
    rng = Random(seed)
    rows_by_table = {
        "queues": [dict(zip(QUEUE_COLUMNS.split(), queue)) for queue in QUEUES],
        "queue_messages": [_random_delivery(rng, i) for i in range(500)],
        "delete_requests": _with_duplicates(
            rng, [_random_delete_request(rng, i) for i in range(200)]
        ),
        "envelopes": [_random_envelope(rng, i) for i in range(250)],
        "object_events": _with_duplicates(
            rng, [_random_object_event(rng, i) for i in range(80)]
        ),
        "send_results": _with_duplicates(
            rng, [_random_send_result(rng) for _ in range(200)]
        ),
        "socket_chunks": _with_duplicates(
            rng, [chunk for i in range(12) for chunk in _chunks(rng, i)]
        ),
        "documents": [{"doc_id": i, "text": _random_text(rng)} for i in range(100)],
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table | {
        "socket_connections": _with_duplicates(
            rng, [_random_connection(rng, i) for i in range(60)]
        )
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _random_time(rng: Random):
    return at(rng.choice(TIME_OFFSETS_S))


def _random_message_id(rng: Random) -> str:
    return f"m{rng.choice([0, rng.randrange(20), rng.randrange(90)])}"


def _random_receipt_handle(rng: Random) -> str:
    return f"h{rng.choice([rng.randrange(3), rng.randrange(300), rng.randrange(300)])}"


def _random_checksum(rng: Random, body: str | None) -> str | None:
    valid_md5 = hashlib.md5((body or "").encode()).hexdigest()
    return rng.choice(
        [valid_md5, valid_md5, valid_md5, valid_md5.upper(), f"{valid_md5} ", None]
    )


def _sample_fields(rng: Random, fields: dict, fraction: float = 0.9) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < fraction}


def _random_notification(rng: Random) -> str:
    def make_record():
        s3_object = {
            "key": rng.choice(
                ["a+b", "a+b", "%C3%A9%2B", "50%", "%ff+", "%2541", "A+B", 7]
            ),
            "size": rng.choice([0, 5, 2**40, "5", 1.5, None]),
            "sequencer": rng.choice(
                ["0A", "a", "9", "0", "00FF", "1" + "0" * 30, "", "xyz", None]
            ),
        }
        fields = {
            "eventName": rng.choice(
                ["ObjectCreated:Put", "ObjectRemoved:Delete", "objectcreated:put", 1]
            ),
            "eventTime": rng.choice(
                [
                    "2025-03-11T21:00:00.123Z",
                    "2025-02-30T00:00:00.000Z",
                    "2025-03-11",
                    None,
                ]
            ),
            "s3": {
                "bucket": {"name": rng.choice(["b", "b", "B", None])},
                "object": _sample_fields(rng, s3_object),
            },
        }
        return rng.choice([_sample_fields(rng, fields)] * 6 + [None, "text", []])

    text = json.dumps(
        {"Records": [make_record() for _ in range(rng.randrange(5))]},
        indent=rng.choice([None, 1]),
    )
    return rng.choice(
        [text] * 6
        + [f" {text}\n", f"{text} x", f"{text}]", f"[{text}]", text[:-1], text.lower()]
    )


def _random_delivery(rng: Random, delivery_id: int) -> dict:
    body = _random_notification(rng) if rng.random() < 0.25 else rng.choice(BODIES)
    sent_ms = str(
        int(
            at(rng.choice([*TIME_OFFSETS_S, rng.randrange(-100, 7500)])).timestamp()
            * 1000
        )
    )
    attributes = {
        "SentTimestamp": rng.choice(
            [sent_ms] * 8 + ["soon", "-5", f"{sent_ms}\n", "1" * 14, "0", None]
        ),
        "SenderId": rng.choice(["s1", "s1", "S1", "", None]),
        "Sender": "x=y",
    }
    forwarded_attrs = {
        "ForwardedFrom": {
            "string_value": f"m{rng.randrange(100)}",
            "data_type": "String",
        }
    }
    null_attrs = {
        "Preview": {"string_value": None, "data_type": "Binary"},
        "ForwardedFrom": None,
    }
    return {
        "delivery_id": delivery_id,
        "queue_name": rng.choice(QUEUE_NAMES),
        "poll_id": rng.randrange(40),
        "poll_pos": rng.randrange(3),
        "received_at": _random_time(rng),
        "message_id": _random_message_id(rng),
        "receipt_handle": _random_receipt_handle(rng),
        "body": body,
        "md5_of_body": _random_checksum(rng, body),
        "attributes": rng.choice([_sample_fields(rng, attributes)] * 8 + [{}, None]),
        "message_attributes": rng.choice([forwarded_attrs, null_attrs, {}, {}, None]),
    }


def _random_delete_request(rng: Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "queue_url": rng.choice(["url/jobs", "url/jobs", "url/Jobs", "url/dead"]),
        "receipt_handle": rng.choice([_random_receipt_handle(rng)] * 9 + [None]),
        "requested_at": _random_time(rng),
        "error_code": rng.choice([None, None, None, "Throttled", ""]),
    }


def _random_envelope(rng: Random, envelope_id: int) -> dict:
    body = rng.choice(BODIES)
    custom_attrs = {
        "Priority": {"stringValue": " 1", "dataType": "Number"},
        "a.b": None,
        "Flat": "x",
        "Bare": {},
    }
    fields = {
        "messageId": rng.choice([_random_message_id(rng)] * 5 + [None, 7]),
        "receiptHandle": rng.choice([_random_receipt_handle(rng)] * 5 + [None, ""]),
        "body": rng.choice([body] * 12 + [12, True, [], {"a": 1}]),
        "attributes": rng.choice(
            [{"SenderId": "s1", "body": None}] * 8 + [{}, None, [], "{}"]
        ),
        "messageAttributes": rng.choice([_sample_fields(rng, custom_attrs, 0.5), None]),
        "md5OfBody": _random_checksum(rng, body),
    }
    fields = _sample_fields(rng, fields) | _sample_fields(
        rng, {"hops": 2, "Body": None}, 0.1
    )
    text = json.dumps(
        fields, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    edge_cases = [
        None,
        " \t",
        "null",
        f"[{text}]",
        text[:-1],
        text.replace('"', "'"),
        f"\n{text} tail",
        f"{text}}}",
    ]
    envelope = text if rng.random() < 0.8 else rng.choice(edge_cases)
    metadata = {"queue_name": rng.choice(QUEUE_NAMES), "received_at": _random_time(rng)}
    return {"envelope_id": envelope_id, **metadata, "envelope": envelope}


def _random_object_event(rng: Random, invocation_id: int) -> dict:
    edge_cases = [
        None,
        "",
        "null",
        " 7 ",
        '"a\\/b:\\u00e9"',
        "[1, [true, {}]]",
        "text",
        '{"b": 0.50, "a": {"b.c": null}}',
    ]
    text = _random_notification(rng) if rng.random() < 0.7 else rng.choice(edge_cases)
    metadata = {"queue_name": rng.choice(QUEUE_NAMES), "invoked_at": _random_time(rng)}
    return {"invocation_id": invocation_id, **metadata, "event_json": text}


def _random_send_result(rng: Random) -> dict:
    return {
        "invocation_id": rng.randrange(20, 100),
        "queue_name": rng.choice(QUEUE_NAMES),
        "attempted_at": _random_time(rng),
        "message_id": rng.choice([_random_message_id(rng)] * 3 + [None]),
        "error_code": rng.choice([None, None, None, "Throttled", "Denied"]),
    }


def _chunks(rng: Random, connection_id: int) -> list[dict]:
    data = b"".join(
        rng.choices(PAYLOAD_BYTES, k=[1, 60, 10, 60, 90][connection_id % 5])
    )
    is_lossy = connection_id % 3 == 0
    chunks, chunk_no = [], 0
    while data:
        size = rng.choice([0, 1, 1, 2, 3, 9])
        chunk_no += is_lossy and rng.random() < 0.2
        metadata = {
            "connection_id": connection_id,
            "chunk_no": chunk_no,
            "host_name": "peer",
            "port_no": 9,
        }
        chunks.append(
            {**metadata, "received_at": _random_time(rng), "payload": data[:size]}
        )
        data, chunk_no = data[size:], chunk_no + 1
    if connection_id % 4 == 0:
        chunks.append(
            {
                **chunks[-1],
                "chunk_no": chunk_no,
                "received_at": at(9000),
                "payload": b"",
            }
        )
    return chunks


def _random_connection(rng: Random, connection_id: int) -> dict:
    return {
        "connection_id": connection_id,
        "host_name": rng.choice(["peer", "Peer", "other"]),
        "port_no": rng.randrange(5),
        "opened_at": _random_time(rng),
        "closed_at": rng.choice([_random_time(rng)] * 9 + [None]),
        "close_reason": rng.choice(
            ["refused", "refused", "read_error", "stopped", None]
        ),
    }


def _random_text(rng: Random) -> str | None:
    fragments = rng.choices(
        ["\r", "\n", "\r\n", "a", "a", " ", "\u2028", "\x0b"], k=rng.randrange(8)
    )
    return rng.choice(["".join(fragments)] * 9 + [None])
