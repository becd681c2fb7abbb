"""Tests for envelope decoding, notification parsing and JSON compaction against hand-written expected values.

Malformed inputs are synthetic.
"""

import json

import pyarrow as pa

from queuetide import schemas
from queuetide.functions.json_text import compact_json, count_paths
from queuetide.operators import envelopes, notifications
from queuetide.sources.tables import read_deliveries
from tests.support import START, assert_rows, evaluate, frame, load_rows, collect_rows

REJECTION_REASON_CASES = {
    None: "empty",
    " \t\r\n": "empty",
    "\u00a0": "not_object",
    "not json": "not_object",
    "null": "not_object",
    '"{}"': "not_object",
    '[{"body":"q"}]': "not_object",
    '{"body":"x"': "not_object",
    "{'body':'x'}": "not_object",
    '{body:"x"}': "not_object",
    '{"body":"x",}': "not_object",
    '{"body":NaN}': "not_object",
    '{"body":01}': "not_object",
    '{"body":1.}': "not_object",
    '{"body":"a\nb"}': "not_object",
    '{"body":"\\x"}': "not_object",
    '{"body":"x","zzz":null}': "unknown_member",
    '{"Body":"x"}': "unknown_member",
    '{"":1,"body":[]}': "unknown_member",
    '{"body":[1]}': "wrong_type",
    '{"md5OfMessageAttributes":{}}': "wrong_type",
    '{"attributes":[]}': "wrong_type",
    '{"messageAttributes":"{}"}': "wrong_type",
    "{}": None,
    '{"body":null,"attributes":null}': None,
    '\n {"body":"a"} tail': None,
    '{"body":"{}"}{"zzz":1}': None,
    '{"attributes":{"zzz":{"body":[]}}}': None,
}

BODY_CASES = {
    '{"body":1}': "1",
    '{"body": -1.50}': "-1.50",
    '{"body":1E+400}': "1E+400",
    '{"body":-0}': "-0",
    '{"body":1e-7}': "1e-7",
    '{"body":"1.50","messageId":1.0}': "1.50",
    '{"body":true}': "true",
    '{"body":"null"}': "null",
    '{"body":"a","body":"b"}': "b",
    '{"b\\u006fdy":"\\u00e9\\/\\ud83d\\ude00"}': "é/😀",
    '{"body":"{\\"k\\":1.0}","messageId":7}': '{"k":1.0}',
}

COMPACT_JSON_CASES = {
    ' { "b" : [ 1 , null ] , "a" : { } } ': '{"b":[1,null],"a":{}}',
    '{"a":1,"b":2,"a":3}': '{"a":3,"b":2}',
    "null": "null",
    '"\\/\\u00e9\\u000a\\u001F\\u007f\\ud83d\\ude00 "': '"/é\\n\\u001f\x7f😀 "',
    '"\\ud800"': '"\\ud800"',
    "[1.0, 1e3, -0, 0.50, 1E-5, 12345678901234567890]": "[1,1000,0,0.5,0.00001,12345678901234567890]",
    '"1e-05"': '"1e-05"',
    "[9007199254740993e0, -1.20E1, 0.0000001, 1e-400, -0.0]": "[9007199254740993,-12,1e-7,1e-400,0]",
    "1e400": "1" + "0" * 400,
    "7" * 5000: "7" * 5000,
    "[1e999999999, 1e99999999999999999999]": "[1e+999999999,1e99999999999999999999]",
    "[ " * 20_000
    + '"]\\"[", 1.0'
    + "]" * 20_000: "[" * 20_000
    + '"]\\"[",1'
    + "]" * 20_000,
    '{"a": 0, "a": ' * 500 + "{}" + "}" * 500: '{"a":' * 500 + "{}" + "}" * 500,
}
INVALID_JSON_TEXTS = [
    None,
    "",
    " ",
    "text",
    "{",
    "{} {}",
    "[1,]",
    "NaN",
    "-Infinity",
    "01",
    "'a'",
    '"a\nb"',
    "\ufeff{}",
]
INVALID_JSON_TEXTS += ["[" * 500 + "]" * 499, "]" * 300 + "[" * 300]
INVALID_JSON_TEXTS += ["[" * 198 + "{[]: 1}" + "]" * 198, "[" * 400 + "x" + "]" * 400]


def decoded(spark, texts, column):
    df = frame(
        spark,
        schemas.ENVELOPES,
        [(envelope_id, "jobs", START, text) for envelope_id, text in enumerate(texts)],
    )
    return dict(collect_rows(envelopes.decode(df).select("envelope", column)))


def test_decode_reports_first_matching_rejection_reason(spark):
    assert decoded(spark, REJECTION_REASON_CASES, "reason") == REJECTION_REASON_CASES


def test_decode_preserves_scalar_field_values(spark):
    assert decoded(spark, BODY_CASES, "body") == BODY_CASES


def test_numeric_literals_are_preserved_after_long_body_and_in_attributes(spark):
    body = json.dumps('"k":1\\' * 40_000)
    text = f'{{"body":{body},"messageId":1.50,"messageAttributes":{{"Priority":{{"stringValue":2.50}}}}}} "tail'
    df = frame(spark, schemas.ENVELOPES, [(1, "jobs", START, text)])
    assert_rows(
        envelopes.messages(df).select("message_id", "body"),
        [("1.50", json.loads(body))],
    )
    assert_rows(
        envelopes.explode_custom_attributes(df), [(1, "Priority", "2.50", None)]
    )


def test_envelope_encode_decode_round_trip(spark, tangled_dir):
    deliveries = read_deliveries(spark, tangled_dir)
    scalar_cols = list(envelopes.SCALAR_MEMBERS.values())
    encoded = envelopes.encode(deliveries)
    assert_rows(
        envelopes.messages(encoded).select("envelope_id", *scalar_cols),
        collect_rows(deliveries.select("delivery_id", *scalar_cols)),
    )
    expected_attrs = [
        (row["delivery_id"], name, *(value.values() if value else (None, None)))
        for row in load_rows(tangled_dir, "queue_messages")
        for name, value in (row["message_attributes"] or {}).items()
    ]
    assert_rows(envelopes.explode_custom_attributes(encoded), expected_attrs)


def test_compact_json(spark):
    assert evaluate(
        spark, compact_json, [*COMPACT_JSON_CASES, *INVALID_JSON_TEXTS]
    ) == [*COMPACT_JSON_CASES.values()] + [None] * len(INVALID_JSON_TEXTS)


def test_compact_json_is_idempotent(spark):
    assert evaluate(spark, compact_json, COMPACT_JSON_CASES.values()) == list(
        COMPACT_JSON_CASES.values()
    )


def test_count_paths_handles_large_numbers_and_deeply_nested_arrays():
    depth = 20_000
    texts = ["7" * 5000, "1e400", "[" * depth + "1, 2" + "]" * depth]
    rows = (
        row
        for batch in count_paths([pa.record_batch({"text": texts})])
        for row in batch.to_pylist()
    )
    actual = {
        (row["json_path"].count("[]"), row["json_type"]): (row["n"], row["texts"])
        for row in rows
    }
    expected_arrays = {(level, "array"): (1, 1) for level in range(depth)}
    assert actual == expected_arrays | {
        (0, "number"): (2, 2),
        (depth, "number"): (2, 1),
    }


def test_object_keys_are_url_decoded_once_unless_malformed(spark):
    cases = {
        "a+b%2B": "a b+",
        "%C3%A9": "é",
        "%2541": "%41",
        "%ef%bf%bd": "\ufffd",
        None: None,
    }
    cases |= {
        malformed: malformed
        for malformed in ["a+50%", "%zz+", "%ff+", "%C3", "%+1", "%-1"]
    }
    assert evaluate(spark, notifications.decoded_key, cases) == list(cases.values())


def test_invalid_event_times_parse_as_null(spark):
    invalid_times = [
        "2025-02-29T00:00:00.000Z",
        "2025-03-11T24:00:00.000Z",
        "2025-03-11T23:59:60.000Z",
        "2025-03-11T23:00:00Z",
        "2025-03-11T23:00:00.000+01:00",
        1741734000,
    ]
    body = json.dumps(
        {
            "Records": [
                {"eventTime": time}
                for time in ["2025-03-11T23:00:00.000Z", *invalid_times]
            ]
        }
    )
    records = notifications.parse_typed_records(
        frame(spark, "delivery_id bigint, body string", [(1, body)])
    )
    assert_rows(
        records.select("record_no", "event_time"),
        enumerate([START] + [None] * len(invalid_times)),
    )


def test_notification_must_be_a_single_json_object(spark):
    valid = '{"Records":[1,{}]}'
    bodies = [
        valid,
        f"{valid},0]",
        f"{valid},",
        f"{valid}{valid}",
        f"[{valid}]",
        '{"Records":{"a":[{}]}}',
    ]
    records = notifications.explode_records(
        frame(spark, "number int, body string", enumerate(bodies)), "body", "number"
    )
    assert_rows(records.select("number", "record_no"), [(0, 1)])
