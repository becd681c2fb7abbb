"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements."""


def words(text: str) -> str:
    """Return an expression that splits colon-delimited text into one row per word."""
    return f"""unnest(CASE WHEN {text} = '' THEN [''] WHEN rtrim({text}, ':') <> ''
        THEN string_split(rtrim({text}, ':'), ':') END)"""


def floor_time(timestamp: str, seconds: int) -> str:
    """Return an expression that rounds a timestamp down to a multiple of ``seconds``."""
    return f"to_timestamp(floor(epoch({timestamp}) / {seconds}) * {seconds})"


def utc_date(timestamp: str) -> str:
    """Return an expression for the UTC date of a timestamp."""
    return f"timezone('UTC', {timestamp})::DATE"


def sliding_windows(table: str) -> str:
    """Return a subquery that emits each row once per sliding window containing it (5-second size, 3-second slide)."""
    latest_start = floor_time("received_at", 3)
    return f"""(
        SELECT * FROM (SELECT *, unnest([{latest_start}, {latest_start} - INTERVAL 3 SECOND]) AS window_start FROM {table})
        WHERE received_at < window_start + INTERVAL 5 SECOND)"""


def unnest_records(table: str, column: str) -> str:
    """Return a subquery that unnests a JSON column into one row per notification record."""

    def extract(path: str, *json_types: str) -> str:
        return f"CASE WHEN list_contains({list(json_types)}, json_type(record, '{path}')) THEN record ->> '{path}' END"

    return f"""(
        SELECT *, {extract("$.eventName", "VARCHAR")} AS event_name, {extract("$.eventTime", "VARCHAR")} AS raw_time,
            {extract("$.s3.bucket.name", "VARCHAR")} AS bucket_name, {extract("$.s3.object.key", "VARCHAR")} AS raw_key,
            TRY_CAST({extract("$.s3.object.size", "BIGINT", "UBIGINT")} AS BIGINT) AS size_bytes,
            {extract("$.s3.object.sequencer", "VARCHAR")} AS sequencer
        FROM (
            SELECT *, unnest(elements) AS record, generate_subscripts(elements, 1)::INT - 1 AS record_no
            FROM (SELECT *, (CASE WHEN json_valid({column}) THEN {column} END) -> '$.Records[*]' AS elements
                FROM {table}))
        WHERE json_type(record) = 'OBJECT')"""


def _balanced_braces_pattern(depth: int) -> str:
    """Return a regex that matches text in balanced braces, nested up to ``depth`` levels."""
    nested_pattern = f"|{_balanced_braces_pattern(depth - 1)}" if depth else ""
    return r'\{(?:[^"{}]|"(?:[^"\\]|\\.)*"' + nested_pattern + r")*\}"


SENT_MS = """CASE WHEN regexp_full_match(attributes['SentTimestamp'], '[0-9]{1,13}')
    THEN attributes['SentTimestamp']::BIGINT END"""

SENT_AT = f"timezone('UTC', epoch_ms({SENT_MS}))"

FIRST_DELIVERIES = """(
    SELECT * FROM queue_messages
    QUALIFY row_number() OVER (PARTITION BY queue_name, message_id ORDER BY received_at, delivery_id) = 1)"""

DELIVERIES_WITH_DELETES = """(
    SELECT *, (SELECT min(requested_at) FROM delete_requests r
        WHERE r.receipt_handle = m.receipt_handle AND error_code IS NULL) AS deleted_at
    FROM queue_messages m)"""

_SCALAR_FIELDS = [
    "messageId",
    "receiptHandle",
    "body",
    "md5OfBody",
    "md5OfMessageAttributes",
]
_OBJECT_FIELDS = ["attributes", "messageAttributes"]

DECODED_ENVELOPES = rf"""(
    SELECT *, doc ->> 'messageId' AS message_id, doc ->> 'receiptHandle' AS receipt_handle, doc ->> 'body' AS body,
        doc ->> 'md5OfBody' AS md5_of_body, doc ->> 'md5OfMessageAttributes' AS md5_of_message_attributes,
        [name FOR name IN json_keys(doc) IF NOT list_contains({_SCALAR_FIELDS + _OBJECT_FIELDS}, name)] AS unknown_names,
        list_has_any([json_type(doc -> name) FOR name IN {_SCALAR_FIELDS}], ['OBJECT', 'ARRAY'])
            OR NOT list_has_all(['OBJECT', 'NULL'], [json_type(doc -> name) FOR name IN {_OBJECT_FIELDS}]) AS wrong_type,
        CASE WHEN coalesce(regexp_full_match(envelope, '[ \t\r\n]*'), true) THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN len(unknown_names) > 0 THEN 'unknown_member'
            WHEN wrong_type THEN 'wrong_type' END AS reason
    FROM (
        SELECT *, CASE WHEN json_valid(head) THEN head END::JSON AS doc
        FROM (SELECT *, regexp_extract(envelope, '^[ \t\r\n]*({_balanced_braces_pattern(6)})', 1) AS head FROM envelopes)))"""

VALID_ENVELOPES = f"(SELECT * FROM {DECODED_ENVELOPES} WHERE reason IS NULL)"
