"""Explicit schemas for the shared tables. Nothing is inferred, so schema drift cannot change a running job."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

QUEUES = """
    queue_name string, queue_url string, region_name string, visibility_timeout_s int, retention_s int,
    max_receive_count int, dead_letter_queue string
"""

MESSAGE_ATTRIBUTES = (
    "message_attributes map<string, struct<string_value: string, data_type: string>>"
)

DELIVERIES = f"""
    delivery_id bigint, queue_name string, poll_id bigint, poll_pos int, received_at timestamp,
    message_id string, receipt_handle string, body string, md5_of_body string, attributes map<string, string>,
    {MESSAGE_ATTRIBUTES}, md5_of_message_attributes string
"""

DELETE_REQUESTS = """
    request_id bigint, queue_url string, receipt_handle string, requested_at timestamp, error_code string
"""

ENVELOPES = (
    "envelope_id bigint, queue_name string, received_at timestamp, envelope string"
)

OBJECT_EVENTS = (
    "invocation_id bigint, queue_name string, invoked_at timestamp, event_json string"
)

SEND_RESULTS = "invocation_id bigint, queue_name string, attempted_at timestamp, message_id string, error_code string"

SOCKET_CHUNKS = """
    connection_id bigint, chunk_no bigint, host_name string, port_no int, received_at timestamp, payload binary
"""

SOCKET_CONNECTIONS = """
    connection_id bigint, host_name string, port_no int, opened_at timestamp, closed_at timestamp, close_reason string
"""

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"

DOCUMENTS = "doc_id bigint, text string"

ACKNOWLEDGEMENTS = "delivery_id bigint, queue_name string, receipt_handle string, queue_url string, error string"

BY_TABLE = {
    "queues": QUEUES,
    "queue_messages": DELIVERIES,
    "delete_requests": DELETE_REQUESTS,
    "envelopes": ENVELOPES,
    "object_events": OBJECT_EVENTS,
    "send_results": SEND_RESULTS,
    "socket_chunks": SOCKET_CHUNKS,
    "socket_connections": SOCKET_CONNECTIONS,
    "events": EVENTS,
    "documents": DOCUMENTS,
}


def select_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Select the given columns in order.

    This runs for every batch, so it avoids ``select``, which makes five JVM calls per column.
    """
    return df.selectExpr(*(f"`{name.replace('`', '``')}`" for name in column_names))
