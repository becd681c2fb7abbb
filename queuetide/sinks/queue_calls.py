"""Delete and send messages on the executors, using one connection per task and up to ten messages per call.

Both operations are lazy and call the service every time their result is evaluated, so write the result to a table and
read it back. A retried task repeats its calls, which gives at-least-once semantics.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, uuid, when
from pyspark.sql.types import StringType, StructField, StructType

from queuetide.sources.client import (
    MAX_MESSAGES_PER_CALL,
    Connection,
    QueueError,
    QueueOptions,
    SendFailure,
)

MAX_BYTES_PER_SEND = 256 << 10


class UnsentMessagesError(QueueError):
    """Raised when messages remain unsent after a run has recorded all its results."""

    def __init__(self, count: int, receipts_path: str):
        super().__init__(
            f"{count} messages are unsent; their error codes are in {receipts_path}"
        )


def delete_messages(requests: DataFrame, options: QueueOptions) -> DataFrame:
    """Delete each ``receipt_handle`` from its ``queue_name``, adding ``queue_url`` and ``error`` columns.

    Failures are recorded in ``error`` instead of raised, since the message is simply redelivered after its visibility
    timeout.
    """

    def delete_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(Connection(options)) as connection:
            for batch in batches:
                handles = batch["receipt_handle"].to_pylist()
                urls, errors = [None] * len(batch), [None] * len(batch)
                for queue_name, indices in _batch_requests(
                    batch["queue_name"].to_pylist()
                ):
                    url, results = _delete_batch(
                        connection, queue_name, [handles[i] for i in indices]
                    )
                    for i, error in zip(indices, results, strict=True):
                        urls[i], errors[i] = url, error
                yield _append_columns(batch, queue_url=urls, error=errors)

    return requests.mapInArrow(
        delete_partition, _add_string_fields(requests.schema, "queue_url", "error")
    )


def send_messages(messages: DataFrame, options: QueueOptions) -> DataFrame:
    """Send each ``body`` to its ``queue_name``, including ``message_attributes`` if that column exists.

    Adds ``sent_message_id`` (the ID assigned by the queue) and ``error_code`` (set if every attempt failed). A failure
    does not block other messages; the caller should persist the results and then raise :class:`UnsentMessagesError`.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(Connection(options)) as connection:
            for batch in batches:
                rows, results = batch.to_pylist(), {}
                sizes = [len((message["body"] or "").encode()) for message in rows]
                for queue_name, indices in _batch_requests(
                    batch["queue_name"].to_pylist(), sizes
                ):
                    results |= _send(
                        connection, options, queue_name, {i: rows[i] for i in indices}
                    )
                ordered_results = [results[i] for i in range(len(batch))]
                yield _append_columns(
                    batch,
                    sent_message_id=[
                        result if isinstance(result, str) else None
                        for result in ordered_results
                    ],
                    error_code=[
                        None if isinstance(result, str) else result.code
                        for result in ordered_results
                    ],
                )

    return messages.mapInArrow(
        send_partition,
        _add_string_fields(messages.schema, "sent_message_id", "error_code"),
    )


def rehearse_sends(
    messages: DataFrame, queues: DataFrame, max_bytes: int = MAX_BYTES_PER_SEND
) -> DataFrame:
    """Dry-run :func:`send_messages` without service calls. Only unknown queues and bodies over ``max_bytes`` fail."""
    joined_df = messages.join(
        queues.select("queue_name", lit(True).alias("listed")), "queue_name", "left"
    )
    error = when(col("listed").isNull(), "QueueNotFound").when(
        octet_length("body") > max_bytes, "MessageTooLong"
    )
    return joined_df.withColumns(
        {"sent_message_id": when(error.isNull(), uuid()), "error_code": error}
    ).drop("listed")


def _delete_batch(
    connection: Connection, queue_name: str, handles: list[str]
) -> tuple[str | None, Sequence[str | None]]:
    url = None
    try:
        url = connection.queue_url(queue_name)
        return url, connection.call(lambda client: client.delete(url, handles))
    except QueueError as error:
        return url, [str(error)] * len(handles)


def _send(
    connection: Connection,
    options: QueueOptions,
    queue_name: str,
    pending: dict[int, dict],
) -> dict[int, str | SendFailure]:
    results = {}
    for attempt in range(options.attempts):
        options.pause_before(attempt)
        bodies = [message["body"] for message in pending.values()]
        attributes = [
            dict(message.get("message_attributes") or ())
            for message in pending.values()
        ]
        send_args = (bodies, attributes) if any(attributes) else (bodies,)
        try:
            url = connection.queue_url(queue_name)
            responses = connection.call(lambda client: client.send(url, *send_args))
        except QueueError as error:
            return results | dict.fromkeys(pending, SendFailure(str(error)))
        results |= {
            i: response or SendFailure()
            for i, response in zip(pending, responses, strict=True)
        }
        pending = {
            i: message
            for i, message in pending.items()
            if not isinstance(results[i], str)
        }
        if not pending:
            break
    return results


def _batch_requests(
    queue_names: Sequence[str], sizes: Sequence[int] | None = None
) -> Iterator[tuple[str, list[int]]]:
    """Group row indices into per-queue requests that respect the message count and byte size limits."""
    pending_by_queue = defaultdict(list)
    for row_index, queue_name in enumerate(queue_names):
        indices = pending_by_queue[queue_name]
        too_large = (
            sizes
            and indices
            and sum(sizes[i] for i in indices) + sizes[row_index] > MAX_BYTES_PER_SEND
        )
        if len(indices) == MAX_MESSAGES_PER_CALL or too_large:
            yield queue_name, pending_by_queue.pop(queue_name)
        pending_by_queue[queue_name].append(row_index)
    yield from pending_by_queue.items()


def _append_columns(
    batch: pa.RecordBatch, **columns: list[str | None]
) -> pa.RecordBatch:
    for name, values in columns.items():
        batch = batch.append_column(name, pa.array(values, pa.string()))
    return batch


def _add_string_fields(schema: StructType, *names: str) -> StructType:
    return StructType([*schema, *(StructField(name, StringType()) for name in names)])
