"""Brute-force Python reference implementations of logic that SQL cannot express."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone


def words(text: str | None) -> list[str]:
    if not text:
        return [] if text is None else [""]
    tokens = text.split(":")
    while tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def word_counts(bodies: Iterable[str | None]) -> Counter:
    return Counter(word for body in bodies for word in words(body))


def floor_time(timestamp: datetime, seconds: int) -> datetime:
    return datetime.fromtimestamp(
        timestamp.timestamp() // seconds * seconds, timezone.utc
    )


def epoch_ms(timestamp: datetime) -> int:
    return (timestamp - datetime.fromtimestamp(0, timezone.utc)) // timedelta(
        milliseconds=1
    )


def socket_lines(chunks: Iterable[dict]) -> list[tuple]:
    """Reassemble socket chunks into ``(connection_id, line_no, received_at, line)`` tuples."""
    connections = defaultdict(dict)
    for chunk in chunks:
        connections[chunk["connection_id"]][chunk["chunk_no"]] = chunk
    lines = []
    for connection_id, chunks_by_no in connections.items():
        reads = [chunks_by_no[chunk_no] for chunk_no in sorted(chunks_by_no)]
        data = b"".join(read["payload"] for read in reads)
        byte_times = [
            read["received_at"] for read in reads for _ in read["payload"]
        ] + [reads[-1]["received_at"]]
        for line_no, match in enumerate(
            re.finditer(rb"(?!\Z)([^\r\n]*)(\r\n|\r|\n|\Z)", data)
        ):
            lines.append(
                (
                    connection_id,
                    line_no,
                    byte_times[match.start(2)],
                    match[1].decode("utf-8", "replace"),
                )
            )
    return lines


def count_incomplete_lines(chunks: Iterable[dict]) -> dict[int, int]:
    """Count lines with missing chunks per connection, treating the chunk after the last received one as missing."""
    connections = defaultdict(dict)
    for chunk in chunks:
        connections[chunk["connection_id"]][chunk["chunk_no"]] = "|" * bool(
            re.search(rb"[\r\n]", chunk["payload"])
        )
    gap_masks = {
        key: "".join(eols.get(n, "?") for n in range(max(eols) + 2))
        for key, eols in connections.items()
    }
    return {key: len(re.findall(r"\?+", mask)) for key, mask in gap_masks.items()}


def published(events: Iterable[dict], queues: Iterable[dict]) -> list[dict]:
    """Return the publishable events with ``queue_url`` and ``body`` added."""
    urls = {queue["queue_name"]: queue["queue_url"] for queue in queues}
    messages = []
    for event in events:
        try:
            body = json.dumps(
                json.loads(event["event_json"]),
                ensure_ascii=False,
                separators=(",", ":"),
            )
            messages.append(
                {**event, "queue_url": urls[event["queue_name"]], "body": body}
            )
        except (TypeError, ValueError, KeyError):
            continue
    return messages


def published_word_counts(messages: Iterable[dict]) -> list[tuple]:
    """Return word counts as ``(queue_name, batch_start, word, count)`` tuples."""
    counts = Counter(
        (message["queue_name"], floor_time(message["invoked_at"], 5), word)
        for message in messages
        for word in words(message["body"])
    )
    return [(*key, n) for key, n in counts.items()]
