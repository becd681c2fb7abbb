"""Generate long-tail traffic whose word and receipt handle cardinalities far exceed the capacity of any sketch."""

from pathlib import Path
from random import Random

from tests.support import add_file, at, delivery, write_tables

NUM_DELIVERIES = 24_000
NUM_FILES = 4


def write(data_dir: Path) -> str:
    """Write deliveries and a delete request for every second delivery, then return the data directory."""
    rng = Random(3)
    rows = [_random_delivery(rng, index) for index in range(NUM_DELIVERIES)]
    for start in range(0, NUM_DELIVERIES, NUM_DELIVERIES // NUM_FILES):
        add_file(
            data_dir,
            "queue_messages",
            rows[start : start + NUM_DELIVERIES // NUM_FILES],
        )
    requests = [
        {"request_id": n, "receipt_handle": f"h{n}", "requested_at": at(0)}
        for n in range(0, NUM_DELIVERIES, 2)
    ]
    return write_tables(data_dir, delete_requests=requests)


def _random_delivery(rng: Random, index: int) -> dict:
    # "late" is rare until the last file, so a sketch that evicted it early must still detect it as a heavy hitter.
    word = (
        "late"
        if index > NUM_DELIVERIES - 500 or index % 999 == 0
        else f"rare{rng.randrange(10**6)}"
    )
    body = f"common{int(rng.paretovariate(0.6))}:{word}:other{rng.randrange(10**6)}"
    received_at = at(index * 0.4)
    attributes = {
        "SentTimestamp": str(
            int(received_at.timestamp() * 1000 + 50 - rng.lognormvariate(6, 2))
        )
    }
    return delivery(
        index,
        body,
        queue_name=rng.choice("aab"),
        received_at=received_at,
        attributes=attributes,
    )
