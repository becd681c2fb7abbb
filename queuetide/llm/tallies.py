"""Vectorised hash aggregation of 64-bit integers. Faster than sorting or per-value probing for millions of values."""

from collections.abc import Iterable

import numpy as np

ValueCounts = tuple[np.ndarray, np.ndarray]

_HASH_MULTIPLIER = 0xD6E8FEB86659FD93


def hash_to_slots(values: np.ndarray, size: int, attempt: int) -> np.ndarray:
    """Hash each value to a slot in a table whose ``size`` is a power of two. Each ``attempt`` uses a different hash."""
    slots = values.view(np.uint64) * pow(_HASH_MULTIPLIER, attempt + 1, 1 << 64)
    slots >>= 65 - size.bit_length()
    return slots.view(np.int64)


def count_values(values: np.ndarray, counts: np.ndarray) -> ValueCounts:
    """Return the distinct values and their summed counts. ``values`` must be non-empty and ``counts`` positive.

    Each pass aggregates one value per hash slot; colliding values are rehashed in the next pass.
    """
    partials = []
    while len(values):
        # Keep the first table small so that frequent values are aggregated in the CPU cache.
        size = 1 << max(8, len(values).bit_length() - (1 if partials else 4))
        slots = hash_to_slots(values, size, len(partials))
        table = np.zeros(size, values.dtype)
        table[slots] = values
        collisions = np.flatnonzero(table.take(slots) != values)
        sums = np.zeros(size + 1, counts.dtype)
        slots[collisions] = size
        np.add.at(sums, slots, counts)
        occupied = np.flatnonzero(sums[:-1] > 0)
        partials.append((table.take(occupied), sums.take(occupied)))
        values = values.take(collisions)
        counts = counts.take(collisions)
    return concat_value_counts(partials)


def concat_value_counts(partials: Iterable[ValueCounts]) -> ValueCounts:
    """Concatenate several ``(values, counts)`` pairs without merging duplicates."""
    values, counts = map(np.concatenate, zip(*partials))
    return values, counts
