"""Context tables too large for one task, stored as a DataFrame of stripes. Each task fetches only the cells it needs.

Texts are grouped into bundles of bounded size. A bundle requests each distinct key once, so frequent contexts do not
become hot keys.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from queuetide.llm.batches import to_binary_array, to_ragged_bytes
from queuetide.llm.bit_contexts import (
    BlockStep,
    keys_to_cells,
    count_keys,
    slot_offsets,
)
from queuetide.llm.tallies import hash_to_slots

STRIPE_CELLS = 1 << 16
STRIPE_KEYS = 16 * STRIPE_CELLS

# Maximum distance between a key's cells. A key whose cells span two stripes is listed in both.
MARGIN = 256

# Safe as a sentinel because stored log-odds are never -128.
_COLLISION_MARKER = np.uint64(0x8080808080808080)


@dataclass(frozen=True)
class FetchedOdds:
    """Log-odds for the fetched keys. ``levels`` holds one multi-level hash table per predictor."""

    levels: list[list[np.ndarray]]

    @classmethod
    def of(cls, results: pa.Table, slot_bits: int) -> "FetchedOdds":
        """Build the hash tables from one bundle's rows of :meth:`StoredOdds.fetch`."""
        keys, odds = _merge_stripe_results(results)
        predictor_masks = (
            (256 * start <= keys) & (keys < 256 * stop)
            for start, stop in pairwise(slot_offsets(slot_bits))
        )
        return cls(
            [_build_hash_levels(keys[mask], odds[mask]) for mask in predictor_masks]
        )

    def take(self, keys: np.ndarray) -> np.ndarray:
        """Look up the odds of both cells of each key, per predictor. Results match the full table for fetched keys."""
        return np.stack(
            [
                _look_up(levels, predictor_keys)
                for levels, predictor_keys in zip(self.levels, keys)
            ]
        )


Odds = np.ndarray | FetchedOdds


@dataclass(frozen=True)
class StoredOdds:
    """The predictors' log-odds. ``stripes`` holds the compressed ``odds`` of each ``stripe`` that has counts."""

    slot_bits: int
    stripes: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add ``odds`` to rows of ``bundle``, ``stripe`` and ``places``. Missing stripes default to zero log-odds."""

        def lookup_stripe(requested: pa.Table, stored: pa.Table) -> pa.Table:
            if not len(requested):
                return requested.append_column("odds", pa.array([], pa.binary()))
            stripe = (
                unpack_stripe(stored["odds"][0].as_buffer())
                if len(stored)
                else np.zeros(STRIPE_CELLS, np.uint32)
            )
            local_keys, offsets = _to_ragged_array(
                requested["places"].combine_chunks(), np.int32
            )
            odds = (
                np.pad(stripe, MARGIN)
                .take(keys_to_cells(local_keys) + MARGIN)
                .view(np.uint64)
            )
            return requested.append_column(
                "odds", to_binary_array(odds, offsets).cast(pa.binary())
            )

        by_stripe = requests.select("bundle", "stripe", "places").groupBy("stripe")
        schema = "bundle int, stripe long, places binary, odds binary"
        return by_stripe.cogroup(self.stripes.groupBy("stripe")).applyInArrow(
            lookup_stripe, schema
        )


def lookup_odds(table: Odds, step: BlockStep) -> np.ndarray:
    """Return the stored log-odds for the eight bits of each byte in a step, per predictor."""
    odds = table.take(step.keys if isinstance(table, FetchedOdds) else step.cells)
    return odds.view(np.int8).reshape(*step.keys.shape, 8)


def packed(stripe: np.ndarray) -> bytes:
    """Compress all cells of a stripe with zstd."""
    return pa.compress(stripe, "zstd", asbytes=True)


def unpack_stripe(stripe: bytes | pa.Buffer) -> np.ndarray:
    """Decompress a :func:`packed` stripe into its cells."""
    return np.frombuffer(pa.decompress(stripe, 4 * STRIPE_CELLS, "zstd"), np.uint32)


def count_keys_by_stripe(texts: pa.Array, slot_bits: int) -> pa.RecordBatch:
    """Return one row per ``stripe``, with the texts' keys relative to its start (``places``) and their ``counts``."""
    keys, counts = count_keys(texts, slot_bits)
    cross_stripe = _find_cross_stripe_keys(keys)
    stripes = np.append(keys // STRIPE_KEYS, keys[cross_stripe] // STRIPE_KEYS + 1)
    local_keys = (np.append(keys, keys[cross_stripe]) - stripes * STRIPE_KEYS).astype(
        np.int32
    )
    columns = {
        "places": local_keys,
        "counts": np.append(counts, counts[cross_stripe]).astype(np.uint32),
    }
    # Downcast because NumPy sorts small integer types in linear time.
    stripes = stripes.astype(np.min_scalar_type(stripes.max()))
    order = np.argsort(stripes, kind="stable")
    distinct_stripes, starts = np.unique(stripes.take(order), return_index=True)
    offsets = np.append(starts, len(order))
    arrays = {
        name: to_binary_array(values.take(order), offsets).cast(pa.binary())
        for name, values in columns.items()
    }
    return pa.record_batch({"stripe": distinct_stripes.astype(np.int64), **arrays})


def cell_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Aggregate one stripe's rows from :func:`count_keys_by_stripe` into a count per cell."""
    counts = np.zeros(STRIPE_CELLS + 2 * MARGIN, np.int64)
    for batch in batches:
        cells = keys_to_cells(_to_ragged_array(batch["places"], np.int32)[0]) + MARGIN
        np.add.at(
            counts,
            cells.reshape(-1),
            _to_ragged_array(batch["counts"], np.uint32)[0].astype(np.int64).repeat(2),
        )
    return counts[MARGIN:-MARGIN]


def _find_cross_stripe_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices of keys whose second cell falls in the next stripe."""
    near_boundary = np.flatnonzero(
        (keys & (STRIPE_KEYS - 1)) >= STRIPE_KEYS - 16 * MARGIN
    )
    first_stripe, second_stripe = keys_to_cells(keys[near_boundary]).T // STRIPE_CELLS
    return near_boundary[first_stripe != second_stripe]


def _merge_stripe_results(results: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the fetched keys and their odds. A cross-stripe key appears twice, each time with both cells."""
    local_keys, offsets = _to_ragged_array(results["places"].combine_chunks(), np.int32)
    keys = (
        np.repeat(results["stripe"].to_numpy() * STRIPE_KEYS, np.diff(offsets))
        + local_keys
    )
    odds = _to_ragged_array(results["odds"].combine_chunks(), np.uint64)[0].copy()
    cross_stripe = _find_cross_stripe_keys(keys)
    first, second = cross_stripe[np.argsort(keys[cross_stripe])].reshape(-1, 2).T
    odds[first] = odds[second] = odds[first] | odds[second]
    return keys, odds


def _build_hash_levels(keys: np.ndarray, odds: np.ndarray) -> list[np.ndarray]:
    """Build a multi-level hash table from keys to odds. Colliding keys are rehashed into the next level."""
    levels = []
    while len(keys):
        level = np.zeros(1 << max(18, (3 * len(keys)).bit_length()), np.uint64)
        slots = hash_to_slots(keys, len(level), len(levels))
        level[slots] = odds
        level[slots[level.take(slots) != odds]] = _COLLISION_MARKER
        collisions = np.flatnonzero(level.take(slots) == _COLLISION_MARKER)
        keys = keys.take(collisions)
        odds = odds.take(collisions)
        levels.append(level)
    return levels


def _look_up(levels: list[np.ndarray], keys: np.ndarray, level: int = 0) -> np.ndarray:
    odds = levels[level].take(hash_to_slots(keys, len(levels[level]), level))
    if len(collisions := np.flatnonzero(odds == _COLLISION_MARKER)):
        odds.put(collisions, _look_up(levels, keys.take(collisions), level + 1))
    return odds


def _to_ragged_array(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_ragged_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
