"""Hashed-context bit predictors: count table indexing and conversion of counts to log-odds.

Each byte is predicted as two nibbles. Each nibble context hashes to a slot of 16 counts, one per value, which determine
the odds of each of the nibble's four bits given the preceding bits. A byte's *key* is ``256 * slot + byte``, where
``slot`` is the slot of its first nibble. The key determines the table cells of both nibbles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from queuetide.llm.batches import to_binary_array, to_ragged_bytes, chunk_slices
from queuetide.llm.tallies import ValueCounts, concat_value_counts, count_values

# The predictor contexts are the previous two bytes, the previous four bytes and the current word prefix.
ORDERS = (2, 4)
NUM_PREDICTORS = len(ORDERS) + 1

# Short contexts have far lower cardinality than word prefixes, so their slot indices use this many fewer bits.
SLOT_BIT_REDUCTIONS = (4, 2, 0)

# Texts are processed in lockstep, one block at a time. Contexts span at most LOOKBACK bytes.
LANES, BLOCK, LOOKBACK = 64, 256, 16
MAX_WORD_DEPTH = LOOKBACK - 1

# Scale factor for quantizing log-odds to int8.
STEPS_PER_UNIT = 12

# Approximate chunk size for counting.
MAX_BATCH_BYTES = 1 << 21

END_OF_TEXT = ord("\n")
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
_PRIOR_COUNT = 0.2
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BlockStep:
    """One block of input, with a row for each text that has bytes remaining.

    ``keys`` holds each byte's key per predictor, ``depths`` holds its position within its word, and ``live`` is a
    mask that is false for padding past the end of the text.
    """

    keys: np.ndarray
    depths: np.ndarray
    live: np.ndarray

    @property
    def cells(self) -> np.ndarray:
        """The table cell indices of both nibbles, per predictor and byte."""
        return keys_to_cells(self.keys)


def keys_to_cells(keys: np.ndarray) -> np.ndarray:
    """Map each key to its two nibble cells on a new last axis. The 16 second-nibble slots follow the first nibble's."""
    cells = np.empty((*keys.shape, 2), np.int64)
    np.right_shift(keys, 4, out=cells[..., 0])
    second_nibble_base = keys >> 8
    second_nibble_base += 1
    second_nibble_base <<= 4
    np.add(second_nibble_base, keys & 255, out=cells[..., 1])
    return cells


def slot_offsets(slot_bits: int) -> list[int]:
    """Return each predictor's starting slot, then the total count. The last predictor has ``2 ** slot_bits`` slots."""
    return [
        0,
        *accumulate(1 << slot_bits - reduction for reduction in SLOT_BIT_REDUCTIONS),
    ]


def group_by_length(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield batch indices and byte streams for groups of similar-length texts, longest first within each group.

    Each stream is the text's words, ASCII-lowercased and joined by single spaces, followed by ``END_OF_TEXT``.
    """
    sorted_indices = pc.array_sort_indices(pc.binary_length(texts)).to_numpy()
    for start in range(0, len(texts), LANES):
        indices = sorted_indices[start : start + LANES]
        streams = _to_byte_streams(texts.take(indices))
        order = sorted(range(len(streams)), key=lambda lane: -len(streams[lane]))
        yield indices[order], [streams[lane] for lane in order]


def iter_steps(streams: list[bytes], slot_bits: int) -> Iterator[BlockStep]:
    """Yield a group's blocks in order. Streams with bytes remaining are always the group's leading rows."""
    lengths = np.array([len(stream) for stream in streams])
    padded = [b"\n" * LOOKBACK + stream + b"\n" * BLOCK for stream in streams]
    for start in range(0, lengths[0], BLOCK):
        active_lengths = lengths[lengths > start]
        block = b"".join(
            [
                stream[start : start + LOOKBACK + BLOCK]
                for stream in padded[: len(active_lengths)]
            ]
        )
        yield BlockStep(
            *_compute_keys_and_depths(block, slot_bits),
            np.arange(start, start + BLOCK) < active_lengths[:, None]
        )


def count_keys(texts: pa.Array, slot_bits: int) -> ValueCounts:
    """Count occurrences of each key that :func:`iter_steps` produces for the texts. Requires at least one text.

    Each key derives from a byte n-gram or a word. These are counted first so that only distinct values are hashed.
    """
    ngrams, words = [], {ord(" "): [], END_OF_TEXT: []}
    for chunk in chunk_slices(
        to_ragged_bytes(texts)[1] + LOOKBACK * np.arange(len(texts) + 1),
        MAX_BATCH_BYTES,
    ):
        streams = _to_byte_streams(texts[chunk])
        ngrams += _count_byte_ngrams(streams)
        first_words = [stream[: stream.find(b" ") + 1] or stream for stream in streams]
        words[END_OF_TEXT].append(_split_words(first_words))
        words[ord(" ")].append(
            _split_words(
                [stream[len(word) :] for stream, word in zip(streams, first_words)]
            )
        )
    words = {
        prev_byte: pa.chunked_array(arrays).value_counts()
        for prev_byte, arrays in words.items()
    }
    key_counts = [
        count_values(
            *concat_value_counts(
                keys
                for prev_byte in words
                for keys in _count_word_keys(words[prev_byte], prev_byte, slot_bits)
            )
        )
    ]
    ngrams, counts = count_values(*concat_value_counts(ngrams))
    for predictor, order in enumerate(ORDERS):
        key_counts.append(
            count_values(
                _keys(
                    (ngrams << 8) >> (64 - 8 * order),
                    ngrams >> 56,
                    predictor,
                    slot_bits,
                ),
                counts,
            )
        )
    return concat_value_counts(key_counts)


def log_odds(counts: np.ndarray, left_out: int = 0) -> np.ndarray:
    """Compute the log-odds of the four bit values in each cell's nibble, packed as four bytes in one integer.

    Set ``left_out`` to 1 for leave-one-out estimates, which exclude the predicted occurrence from the counts.
    """
    slots = counts.reshape(-1, 16)
    odds = np.empty((len(slots), 16, 4), np.int8)
    for bit in range(4):
        bit_counts = slots.reshape(len(slots), 1 << bit, 2, -1).sum(axis=3)
        ratios = (np.maximum(bit_counts - left_out, 0) + _PRIOR_COUNT) / (
            bit_counts[:, :, ::-1] + _PRIOR_COUNT
        )
        quantized = np.clip(np.rint(np.log(ratios) * STEPS_PER_UNIT), -127, 127)
        odds[:, :, bit] = np.repeat(quantized.reshape(len(slots), -1), 8 >> bit, axis=1)
    return odds.view(np.uint32).reshape(-1)


def _to_byte_streams(texts: pa.Array) -> list[bytes]:
    data, offsets = to_ragged_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_space = data == ord(" ")
    repeated_spaces = np.flatnonzero(is_space[:-1] & is_space[1:])
    collapsed, offsets = np.delete(
        data, repeated_spaces
    ).tobytes(), offsets - np.searchsorted(repeated_spaces, offsets)
    return [
        collapsed[start:stop].strip() + b"\n"
        for start, stop in pairwise(offsets.tolist())
    ]


def _is_word_end(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == END_OF_TEXT)


def _previous_eight_bytes(data: np.ndarray, pad_byte: int = END_OF_TEXT) -> np.ndarray:
    """Pack the eight bytes preceding each byte into one integer, with the most recent byte most significant."""
    return np.ndarray(
        len(data), "<u8", bytes([pad_byte]) * 8 + data.tobytes(), strides=(1,)
    ).copy()


def _word_depths(data: np.ndarray) -> np.ndarray:
    """Compute each byte's position within its word, doubling the lookback distance on each pass."""
    depths = np.append(False, ~_is_word_end(data[:-1])).view(np.uint8)
    for distance in (1 << bit for bit in range(MAX_WORD_DEPTH.bit_length())):
        depths[distance:] += (depths[distance:] == distance) * depths[:-distance]
    return depths.clip(np.uint8(0), np.uint8(MAX_WORD_DEPTH))


def _word_contexts(prev_bytes: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Hash each word prefix with its preceding byte. Long prefixes use only their length and last eight bytes."""
    return (prev_bytes >> ((depths < 7) * (56 - 8 * depths))) * _GOLDEN_RATIO + depths


def _keys(
    contexts: np.ndarray, values: np.ndarray, predictor: int, slot_bits: int
) -> np.ndarray:
    keys = contexts * _GOLDEN_RATIO
    keys >>= 64 - slot_bits + SLOT_BIT_REDUCTIONS[predictor]
    keys += slot_offsets(slot_bits)[predictor]
    keys <<= 8
    keys += values
    return keys.view(np.int64)


def _compute_keys_and_depths(
    block: bytes, slot_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    def drop_lookback(values: np.ndarray) -> np.ndarray:
        return values.reshape(-1, LOOKBACK + BLOCK)[:, LOOKBACK:].copy()

    data = np.frombuffer(block, np.uint8)
    prev_bytes = drop_lookback(_previous_eight_bytes(data))
    depths = drop_lookback(_word_depths(data))
    contexts = [
        *(prev_bytes >> (64 - 8 * order) for order in ORDERS),
        _word_contexts(prev_bytes, depths),
    ]
    values = drop_lookback(data).astype(np.uint64)
    keys = np.stack(
        [
            _keys(context, values, predictor, slot_bits)
            for predictor, context in enumerate(contexts)
        ]
    )
    return keys, depths.astype(np.int64)


def _count_byte_ngrams(streams: list[bytes]) -> Iterator[ValueCounts]:
    """Count n-grams of each byte plus its longest fixed-order context, packed into the high bytes of an integer."""
    max_order = max(ORDERS)
    end_offsets = np.cumsum([len(stream) + max_order for stream in streams])
    is_valid = np.ones(end_offsets[-1], bool)
    is_valid[end_offsets[:, None] - np.arange(1, max_order + 1)] = False
    windows = np.ndarray(
        end_offsets[-1],
        "<u8",
        (b"\n" * max_order).join([b"", *streams, bytes(8)]),
        strides=(1,),
    )
    for start in range(0, len(windows), MAX_BATCH_BYTES):
        chunk = slice(start, start + MAX_BATCH_BYTES)
        ngrams = (windows[chunk] << (56 - 8 * max_order))[is_valid[chunk]]
        yield count_values(ngrams, np.ones(len(ngrams), np.uint32))


def _split_words(streams: list[bytes]) -> pa.Array:
    """Split streams into words, keeping each word's trailing delimiter."""
    data = np.frombuffer(b"".join(streams), np.uint8)
    return to_binary_array(
        data, np.append(0, np.flatnonzero(_is_word_end(data)) + 1)
    ).cast(pa.binary())


def _count_word_keys(
    word_counts: pa.StructArray, prev_byte: int, slot_bits: int
) -> Iterator[ValueCounts]:
    """Count the word predictor's keys, given the counts of words preceded by ``prev_byte``."""
    words = word_counts.field("values").cast(pa.large_binary())
    counts = word_counts.field("counts").to_numpy()
    for chunk in chunk_slices(to_ragged_bytes(words)[1], MAX_BATCH_BYTES):
        data, offsets = to_ragged_bytes(words[chunk])
        contexts = _word_contexts(
            _previous_eight_bytes(
                np.where(_is_word_end(data), prev_byte, data), prev_byte
            ),
            _word_depths(data),
        )
        byte_counts = np.repeat(counts[chunk].astype(np.uint32), np.diff(offsets))
        yield count_values(_keys(contexts, data, len(ORDERS), slot_bits), byte_counts)
