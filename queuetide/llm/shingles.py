"""Convert texts to sets of word shingles, each stored as a 64-bit hash."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from queuetide.llm.batches import to_ragged_bytes, chunk_slices
from queuetide.llm.words import Words

MAX_BATCH_BYTES = 2 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer words produces a single shingle of all its words. A text with no words produces an empty set.
    """
    for chunk in chunk_slices(to_ragged_bytes(texts)[1], MAX_BATCH_BYTES):
        words = Words.split(pc.ascii_lower(texts[chunk]))
        distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )
        # Zero-pad each text so that short texts still fill one shingle.
        padded = np.insert(
            word_hashes.take(words.indices), np.repeat(words.bounds[1:], width - 1), 0
        )
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (hashes ^ hashes >> 29) * _GOLDEN_RATIO + padded[
                offset : offset + len(hashes)
            ]
        for i, (start, size) in enumerate(
            zip(words.bounds.tolist(), np.diff(words.bounds).tolist())
        ):
            shingles = np.sort(
                hashes[start + i * (width - 1) :][
                    : size and max(1, size - width + 1)
                ].view(np.int64)
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two arrays of distinct values."""
    combined = np.concatenate([left, right])
    combined.sort()
    return int(np.count_nonzero(combined[1:] == combined[:-1]))
