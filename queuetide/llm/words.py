"""Dictionary-encode the words in a batch of texts so expensive operations run once per distinct word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from queuetide.llm.batches import to_ragged_bytes, to_list_array, chunk_slices, row_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BATCH_WORDS = 1 << 18
MAX_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text ``i`` consists of ``distinct[indices[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a ragged array given as flat words and per-text offsets."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, which is equivalent to matching ``WORD_PATTERN``."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = cls.of(word_lists.values, word_lists.offsets.to_numpy())
        # Arrow emits an empty string for leading or trailing whitespace. It stays in `distinct`, unreferenced.
        empty_positions = np.flatnonzero(
            words.indices == pc.index(words.distinct, "").as_py()
        )
        return cls(
            words.distinct,
            np.delete(words.indices, empty_positions),
            words.bounds - np.searchsorted(empty_positions, words.bounds),
        )

    def distinct_portions(self) -> Iterator[pa.Array]:
        """Yield the distinct words in order, in chunks that fit the CPU cache. Always yields at least one chunk."""
        slices = list(
            chunk_slices(to_ragged_bytes(self.distinct)[1], MAX_BATCH_BYTES)
        ) or [slice(0)]
        return (self.distinct[chunk] for chunk in slices)

    def text_portions(self) -> Iterator["Words"]:
        """Yield the texts in chunks, preserving order."""
        for chunk in chunk_slices(self.bounds, MAX_BATCH_WORDS):
            offsets = self.bounds[chunk.start : chunk.stop + 1]
            yield Words(
                self.distinct,
                self.indices[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values in each text, given one value per distinct word."""
        return row_sums(word_values.take(self.indices), self.bounds)

    def concatenate(
        self, ids_per_word: pa.ListArray, end_id: int | None = None
    ) -> pa.ListArray:
        """Build each text's token ids from the ids of each distinct word, appending ``end_id`` if provided."""
        gathered = ids_per_word.take(self.indices)
        ids = gathered.values.to_numpy()
        offsets = gathered.offsets.to_numpy()[self.bounds]
        if end_id is None:
            return to_list_array(ids, offsets)
        return to_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
