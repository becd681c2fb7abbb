"""Vectorised SentencePiece BPE encoding and decoding.

The distinct words of a batch are stored in one flat array of symbols. Each merge round finds the minimum pair rank of
every word with one segmented reduction, merges the leftmost such pair in all words at once and compacts the array,
until no mergeable pair remains. The sentencepiece library is only used to load and validate the model file.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from queuetide.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    to_ragged_bytes,
    to_list_array,
    chunk_slices,
    text_or_empty,
    with_computed_columns,
)
from queuetide.llm.words import MAX_BATCH_WORDS, Words

SPACE_MARK = "▁"
NO_RANK = 1 << 30

# Each merge takes one round, so the cost is quadratic in word length. Longer words fall back to a heap-based merge.
MAX_VECTORIZED_WORD_LENGTH = 1024

_PROBE_TEXT = "  The ﬁnal Ａ-test:\tunbelievably   naïve 12345 words, 漢字 🙂\r\n"
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class MergeRules:
    """BPE rules for every pair of pieces that concatenates to another piece. Rule -1 (the last) means no merge."""

    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, vocab: dict[str, int], scores: np.ndarray) -> "MergeRules":
        """Build the rules from a vocabulary. Pieces with equal scores share a rank, so ties are broken by position."""
        piece_ranks = np.unique(-scores, return_inverse=True)[1]
        rules = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        merged = np.array(list(rules.values()))
        return cls(
            pd.Index(list(rules)), np.append(piece_ranks[merged], NO_RANK), merged
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rule index for each pair of symbols, or -1 if there is none."""
        return self.pairs.get_indexer(left << 32 | right)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge each word of a ragged array. Return each piece's id at its first character, and -1 elsewhere."""
        pieces = np.full(len(symbols), -1)
        sizes = np.diff(offsets)
        is_short = sizes <= MAX_VECTORIZED_WORD_LENGTH
        in_short_word = np.repeat(is_short, sizes)
        pieces[in_short_word] = self._merge_in_rounds(
            symbols[in_short_word], sizes[is_short]
        )
        for start, stop in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            pieces[start:stop] = self._merge_with_heap(symbols[start:stop].tolist())
        return pieces

    def _merge_in_rounds(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        pieces = np.full(len(symbols), -1)
        positions = np.arange(len(symbols))
        rules = self.find(symbols, np.roll(symbols, -1))
        rules[np.cumsum(sizes) - 1] = -1
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            # Pack rank into the high bits and position into the low, so a word's minimum is its leftmost best pair.
            best = np.minimum.reduceat(
                self.ranks[rules] << 32 | np.arange(len(rules)), offsets[:-1]
            )
            can_merge = best >> 32 != NO_RANK
            active = np.repeat(can_merge, sizes)
            pieces[positions[~active]] = symbols[~active]

            idx = best[can_merge] & 0xFFFFFFFF
            symbols[idx], active[idx + 1] = self.merged[rules[idx]], False
            has_left = idx[idx > offsets[:-1][can_merge]]
            has_right = idx[idx + 2 < offsets[1:][can_merge]]
            rules[idx] = -1
            rules[has_left - 1] = self.find(symbols[has_left - 1], symbols[has_left])
            rules[has_right] = self.find(symbols[has_right], symbols[has_right + 2])

            keep = np.flatnonzero(active)
            symbols = symbols[keep]
            rules = rules[keep]
            positions = positions[keep]
            sizes = sizes[can_merge] - 1
        return pieces

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        rules = dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))
        )
        size, heap = len(symbols), []
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))

        def push_pair(left: int, right: int) -> None:
            if (
                left >= 0
                and right < size
                and (pair := symbols[left] << 32 | symbols[right]) in rules
            ):
                heapq.heappush(heap, (rules[pair][0], left, right, pair))

        for i in range(size - 1):
            push_pair(i, i + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = rules[pair][1], -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left], left)
                push_pair(left, next_idx[left])
        return symbols


class PieceModel:
    """Lookup tables for a BPE model with byte fallback, a leading space marker and no other normalisation.

    Any other kind of model raises ``ValueError``, since its ids would differ from the sentencepiece library's.
    """

    def __init__(self, model_file: str):
        processor = SentencePieceProcessor(model_file=model_file)
        all_ids = range(processor.get_piece_size())
        self.end_id = processor.eos_id()
        self._size = len(all_ids)
        self._control = np.array([processor.is_control(i) for i in all_ids])
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special = {processor.unk_id(): " ⁇ ".encode()} | dict.fromkeys(
            np.flatnonzero(self._control).tolist(), b""
        )
        special |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        texts = {
            i: processor.id_to_piece(i).replace(SPACE_MARK, " ")
            for i in all_ids
            if i not in special
        }

        vocab = {text: i for i, text in texts.items()}
        char_ids = {ord(text): i for text, i in vocab.items() if len(text) == 1}
        self._letters = pd.Index(list(char_ids))
        self._letter_ids = np.array([*char_ids.values(), -1])
        self._rules = MergeRules.of(
            vocab, np.array([processor.get_score(i) for i in all_ids])
        )

        # Decoding table: the bytes of each piece, then its bytes at the start of a text, then U+FFFD.
        inner = [special[i] if i in special else texts[i].encode() for i in all_ids]
        leading = [
            special[i] if i in special else texts[i].removeprefix(" ").encode()
            for i in all_ids
        ]
        self._spellings = pa.array([*inner, *leading, "�".encode()], pa.large_binary())

        spans_words = any(" " in text.lstrip(" ") for text in vocab)
        (probe_ids,) = self.encode(pa.array([_PROBE_TEXT]), add_end=False)
        if (
            spans_words
            or processor.unk_id() in self._byte_ids
            or probe_ids[0].as_py() != processor.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback and identity normalisation"
            )

    def encode(self, texts: pa.Array, add_end: bool) -> Iterator[pa.ListArray]:
        """Encode texts to token ids, yielding the results in chunks."""
        words = _pretokenize(texts)
        ids_per_word = pa.concat_arrays(
            [self._encode_words(chunk) for chunk in words.distinct_portions()]
        )
        return (
            chunk.concatenate(ids_per_word, self.end_id if add_end else None)
            for chunk in words.text_portions()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Each invalid UTF-8 byte becomes U+FFFD."""
        ids = id_lists.flatten().to_numpy(zero_copy_only=False)
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if not np.all((ids >= 0) & (ids < self._size)):
            raise ValueError("a piece id is null or not in the model")
        is_control = self._control.take(ids)
        lookup_idx = ids.astype(np.int64)
        non_control = np.append(np.flatnonzero(~is_control), len(ids))
        first = non_control[np.searchsorted(non_control, offsets[:-1])]
        lookup_idx[first[first < offsets[1:]]] += self._size
        # A control piece decodes to nothing, but a multi-byte character cannot span it.
        after_control = np.flatnonzero(is_control[:-1]) + 1
        lookup_idx[
            after_control[np.isin(ids[after_control], self._byte_ids[0x80:0xC0])]
        ] = (2 * self._size)
        data, piece_offsets = to_ragged_bytes(self._spellings.take(lookup_idx))
        return pa.array(
            [
                _decode_utf8(raw)
                for raw in to_binary_array(data, piece_offsets[offsets]).to_pylist()
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_ragged_bytes(words)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        symbols = self._letter_ids[self._letters.get_indexer(code_points)]
        ids = np.full(len(data), -1, np.int32)
        ids[char_starts] = self._rules.apply(
            symbols, np.searchsorted(char_starts, offsets)
        )
        is_unknown = np.repeat(symbols < 0, np.diff(char_starts, append=len(data)))
        ids[is_unknown] = self._byte_ids[data[is_unknown]]
        return to_list_array(ids[ids >= 0], sizes_to_offsets(ids >= 0)[offsets])


def encode(
    documents: DataFrame,
    model_file: str,
    add_end: bool = True,
    decoded: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add ``ids``, matching the sentencepiece library's encoding of each full text, and optionally ``decoded``.

    A null text is treated as empty and gets only the EOS id. Duplicate rows are each encoded; among pairs of equal
    rank the leftmost merges first. Other columns pass through unless an output column has the same name. There is no
    shuffle, and only the model's tables are broadcast.
    """
    model = documents.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def encode_batch(texts: pa.Array) -> Iterator[list[pa.Array]]:
        for ids in model.value.encode(texts, add_end):
            yield [ids, model.value.decode(ids)] if decoded else [ids]

    schema = "ids array<int>, decoded string" if decoded else "ids array<int>"
    return with_computed_columns(
        documents, text_or_empty(text_col), schema, encode_batch
    )


def decode(df: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the sentencepiece decoding of ``ids_col``. Null lists count as empty; unknown ids raise."""
    model = df.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def decode_batch(id_lists: pa.ListArray) -> Iterator[list[pa.Array]]:
        return (
            [model.value.decode(id_lists[chunk])]
            for chunk in chunk_slices(id_lists.offsets.to_numpy(), MAX_BATCH_WORDS)
        )

    return with_computed_columns(df, col(ids_col), "decoded string", decode_batch)


def _pretokenize(texts: pa.Array) -> Words:
    """Prepend a space to each non-empty text, then split before every run of spaces."""
    plain = pc.replace_substring(texts, SPACE_MARK, " ")
    data, offsets = to_ragged_bytes(
        pc.if_else(
            pc.equal(plain, ""), plain, pc.binary_replace_slice(plain, 0, 0, " ")
        )
    )
    is_space = data == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_word_start[1:-1])
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return Words.of(
        to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
