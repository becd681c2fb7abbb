"""Subword segmentation lattices for batches of words, marginalised with the forward algorithm."""

import base64
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from queuetide.llm.batches import to_ragged_bytes, positions_in_rows, row_sums

# Words are split into segments of at most this many bytes, and pieces never cross a segment boundary. This bounds
# the number of steps in the algorithm for arbitrarily long words without truncating them.
MAX_SEGMENT_BYTES = 128


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie of the vocabulary. Entry ``i`` of ``branches`` is ``node << 8 | byte`` and leads to node ``i + 1``."""

    branches: pd.Index
    piece_at: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: list[bytes]) -> "PieceTrie":
        """Build a trie, adding any missing single-byte pieces so that every word has a segmentation."""
        pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        branches, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = branches.setdefault(node << 8 | byte, len(branches) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(branches) + 1, -1)
        piece_at[terminal_nodes] = np.arange(len(pieces))
        return cls(pd.Index(list(branches)), piece_at, len(pieces))

    @classmethod
    def from_rank_file(cls, path: str) -> "PieceTrie":
        """Load a tiktoken file, where each line holds a Base64-encoded piece followed by its rank."""
        return cls.of(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )


class Lattice:
    """A graph in which each occurrence of a piece in the words is an edge between two byte boundaries.

    Edges are grouped into steps by their end position in the word and their length. Edges in a step share no endpoints
    and depend only on earlier steps, so each step is one vectorised numpy operation over all words.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, bounds = to_ragged_bytes(words)
        positions = positions_in_rows(bounds) % MAX_SEGMENT_BYTES
        segment_bounds = np.append(np.flatnonzero(positions == 0), len(data))
        sizes = np.diff(segment_bounds)
        self._stretches_of_words = np.searchsorted(segment_bounds, bounds)
        self._firsts = segment_bounds[:-1] + np.arange(len(sizes))
        self._lasts = self._firsts + sizes
        self._n_boundaries = len(data) + len(sizes)
        self._n_pieces = trie.size

        starts, lengths, piece_ids = _find_piece_matches(
            data, np.repeat(sizes, sizes) - positions, trie
        )
        steps = (
            (positions[starts] + lengths - 1) * MAX_SEGMENT_BYTES + lengths - 1
        ).astype(np.uint16)
        order = np.argsort(steps, kind="stable")
        self._sources = (np.repeat(self._firsts, sizes) + positions)[starts[order]]
        self._targets = self._sources + lengths[order]
        self._pieces = piece_ids[order]
        step_starts = np.flatnonzero(np.diff(steps[order])) + 1
        self._steps = [
            slice(*span) for span in pairwise([0, *step_starts.tolist(), len(order)])
        ]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under a unigram model, marginalised over its segmentations."""
        return row_sums(
            self._forward(log_probs.take(self._pieces))[self._lasts],
            self._stretches_of_words,
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighted by ``word_counts``, using the forward-backward algorithm."""
        weights = log_probs.take(self._pieces)
        forward = self._forward(weights)
        backward = self._sweep(
            self._lasts, self._targets, self._sources, weights, self._steps[::-1]
        )
        segment = np.searchsorted(self._lasts, self._targets)
        posteriors = np.exp(
            forward[self._sources]
            + weights
            + backward[self._targets]
            - forward[self._lasts][segment]
        )
        segment_counts = np.repeat(word_counts, np.diff(self._stretches_of_words))
        return np.bincount(
            self._pieces, posteriors * segment_counts[segment], self._n_pieces
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._firsts, self._sources, self._targets, weights, self._steps
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        sums = np.full(self._n_boundaries, -np.inf)
        sums[start_nodes] = 0
        for step in steps:
            sums[targets[step]] = np.logaddexp(
                sums.take(targets[step]), sums.take(sources[step]) + weights[step]
            )
        return sums


def _find_piece_matches(
    data: np.ndarray, remaining_bytes: np.ndarray, trie: PieceTrie
) -> tuple[np.ndarray, ...]:
    """Return the start, length and piece id of every match, traversing the trie from all byte offsets at once."""
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    matches = []
    for length in count(1):
        nodes = trie.branches.get_indexer(nodes << 8 | data[starts + length - 1]) + 1
        piece_ids = trie.piece_at[nodes]
        matched = np.flatnonzero(piece_ids >= 0)
        matches.append(
            (starts[matched], np.full(len(matched), length), piece_ids[matched])
        )
        active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > length))
        if not len(active):
            return tuple(np.concatenate(column) for column in zip(*matches))
        starts, nodes = starts[active], nodes[active]
