"""Signature trees over sets of hashes, with a dual-tree traversal that finds candidate pairs for a similarity join.

A leaf is one set's bitmap. An internal node holds the OR of its children's bitmaps and the range of their sizes. These
give an upper bound on the overlap between any set under one node and any set under another. If that bound is too low,
the pair of nodes is pruned along with all its descendant pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FAN_OUT = 4
BITS_PER_ELEMENT = 32
MAX_BATCH_WORDS = 1 << 17


@dataclass(frozen=True)
class Level:
    """The nodes of one tree level. ``hidden`` is the most elements any set under a node loses to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level."""
        group_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
            np.maximum.reduceat(self.hidden, group_starts),
        )

    def may_reach(
        self,
        other: "Level",
        left_idx: np.ndarray,
        right_idx: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        """Return a mask of the node pairs whose sets could reach a Jaccard similarity of ``threshold``."""
        ratio = threshold / (1 + threshold)
        min_overlap = -(
            -(self.smallest[left_idx] + other.smallest[right_idx])
            * ratio.numerator
            // ratio.denominator
        )
        is_candidate = (
            np.minimum(self.largest[left_idx], other.largest[right_idx]) >= min_overlap
        )
        candidates = np.flatnonzero(is_candidate)
        batch_size = max(1, MAX_BATCH_WORDS // self.bitmaps.shape[1])
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            shared_bits = _popcount(
                self.bitmaps[left_idx[batch]] & other.bitmaps[right_idx[batch]]
            )
            collisions = np.minimum(
                self.hidden[left_idx[batch]], other.hidden[right_idx[batch]]
            )
            is_candidate[batch] = shared_bits + collisions >= min_overlap[batch]
        return is_candidate


class SignatureTree:
    """A tree of set bitmaps. ``levels`` is ordered from the leaves up, and leaf ``i`` represents set ``order[i]``."""

    def __init__(self, sets: Sequence[np.ndarray], bits: int, height: int):
        sizes = np.array([len(elements) for elements in sets])
        # Similar sets tend to share a size bucket and minimum element, so this order puts them in the same subtrees.
        self.order = np.lexsort(
            ([elements[0] for elements in sets], np.floor(np.log2(sizes) * 8))
        )
        bitmaps = np.empty((len(sets), bits // 64), np.uint64)
        for leaf, set_idx in enumerate(self.order):
            mask = np.zeros(bits, bool)
            mask[sets[set_idx] & (bits - 1)] = True
            bitmaps[leaf] = np.packbits(mask).view(np.uint64)
        sizes = sizes[self.order]
        self.levels = [Level(bitmaps, sizes, sizes, sizes - _popcount(bitmaps))]
        while len(self.levels) < height:
            self.levels.append(self.levels[-1].parents())


def candidate_pairs(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``left`` and ``right`` indices of all unpruned pairs. If ``right`` is None, self-join ``left``.

    Each set must be sorted and non-empty. Every pair with a similarity of at least ``threshold`` is included.
    """
    sides = [left] if right is None else [left, right]
    if not all(map(len, sides)):
        return np.zeros(0, int), np.zeros(0, int)
    mean_size = sum(len(elements) for side in sides for elements in side) // sum(
        map(len, sides)
    )
    bits, height = max(64, 1 << (BITS_PER_ELEMENT * mean_size).bit_length() - 1), 1
    while FAN_OUT**height < max(map(len, sides)):
        height += 1
    trees = [SignatureTree(side, bits, height) for side in sides]

    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left_idx = right_idx = np.zeros(1, int)
    for level in reversed(range(height)):
        left_level = trees[0].levels[level]
        right_level = trees[-1].levels[level]
        left_idx = np.add.outer(left_idx * FAN_OUT, left_offsets)
        right_idx = np.add.outer(right_idx * FAN_OUT, right_offsets)
        is_valid = (left_idx < len(left_level.bitmaps)) & (
            right_idx < len(right_level.bitmaps)
        )
        if right is None:
            is_valid &= left_idx <= right_idx if level else left_idx < right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        is_candidate = left_level.may_reach(right_level, left_idx, right_idx, threshold)
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    return trees[0].order[left_idx], trees[-1].order[right_idx]


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
