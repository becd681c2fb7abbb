"""Top-k inner product search over one block of vectors, scanned in descending norm order (Li et al. 2017).

Two Cauchy-Schwarz bounds prune most pairs. A query terminates early once its norm times the next vector's norm falls
below its k-th best score. In the SVD basis, where the leading coordinates hold most of the energy, a partial inner
product plus the product of the two residual norms gives a second upper bound that often rules a pair out.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from queuetide.llm.batches import sizes_to_offsets, positions_in_rows

# Cumulative energy fractions at which partial sums are checked.
ENERGY_FRACTIONS = (0.8, 0.93)

# Bounds are widened by this fraction of the product of the norms, well above any rounding error.
TOLERANCE = 1e-9

QUERIES_AT_ONCE = 256
VECTORS_AT_ONCE = 2048
COMPONENTS_AT_ONCE = 1 << 20
_MAX_SCORE = np.nextafter(2.0**63, 0)

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Basis:
    """Right singular vectors by descending singular value, and the dimension counts at which to check partial sums."""

    rotation: np.ndarray
    cuts: list[int]

    @classmethod
    def from_gram(cls, gram: np.ndarray) -> "Basis":
        """Build the basis from the Gram matrix ``X.T @ X``, where ``X`` has one row per vector."""
        rotation, energy, _ = np.linalg.svd(gram, hermitian=True)
        cut_indices = np.searchsorted(
            np.cumsum(energy), np.multiply(ENERGY_FRACTIONS, energy.sum())
        )
        return cls(rotation, sorted(set((cut_indices + 1).tolist())))


class RotatedVectors:
    """Rows of ``id`` and ``vector`` rotated into the SVD basis, with their norms and residual norms after each cut."""

    def __init__(self, table: pa.Table, basis: Basis):
        self.ids = table["id"].to_numpy()
        self.exact = as_matrix(table["vector"].combine_chunks(), len(basis.rotation))
        rotated = self.exact @ basis.rotation
        self.lengths = np.linalg.norm(rotated, axis=1)
        self.slabs = [
            np.ascontiguousarray(rotated[:, start:stop])
            for start, stop in pairwise([0, *basis.cuts])
        ]
        self.remainders = [
            np.linalg.norm(rotated[:, cut:], axis=1) for cut in basis.cuts
        ]


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    values = vectors.flatten().to_numpy()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[
        np.repeat(np.arange(len(sizes)), sizes),
        positions_in_rows(sizes_to_offsets(sizes)),
    ] = values
    return matrix


def scan_top_k(
    queries: RotatedVectors,
    thresholds: np.ndarray,
    items: RotatedVectors,
    k: int,
    skip_own: bool,
) -> Iterator[Hits]:
    """Yield query ids, item ids and scores for each query's top ``k`` items scoring at or above its threshold."""
    norm_order = np.argsort(-items.lengths)
    thresholds = thresholds.copy()
    for start in range(0, len(thresholds), QUERIES_AT_ONCE):
        active = np.arange(start, min(start + QUERIES_AT_ONCE, len(thresholds)))
        top_hits = active[:0], items.ids[:0], np.zeros(0, items.exact.dtype)
        for chunk in _growing_chunks(norm_order, k + 1):
            upper_bounds = queries.lengths * items.lengths[chunk[0]]
            min_scores = thresholds - TOLERANCE * upper_bounds
            active = active[upper_bounds[active] >= min_scores[active]]
            if not len(active):
                break
            query_idx, item_idx = _prune_candidates(
                queries, active, min_scores, items, chunk
            )
            if skip_own:
                not_self = queries.ids[query_idx] != items.ids[item_idx]
                query_idx = query_idx[not_self]
                item_idx = item_idx[not_self]
            chunk_hits = (
                query_idx,
                items.ids[item_idx],
                _scores(queries, query_idx, items, item_idx),
            )
            top_hits = _keep_top_k(
                *map(np.concatenate, zip(top_hits, chunk_hits)), k, thresholds
            )
        yield queries.ids[top_hits[0]], *top_hits[1:]


def _growing_chunks(order: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield chunks that double in size up to a cap. Small early chunks raise the thresholds that prune later ones."""
    start = 0
    while start < len(order):
        yield order[start : start + size]
        start = start + size
        size = min(2 * size, VECTORS_AT_ONCE)


def _prune_candidates(
    queries: RotatedVectors,
    active: np.ndarray,
    min_scores: np.ndarray,
    items: RotatedVectors,
    chunk: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    partial_sums = queries.slabs[0][active] @ items.slabs[0][chunk].T
    upper_bounds = partial_sums + np.outer(
        queries.remainders[0][active], items.remainders[0][chunk]
    )
    rows, columns = np.nonzero(upper_bounds >= min_scores[active, None])
    query_idx = active[rows]
    item_idx = chunk[columns]
    partial_sums = partial_sums[rows, columns]
    for cut in range(1, len(items.slabs)):
        partial_sums += _rowwise_dot(
            queries.slabs[cut], query_idx, items.slabs[cut], item_idx
        )
        is_candidate = (
            partial_sums
            + queries.remainders[cut][query_idx] * items.remainders[cut][item_idx]
            >= min_scores[query_idx]
        )
        query_idx = query_idx[is_candidate]
        item_idx = item_idx[is_candidate]
        partial_sums = partial_sums[is_candidate]
    return query_idx, item_idx


def _scores(
    queries: RotatedVectors,
    asking: np.ndarray,
    items: RotatedVectors,
    found: np.ndarray,
) -> np.ndarray:
    """Compute inner products of the unrotated vectors. Integer scores are exact, or clamped on int64 overflow."""
    scores = _rowwise_dot(queries.exact, asking, items.exact, found)
    large_idx = np.flatnonzero(
        queries.lengths[asking] * items.lengths[found] > _MAX_SCORE / 2
    )
    if scores.dtype.kind == "i" and len(large_idx):
        approx_scores = _rowwise_dot(
            queries.exact, asking[large_idx], items.exact, found[large_idx], float
        )
        overflowed = np.abs(approx_scores) > _MAX_SCORE
        scores[large_idx[overflowed]] = np.sign(approx_scores[overflowed]) * _MAX_SCORE
    return scores


def _rowwise_dot(
    left: np.ndarray,
    left_idx: np.ndarray,
    right: np.ndarray,
    right_idx: np.ndarray,
    dtype=None,
) -> np.ndarray:
    batch_size = max(1, COMPONENTS_AT_ONCE // left.shape[1])
    batches = (
        slice(start, start + batch_size)
        for start in range(0, len(left_idx) + 1, batch_size)
    )
    return np.concatenate(
        [
            np.einsum(
                "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]], dtype=dtype
            )
            for batch in batches
        ]
    )


def _keep_top_k(
    asking: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> Hits:
    """Keep each query's top ``k`` hits and raise its threshold in place to the k-th best score."""
    eligible = np.flatnonzero(scores >= thresholds[asking])
    order = eligible[np.lexsort((ids[eligible], -scores[eligible], asking[eligible]))]
    ranks = np.arange(len(order)) - np.searchsorted(asking[order], asking[order])
    kth_idx = order[ranks == k - 1]
    top_idx = order[ranks < k]
    thresholds[asking[kth_idx]] = scores[kth_idx]
    return asking[top_idx], ids[top_idx], scores[top_idx]
