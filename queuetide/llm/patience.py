"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Return the index pairs of matching items, in increasing order in both sequences.

    The common prefix and suffix are matched first. In between, the longest increasing subsequence of items unique to
    each range provides anchors, and the gaps between anchors are aligned in the same way.
    """
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches.append((left_range[end], right_range[end]))
                left_range = left_range[rest]
                right_range = right_range[rest]
        left_positions, right_positions = _unique_positions(
            left, left_range
        ), _unique_positions(right, right_range)
        common = [
            (pos, right_positions[item])
            for item, pos in left_positions.items()
            if item in right_positions
        ]
        if anchors := _longest_increasing_subsequence(common):
            matches += anchors
            before, after = [(left_range.start - 1, right_range.start - 1), *anchors], [
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(low[0] + 1, high[0]), range(low[1] + 1, high[1]))
                for low, high in zip(before, after)
            ]
    return sorted(matches)


def _unique_positions(
    items: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    counts = Counter(items[pos] for pos in positions)
    return {items[pos]: pos for pos in positions if counts[items[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops: list[tuple[int, int]] = []
    predecessors = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
