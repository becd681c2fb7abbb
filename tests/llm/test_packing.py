import random
from collections import defaultdict
from itertools import pairwise

import pytest

from queuetide.llm import queries
from queuetide.llm.packing import DEFAULT_COSTS, pack_best_fit, pack, pack_tokens
from queuetide.llm.tokens import tokenize
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import frame

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def validate_bins(placements: list, costs: dict) -> dict[int, list]:
    bins = defaultdict(list)
    for piece in sorted(placements, key=lambda piece: piece.bin_offset):
        assert piece.bin_offset == sum(
            previous.piece_tokens for previous in bins[piece.bin_id]
        )
        bins[piece.bin_id].append(piece)
    for pieces in bins.values():
        total_tokens = sum(piece.piece_tokens for piece in pieces)
        cheapest_capacity = min(
            (capacity for capacity in costs if capacity >= total_tokens), key=costs.get
        )
        assert {(piece.bin_tokens, piece.capacity) for piece in pieces} == {
            (total_tokens, cheapest_capacity)
        }
    return bins


def test_best_fit_matches_hand_computed_packing():
    # Capacity 8 is cheapest per token. Size 11 needs capacity 16, size 2 fits best with size 6, and the last bin shrinks to 4.
    placements, bins = pack_best_fit([11, 6, 4, 3, 2], {4: 5, 8: 8, 16: 20})
    assert placements == [(0, 0), (1, 0), (0, 11), (2, 0), (1, 6)]
    assert bins == [(15, 16), (8, 8), (3, 4)]


def test_mixed_capacities_cost_less_than_max_capacity_only():
    rng = random.Random(1)
    sizes = sorted(
        (min(8192, int(rng.lognormvariate(6, 1)) + 1) for _ in range(3000)),
        reverse=True,
    )
    mixed_cost, max_only_cost = (
        sum(DEFAULT_COSTS[capacity] for _, capacity in pack_best_fit(sizes, costs)[1])
        for costs in (DEFAULT_COSTS, {8192: 1})
    )
    assert mixed_cost < 0.97 * max_only_cost


def test_packs_all_sample_tokens_with_high_utilization(spark, sample_dir):
    placements = queries.sequence_packing(spark, sample_dir).collect()
    tokenized_df = tokenize(
        queries.read_documents(spark, sample_dir), queries.load_word_encoder()
    )
    packed_counts = defaultdict(int)
    for piece in sorted(placements, key=lambda piece: piece.piece_no):
        assert (
            piece.piece_start
            == packed_counts[piece.doc_id]
            == piece.piece_no * max(DEFAULT_COSTS)
        )
        packed_counts[piece.doc_id] += piece.piece_tokens
    assert packed_counts == dict(tokenized_df.select("doc_id", "n_tokens").collect())
    assert sum(packed_counts.values()) > 0.99 * sum(
        pieces[0].capacity
        for pieces in validate_bins(placements, DEFAULT_COSTS).values()
    )


def test_packing_edge_case_rows_is_independent_of_partitioning(spark):
    costs = {4: 5, 8: 8}
    rows = [
        (1, None),
        (2, 0),
        (3, -4),
        (None, 3),
        (4, 8),
        (5, 17),
        (6, 5),
        (6, 5),
        *((n, 3) for n in range(10, 40)),
    ]
    lengths_df = with_conflicting_columns(
        frame(spark, LENGTHS_SCHEMA, rows), "length", "group", "bin_id"
    )
    single_partition_rows, multi_partition_rows = (
        pack(lengths_df.repartition(n), costs, group_pieces=10).collect()
        for n in (1, 5)
    )
    assert sorted(map(str, single_partition_rows)) == sorted(
        map(str, multi_partition_rows)
    )
    assert len(
        {piece.bin_id >> 32 for piece in single_partition_rows}
    ) > 1 and validate_bins(single_partition_rows, costs)
    assert (
        sum(piece.piece_tokens for piece in single_partition_rows)
        == 3 + 8 + 17 + 5 + 5 + 90
    )
    assert sorted(
        piece.piece_tokens for piece in single_partition_rows if piece.doc_id == 5
    ) == [1, 8, 8]


def test_packed_sequences_contain_each_token_exactly_once(spark):
    tokenized_df = tokenize(
        documents(spark, [*EDGE_CASE_TEXTS, LONG_TEXTS[0]]), queries.load_word_encoder()
    )
    ids_by_doc = dict(tokenized_df.select("doc_id", "ids").collect())
    bins = validate_bins(pack(tokenized_df, group_pieces=10).collect(), DEFAULT_COSTS)
    for sequence in pack_tokens(tokenized_df, group_pieces=10).collect():
        pieces = bins.pop(sequence.bin_id)
        expected_ids = b"".join(
            ids_by_doc[piece.doc_id][2 * piece.piece_start :][: 2 * piece.piece_tokens]
            for piece in pieces
        )
        assert sequence.ids == expected_ids.ljust(2 * sequence.capacity, b"\0")
        assert list(zip(sequence.doc_ids, sequence.offsets)) == [
            (piece.doc_id, piece.bin_offset) for piece in pieces
        ]
        assert sequence.piece_starts == [piece.piece_start for piece in pieces]
    assert not bins


def test_preserves_tokens_for_rows_with_null_and_duplicate_ids(spark):
    rows = [
        (None, 1, b"aaaa"),
        (None, 1, b"bbbb"),
        (1, 2, b"ccccdddd"),
        (1, 2, b"ccccdddd"),
        (1, 2, b"eeeeffff"),
    ]
    tokenized_df = frame(
        spark,
        f"{LENGTHS_SCHEMA}, ids binary",
        [*rows, (2, 0, b""), (3, None, None), (4, 2, None)],
    )
    tokenized_df = with_conflicting_columns(
        tokenized_df, "group", "piece_no", "offsets"
    )
    single_partition_rows, multi_partition_rows = (
        sorted(pack_tokens(tokenized_df.repartition(n), {3: 3}).collect())
        for n in (1, 4)
    )
    pieces = [
        (doc_id, stop - start, sequence.ids[4 * start : 4 * stop])
        for sequence in single_partition_rows
        for doc_id, (start, stop) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, sequence.bin_tokens])
        )
    ]
    assert single_partition_rows == multi_partition_rows and sorted(
        pieces, key=str
    ) == sorted(rows, key=str)
    assert [len(sequence.ids) for sequence in single_partition_rows] == [12, 12, 12]


def test_handles_empty_input_and_rejects_empty_costs(spark):
    assert pack(frame(spark, LENGTHS_SCHEMA, [])).collect() == []
    assert (
        pack_tokens(frame(spark, f"{LENGTHS_SCHEMA}, ids binary", [])).collect() == []
    )
    with pytest.raises(ValueError, match="at least one length"):
        pack(frame(spark, LENGTHS_SCHEMA, []), {})
