"""Variable-capacity best-fit packing of documents into training sequences of several allowed lengths.

Pieces are hash-partitioned into groups of a few thousand, and each group is packed with best-fit decreasing. A group
wastes little more than its last bin, so the result is as efficient as a single global packing.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from queuetide.llm.batches import to_binary_array, to_ragged_bytes, to_list_array
from queuetide.session import materialize

PLACEMENTS_SCHEMA = (
    "doc_id long, piece_no int, piece_start long, piece_tokens int, "
    "bin_id long, bin_offset int, bin_tokens int, capacity int"
)
SEQUENCES_SCHEMA = (
    "bin_id long, capacity int, bin_tokens int, "
    "doc_ids array<long>, piece_starts array<long>, offsets array<int>, ids binary"
)

PIECES_PER_GROUP = 4096


def training_costs(
    lengths: Sequence[int], overhead: int = 64, model_width: int = 4096
) -> dict[int, float]:
    """Return the cost, in tokens, of one sequence of each length: fixed ``overhead`` plus tokens plus attention."""
    return {
        length: overhead + length + length * length / (12 * model_width)
        for length in lengths
    }


DEFAULT_COSTS = training_costs((512, 1024, 2048, 4096, 8192))


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pack items in the given order. Return (bin, offset) for each item and (load, capacity) for each bin.

    Each item goes to the open bin, of any capacity, that it leaves with the least free space; ties go to the oldest
    bin. If it fits in none, a new bin is opened with the lowest cost per token among the capacities large enough.
    Finally, every bin is downsized to the cheapest capacity that fits its load.
    """
    by_token_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    loads, placements = [], []
    for size in sizes:
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            free_space = next(
                capacity for capacity in by_token_cost if capacity >= size
            )
            bin_index = len(loads)
            loads.append(0)
        placements.append((bin_index, loads[bin_index]))
        loads[bin_index] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return placements, [
        (load, next(capacity for capacity in by_cost if capacity >= load))
        for load in loads
    ]


def pack(
    documents: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    group_pieces: int = PIECES_PER_GROUP,
    doc_id: str = "doc_id",
    n_tokens: str = "n_tokens",
) -> DataFrame:
    """Return one row per document piece with its assigned bin, following ``PLACEMENTS_SCHEMA``.

    ``costs`` maps each allowed sequence length to its cost. Only documents longer than the maximum length are split,
    into full-length pieces and a remainder, and no tokens are dropped. A piece covers ``piece_tokens`` tokens from
    ``piece_start`` and is placed at ``bin_offset`` in a bin that uses ``bin_tokens`` of its ``capacity``.

    Null or non-positive lengths produce no pieces. Duplicate rows and null ids are packed like any others, length ties
    are broken by id, and other columns are ignored. The result is independent of the input partitioning.
    """
    lengths = documents.select(
        col(doc_id).alias("doc_id"), col(n_tokens).alias("n_tokens")
    )
    return _pack_groups(
        _pieces(lengths, costs).drop("n_tokens"),
        costs,
        group_pieces,
        lambda placed: placed,
        PLACEMENTS_SCHEMA,
    )


def pack_tokens(
    tokenized: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack the output of ``tokens.tokenize`` into the same bins as :func:`pack`, following ``SEQUENCES_SCHEMA``.

    ``ids`` holds a bin's tokens, zero-padded to its capacity. For each piece, ``offsets`` gives its start in the bin,
    which defines the attention mask, and ``doc_ids`` and ``piece_starts`` give its source document and position.

    Null ``ids`` produce no pieces, and other edge cases are handled as in :func:`pack`. The tokens are shuffled once,
    and a task holds about ``group_pieces`` pieces.
    """
    token_bytes = try_divide(F.length("ids"), "n_tokens").cast("int")
    token_ids = col("ids").substr(
        (col("piece_start") * token_bytes + 1).cast("int"),
        col("piece_tokens") * token_bytes,
    )
    pieces = _pieces(
        tokenized.select("doc_id", "n_tokens", "ids").dropna(subset="ids"), costs
    )
    return _pack_groups(
        pieces.withColumn("ids", token_ids).drop("n_tokens"),
        costs,
        group_pieces,
        _build_sequences,
        SEQUENCES_SCHEMA,
    )


def _pieces(documents: DataFrame, costs: Mapping[int, float]) -> DataFrame:
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    max_length = max(costs)
    length = col("n_tokens").cast("long")
    starts = when(length > 0, sequence(lit(0), length - 1, lit(max_length)))
    exploded = documents.select(
        "*", posexplode(starts).alias("piece_no", "piece_start")
    )
    piece_tokens = least(length - col("piece_start"), lit(max_length)).cast("int")
    return exploded.withColumns(
        {"doc_id": col("doc_id").cast("long"), "piece_tokens": piece_tokens}
    )


def _pack_groups(
    pieces: DataFrame,
    costs: Mapping[int, float],
    group_pieces: int,
    finalize: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Pack each group, add the ``PLACEMENTS_SCHEMA`` bin columns to its pieces, and apply ``finalize`` to the result."""

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        tiebreakers = [
            name for name in ("doc_id", "piece_no", "ids") if name in group.column_names
        ]
        sort_keys = [
            ("piece_tokens", "descending"),
            *((name, "ascending") for name in tiebreakers),
        ]
        ordered = group.drop_columns("group").sort_by(sort_keys)
        placements, bins = (
            np.array(part, np.int32)
            for part in pack_best_fit(ordered["piece_tokens"].to_pylist(), costs)
        )
        bin_indices, offsets = placements.T
        bin_columns = {
            "bin_id": bin_indices.astype(np.int64) + (key[0].as_py() << 32),
            "bin_offset": offsets,
            "bin_tokens": bins[bin_indices, 0],
            "capacity": bins[bin_indices, 1],
        }
        return finalize(
            pa.table(dict(zip(ordered.column_names, ordered.columns)) | bin_columns)
        )

    materialized = materialize(pieces, "pieces", compression="zstd")
    n_groups = max(1, math.ceil(materialized.count() / group_pieces))
    group_id = pmod(
        xxhash64("doc_id", "piece_no", "piece_start", "piece_tokens"), lit(n_groups)
    )
    return (
        materialized.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def _build_sequences(placed: pa.Table) -> pa.Table:
    (pieces,) = (
        placed.sort_by([("bin_id", "ascending"), ("bin_offset", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    starts = np.flatnonzero(pieces["bin_offset"].to_numpy() == 0)
    bins = pieces.select(["bin_id", "capacity", "bin_tokens"]).take(starts)
    bounds = np.append(starts, len(pieces))
    data, piece_bounds = to_ragged_bytes(pieces["ids"])
    token_bytes = len(data) // pc.sum(bins["bin_tokens"]).as_py()
    sizes = (token_bytes * bins["capacity"].to_numpy()).tolist()
    ids = [
        tokens.as_py().ljust(size, b"\0")
        for tokens, size in zip(to_binary_array(data, piece_bounds[bounds]), sizes)
    ]
    source_columns = {
        "doc_ids": "doc_id",
        "piece_starts": "piece_start",
        "offsets": "bin_offset",
    }
    list_columns = {
        name: to_list_array(pieces[source], bounds)
        for name, source in source_columns.items()
    }
    return pa.table(
        dict(zip(bins.column_names, bins.columns)) | list_columns | {"ids": ids}
    )
