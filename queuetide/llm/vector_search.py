"""Exact top-k maximum inner product search over vectors sorted by descending norm.

Spark sorts the vectors by norm and partitions them into blocks. Each query first scans the highest-norm block to get
a score threshold (``floor``): its k-th best score so far. It is then routed only to blocks whose maximum norm can
still reach that threshold. Each task scans one block for one query group (see ``pruned_scan``); neither side is
broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from queuetide.llm.batches import with_computed_columns
from queuetide.llm.pruned_scan import (
    TOLERANCE,
    Basis,
    RotatedVectors,
    as_matrix,
    scan_top_k,
)
from queuetide.llm.shards import sort_into_shards, compute_shard_offsets
from queuetide.operators.skew import top_k_per_group
from queuetide.session import materialize

CELL_KEYS = ("group", "block")

# Larger norms risk floating-point overflow when their squares are summed.
MAX_NORM = 1e100


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    block_components: int = 1 << 20,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need the ``vec_id`` and ``embedding`` columns; others are ignored. Integer vectors produce exact
    ``long`` scores that saturate on overflow; other types produce ``double``. Ties are broken by the smaller id.
    ``skip_own`` excludes the vector with the query's own id. Each task holds ``block_components`` values per side.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm exceeds ``MAX_NORM``.
    Vectors with fewer dimensions are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema[embedding].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    numeric_type = "long" if is_integral else "double"
    valid_queries = materialize(
        _select_valid_vectors(queries, vec_id, embedding, numeric_type), "queries"
    )
    # Among identical vectors only the smallest ids can reach the top k. Keep one extra to allow for a self-match.
    candidates = top_k_per_group(
        _select_valid_vectors(vectors, vec_id, embedding, numeric_type),
        ["vector"],
        ["id"],
        k + 1,
    ).drop("place")
    sorted_vectors = sort_into_shards(candidates, desc("length"), "id")
    items = materialize(
        sorted_vectors.withColumn("place", monotonically_increasing_id() % (1 << 33)),
        "vectors",
    )

    dimensions = (
        items.select("vector")
        .union(valid_queries.select("vector"))
        .agg(F.max(size("vector")))
        .first()[0]
        or 1
    )
    basis = _compute_svd_basis(items, dimensions)
    block_size = max(k + 1, block_components // dimensions)
    block_id = floor((col("shard_start") + col("place")) / block_size)
    items = items.join(
        broadcast(compute_shard_offsets(items, lit(1))), "shard"
    ).withColumn("block", block_id)
    n_groups = max(1, math.ceil(valid_queries.count() / block_size))
    valid_queries = valid_queries.withColumn("group", pmod(F.hash("id"), lit(n_groups)))

    def scan_block(query_group: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            (
                np.zeros(0, np.int64),
                np.zeros(0, np.int64),
                np.zeros(0, np.int64 if is_integral else float),
            )
        ]
        if len(query_group) and len(block):
            results += scan_top_k(
                RotatedVectors(query_group, basis),
                query_group["floor"].to_numpy(),
                RotatedVectors(block, basis),
                k,
                skip_own,
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    def search(routed_queries: DataFrame, routed_items: DataFrame) -> DataFrame:
        # Alias the columns to avoid ambiguous references when both sides share lineage.
        blocks = routed_items.select(
            *(col(name).alias(name) for name in (*CELL_KEYS, "id", "vector"))
        )
        cogrouped = routed_queries.groupBy(*CELL_KEYS).cogroup(
            blocks.groupBy(*CELL_KEYS)
        )
        return cogrouped.applyInArrow(
            scan_block, f"query_id long, vec_id long, score {numeric_type}"
        )

    initial_queries = valid_queries.withColumns(
        {"floor": lit(-math.inf), "block": lit(0).cast("long")}
    )
    first_block = items.filter(col("block") == 0).withColumn(
        "group", explode(sequence(lit(0), lit(n_groups - 1)))
    )
    initial_hits = materialize(search(initial_queries, first_block), "first-hits")
    query_blocks = _find_candidate_blocks(valid_queries, initial_hits, items, k)
    hits = initial_hits.union(
        search(
            query_blocks,
            items.join(query_blocks.select(*CELL_KEYS).distinct(), "block"),
        )
    )
    ranked = top_k_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _select_valid_vectors(
    df: DataFrame, vec_id: str, embedding: str, numeric_type: str
) -> DataFrame:
    """Return ``id``, ``vector`` and ``length`` (L2 norm) per id. Null or non-finite components fail the norm check."""
    typed = df.select(
        col(vec_id).cast("long"), col(embedding).cast(f"array<{numeric_type}>")
    ).toDF("id", "vector")
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    valid = typed.filter(col("id").isNotNull() & (norm <= MAX_NORM))
    return (
        valid.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", norm)
    )


def _compute_svd_basis(items: DataFrame, dimensions: int) -> Basis:
    """Compute the basis by summing per-partition Gram matrices, whose size depends only on ``dimensions``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            matrix = as_matrix(batch["vector"], dimensions).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.flatnonzero(gram), "value": gram[gram != 0]})

    partial_grams = items.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    gram_entries = (
        partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    gram = np.zeros((dimensions, dimensions))
    gram.flat[gram_entries["cell"].to_numpy()] = gram_entries["value"].to_numpy()
    return Basis.from_gram(gram)


def _find_candidate_blocks(
    queries: DataFrame, initial_hits: DataFrame, items: DataFrame, k: int
) -> DataFrame:
    """Return one row per query and remaining ``block`` that could beat the query's score threshold, ``floor``."""
    kth_best = when(count("*") == k, F.min("score").cast("double"))
    thresholds = initial_hits.groupBy(col("query_id").alias("id")).agg(
        kth_best.alias("floor")
    )
    with_thresholds = queries.join(thresholds, "id", "left").fillna(
        -math.inf, ["floor"]
    )
    # Small enough to collect: one value per block of about a million components by default.
    max_norms = np.sort(
        items.groupBy("block")
        .agg(F.max("length").alias("length"))
        .toArrow()["length"]
        .to_numpy()
    )

    def count_blocks(min_norms: pa.Array) -> Iterator[list]:
        yield [len(max_norms) - np.searchsorted(max_norms, min_norms.to_numpy())]

    min_required_norm = coalesce(
        try_divide(col("floor") * (1 - TOLERANCE), "length"), lit(0.0)
    )
    with_block_counts = materialize(
        with_computed_columns(
            with_thresholds, min_required_norm, "blocks long", count_blocks
        ),
        "floors",
    )
    remaining_blocks = when(col("blocks") > 1, sequence(lit(1), col("blocks") - 1))
    return with_block_counts.select(
        "id", "vector", "floor", "group", explode(remaining_blocks).alias("block")
    )
