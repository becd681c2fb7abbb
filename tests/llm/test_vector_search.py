import math

import numpy as np
import pyarrow as pa
import pytest

from queuetide.llm import pruned_scan, queries
from queuetide.llm.vector_search import top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, frame


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def search(
    spark,
    rows: list[tuple],
    k: int,
    element_type: str = "long",
    every: int = 1,
    **options,
) -> list:
    vectors_df = with_conflicting_columns(
        frame(spark, f"vec_id long, embedding array<{element_type}>", rows),
        "id",
        "score",
        "block",
    )
    return sorted(
        top_inner_products(
            vectors_df, vectors_df.filter(f"vec_id % {every} = 0"), k, **options
        ).collect()
    )


def generate_anisotropic_vectors(n_vectors: int) -> np.ndarray:
    """Generate vectors with norms spanning two orders of magnitude and most variance in a few non-axis-aligned directions."""
    rng = np.random.default_rng(n_vectors)
    rotated = (
        rng.normal(size=(n_vectors, 16))
        * 0.7 ** np.arange(16)
        @ np.linalg.qr(rng.normal(size=(16, 16)))[0]
    )
    return np.floor(30 * rotated * rng.lognormal(0, 1, (n_vectors, 1))).astype(np.int64)


def test_sample_matches_sql_reference(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir),
        queries.TOP_INNER_PRODUCTS_SQL,
        sample_dir,
    )


@pytest.mark.parametrize("kind", ["uneven", "ties"])
def test_matches_brute_force_across_blocks_and_groups(spark, kind):
    matrix = (
        generate_anisotropic_vectors(400)
        if kind == "uneven"
        else np.random.default_rng(1).integers(-1, 2, (400, 4))
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -100))
    results = search(
        spark, list(vectors.items()), 5, every=4, block_components=40 * matrix.shape[1]
    )
    assert results == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 4 == 0], 5
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        0: [1.0, 2.0],
        1: [],
        2: [0.0, 0.0],
        3: [-1.5],
        4: [1.0, 2.0, 3.0],
        5: [-2.0, -2.0],
    }
    invalid_rows = [
        (None, [9.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (4, [7.0]),
        (0, valid_vectors[0]),
    ]
    assert search(
        spark, [*valid_vectors.items(), *invalid_rows], 20, "double"
    ) == brute_force_top_k(valid_vectors, list(valid_vectors), 20)


def test_large_integer_scores_are_exact_until_int64_overflow(spark):
    vectors = {0: [2**30, 1], 1: [2**30, 2], 2: [2**30, 3]}
    assert search(spark, list(vectors.items()), 1) == brute_force_top_k(
        vectors, list(vectors), 1
    )
    assert [
        row.score for row in search(spark, [(0, [2**62]), (1, [-(2**62)])], 1)
    ] == [1024 - 2**63] * 2


def test_handles_empty_and_single_row_input(spark):
    assert search(spark, [], 3) == search(spark, [(0, [1])], 3) == []
    assert search(spark, [(0, [2])], 3, skip_own=False) == [(0, 1, 0, 4)]


@pytest.mark.alone
def test_bounds_prune_most_inner_products(monkeypatch):
    matrix = generate_anisotropic_vectors(5000)
    pair_counts = []
    original_scores = pruned_scan._scores
    monkeypatch.setattr(
        pruned_scan,
        "_scores",
        lambda *args: pair_counts.append(len(args[1])) or original_scores(*args),
    )
    basis = pruned_scan.Basis.from_gram((matrix.T @ matrix).astype(float))
    vectors = pruned_scan.RotatedVectors(
        pa.table({"id": range(5000), "vector": matrix.tolist()}), basis
    )
    assert (
        sum(
            len(ids)
            for ids, _, _ in pruned_scan.scan_top_k(
                vectors, np.full(5000, -np.inf), vectors, 5, True
            )
        )
        == 25_000
    )
    assert sum(pair_counts) < 0.02 * 5000**2
