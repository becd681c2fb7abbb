import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from queuetide.llm import queries
from queuetide.llm.components import connected_components
from queuetide.llm.jaccard_join import JaccardJoin
from queuetide.llm.signature_tree import SignatureTree, candidate_pairs
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted,
    documents,
    generate_text,
    read_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame

THRESHOLD = Fraction(4, 5)


def reference_shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(bool(words), len(words) - width + 1))
    )


def is_similar(
    left: frozenset, right: frozenset, threshold: Fraction = THRESHOLD
) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def reference_components(
    sets: list[frozenset], threshold: Fraction = THRESHOLD
) -> list[tuple]:
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if labels[i] != labels[j] and is_similar(sets[i], sets[j], threshold):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in enumerate(sets)
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate clusters of texts by randomly editing earlier ones, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster in range(4):
        versions = [
            generate_text(cluster, 30 + 40 * cluster).split()
            + generate_text(99, 25).split()
        ]
        for version_no in range(40):
            words = list(rng.choice(versions))
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(3)] = [
                    f"edit{version_no}"
                ] * rng.randrange(3)
            versions.append(words)
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    return texts


def test_sample_components_match_brute_force(spark, sample_dir):
    expected = reference_components(
        [
            reference_shingles(document["text"])
            for document in read_sorted_rows(sample_dir)
        ]
    )
    assert (
        collect_sorted(queries.near_duplicate_components(spark, sample_dir)) == expected
    )


@pytest.mark.parametrize(
    ("tile_size", "width", "threshold"), [(512, 5, "0.8"), (6, 5, "0.8"), (9, 2, "0.9")]
)
def test_finds_all_similar_pairs_across_tiles(spark, tile_size, width, threshold):
    texts = generate_near_duplicates(tile_size)
    exact_threshold = Fraction(threshold)
    sets = [reference_shingles(text, width) for text in texts]
    join = JaccardJoin(documents(spark, texts), width, float(threshold), tile_size)
    assert collect_sorted(join.components()) == reference_components(
        sets, exact_threshold
    )
    representatives = sorted({sets.index(shingles) for shingles in sets})
    expected = [
        pair
        for pair in combinations(representatives, 2)
        if is_similar(*(sets[n] for n in pair), exact_threshold)
    ]
    assert sorted(join.pairs().drop("jaccard").collect()) == expected


def test_handles_edge_cases_long_texts_and_pair_at_threshold(spark):
    words = generate_text(1, 14).split()
    at_threshold = [" ".join(words[:size]) for size in (14, 12, 10)]
    short_texts = ["A b", "a\tB", "a b c", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        *at_threshold,
        *short_texts,
        generate_text(2, 30_000),
        generate_text(2, 29_000),
    ]
    rows = collect_sorted(
        JaccardJoin(
            with_conflicting_columns(
                documents(spark, texts), "block", "n_shingles", "label"
            )
        ).components()
    )
    assert rows == reference_components([reference_shingles(text) for text in texts])


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 20)
    text_b = generate_text(2, 20)
    df = frame(
        spark,
        "doc_id long, text string",
        [
            (None, text_a),
            (1, text_a),
            (2, text_b),
            (3, text_a),
            (3, text_a),
            (3, text_b),
        ],
    )
    assert collect_sorted(JaccardJoin(df).components()) == [
        (1, 16, 1),
        (2, 16, 1),
        *[(3, 16, 1)] * 3,
    ]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_candidate_pairs_have_full_recall_and_few_false_positives():
    rng = np.random.default_rng(1)
    pools = [rng.integers(-(2**63), 2**63, size) for size in rng.integers(1, 200, 30)]
    arrays = [
        np.unique(np.append(pool[rng.random(len(pool)) < 0.9], pool[0]))
        for pool in pools * 8
    ]
    sets = [frozenset(elements.tolist()) for elements in arrays]
    cross_pairs = set(zip(*candidate_pairs(arrays[:100], arrays[100:], THRESHOLD)))
    self_join_pairs = {
        tuple(sorted(pair)) for pair in zip(*candidate_pairs(arrays, None, THRESHOLD))
    }
    expected = {
        pair
        for pair in combinations(range(len(arrays)), 2)
        if is_similar(*(sets[n] for n in pair))
    }
    assert expected <= self_join_pairs and len(self_join_pairs) < 1.2 * len(expected)
    assert {
        (a, b) for a, b in product(range(100), range(140)) if (a, b + 100) in expected
    } <= cross_pairs


def test_bitmaps_prune_inner_nodes_of_unrelated_sets():
    sets = np.sort(np.random.default_rng(2).integers(-(2**63), 2**63, (8, 128)))
    parents = SignatureTree(list(sets), bits=4096, height=2).levels[1]
    assert parents.may_reach(
        parents, np.array([0, 0]), np.array([0, 1]), THRESHOLD
    ).tolist() == [True, False]


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(-50, 150), 200)
    edges_df = frame(
        spark, "a long, b long", [*zip(nodes, nodes[1:]), (500, 500), (600, 601)]
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(-49, 150), -50
    ) | {601: 600}
