import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from queuetide.llm import queries
from queuetide.llm.language_id import identify_language, train
from queuetide.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import frame

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bb", b"abab"]
LABELLED_SCHEMA = "text string, lang string"


def segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_lattice_matches_brute_force_segmentation():
    trie = PieceTrie.of(PIECES)
    words = [b"a", b"abab", b"bbababba", b"bab"]
    counts = np.array([1, 2, 3, 4])
    probabilities = np.random.default_rng(1).dirichlet(np.ones(trie.size))
    likelihoods = []
    expected_counts = np.zeros(trie.size)
    for word, count in zip(words, counts):
        weighted_paths = [
            (pieces, math.prod(probabilities[pieces])) for pieces in segmentations(word)
        ]
        likelihoods.append(sum(weight for _, weight in weighted_paths))
        for pieces, weight in weighted_paths:
            np.add.at(expected_counts, pieces, count * weight / likelihoods[-1])
    lattice = Lattice(pa.array(words), trie)
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(probabilities), counts) == pytest.approx(
        expected_counts
    )


def test_held_out_accuracy(spark, sample_dir):
    rows = zip(
        collect_sorted(queries.document_languages(spark, sample_dir)),
        read_sorted_rows(sample_dir),
        strict=True,
    )
    is_correct = [
        row.lang_pred == document["lang"] for row, document in rows if row.held_out
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98


def test_handles_edge_cases_and_long_texts(spark):
    examples = [
        ("the cat and the row", "en"),
        ("кошка и собака", "ru"),
        (None, "fr"),
        ("123", "de"),
        ("word", None),
    ]
    model = train(
        frame(spark, LABELLED_SCHEMA, [*examples, (LONG_TEXTS[1], "en")]),
        queries.load_multilingual_vocabulary(),
    )
    texts = ["СОБАКА", *EDGE_CASE_TEXTS, *LONG_TEXTS]
    rows = collect_sorted(
        identify_language(
            with_conflicting_columns(
                documents(spark, texts), "Score", "lang_pred", "lang"
            ),
            model,
        )
    )
    assert model.languages == ("en", "ru") and rows[0].lang_pred == "ru"
    for row, text in zip(rows, texts, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in model.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_scores_full_text_and_breaks_ties_by_language_order(spark):
    model = train(
        frame(spark, LABELLED_SCHEMA, [("aaa", "y"), ("aaa", "x"), ("bbb", "z")]),
        PieceTrie.of(PIECES),
    )
    tied_doc, long_doc = collect_sorted(
        identify_language(
            documents(spark, ["aaa", "aaa " * 5000 + "bbb " * 20_000]), model
        )
    )
    assert (tied_doc.lang_pred, tied_doc.score, long_doc.lang_pred) == (
        "x",
        pytest.approx(0.5),
        "z",
    )


def test_training_sample_is_capped_and_deduplicated(spark):
    texts = [(letter * 3, "x") for letter in "cdefghij"]
    baseline, with_duplicates = (
        train(frame(spark, LABELLED_SCHEMA, texts * n), PieceTrie.of([]), max_texts=3)
        for n in (1, 50)
    )
    assert np.allclose(baseline.log_probs, with_duplicates.log_probs)
    assert (
        sum(
            baseline.log_probs[0, ord(letter)] > baseline.log_probs.min()
            for letter in "cdefghij"
        )
        == 3
    )


def test_handles_empty_inputs(spark):
    model = train(frame(spark, LABELLED_SCHEMA, []), PieceTrie.of(PIECES))
    assert (
        identify_language(documents(spark, ["words"]), model).first().lang_pred == "und"
    )
    assert identify_language(documents(spark, []), model).collect() == []
