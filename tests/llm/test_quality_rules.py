from collections import Counter

import pytest

from queuetide.llm import queries
from queuetide.llm.quality_rules import QualityRule, apply_rules
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_executed_plan,
    generate_text,
    read_sorted_rows,
    with_conflicting_columns,
    split_words,
)


def reference_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def generate_sentence(seed: int) -> str:
    return f"The {generate_text(seed, 6)} and {generate_text(-seed - 1000, 4)}."


def test_sample_metrics_match_python_reference(spark, sample_dir):
    for row, document in zip(
        collect_sorted(queries.document_quality(spark, sample_dir)),
        read_sorted_rows(sample_dir),
        strict=True,
    ):
        assert reference_metrics(document["text"]).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert row.kept == (row.broken_rules == "") and not (
            row.kept and row.base_failed
        )


def test_keeps_documents_labelled_high_quality(spark, sample_dir):
    high_quality_ids = {
        label["doc_id"]
        for label in read_sorted_rows(sample_dir, "labels")
        if label["quality"]
    }
    rows = [
        row
        for row in queries.document_quality(spark, sample_dir).collect()
        if row.doc_id in high_quality_ids
    ]
    assert sum(row.kept or row.base_failed for row in rows) >= 0.99 * len(
        high_quality_ids
    )


def test_handles_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, "a b c d e x a b c d e y b c d e x"]
    rows = collect_sorted(
        apply_rules(
            with_conflicting_columns(
                documents(spark, texts), "N_WORDS", "kept", "words", "broken_rules"
            )
        )
    )
    for row, text in zip(rows, texts, strict=True):
        assert reference_metrics(text).items() <= row.asDict().items()
        assert (row.kept, row.words, row["odd.name"]) == (False, "extra", "extra")


def test_each_rule_flags_its_violation(spark):
    lines = [generate_sentence(seed) for seed in range(8)]
    clean_text = "\n".join(lines)
    expected = {
        clean_text: [],
        "the short one": ["too_short"],
        " ".join([*lines, *lines[:2]]): ["repeated_words"],
        " ".join(
            f"the {generate_text(seed, 6).replace(' ', '')}" for seed in range(30)
        ): ["word_length"],
        clean_text.replace(" and ", " and $$$$$$$$$$"): ["symbols"],
        clean_text
        + "".join(f" {number}" for number in range(100, 140)): ["few_letters"],
        generate_text(1, 80): ["few_stop_words"],
        "\nMenu\n".join(lines): ["repeated_lines"],
        "\n".join(f"• {line}" for line in lines): ["bullet_lines"],
        "... \n".join(lines): ["ellipsis_lines"],
        clean_text.upper(): ["shouting"],
    }
    assert [
        row.broken_rules
        for row in collect_sorted(apply_rules(documents(spark, expected)))
    ] == list(expected.values())


def test_ratio_thresholds_are_inclusive(spark):
    rules = [QualityRule("symbols", "n_symbols", "word_chars", low=0.1, high=0.3)]
    rows = collect_sorted(
        apply_rules(
            documents(spark, ["#" * n + "a" * (10 - n) for n in range(5)] + [""]), rules
        )
    )
    assert [row.kept for row in rows] == [False, True, True, True, False, True]


def test_handles_empty_input_and_empty_rules(spark):
    assert apply_rules(documents(spark, [])).count() == 0
    assert apply_rules(documents(spark, [None]), rules=[]).first().kept


def test_rejects_unknown_metric():
    with pytest.raises(ValueError, match="n_typos"):
        QualityRule("typos", "n_typos")


def test_quality_filter_splits_text_once_without_shuffle_or_python_udf(
    spark, sample_dir
):
    plan = get_executed_plan(
        apply_rules(queries.read_documents(spark, sample_dir)).filter("kept")
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("split(") == 1
