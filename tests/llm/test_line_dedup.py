import random

import pytest

from queuetide.llm import patience, queries
from queuetide.llm.line_dedup import remove_duplicate_blocks
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame

A, B, C, D, E = (generate_text(seed, 12) for seed in range(5))


def split_lines(text: str) -> list[str]:
    return [line.strip() for line in text.split("\n") if line.strip()]


def run_line_dedup(spark, *texts: list[str], **options) -> list[list[str]]:
    rows = collect_sorted(
        remove_duplicate_blocks(documents(spark, map("\n".join, texts)), **options)
    )
    return [row.text.split("\n") if row.text else [] for row in rows]


def assert_complete_and_sound(
    texts: list[str], results: list, anchor_chars: int = 40
) -> None:
    """Assert that blocks of at least `anchor_chars` characters seen in earlier texts are removed and new lines are kept."""
    occurrences = {}
    for text, result in zip(texts, results, strict=True):
        lines, duplicate_indices = split_lines(text), set()
        for start, line in enumerate(lines):
            for earlier_lines, position in occurrences.get(line, ()):
                pairs = list(zip(lines[start:], earlier_lines[position:]))
                match_length = next(
                    (
                        n
                        for n, (current, earlier) in enumerate(pairs)
                        if current != earlier
                    ),
                    len(pairs),
                )
                if sum(map(len, lines[start : start + match_length])) >= anchor_chars:
                    duplicate_indices.update(range(start, start + match_length))
        output_lines = split_lines(result.text)
        allowed_lines = (
            line for index, line in enumerate(lines) if index not in duplicate_indices
        )
        assert all(line in allowed_lines for line in output_lines)
        assert [line for line in output_lines if line not in occurrences] == [
            line for line in lines if line not in occurrences
        ]
        assert result.n_removed_lines == len(lines) - len(output_lines) and (
            result.n_removed_lines or result.text == text
        )
        for position, line in enumerate(lines):
            occurrences.setdefault(line, []).append((lines, position))


def test_patience_diff_aligns_unique_items_before_gaps():
    assert patience.align("xAyyBCz", "wCAyyBw") == [(1, 2), (2, 3), (3, 4), (4, 5)]
    assert patience.align("aab", "aacb") == [(0, 0), (1, 1), (2, 3)]
    assert patience.align("", "a") == patience.align("xaay", "zaaw") == []


def test_deduplicates_sample_documents(spark, sample_dir):
    texts = [document["text"] for document in read_sorted_rows(sample_dir)]
    assert_complete_and_sound(
        texts, collect_sorted(queries.deduplicated_lines(spark, sample_dir))
    )


@pytest.mark.parametrize("max_rare", [2, 1000])
def test_deduplicates_low_cardinality_short_lines(spark, max_rare):
    rng = random.Random(max_rare)
    texts = [
        "\n".join(f"line {rng.randrange(9)}" for _ in range(rng.randint(4, 25)))
        for _ in range(60)
    ]
    assert_complete_and_sound(
        texts,
        collect_sorted(remove_duplicate_blocks(documents(spark, texts), 20, max_rare)),
        20,
    )


def test_removes_short_line_only_when_aligned_with_overlapping_document(spark):
    texts = (
        [A, B, "Yes.", C],
        [A, D, "Yes.", "new"],
        ["Yes.", E],
        ["Yes.", "other", A, B],
    )
    assert run_line_dedup(spark, *texts) == [
        texts[0],
        [D, "new"],
        texts[2],
        ["Yes.", "other"],
    ]


@pytest.mark.parametrize("max_rare", [2, 1000])
@pytest.mark.parametrize("notice", ["All rights reserved.", "版权所有，保留所有权利。"])
def test_removes_short_multiword_duplicate_without_matching_context(
    spark, notice, max_rare
):
    texts = [
        [generate_text(seed, 12), notice, generate_text(seed + 100, 12)]
        for seed in range(4)
    ]
    assert run_line_dedup(spark, *texts, max_rare=max_rare) == [
        texts[0],
        *(text[::2] for text in texts[1:]),
    ]


def test_removes_very_short_line_when_document_frequency_exceeds_chance(spark):
    short_lines = (
        ["Advertisement"] * 40 + ["Read more"] * 15 + ["And."] * 15 + ["Thank you."] * 5
    )
    texts = [
        [generate_text(seed, 12), *short_lines[seed : seed + 1]] for seed in range(1000)
    ]
    affected_ids = {*range(1, 40), *range(41, 55)}
    assert run_line_dedup(spark, *texts) == [
        text[:1] if n in affected_ids else text for n, text in enumerate(texts)
    ]


def test_short_line_repeated_within_document_is_not_boilerplate(spark):
    texts = [A, *["Thank you."] * 600], [B, "Thank you.", C]
    assert run_line_dedup(spark, *texts) == list(texts)


def test_boilerplate_is_removed_but_does_not_anchor_alignment(spark):
    texts = [[A, other, "Yes."] for other in (B, C, D)]
    assert run_line_dedup(spark, *texts, max_rare=2) == [
        texts[0],
        [C, "Yes."],
        [D, "Yes."],
    ]


def test_removes_moved_repeated_and_indented_duplicate_blocks(spark):
    later_lines = [C, "", "kept", "", f"  {A}\r", B, A, B, E, E]
    assert run_line_dedup(spark, [A, B, C], later_lines)[1] == ["kept", "", E, E]


def test_removes_shifted_duplicate_spanning_multiple_sections(spark):
    lines = [f"line {index}" for index in range(3000)]
    assert run_line_dedup(
        spark, lines, ["new", *lines[100:2000], "mid", *lines[2000:]]
    ) == [lines, ["new", "mid"]]


def test_deduplicates_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS[:-1], *LONG_TEXTS]
    docs_df = with_conflicting_columns(
        documents(spark, texts * 2), "lines", "text_hash", "n_removed_lines"
    )
    rows = collect_sorted(remove_duplicate_blocks(docs_df))
    assert [row.text for row in rows] == texts + [
        "" if split_lines(text or "") else text for text in texts
    ]
    assert {row.lines for row in rows} == {"extra"}


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, A), (1, A), (1, A), (2, f"{A}\n{B}"), (2, f"{B}\n{A}"), (None, B)]
    result_df = remove_duplicate_blocks(frame(spark, "doc_id long, text string", rows))
    assert_rows(result_df, [(None, A, 0), (None, B, 0), *[(1, A, 0), (2, B, 1)] * 2])


def test_handles_empty_input(spark):
    assert run_line_dedup(spark) == []
