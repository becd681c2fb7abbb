"""Line deduplication by pairwise alignment.

An *anchor* is a line, or a run of consecutive lines, with too many characters or words to recur by chance. For each of
its rare anchors, a document is paired with the first document containing that anchor. The two are aligned by patience
diff, and the aligned blocks are removed from the later one. Each anchor occurrence therefore yields at most one pair,
however large the duplicate cluster is. Documents are aligned in sections to keep pairs small even for huge documents.

A *brief* line, one too short to be an anchor on its own, is boilerplate if it appears in more documents than expected
by chance.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from queuetide.llm import patience
from queuetide.llm.batches import (
    to_ragged_bytes,
    chunk_slices,
    temp_column_name,
    text_or_empty,
    with_computed_columns,
)
from queuetide.operators.skew import lookup_join
from queuetide.session import materialize

SECTION_LINES = 256
MAX_BATCH_BYTES = 1 << 20

# URLs and some writing systems have no spaces, so a line counts as at least one word per WORD_BYTES.
ANCHOR_WORDS, WORD_BYTES = 3, 8

# An n-word line may occur by chance in CHANCE_DOCUMENTS documents plus a fraction CHANCE_PER_WORD ** n of the corpus.
CHANCE_DOCUMENTS, CHANCE_PER_WORD = 10, 0.01

_ANCHORS_TYPE = "array<struct<hash: binary, start: int, stop: int>>"
_SHORT_LINES_TYPE = "array<struct<hash: binary, line: int, words: int>>"
_SECTIONS_SCHEMA = f"sections array<struct<first: int, lines: array<binary>, anchors: {_ANCHORS_TYPE}, brief: {_SHORT_LINES_TYPE}>>"


def remove_duplicate_blocks(
    documents: DataFrame,
    anchor_chars: int = 40,
    max_rare: int = 1000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove blocks of lines that also appear in a document with a smaller id, and add ``n_removed_lines``.

    Any run of whole lines with at least ``anchor_chars`` characters is removed if an earlier document contains it, as
    is any such line of at least ``ANCHOR_WORDS`` words and any shorter text identical to an earlier one. Anchors that
    occur more than ``max_rare`` times, and brief lines in more documents than expected by chance, are boilerplate.
    Boilerplate is also removed from all but its first document, but doesn't trigger an alignment, since it is not
    evidence of further overlap. Other lines are removed only when an alignment matches them. The first document
    containing a line always keeps it.

    Lines are split on line feeds and compared with surrounding whitespace stripped. Blank lines aren't compared; they
    are removed along with the preceding line. Texts with nothing to remove, including nulls, are returned unchanged.
    Rows with a null id are excluded from matching, and rows with the same id are not deduplicated against each other.
    Other columns pass through.
    """
    keys = [col(doc_id).cast("long"), xxhash64(text)]
    texts = documents.select(
        keys[0].alias("doc_id"),
        keys[1].alias("text_hash"),
        text_or_empty(text).alias("text"),
    )
    sections = _materialize_sections(
        texts.filter(col("doc_id").isNotNull()), anchor_chars
    )
    duplicate_anchors = _find_duplicate_anchors(sections)
    is_rare = col("seen") <= max_rare
    anchor_lines = sequence(col("first") + col("start"), col("first") + col("stop") - 1)
    removals = (
        _find_aligned_lines(duplicate_anchors.filter(is_rare), sections)
        .unionByName(
            duplicate_anchors.filter(~is_rare).select(
                "doc_id", "text_hash", anchor_lines.alias("lines")
            )
        )
        .select("doc_id", "text_hash", explode("lines").alias("line"))
        .unionByName(_find_short_boilerplate(sections))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line").alias("lines"))
    )
    return _apply_removals(documents, materialize(removals, "copied-lines"), keys, text)


def _materialize_sections(texts: DataFrame, anchor_chars: int) -> DataFrame:
    """Materialize each ``section``: its hashed ``lines`` from line ``first`` on, ``anchors`` and ``brief`` lines."""

    def split_batch(batch: pa.Array) -> Iterator[list]:
        for chunk in chunk_slices(to_ragged_bytes(batch)[1], MAX_BATCH_BYTES):
            yield [
                [
                    list(_split_sections(text, anchor_chars))
                    for text in batch[chunk].to_pylist()
                ]
            ]

    with_sections = with_computed_columns(
        texts, col("text"), _SECTIONS_SCHEMA, split_batch
    )
    sections = with_sections.select("doc_id", "text_hash", inline("sections"))
    return materialize(
        sections.withColumn("section", monotonically_increasing_id()), "sections"
    )


def _split_sections(text: str, anchor_chars: int) -> Iterator[tuple]:
    lines = [stripped for line in text.split("\n") if (stripped := line.strip())]
    hashes = [xxh3_128_digest(line.encode()) for line in lines]
    offsets = [0, *accumulate(map(len, lines))]
    # Find the shortest runs of at least anchor_chars characters that start or end at each line.
    forward = {
        (start, bisect_left(offsets, offset + anchor_chars))
        for start, offset in enumerate(offsets)
    }
    backward = {
        (bisect_right(offsets, offset - anchor_chars) - 1, stop)
        for stop, offset in enumerate(offsets)
    }
    runs = {
        (start, stop)
        for start, stop in forward | backward
        if 0 <= start < stop <= len(lines)
    }
    if lines and not runs:
        runs = {(0, len(lines))}
    word_counts = {
        i: _count_words(line)
        for i, line in enumerate(lines)
        if len(line) < anchor_chars
    }
    runs.update(
        (i, i + 1) for i, n_words in word_counts.items() if n_words >= ANCHOR_WORDS
    )
    brief_lines = {
        i: n_words for i, n_words in word_counts.items() if n_words < ANCHOR_WORDS
    }
    for first, group in groupby(
        sorted(runs), lambda run: run[0] - run[0] % SECTION_LINES
    ):
        anchors = [
            (xxh3_128_digest(b"".join(hashes[start:stop])), start - first, stop - first)
            for start, stop in group
        ]
        end = first + max(stop for _, _, stop in anchors)
        # Sections overlap, so assign each brief line to the first section that contains it.
        section_brief_lines = [
            (hashes[i], i, brief_lines.pop(i))
            for i in range(first, end)
            if i in brief_lines
        ]
        yield first, hashes[first:end], anchors, section_brief_lines


def _count_words(line: str) -> int:
    return max(len(line.split()), len(line.encode()) // WORD_BYTES)


def _find_short_boilerplate(sections: DataFrame) -> DataFrame:
    """Return each brief ``line`` found in more documents than expected by chance, except in its first document."""
    n_documents = sections.select("doc_id").distinct().count()
    lines = sections.select("doc_id", "text_hash", inline("brief"))
    stats = lines.groupBy("hash", "words").agg(
        F.min("doc_id").alias("origin"), count_distinct("doc_id").alias("n")
    )
    max_doc_freq = CHANCE_DOCUMENTS + n_documents * F.pow(lit(CHANCE_PER_WORD), "words")
    joined = lookup_join(
        lines,
        stats.filter(col("n") > max_doc_freq).select("hash", "origin"),
        ["hash"],
        "inner",
    )
    return joined.filter(col("doc_id") > col("origin")).select(
        "doc_id", "text_hash", "line"
    )


def _find_duplicate_anchors(sections: DataFrame) -> DataFrame:
    """Return anchors found in an earlier document, with their count (``seen``) and first occurrence (``origin``)."""
    anchors = sections.select(
        "doc_id", "text_hash", "section", "first", inline("anchors")
    )
    location = struct("doc_id", "text_hash", "first", "start", "section")
    origins = anchors.groupBy("hash").agg(
        F.min(location).alias("origin"), F.count("*").alias("seen")
    )
    joined = lookup_join(anchors, origins.filter(col("seen") > 1), ["hash"], "inner")
    return materialize(
        joined.filter(col("doc_id") > col("origin.doc_id")).drop("hash"),
        "repeated-anchors",
    )


def _find_aligned_lines(anchors: DataFrame, sections: DataFrame) -> DataFrame:
    """Return the later document's aligned line numbers as ``lines``, for each pair of sections sharing an anchor."""
    seed = struct("start", "stop", col("origin.start").alias("origin_start"))
    pairs = anchors.groupBy("section", col("origin.section").alias("origin")).agg(
        collect_list(seed).alias("seeds")
    )
    earlier = sections.select(
        col("section").alias("origin"), col("lines").alias("earlier")
    )
    later = sections.select(
        "section", "doc_id", "text_hash", "first", col("lines").alias("later")
    )
    joined = lookup_join(pairs, earlier, ["origin"], "inner").join(later, "section")

    def align_batch(batch: pa.StructArray) -> Iterator[list]:
        yield [[_align_pair(**pair.as_py()) for pair in batch]]

    source = struct("first", "later", "earlier", sort_array("seeds").alias("seeds"))
    return with_computed_columns(
        joined, source, "lines array<int>", align_batch
    ).select("doc_id", "text_hash", "lines")


def _align_pair(
    first: int, later: list[bytes], earlier: list[bytes], seeds: list[dict]
) -> list[int]:
    """Return the document line numbers in ``later`` that align with ``earlier``.

    Alignment preserves order and so misses moved or repeated blocks. These are realigned starting from their anchors.
    """
    aligned = {line for line, _ in patience.align(later, earlier)}
    for seed in seeds:
        if not aligned.issuperset(range(seed["start"], seed["stop"])):
            realigned = patience.align(
                later[seed["start"] :], earlier[seed["origin_start"] :]
            )
            aligned.update(seed["start"] + line for line, _ in realigned)
    return [first + line for line in aligned]


def _apply_removals(
    documents: DataFrame, removals: DataFrame, join_keys: list[Column], text: str
) -> DataFrame:
    """Remove the listed lines from each document. Only texts with lines to remove are serialized to Python."""
    removal_col = temp_column_name()
    cleaned_col = temp_column_name()
    join_condition = (join_keys[0] == col(removal_col)["doc_id"]) & (
        join_keys[1] == col(removal_col)["text_hash"]
    )
    joined = documents.join(
        removals.select(struct("*").alias(removal_col)), join_condition, "left"
    )
    lines = col(removal_col)["lines"]

    def clean_batch(batch: pa.StructArray) -> Iterator[list]:
        yield [
            [_remove_lines(**edit.as_py()) if edit.is_valid else None for edit in batch]
        ]

    edit = when(
        lines.isNotNull(),
        struct(text_or_empty(text).alias("text"), lines.alias("removed")),
    )
    updates = {
        text: coalesce(cleaned_col, text),
        "n_removed_lines": coalesce(array_size(lines), lit(0)),
    }
    return (
        with_computed_columns(joined, edit, f"{cleaned_col} string", clean_batch)
        .withColumns(updates)
        .drop(removal_col, cleaned_col)
    )


def _remove_lines(text: str, removed: list[int]) -> str:
    lines = text.split("\n")
    removed_set = set(removed)
    nonblank_counts = accumulate(bool(line.strip()) for line in lines)
    return "\n".join(
        line
        for line, count in zip(lines, nonblank_counts)
        if max(count - 1, 0) not in removed_set
    )
