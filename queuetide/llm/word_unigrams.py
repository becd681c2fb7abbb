"""Baseline unigram language model using exact word counts with add-one smoothing.

The vocabulary grows with the corpus, so it stays in a DataFrame. The most frequent words are broadcast for a map-side
lookup. Only the remaining words, which cannot be hot keys, go through a shuffle join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from queuetide.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    temp_column_name,
    text_or_empty,
    with_computed_columns,
)
from queuetide.llm.frequent import split_by_frequency
from queuetide.llm.words import Words
from queuetide.session import materialize


@dataclass(frozen=True)
class WordCounts:
    """Unigram ``counts`` (columns ``word`` and ``n``) and corpus totals, including one end token per document."""

    counts: DataFrame
    n_ends: int
    n_tokens: int
    n_distinct: int


def count_words(documents: DataFrame, text: str = "text") -> WordCounts:
    """Count ASCII-lowercased words across all documents, including duplicates. Null text is treated as empty."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.split(pc.ascii_lower(batch["text"]))
            counts = np.zeros(len(words.distinct), np.int64)
            np.add.at(counts, words.indices, 1)
            yield pa.record_batch(
                {"word": words.distinct.cast(pa.string()), "n": counts}
            )
            # Words are never empty, so the empty string can represent the end token.
            yield pa.record_batch({"word": [""], "n": [len(batch)]})

    partial_counts = documents.select(text_or_empty(text).alias("text")).mapInArrow(
        count_partition_words, "word string, n long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    totals = counts.agg(
        F.sum(when(col("word") == "", col("n"))), F.sum("n"), count("*")
    ).first()
    return WordCounts(counts, *(total or 0 for total in totals))


def score(
    documents: DataFrame,
    model: WordCounts,
    max_broadcast: int = 1 << 19,
    text: str = "text",
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability, including the end token).

    Null text is treated as empty. Each row is scored independently, including duplicates. ``max_broadcast`` limits
    the number of broadcast words and does not affect results. Other columns are preserved unless an output column
    has the same name.
    """
    head, tail = split_by_frequency(model.counts, "n", max_broadcast)
    broadcast_head = documents.sparkSession.sparkContext.broadcast(
        (head["word"].combine_chunks(), head["n"].to_numpy())
    )

    def score_head_words(texts: pa.Array) -> Iterator[list]:
        head_words, head_counts = broadcast_head.value
        words = Words.split(pc.ascii_lower(texts))
        counts = np.append(head_counts, 0)[
            pc.index_in(words.distinct, head_words).fill_null(-1).to_numpy()
        ]
        log_counts = np.log10(counts + 1)
        for chunk in words.text_portions():
            is_unmatched = counts.take(chunk.indices) == 0
            unmatched_words = to_list_array(
                chunk.distinct.take(chunk.indices[is_unmatched]),
                sizes_to_offsets(is_unmatched)[chunk.bounds],
            )
            fields = {
                "size": np.diff(chunk.bounds),
                "gain": chunk.total(log_counts),
                "others": unmatched_words,
            }
            yield [pa.record_batch(fields).to_struct_array()]

    head_col = temp_column_name()
    row_id_col = temp_column_name()
    tail_col = temp_column_name()
    schema = f"{head_col} struct<size: long, gain: double, others: array<string>>"
    head_scores = with_computed_columns(
        documents, text_or_empty(text), schema, score_head_words
    ).drop(text)
    head_scores = materialize(
        head_scores.withColumn(row_id_col, monotonically_increasing_id()), "head-scores"
    )
    tail_scores = (
        head_scores.select(row_id_col, explode(col(head_col)["others"]).alias("word"))
        .join(tail, "word")
        .groupBy(row_id_col)
        .agg(
            struct(
                count("*").alias("size"), F.sum(log10(col("n") + 1)).alias("gain")
            ).alias(tail_col)
        )
    )
    n_tokens = col(head_col)["size"] + 1
    n_unknown = (
        size(col(head_col)["others"])
        - coalesce(col(tail_col)["size"], lit(0))
        + int(model.n_ends == 0)
    )
    log_count_sum = (
        col(head_col)["gain"]
        + coalesce(col(tail_col)["gain"], lit(0))
        + math.log10(model.n_ends + 1)
    )
    scores = {
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_unknown,
        "base_score": log_count_sum
        - n_tokens * math.log10(model.n_tokens + model.n_distinct + 1),
    }
    return (
        head_scores.join(tail_scores, row_id_col, "left")
        .withColumns(scores)
        .drop(head_col, row_id_col, tail_col)
    )
