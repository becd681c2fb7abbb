"""Language identification with unigram models over a fixed vocabulary, marginalised over segmentations.

Each language has its own piece probabilities, fitted by expectation-maximisation (Kudo 2018). A text's likelihood is
the sum over all of its segmentations. Pieces don't cross word boundaries, so the sum factorises over words, and the
forward algorithm runs once per distinct word in a batch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    explode,
    floor,
    lit,
    log2,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from queuetide.llm.batches import (
    to_ragged_bytes,
    chunk_slices,
    text_or_empty,
    with_computed_columns,
)
from queuetide.llm.lattice import Lattice, PieceTrie
from queuetide.llm.words import MAX_BATCH_BYTES, WORD_PATTERN, Words
from queuetide.session import cached

UNDETERMINED = "und"
LETTER = r"\p{L}"

# Limits the size of the collected and broadcast model: 200 MB for a vocabulary of 50,000 pieces.
MAX_LANGUAGES = 1000

# Probability mass distributed uniformly, so that a piece unseen in training favours no language.
SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. ``log_probs`` has one row per entry of the sorted ``languages`` and one column per piece."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_probs: np.ndarray

    def lattice(self, words: pa.Array) -> Lattice:
        """Build a lattice of the words, lower-cased and prefixed with a space to match the vocabulary."""
        return Lattice(
            pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " "), self.trie
        )

    def predict(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield each text's most likely language and its posterior probability, in chunks."""
        words = Words.split(texts)
        has_letter, word_scores = self.weigh(words)
        for chunk in words.text_portions():
            yield self.choose(
                np.array([chunk.total(row) for row in word_scores]),
                chunk.total(has_letter) > 0,
            )

    def weigh(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of distinct words with a letter, and their log-likelihoods per language (0 for other words)."""
        has_letter = pc.match_substring_regex(words.distinct, LETTER).to_numpy(
            zero_copy_only=False
        )
        lattices = map(self.lattice, words.distinct_portions())
        word_scores = np.hstack(
            [
                [lattice.log_likelihoods(row) for row in self.log_probs]
                for lattice in lattices
            ]
        )
        word_scores *= has_letter
        return has_letter, word_scores

    def choose(
        self, totals: np.ndarray, determined: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its posterior, given one row of log-likelihoods per language."""
        names = pa.array([*self.languages, UNDETERMINED])
        posterior = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        return (
            names.take(
                np.where(determined, totals.argmax(axis=0), len(self.languages))
            ),
            posterior * determined,
        )


def train(
    documents: DataFrame,
    vocabulary: PieceTrie,
    max_texts: int = 1000,
    iterations: int = 3,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities on at most ``max_texts`` distinct, untruncated texts per language.

    Sampling takes the texts with the smallest hashes, so it is independent of ids, duplicates and partitioning. Rows
    with a null label or no letters are ignored; if no rows remain, the model has no languages.
    """
    labelled = documents.select(
        col(label).cast("string").alias("label"), text_or_empty(text).alias("text")
    )
    valid = labelled.filter(col("label").isNotNull() & col("text").rlike(LETTER))
    hashed = valid.withColumn("hash", shiftrightunsigned(xxhash64("text"), 1))
    thresholds = _compute_hash_thresholds(
        hashed.select("label", "hash").distinct(), max_texts
    )
    uniform = np.full(
        (len(thresholds), vocabulary.size), -np.log(vocabulary.size), np.float32
    )
    model = LanguageModel(vocabulary, tuple(sorted(thresholds)), uniform)
    if not thresholds:
        return model

    threshold = create_map(
        *(lit(value) for entry in thresholds.items() for value in entry)
    )[col("label")]
    sample = hashed.filter(col("hash") <= threshold).distinct()
    words = sample.select(
        "label", explode(regexp_extract_all("text", lit(WORD_PATTERN), 0)).alias("word")
    )
    with cached(
        words.groupBy("label", "word").count().filter(col("word").rlike(LETTER))
    ) as word_counts:
        for _ in range(iterations):
            model = _run_em_step(model, word_counts)
    return model


def identify_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its posterior probability under a uniform prior, based only on the full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first. Duplicate rows get identical results. Other columns pass through unless an
    output column has the same name. Requires no shuffle.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        documents,
        text_or_empty(text),
        schema,
        lambda texts: model_bc.value.predict(texts),
    )


def _compute_hash_thresholds(hashes: DataFrame, max_texts: int) -> dict[str, int]:
    """Return an inclusive upper bound per label that selects between one and ``max_texts`` of its hashes.

    Uses a log-scale histogram with 16 buckets per doubling, since ranking would put a language's hashes in one task.
    """
    bucket_stats = struct(
        F.max("hash").alias("highest"),
        F.min("hash").alias("lowest"),
        count("*").alias("size"),
    )
    histogram = hashes.groupBy("label", floor(log2("hash") * 16)).agg(
        bucket_stats.alias("bar")
    )
    by_label = (
        histogram.groupBy("label")
        .agg(sort_array(collect_list("bar")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(by_label) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} labels")
    thresholds = {}
    for label, buckets in by_label:
        n_selected = sum(
            total <= max_texts
            for total in accumulate(bucket.size for bucket in buckets)
        )
        thresholds[label] = (
            buckets[n_selected - 1].highest if n_selected else buckets[0].lowest
        )
    return thresholds


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one expectation-maximisation step. Each task computes expected piece counts, which Spark then sums."""
    model_bc = word_counts.sparkSession.sparkContext.broadcast(model)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_model = model_bc.value
        sums = defaultdict(float)
        for batch in batches:
            for label in batch["label"].unique().to_pylist():
                lang_index = current_model.languages.index(label)
                rows = batch.filter(pc.equal(batch["label"], label))
                for chunk in chunk_slices(
                    to_ragged_bytes(rows["word"])[1], MAX_BATCH_BYTES
                ):
                    lattice = current_model.lattice(rows["word"][chunk])
                    weights = rows["count"][chunk].to_numpy()
                    sums[lang_index] += lattice.expected_counts(
                        current_model.log_probs[lang_index], weights
                    )
        for lang_index, counts in sums.items():
            piece_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": lang_index * len(counts) + piece_ids,
                    "uses": counts[piece_ids],
                }
            )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    model_bc.unpersist()
    piece_counts = np.zeros(model.log_probs.shape)
    piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    probs = (1 - SMOOTHING) * piece_counts / piece_counts.sum(
        axis=1, keepdims=True
    ) + SMOOTHING / model.trie.size
    return replace(model, log_probs=np.log(probs).astype(np.float32))
