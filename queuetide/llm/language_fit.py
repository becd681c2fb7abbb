"""Out-of-distribution detection: check whether a text is in any of the model's languages.

The posterior only compares those languages with each other, so gibberish can score highly too. A text's *fit* is its
log-likelihood per character, which is compared with the median fit of held-out documents in its predicted language.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    greatest,
    lit,
    median,
    sqrt,
    try_element_at,
    xxhash64,
)

from queuetide.llm import language_id
from queuetide.llm.batches import text_or_empty, with_computed_columns
from queuetide.llm.language_id import LanguageModel
from queuetide.llm.lattice import PieceTrie
from queuetide.llm.words import Words

# Per-character loss may exceed the median by the fraction MARGIN, plus NOISE / sqrt(text length) nats.
MARGIN, NOISE = 0.5, 4.0

MIN_TEXTS = 5

_OUTER_SYMBOLS = r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$"


def measure(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the columns of :func:`~queuetide.llm.language_id.identify_language`, plus ``fit`` and ``fit_chars``.

    ``fit`` is averaged over ``fit_chars``: the characters of words that contain a letter, plus one space per word. Both
    are 0 for an undetermined text. Leading and trailing punctuation and symbols are stripped from words, since they
    are not evidence of another language.
    """
    if not model.languages:
        defaults = {"fit": lit(0.0), "fit_chars": lit(0).cast("long")}
        return language_id.identify_language(documents, model, text).withColumns(
            defaults
        )
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Iterator[list]:
        words = Words.split(texts)
        words = replace(
            words,
            distinct=pc.replace_substring_regex(words.distinct, _OUTER_SYMBOLS, ""),
        )
        has_letter, word_scores = model_bc.value.weigh(words)
        word_lengths = (pc.utf8_length(words.distinct).to_numpy() + 1) * has_letter
        for chunk in words.text_portions():
            totals = np.array([chunk.total(row) for row in word_scores])
            n_chars = chunk.total(word_lengths)
            yield [
                *model_bc.value.choose(totals, n_chars > 0),
                totals.max(axis=0) / np.maximum(n_chars, 1),
                n_chars,
            ]

    schema = "lang_pred string, score double, fit double, fit_chars long"
    return with_computed_columns(documents, text_or_empty(text), schema, score_batch)


def compute_median_fits(
    documents: DataFrame, vocabulary: PieceTrie, text: str = "text", label: str = "lang"
) -> dict[str, float]:
    """Return each language's median fit on a held-out half of its distinct texts, training on the other half.

    A model fits its training texts best, so using those would set the threshold too high. Misclassified texts are
    excluded, and languages with fewer than ``MIN_TEXTS`` correctly classified texts are omitted.
    """
    labelled = documents.select(
        col(label).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    hashed = labelled.filter(col("lang").isNotNull()).withColumn(
        "hash", xxhash64("text")
    )
    is_holdout = col("hash") % 2 == 0
    scored = measure(
        hashed.filter(is_holdout),
        language_id.train(hashed.filter(~is_holdout), vocabulary),
    )
    correct = scored.filter(col("lang_pred") == col("lang"))
    # Round to limit the number of distinct values that the exact median has to track.
    fits = correct.select("lang", "hash", F.round("fit", 3).alias("fit")).distinct()
    medians = fits.groupBy("lang").agg(median("fit"), count("*").alias("n"))
    return dict(medians.filter(col("n") >= MIN_TEXTS).drop("n").collect())


def check_language_fit(
    documents: DataFrame,
    model: LanguageModel,
    median_fits: Mapping[str, float],
    text: str = "text",
) -> DataFrame:
    """Add the columns of :func:`measure` and ``fits``: whether the fit meets the predicted language's threshold.

    Languages missing from ``median_fits`` have no threshold, and undetermined texts never fit. Requires no shuffle.
    """
    median_map = create_map(
        *(lit(value) for entry in median_fits.items() for value in entry)
    )
    median_fit = coalesce(
        try_element_at(median_map.cast("map<string, double>"), "lang_pred"),
        lit(-math.inf),
    )
    min_fit = median_fit * (1 + MARGIN) - NOISE / sqrt(greatest("fit_chars", lit(1)))
    return measure(documents, model, text).withColumn(
        "fits", (col("fit_chars") > 0) & (col("fit") >= min_fit)
    )
