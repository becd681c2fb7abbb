"""Quality rules: a table of thresholds, compiled into one projection of built-in Spark expressions.

There are no shuffles or Python UDFs, so skewed sources and duplicate clusters cost no more than other rows.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from queuetide.llm.batches import text_or_empty, with_struct_fields
from queuetide.llm.words import WORD_PATTERN

WINDOW_WORDS = 5

# The most frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
    the of and to a in is that for it as was with be by on not are at from this have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un du une que est pour qui dans par pas au sur
    el y los se del las por con no una su para es al
    il di che e per non della
    o do da em um os não uma
    het een van dat op te
    """.split())

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letter_words",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "shouted_chars",
)


@dataclass(frozen=True)
class QualityRule:
    """Requires the metric ``measure``, divided by ``per`` if given, to be between ``low`` and ``high`` inclusive.

    Thresholds are compared as exact decimal fractions. The rule is skipped, and so passes, for texts with fewer than
    ``from_words`` words and for texts where ``per`` is 0.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def __post_init__(self):
        if unknown := {self.measure, self.per} - {*METRICS, None}:
            raise ValueError(
                f"rule {self.name} uses unknown measures: {sorted(unknown)}"
            )

    def broken(self) -> Column:
        """Return a predicate over the ``METRICS`` columns that is true for rows that violate the rule."""
        numerator = col(self.measure)
        denominator = col(self.per) if self.per else lit(1)

        def compare_to(threshold: float) -> Column:
            ratio = Fraction(str(threshold))
            return numerator * ratio.denominator - denominator * ratio.numerator

        too_low = lit(False) if self.low is None else compare_to(self.low) < 0
        too_high = lit(False) if self.high is None else compare_to(self.high) > 0
        return (
            (col("n_words") >= self.from_words)
            & (denominator > 0)
            & (too_low | too_high)
        )


# Thresholds mostly follow Rae et al., "Scaling Language Models" (2021), without its document length limits.
RULES = (
    QualityRule("too_short", "n_words", low=10),
    QualityRule("repeated_words", "n_repeat_words", "n_words", high=0.2),
    QualityRule("word_length", "word_chars", "n_words", low=3, high=10, from_words=50),
    QualityRule("symbols", "n_symbols", "word_chars", high=0.1),
    QualityRule("few_letters", "n_letter_words", "n_words", low=0.8, from_words=50),
    QualityRule("few_stop_words", "n_stop_words", "n_words", low=0.02, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
    QualityRule("shouting", "shouted_chars", "word_chars", high=0.5),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the per-document ``METRICS``, ``broken_rules`` (names of violated rules, in rule order) and ``kept``.

    Words are delimited by ASCII whitespace, and lines without words are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier one, ``n_repeat_words`` the words covered by repeated 5-grams, and ``shouted_chars`` the word
    characters in all-uppercase lines. For other languages, pass their ``stop_words``.

    Null text is treated as empty: all its metrics are 0, so it fails ``too_short``. Rows are evaluated independently,
    including duplicates. Existing columns pass through unless overwritten by a new column of the same name.
    """
    content = text_or_empty(text_col)
    parts = struct(
        content.alias("text"),
        regexp_extract_all(content, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(content, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    with_metrics = with_struct_fields(
        documents,
        _let(parts, lambda bound: _compute_metrics(bound, stop_words)),
        METRICS,
    )
    violations = array_compact(
        array(*(when(rule.broken(), rule.name) for rule in rules)).cast("array<string>")
    )
    return with_metrics.withColumn("broken_rules", violations).withColumn(
        "kept", size("broken_rules") == 0
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlining it in a lambda would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _compute_metrics(parts: Column, stop_words: Collection[str]) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]

    def count_matches(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    uppercase_lines = F.filter(
        lines, lambda line: ~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}")
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_letter_words": count_matches(words, r"\p{L}"),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(_spellings(stop_words)))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matches(lines, r"^\s*+[-*•‣◦▪]\s"),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        "shouted_chars": length(
            regexp_replace(concat_ws("", uppercase_lines), r"\s+", "")
        ),
    }
    return struct(*(metrics[name].cast("long").alias(name) for name in METRICS))


def _spellings(stop_words: Collection[str]) -> list[str]:
    """Return lowercase, capitalized and uppercase variants, to avoid lowercasing every word in the corpus."""
    return sorted(
        {
            to_case(word)
            for word in stop_words
            for to_case in (str.lower, str.capitalize, str.upper)
        }
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, found by sorting. Most texts skip the sort, as all their n-gram hashes differ."""
    n_ngrams = size(words) - (WINDOW_WORDS - 1)
    starts = sequence(lit(1), n_ngrams)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, index: least(
                start - get(dup_starts, index - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            _let(_let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
