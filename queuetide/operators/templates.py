"""The recurring formats of message bodies, such as ``<*>:temp:<number>``, learned by counting.

The method is frequent-word clustering (Vaarandi, "A Data Clustering Algorithm for Mining Patterns from Event Logs",
2003). Among bodies with the same number of words, a word is fixed if it fills its place often; any other word is
variable. A template is a format if enough messages share it and it has a fixed word or a typed place. JSON isn't made
of words, so the template of a JSON object or array is its members and their types at every depth.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    exists,
    get,
    lit,
    nullif,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from queuetide.functions import json_values
from queuetide.functions.text import WORD_SEPARATOR, words
from queuetide.operators.skew import lookup_join
from queuetide.session import materialize

WORD_PLACEHOLDER = "<*>"
NUMBER_PLACEHOLDER = "<number>"

MIN_MESSAGES = 5
MIN_WORD_SHARE = 0.05

_NUMERIC_TYPE_PATTERN = r"\b(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))(?=[,>])"


def with_templates(
    messages: DataFrame,
    min_messages: int = MIN_MESSAGES,
    min_share: float = MIN_WORD_SHARE,
) -> DataFrame:
    """Replace ``body`` with its ``template``, which is null for a null body."""
    body = col("body")
    tokenized = (
        _with_json_schema(messages)
        .withColumn(
            "words",
            when(
                col("shape").isNull() & body.isNotNull(),
                transform(words(body), _mask_number),
            ),
        )
        .withColumn("word_count", array_size("words"))
        .drop("body")
        .transform(materialize, "body-shapes")
    )
    constant_tokens = _find_constant_tokens(tokenized, min_messages, min_share)

    def mask_variable_token(word: Column, position: Column) -> Column:
        is_constant = (word == NUMBER_PLACEHOLDER) | array_contains(
            get("fixed", position), word
        )
        return when(is_constant, word).otherwise(WORD_PLACEHOLDER)

    template = coalesce(
        "shape", array_join(transform("words", mask_variable_token), WORD_SEPARATOR)
    )
    passthrough_cols = [name for name in messages.columns if name != "body"]
    return lookup_join(tokenized, constant_tokens, ["word_count"]).select(
        *passthrough_cols, template.alias("template")
    )


def build_template_catalog(
    templated: DataFrame, min_messages: int = MIN_MESSAGES
) -> DataFrame:
    """Return the templates shared by at least ``min_messages`` messages, with their message and queue counts.

    Templates made up only of wildcards and empty tokens are excluded, since any body of that length would match them.
    """
    is_informative = exists(
        split("template", WORD_SEPARATOR), lambda word: ~word.isin(WORD_PLACEHOLDER, "")
    )
    return (
        templated.filter(is_informative)
        .groupBy("template")
        .agg(
            count("*").alias("messages"),
            count_distinct("queue_name").alias("queue_count"),
        )
        .filter(col("messages") >= min_messages)
    )


def flag_unmatched_messages(templated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``template_messages``, the catalog's count for the template or 0, and flag unmatched rows as ``misfit``."""
    template_counts = catalog.select(
        "template", col("messages").alias("template_messages")
    )
    joined = lookup_join(templated, template_counts, ["template"]).fillna(
        {"template_messages": 0}
    )
    return joined.select(
        *templated.columns,
        "template_messages",
        (col("template_messages") == 0).alias("misfit")
    )


def _with_json_schema(messages: DataFrame) -> DataFrame:
    """Add the body's JSON schema as ``shape``, such as ``OBJECT<ids: ARRAY<NUMBER>>``.

    The schema is null unless the whole body is a single JSON object or array.
    """
    body = col("body")
    # Failed parses throw costly exceptions, so skip bodies without a bracket: they cannot be objects or arrays.
    wrapped_json = when(
        body.contains("{") | body.contains("["), json_values.parse_wrapped_json(body)
    )
    parsed = json_values.with_parsed_json(messages, box=wrapped_json)
    inferred_schema = schema_of_variant(
        json_values.unwrap_json(col("box"), body, "$", "variant")
    )
    normalized_schema = regexp_replace(
        nullif(inferred_schema, lit("STRING")), _NUMERIC_TYPE_PATTERN, "NUMBER"
    )
    return json_values.with_columns_computed_once(parsed, shape=normalized_schema).drop(
        "box"
    )


def _mask_number(word: Column) -> Column:
    return when(word.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), NUMBER_PLACEHOLDER).otherwise(
        word
    )


def _find_constant_tokens(
    tokenized: DataFrame, min_messages: int, min_share: float
) -> DataFrame:
    """For each ``word_count``, return an array ``fixed`` listing the constant tokens at each position.

    A position has at most ``1 / min_share`` constant tokens.
    """
    body_counts = (
        tokenized.groupBy("word_count")
        .agg(count("*").alias("bodies"))
        .filter(col("bodies") >= min_messages)
    )
    token_counts = (
        tokenized.select("word_count", posexplode_outer("words").alias("place", "word"))
        .groupBy("word_count", "place", "word")
        .agg(count("*").alias("n"))
    )
    is_frequent = (col("n") >= min_messages) & (col("n") >= col("bodies") * min_share)
    return (
        lookup_join(token_counts, body_counts, ["word_count"], "inner")
        .groupBy("word_count", "place")
        .agg(collect_list(when(is_frequent, col("word"))).alias("fixed"))
        .groupBy("word_count")
        .agg(sort_array(collect_list(struct("place", "fixed")))["fixed"].alias("fixed"))
    )
