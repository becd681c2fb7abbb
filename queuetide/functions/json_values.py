"""Strict JSON parsing using Spark's variant type.

``from_json`` accepts single quotes and coerces values to the requested type, so it cannot report why an input is
invalid. Variant parsing is strict and preserves the type of every value.
"""

import warnings
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    lit,
    ltrim,
    map_keys,
    regexp_replace,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from queuetide.session import ALLOW_DUPLICATE_KEYS_CONF

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_NEXT_NUMBER = rf'\G((?:[^":]++|{_STRING}|:(?!\s*+-?\d))*+:\s*+)({_NUMBER})'

# Characters Spark uses to format a number, including -Infinity on overflow.
_NUMBER_CHARACTERS = "-.0123456789EInfity"


def reads_json(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to enable ``ALLOW_DUPLICATE_KEYS_CONF`` on the session passed as its first argument."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
        return query(spark, *args, **kwargs)

    return wrapper


def with_parsed_json(df: DataFrame, **columns: Column) -> DataFrame:
    """Add parsed JSON columns using :func:`with_columns_computed_once`."""
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF) != "true":
        warnings.warn(
            f"JSON that repeats a member name is rejected unless {ALLOW_DUPLICATE_KEYS_CONF} is set",
            stacklevel=2,
        )
    return with_columns_computed_once(df, **columns)


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each once per row regardless of how often it is referenced.

    With a plain projection, the optimizer would inline the expression into each filter. A generator prevents this.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols,
        inline(array(struct(*(col.alias(name) for name, col in columns.items())))),
    )


def parse_numbers_as_strings(json_text: Column) -> Column:
    """Parse valid JSON, quoting numeric member values first to preserve their original formatting."""
    return try_parse_json(regexp_replace(json_text, _UP_TO_NEXT_NUMBER, '$1"$2"'))


def parse_wrapped_json(json_text: Column) -> Column:
    """Parse a string that must contain exactly one JSON value. Read the result with :func:`unwrap_json`.

    Spark ignores trailing content after the first value. To detect it, the input is wrapped in an array with its
    hash appended. The hash is parsed as the second element only if there is no trailing content.
    """
    return try_parse_json(
        concat(
            lit("["), json_text, lit(","), xxhash64(json_text).cast("string"), lit("]")
        )
    )


def unwrap_json(
    wrapped: Column, json_text: Column, path: str, data_type: str
) -> Column:
    """Extract a path such as ``$.a`` from ``parse_wrapped_json(json_text)``; null unless the input was one JSON value."""
    is_single_value = try_variant_get(wrapped, "$[1]", "bigint") == xxhash64(json_text)
    return when(
        is_single_value,
        try_variant_get(wrapped, f"$[0]{path.removeprefix('$')}", data_type),
    )


def is_object(variant: Column, path: str = "$") -> Column:
    """Check whether the value at ``path`` is an object."""
    return try_variant_get(variant, path, "struct<>").isNotNull()


def object_members(variant: Column, path: str = "$") -> Column:
    """Return the object at ``path`` as a map with non-object members set to null, or null if it is not an object."""
    return try_variant_get(variant, path, "map<string, struct<>>")


def array_members(variant: Column, path: str = "$") -> Column:
    """Return the object at ``path`` as a map with non-array members set to null, or null if it is not an object."""
    return try_variant_get(variant, path, "map<string, array<struct<>>>")


def member_names(variant: Column, path: str = "$") -> Column:
    """Return the keys of the object at ``path``, or null if it is not an object."""
    return map_keys(object_members(variant, path))


def text_at(variant: Column, path: str) -> Column:
    """Return the value at ``path`` cast to a string, or null if it is missing or null."""
    return try_variant_get(variant, path, "string")


def raw_text_at(variant: Column, json_text: Column, path: str) -> Column:
    """Like :func:`text_at` for an object member, but preserve number formatting from ``json_text`` (1.50, not 1.5).

    The JSON is reparsed only when the member looks numeric.
    """
    text = text_at(variant, path)
    looks_numeric = (text != "") & (ltrim(text, lit(_NUMBER_CHARACTERS)) == "")
    return when(
        looks_numeric, text_at(parse_numbers_as_strings(json_text), path)
    ).otherwise(text)


def string_at(variant: Column, path: str) -> Column:
    """Return the string at ``path``, or null for any other type."""
    # Any value can be cast to string, but only strings can be cast to binary.
    return try_variant_get(variant, path, "binary").cast("string")


def integer_at(variant: Column, path: str) -> Column:
    """Return the 64-bit integer at ``path``, or null for fractions, numeric strings and any other value."""
    actual_type = schema_of_variant(try_variant_get(variant, path, "variant"))
    return when(actual_type == "BIGINT", try_variant_get(variant, path, "bigint"))
