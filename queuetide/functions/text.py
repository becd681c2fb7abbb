"""Word splitting, line splitting and checksums for message text. Text is never trimmed, case-folded or normalized."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    map_entries,
    md5,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    transform,
    when,
)

WORD_SEPARATOR = ":"


def words(text: Column) -> Column:
    """Split text on colons, dropping only trailing empty tokens.

    ``':x::y::'`` returns ``['', 'x', '', 'y']``. An empty string returns one empty token; null or colon-only input
    returns an empty array.
    """
    trimmed = rtrim(text, lit(WORD_SEPARATOR))
    return (
        when(~text.endswith(WORD_SEPARATOR), split(text, WORD_SEPARATOR))
        .when(trimmed != "", split(trimmed, WORD_SEPARATOR))
        .otherwise(array())
    )


def split_on_newlines(text: Column) -> Column:
    """Split text on LF, CR and CRLF. Input with n line terminators always produces n + 1 elements."""
    normalized = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    return split(normalized, "\n")


def lines(text: Column) -> Column:
    """Split text into lines without terminators. A trailing terminator adds no line; null and '' return no lines."""
    unterminated = (
        when(text.endswith("\r\n"), left(text, length(text) - 2))
        .when(text.endswith("\n") | text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
    )
    return when(text != "", split_on_newlines(unterminated)).otherwise(array())


def checksum_matches(body: Column, md5_hex: Column) -> Column:
    """Check ``md5_hex`` (case-insensitive) against the MD5 of the body's UTF-8 bytes; null if either input is null."""
    return md5(body) == lower(md5_hex)


def format_map_entries(map_col: Column) -> Column:
    """Format a string map as ``key=value;key=value``, sorted by key. Null values and null maps become empty strings."""
    pairs = transform(
        sort_array(map_entries(map_col)),
        lambda entry: concat(entry["key"], lit("="), coalesce(entry["value"], lit(""))),
    )
    return concat_ws(";", pairs)


def folder_name(name: Column) -> Column:
    """Sanitize a name for use as a portable partition directory. This is lossy, so keep the original in a column."""
    return regexp_replace(left(name, lit(80)), r"[^A-Za-z0-9_.-]|^$", "_")
