"""Reassemble text lines from chunks captured on TCP connections.

A chunk can end anywhere: mid-line, mid-character, or between CR and LF. A connection's payloads are never concatenated
into a single value. Instead, each chunk is split on its own line terminators. Text between two terminators is already a
complete line, so only the chunk's two *boundary fragments* need regrouping. A line is identified by the chunk and index
of its terminator, which late-arriving chunks cannot change; its line number is a running count.

Until a line is complete, its bytes are stored as ISO-8859-1 text, which has one character per byte. CR and LF never
occur inside a multi-byte UTF-8 character, so splitting before decoding is safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    decode,
    element_at,
    encode,
    inline,
    lit,
    make_valid_utf8,
    max_by,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from queuetide.functions.text import split_on_newlines
from queuetide.operators.skew import with_exclusive_running_agg

CONNECTION_KEYS = ["connection_id"]
LINE_COLUMNS = [*CONNECTION_KEYS, "chunk_no", "place", "received_at", "line"]

# Windows are partitioned into blocks of 2 ** BLOCK_BITS chunks or fragments.
BLOCK_BITS = 12

_BYTE_ENCODING = "ISO-8859-1"
_MAX_LINE_INDEX = (1 << 31) - 1


def assemble_lines(chunks: DataFrame) -> DataFrame:
    """Return one row of ``LINE_COLUMNS`` per line. ``received_at`` comes from the chunk that ended the line."""
    unique_chunks = deduplicate_chunks(chunks)
    return extract_inner_lines(unique_chunks).unionByName(
        decode_lines(
            merge_fragments(with_line_start(extract_boundary_fragments(unique_chunks)))
        )
    )


def deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Drop duplicate chunks."""
    return chunks.select(
        *CONNECTION_KEYS, "chunk_no", "received_at", "payload"
    ).distinct()


def extract_inner_lines(chunks: DataFrame) -> DataFrame:
    """Return the lines that lie between two terminators in the same chunk."""
    split_chunks = chunks.select(
        *CONNECTION_KEYS, "chunk_no", "received_at", _pieces().alias("pieces")
    )
    inner_pieces = when(size("pieces") > 2, F.slice("pieces", 2, size("pieces") - 2))
    lines = split_chunks.select("*", posexplode(inner_pieces).alias("place", "line"))
    return lines.withColumns(
        {"place": col("place") + 1, "line": _as_utf8(col("line"))}
    ).select(*LINE_COLUMNS)


def extract_boundary_fragments(chunks: DataFrame) -> DataFrame:
    """Return two rows per chunk: the ``piece`` before its first line terminator and the one after its last.

    Fragments of consecutive chunks have consecutive ``position`` values. If the chunk has a terminator, the leading
    fragment ``closes`` a line and the trailing fragment ``opens`` one; otherwise the trailing fragment is empty.
    ``half_crlf`` marks that the chunk starts with LF (leading fragment) or ends with CR (trailing fragment).
    """
    pieces = col("pieces")
    payload = col("payload")
    has_newline = size(pieces) > 1
    false_lit = lit(False)

    def build_fragment(
        offset: int, piece: Column, closes: Column, opens: Column, half_crlf: Column
    ) -> Column:
        fields = {
            "piece": piece,
            "closes": closes,
            "opens": opens,
            "half_crlf": half_crlf,
        }
        position = 2 * col("chunk_no") + offset
        return struct(
            position.alias("position"),
            *(value.alias(name) for name, value in fields.items())
        )

    leading = build_fragment(
        0, pieces[0], has_newline, false_lit, substring(payload, 1, 1) == lit(b"\n")
    )
    trailing = build_fragment(
        1,
        when(has_newline, element_at(pieces, -1)).otherwise(""),
        false_lit,
        has_newline,
        substring(payload, -1, 1) == b"\r",
    )
    return chunks.withColumn("pieces", _pieces()).select(
        *CONNECTION_KEYS, "received_at", inline(array(leading, trailing))
    )


def with_line_start(fragments: DataFrame) -> DataFrame:
    """Add ``start``: the position of the line's opening fragment, or 0 for a connection's first line."""
    opening_position = when(col("opens"), col("position"))
    with_start = with_exclusive_running_agg(
        fragments,
        CONNECTION_KEYS,
        col("position"),
        "start",
        F.max,
        opening_position,
        BLOCK_BITS,
    )
    return with_start.withColumn("start", coalesce(opening_position, "start", lit(0)))


def merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments into one row per connection and ``start``, as input to :func:`decode_lines`.

    A line is ``settled`` once it is closed and none of its fragments are missing.
    """
    last_position = F.max("position")
    is_closed = bool_or("closes")
    sorted_pieces = sort_array(
        collect_list(when(col("piece") != "", struct("position", "piece")))
    )
    return fragments.groupBy(*CONNECTION_KEYS, "start").agg(
        shiftright(last_position, 1).alias("chunk_no"),
        when(is_closed, 0).otherwise(_MAX_LINE_INDEX).alias("place"),
        max_by("received_at", "position").alias("received_at"),
        array_join(sorted_pieces["piece"], "").alias("line"),
        (is_closed & (count_if("half_crlf") < 2)).alias("terminated"),
        (
            is_closed
            & (F.min("position") == col("start"))
            & (count("*") > last_position - col("start"))
        ).alias("settled"),
    )


def decode_lines(merged_fragments: DataFrame) -> DataFrame:
    """Decode merged fragments as UTF-8, dropping empty rows caused by a split CRLF or an unterminated remainder."""
    lines = merged_fragments.filter(col("terminated") | (col("line") != ""))
    return lines.withColumn("line", _as_utf8(col("line"))).select(*LINE_COLUMNS)


def filter_new_chunks(chunks: DataFrame, pending_fragments: DataFrame) -> DataFrame:
    """Return previously unseen chunks, given the fragments of all unsettled lines on their connections.

    Everything between two unsettled lines is settled, so a chunk is a duplicate if the next pending fragment belongs
    to it or opens a line.
    """
    # Sort each chunk immediately before its leading fragment.
    timeline = chunks.withColumn("turn", 4 * col("chunk_no") - 1).unionByName(
        pending_fragments.select(
            *CONNECTION_KEYS, (2 * col("position")).alias("turn"), "opens"
        ),
        allowMissingColumns=True,
    )
    fragment = when(col("opens").isNotNull(), struct("turn", "opens"))
    with_next = with_exclusive_running_agg(
        timeline, CONNECTION_KEYS, -col("turn"), "next", F.min, fragment, BLOCK_BITS
    )
    is_duplicate = (
        col("next.opens") | (col("next.turn") <= col("turn") + 3)
    ).eqNullSafe(True)
    return with_next.filter(col("opens").isNull() & ~is_duplicate).select(
        *chunks.columns
    )


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``chunk_no`` and ``place`` with a zero-based ``line_no``.

    The window over a whole connection sorts only one count per block, rather than every line.
    """
    block_keys = [*CONNECTION_KEYS, "block"]
    with_block = lines.withColumn("block", shiftright("chunk_no", BLOCK_BITS))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*CONNECTION_KEYS).orderBy("block")
    ) - col("count")
    block_offsets = (
        with_block.groupBy(*block_keys)
        .count()
        .select(*block_keys, preceding_count.alias("step"))
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy("chunk_no", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_block.withColumn("step", lit(1))
        .unionByName(block_offsets, allowMissingColumns=True)
        .select(
            *CONNECTION_KEYS,
            (F.sum("step").over(running_window) - 1).alias("line_no"),
            "received_at",
            "line"
        )
        .filter(col("line").isNotNull())
    )


def _pieces() -> Column:
    return split_on_newlines(decode("payload", _BYTE_ENCODING))


def _as_utf8(line: Column) -> Column:
    return make_valid_utf8(encode(line, _BYTE_ENCODING).cast("string"))
