"""Streaming UTF-8 text sources with one ``body`` row per line. Lines end with LF, CR or CRLF."""

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, make_valid_utf8, when

from queuetide import storage
from queuetide.sources.tables import stream_files

BYTE_ORDER_MARK = "\ufeff"


def stream_text_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files as they arrive in a directory. Invalid bytes are replaced with U+FFFD.

    Spark strips a leading BOM (U+FEFF) from each file. It is restored so that a line's content does not depend on its
    position in the file.
    """
    lines_df = stream_files(spark, input_dir, "value string", "text", files_per_batch)
    file_if_first_split = when(
        col("_metadata.file_block_start") == 0, col("_metadata.file_path")
    )
    # Mark the UDF nondeterministic to prevent filter pushdown, since it must see the first line of each file.
    bom_prefix = arrow_udf(_detect_stripped_boms, "string").asNondeterministic()(
        file_if_first_split
    )
    return lines_df.select(concat(bom_prefix, make_valid_utf8("value")).alias("body"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket.

    This uses a single connection and cannot be replayed after a failure. For multiple connections, or when data loss
    is unacceptable, capture the socket reads and use :class:`queuetide.streaming.lines.SocketLineJob`.
    """
    stream_df = (
        spark.readStream.format("socket").options(host=host, port=str(port)).load()
    )
    return stream_df.select(col("value").alias("body"))


def _detect_stripped_boms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Given each line's file path, yield the BOM that Spark stripped from that line, or an empty string."""
    seen_files = {None}
    for files in batches:
        prefixes = [""] * len(files)
        for file in set(files.unique().to_pylist()) - seen_files:
            seen_files.add(file)
            file_system, path = storage.resolve_arrow_filesystem(unquote(file))
            with file_system.open_input_stream(path) as input_stream:
                if input_stream.read(3) == BYTE_ORDER_MARK.encode():
                    prefixes[pc.index(files, file).as_py()] = BYTE_ORDER_MARK
        yield pa.array(prefixes, pa.string())
