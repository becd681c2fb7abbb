"""Jobs that process text from files, sockets and custom data sources."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from queuetide.operators import socket_lines
from queuetide.operators.counting import count_words
from queuetide.operators.skew import lookup_join
from queuetide.operators.socket_lines import CONNECTION_KEYS
from queuetide.session import cached
from queuetide.sinks.console import DisplayFn, show_counts, to_stderr
from queuetide.sinks.merge_tables import LogTable, MergeTable, build_count_table
from queuetide.streaming.job import ForeachBatchJob


class TextWordCountJob(ForeachBatchJob):
    """Maintain running word counts for any stream with a string ``body`` column."""

    # Custom sources may be expensive to read, so cache each batch to read it only once.
    cache_batches = True

    def __init__(self, bodies: DataFrame, output: str, display: DisplayFn = to_stderr):
        super().__init__(bodies.sparkSession, output)
        self.totals = build_count_table(
            self.spark, f"{self.output}/totals", "word string"
        )
        self._bodies = bodies
        self._display = display

    def stream(self) -> DataFrame:
        return self._bodies.select("body")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        show_counts(
            self.totals.upsert_merged(count_words(batch_df), batch_id),
            batch_id,
            self._display,
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def drain(self) -> Self:
        """Process all available input. Python sources don't support ``availableNow`` and would run only one batch."""
        query = self.start(processingTime="0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self


class SocketLineJob(ForeachBatchJob):
    """Reassemble lines from a stream of captured socket chunks, which may arrive out of order.

    Each line is written once, as soon as both its boundaries and all chunks between them have arrived. ``tails``
    buffers only the fragments of incomplete lines: each connection's last line and lines with a missing chunk. These
    appear in the result as is until the chunk arrives, so a gap buffers only one line, however much data follows it.
    """

    def __init__(self, chunks: DataFrame, output: str):
        super().__init__(chunks.sparkSession, output)
        self._chunks = chunks
        line_schema = "connection_id bigint, chunk_no bigint, place int, received_at timestamp, line string"
        fragment_schema = """connection_id bigint, position bigint, received_at timestamp, piece string, closes boolean,
            opens boolean, half_crlf boolean, start bigint, version bigint"""
        self.lines = LogTable(self.spark, f"{self.output}/lines", line_schema)
        self.tails = MergeTable(
            self.spark, f"{self.output}/tails", fragment_schema, _get_latest_tails
        )

    def stream(self) -> DataFrame:
        return self._chunks.select(
            "connection_id", "chunk_no", "received_at", "payload"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        chunks = socket_lines.deduplicate_chunks(batch_df)
        buffered_fragments = self.tails.read(
            before=batch_id, matching=batch_df.select(*CONNECTION_KEYS).distinct()
        ).drop("start", "version")
        with cached(buffered_fragments), cached(
            chunks
            if buffered_fragments.isEmpty()
            else socket_lines.filter_new_chunks(chunks, buffered_fragments)
        ) as new_chunks:
            self._settle(new_chunks, buffered_fragments, batch_id)

    def result(self) -> DataFrame:
        # Each batch writes the tails table last, so read both tables up to its latest batch for a consistent snapshot.
        next_batch_id = self.tails.next_batch_id()
        incomplete_lines = socket_lines.decode_lines(
            socket_lines.merge_fragments(self.tails.read(before=next_batch_id))
        )
        return socket_lines.assign_line_numbers(
            self.lines.changes(before=next_batch_id).unionByName(incomplete_lines)
        )

    def _settle(
        self, chunks: DataFrame, buffered_fragments: DataFrame, batch_id: int
    ) -> None:
        with cached(
            socket_lines.with_line_start(
                socket_lines.extract_boundary_fragments(chunks).unionByName(
                    buffered_fragments
                )
            )
        ) as fragments:
            merged_lines = socket_lines.merge_fragments(fragments)
            complete_lines = socket_lines.decode_lines(merged_lines.filter("settled"))
            self.lines.append(
                socket_lines.extract_inner_lines(chunks).unionByName(complete_lines),
                batch_id,
            )
            tails = lookup_join(
                fragments,
                merged_lines.filter(~col("settled")),
                [*CONNECTION_KEYS, "start"],
                "left_semi",
            )
            self.tails.upsert_merged(
                tails.withColumn("version", lit(batch_id).cast("bigint")), batch_id
            )


def _get_latest_tails(tails: DataFrame) -> DataFrame:
    latest_versions = tails.groupBy(*CONNECTION_KEYS).agg(
        F.max("version").alias("version")
    )
    return lookup_join(
        tails, latest_versions, [*CONNECTION_KEYS, "version"], "left_semi"
    )
