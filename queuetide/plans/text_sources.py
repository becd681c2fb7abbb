"""Line and word reports for non-queue sources: socket captures, stored documents and a custom data source."""

from pyspark.sql import DataFrame, SparkSession

from queuetide import storage
from queuetide.functions.json_values import reads_json
from queuetide.operators import connections, envelopes, word_reports
from queuetide.operators.counting import count_words, with_batch_start
from queuetide.operators.socket_lines import assemble_lines
from queuetide.plans import sql
from queuetide.session import new_work_dir_path
from queuetide.sources.custom import ParquetColumnSource, stream_custom_bodies
from queuetide.sources.tables import (
    read_deliveries,
    read_table,
    stream_table,
    table_path,
)
from queuetide.streaming.lines import SocketLineJob, TextWordCountJob


def socket_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble byte chunks captured from TCP connections into a table of UTF-8 lines.

    Chunks may arrive out of order and split at any byte. Each line takes the timestamp of the chunk that completed it.
    Columns: connection_id, line_no, received_at, line.
    """
    chunks = stream_table(spark, data_dir, "socket_chunks")
    return (
        SocketLineJob(chunks, new_work_dir_path(spark, "socket-lines")).drain().result()
    )


def socket_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count colon-separated words in socket lines per 5-second batch, across all connections.

    A word split across chunks is reassembled and counted once.
    Columns: batch_start, word, n.
    """
    return count_words(
        with_batch_start(_read_socket_bodies(spark, data_dir)), "batch_start"
    )


def socket_reconnects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reconnects, truncated lines and downtime per TCP peer, to identify unreliable feeds.

    ``cut_lines`` counts connections that ended mid-line; ``down_us`` is the downtime between connections.
    Columns: host_name, port_no, connections, total_bytes, cut_lines, down_us, longest_down_us.
    """
    return connections.summarize_reconnects(
        read_table(spark, data_dir, "socket_chunks")
    )


RECONNECTS_SQL = """
WITH connections AS (
    SELECT connection_id, host_name, port_no, epoch_us(min(received_at)) AS opened,
        epoch_us(max(received_at)) AS closed, sum(octet_length(payload)) AS size,
        right(string_agg(hex(payload), '' ORDER BY chunk_no), 2) AS last_byte
    FROM (SELECT DISTINCT * FROM socket_chunks) GROUP BY ALL),
gaps AS (
    SELECT *, greatest(0, opened - max(closed) OVER (
        PARTITION BY host_name, port_no ORDER BY opened ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS down
    FROM connections)
SELECT host_name, port_no, count(*) AS connections, sum(size)::BIGINT AS total_bytes,
    count(*) FILTER (last_byte NOT IN ('', '0A', '0D')) AS cut_lines, sum(down)::BIGINT AS down_us,
    max(down) AS longest_down_us
FROM gaps
GROUP BY ALL
"""


def socket_peer_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize refused connections, read errors and time with no receiver connected, per TCP peer.

    Lines a peer would have sent during an outage were never captured. Peers that sent no data are included.
    Columns: host_name, port_no, attempts, refusals, read_errors, outages, down_us, longest_down_us.
    """
    return connections.summarize_availability(
        read_table(spark, data_dir, "socket_connections")
    )


PEER_OUTAGES_SQL = """
WITH attempts AS (
    SELECT DISTINCT *, epoch_us(opened_at) AS opened, epoch_us(greatest(opened_at, closed_at)) AS ended
    FROM socket_connections),
spans AS (
    SELECT host_name, port_no, opened, CASE WHEN closed_at IS NULL THEN 1::BIGINT << 62 ELSE ended END AS ended
    FROM attempts WHERE close_reason IS DISTINCT FROM 'refused'
    UNION ALL
    SELECT host_name, port_no, unnest([min(opened), max(ended)]), unnest([min(opened), max(ended)])
    FROM attempts GROUP BY host_name, port_no),
gaps AS (
    SELECT host_name, port_no, greatest(0, opened - max(ended) OVER (
        PARTITION BY host_name, port_no ORDER BY opened ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS down
    FROM spans)
FROM (
    SELECT host_name, port_no, count(*) AS attempts, count(*) FILTER (close_reason = 'refused') AS refusals,
        count(*) FILTER (close_reason = 'read_error') AS read_errors
    FROM attempts GROUP BY ALL)
NATURAL JOIN (
    SELECT host_name, port_no, count(*) FILTER (down > 0) AS outages, sum(down)::BIGINT AS down_us,
        max(down) AS longest_down_us
    FROM gaps GROUP BY ALL)
"""


@reads_json
def all_sources_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word counts across plain deliveries, valid envelopes and socket lines.

    The count is 0 for a source that does not contain the word.
    Columns: word, queue_n, envelope_n, socket_n.
    """
    sources = {
        "queue_n": read_deliveries(spark, data_dir),
        "envelope_n": envelopes.filter_valid(
            envelopes.decode(read_table(spark, data_dir, "envelopes"))
        ),
        "socket_n": _read_socket_bodies(spark, data_dir),
    }
    return word_reports.count_words_by_source(sources)


def _read_socket_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_lines(
        read_table(spark, data_dir, "socket_chunks")
    ).withColumnRenamed("line", "body")


def document_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored documents into lines using the same rules as the line sources, and count identical lines.

    ``n`` counts a line's occurrences and ``docs`` counts the documents that contain it.
    Columns: line, n, docs.
    """
    return word_reports.compute_line_totals(read_table(spark, data_dir, "documents"))


LINE_TOTALS_SQL = r"""
SELECT line, count(*) AS n, count(DISTINCT doc_id) AS docs
FROM (
    SELECT doc_id, unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\n|\r)\z', ''), '\r\n|\n|\r')) AS line
    FROM documents WHERE text <> '')
GROUP BY ALL
"""


def user_defined_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in web pages by feeding a custom streaming source into the standard word count job.

    This is the usage example for :mod:`queuetide.sources.custom`; each page is one message body.
    Columns: word, n.
    """
    path = storage.qualify_path(spark, table_path(data_dir, "pages"))
    pages = stream_custom_bodies(spark, ParquetColumnSource, path=path, column="html")
    return (
        TextWordCountJob(pages, new_work_dir_path(spark, "page-words")).drain().result()
    )


PAGE_WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM (SELECT {sql.words('html')} AS word FROM pages) GROUP BY ALL"
