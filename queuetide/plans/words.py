"""Reports on the words and message bodies of all stored deliveries."""

from pyspark.sql import DataFrame, SparkSession

from queuetide.batch import reports
from queuetide.operators import word_reports
from queuetide.plans import sql
from queuetide.session import new_work_dir_path
from queuetide.sources.tables import read_deliveries

_WORDS = f"(SELECT *, {sql.words('body')} AS word FROM queue_messages)"


def colon_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message body on colons into one row per word with its position, for ad hoc analysis.

    Joining a delivery's words in order reconstructs its body without trailing colons.
    Columns: delivery_id, word_no, word.
    """
    return word_reports.explode_words_with_position(read_deliveries(spark, data_dir))


WORD_POSITIONS_SQL = """
SELECT delivery_id, generate_subscripts(pieces, 1)::INT - 1 AS word_no, unnest(pieces) AS word
FROM (SELECT *, string_split(rtrim(body, ':'), ':') AS pieces FROM queue_messages)
WHERE NOT regexp_full_match(body, ':+')
"""


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table of each word's total count, delivery count, and first and last seen timestamps.

    ``deliveries`` counts the rows that contain the word at least once.
    Columns: word, n, deliveries, first_seen, last_seen.
    """
    return reports.write_word_totals(
        read_deliveries(spark, data_dir), new_work_dir_path(spark, "word-totals")
    )


WORD_TOTALS_SQL = f"""
SELECT word, count(*) AS n, count(DISTINCT delivery_id) AS deliveries, min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM {_WORDS}
GROUP BY ALL
"""


def body_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count identical message bodies across all queues, distinguishing repeated sends from redeliveries.

    ``n`` counts deliveries and ``messages`` counts distinct messages. Null bodies are grouped into one row.
    Columns: body, n, messages, queue_count.
    """
    return word_reports.compute_body_totals(read_deliveries(spark, data_dir))


BODY_TOTALS_SQL = """
SELECT body, count(*) AS n, count(DISTINCT (queue_name, message_id)) AS messages,
    count(DISTINCT queue_name) AS queue_count
FROM queue_messages
GROUP BY ALL
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words across all stored deliveries.

    Ties are broken by word in code point order. ``share`` is relative to all words, not just the top ten.
    Columns: place, word, n, share.
    """
    return word_reports.top_words(read_deliveries(spark, data_dir))


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS place, word, n, n / sum(n) OVER () AS share
FROM (SELECT word, count(*) AS n FROM {_WORDS} GROUP BY ALL)
QUALIFY place <= 10
"""


def batch_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per queue and 5-second batch.

    Ties are broken by word in code point order.
    Columns: queue_name, batch_start, place, word, n.
    """
    return word_reports.get_top_words_per_batch(read_deliveries(spark, data_dir))


BATCH_TOP_WORDS_SQL = f"""
SELECT queue_name, batch_start,
    row_number() OVER (PARTITION BY queue_name, batch_start ORDER BY n DESC, word)::INT AS place, word, n
FROM (
    SELECT queue_name, {sql.floor_time("received_at", 5)} AS batch_start, word, count(*) AS n
    FROM {_WORDS} GROUP BY ALL)
QUALIFY place <= 10
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending words per minute, ranked by count increase over the previous minute.

    Counts span all queues, and only words whose count increased are included.
    Columns: minute_start, place, word, n, previous_n.
    """
    return word_reports.find_trending_words(read_deliveries(spark, data_dir))


TRENDING_WORDS_SQL = f"""
WITH minutes AS (
    SELECT {sql.floor_time("received_at", 60)} AS minute_start, word, count(*) AS n FROM {_WORDS} GROUP BY ALL),
compared AS (
    SELECT a.*, coalesce(b.n, 0) AS previous_n
    FROM minutes a LEFT JOIN minutes b ON a.word = b.word AND a.minute_start = b.minute_start + INTERVAL 60 SECOND)
SELECT minute_start, row_number() OVER (PARTITION BY minute_start ORDER BY n - previous_n DESC, word)::INT AS place,
    word, n, previous_n
FROM compared
WHERE n > previous_n
QUALIFY place <= 10
"""


def adjacent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams (adjacent word pairs), to show which values follow each label.

    Bigrams never span message bodies. ``share`` sums to 1 for each ``word``.
    Columns: word, next_word, n, share.
    """
    return word_reports.count_bigrams(read_deliveries(spark, data_dir))


BIGRAM_COUNTS_SQL = f"""
WITH words AS ({WORD_POSITIONS_SQL})
SELECT a.word, b.word AS next_word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY a.word) AS share
FROM words a JOIN words b ON a.delivery_id = b.delivery_id AND a.word_no + 1 = b.word_no
GROUP BY a.word, b.word
"""


def word_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dashboard table of word counts rolled up by UTC hour and day, per queue and across all queues.

    ``grain`` is ``hour`` or ``day``; a null ``queue_name`` marks the total across all queues.
    Columns: grain, period_start, queue_name, word, n.
    """
    return reports.write_word_rollup(
        read_deliveries(spark, data_dir), new_work_dir_path(spark, "word-rollup")
    )


WORD_ROLLUP_SQL = f"""
SELECT grain, period_start, queue_name, word, count(*) AS n
FROM (
    SELECT *, unnest(['hour', 'day']) AS grain,
        unnest([{sql.floor_time("received_at", 3600)}, {sql.floor_time("received_at", 86400)}]) AS period_start
    FROM {_WORDS})
GROUP BY grain, period_start, word, ROLLUP (queue_name)
"""


def redelivery_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redeliveries inflate each queue's word counts, to decide whether to deduplicate.

    ``n_all`` includes every delivery; ``n_once`` includes only the first delivery of each message.
    Columns: queue_name, word, n_all, n_once, excess.
    """
    return word_reports.compute_redelivery_overcount(read_deliveries(spark, data_dir))


OVERCOUNT_SQL = f"""
SELECT w.queue_name, word, count(*) AS n_all, count(f.delivery_id) AS n_once, n_all - n_once AS excess
FROM {_WORDS} w LEFT JOIN {sql.FIRST_DELIVERIES} f ON w.delivery_id = f.delivery_id
GROUP BY w.queue_name, word
"""
