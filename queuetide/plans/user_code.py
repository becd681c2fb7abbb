"""Usage examples for custom aggregations and message handlers."""

import re
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    regexp_extract_all,
    substring_index,
)

from queuetide.operators.user_code import reduce_by_key
from queuetide.session import new_work_dir_path
from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_deliveries
from queuetide.streaming.user_code import HandlerJob


def user_function_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting pipeline with custom functions that summarize labelled numbers in message bodies.

    In ``dev-1:temp:21.5`` the number 21.5 has the label ``temp``. Sums are exact decimals.
    Columns: queue_name, label, n, total, low, high.
    """
    return reduce_by_key(
        read_deliveries(spark, data_dir),
        _extract_labelled_numbers,
        _key_by_queue_and_label,
        _build_summary_aggregates,
    )


def _extract_labelled_numbers(body: Column) -> Column:
    # Consume one colon and capture "label:number" in a lookahead, since a number can also be the next number's label.
    pattern = r":(?=([^:]*+:-?[0-9]{1,9}(?:\.[0-9]{1,3})?):)"
    return regexp_extract_all(concat(lit(":"), body, lit(":")), lit(pattern))


def _key_by_queue_and_label(item: Column) -> tuple[dict[str, Column], Column]:
    keys = {"queue_name": col("queue_name"), "label": substring_index(item, ":", 1)}
    return keys, substring_index(item, ":", -1).cast("decimal(12, 3)")


def _build_summary_aggregates(number: Column) -> dict[str, Column]:
    total = F.sum(number.cast("decimal(28, 3)"))
    return {
        "n": count(number),
        "total": total,
        "low": F.min(number),
        "high": F.max(number),
    }


LABELLED_NUMBER_STATISTICS_SQL = r"""
SELECT queue_name, label, count(*) AS n, sum(piece::DECIMAL(12, 3)) AS total, min(piece::DECIMAL(12, 3)) AS low,
    max(piece::DECIMAL(12, 3)) AS high
FROM (
    SELECT queue_name, unnest(string_split(body, ':')) AS label, unnest(string_split(body, ':')[2:]) AS piece
    FROM queue_messages)
WHERE regexp_full_match(piece, '-?[0-9]{1,9}(\.[0-9]{1,3})?')
GROUP BY ALL
"""


def user_message_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom handler that extracts the second word of each message and raises if there is none.

    Failures are recorded without stopping the job. Only successfully handled messages are acknowledged.
    Columns: delivery_id, status, outcome, ack_handle.
    """
    job = HandlerJob(
        StoredQueues(spark, data_dir),
        new_work_dir_path(spark, "handler"),
        _compile_pattern,
        _extract_second_word,
    )
    return job.drain().result()


def _compile_pattern() -> AbstractContextManager[re.Pattern]:
    return nullcontext(re.compile(":([^:]*)"))


def _extract_second_word(pattern: re.Pattern, body: str | None) -> str:
    match = pattern.search(body or "")
    if match is None:
        raise ValueError("the body has no second word")
    return match[1]


SECOND_WORD_OUTCOMES_SQL = """
SELECT delivery_id, CASE WHEN contains(body, ':') THEN 'done' ELSE 'failed' END AS status,
    string_split(body, ':')[2] AS outcome, CASE WHEN contains(body, ':') THEN receipt_handle END AS ack_handle
FROM queue_messages
"""
