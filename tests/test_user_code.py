"""Tests for user-defined transforms, message handlers and data sources."""

import operator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split, substring_index

from queuetide.operators import user_code
from queuetide.sources.custom import (
    ParquetColumnReader,
    ParquetColumnSource,
    stream_custom_bodies,
)
from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_deliveries
from queuetide.streaming.lines import TextWordCountJob
from queuetide.streaming.user_code import TransformJob
from tests.crashes import run_with_crashes
from tests.support import (
    assert_rows,
    delivery,
    frame,
    collect_rows,
    run_sql,
    wait_until,
    write_tables,
)


def test_python_reduce_by_key_matches_sql(spark, tangled_dir):
    deliveries_df = read_deliveries(spark, tangled_dir).repartition(3)
    user_funcs = (
        lambda body: body.split(":"),
        lambda token: (token[:1], len(token)),
        operator.add,
    )
    expected_sql = """SELECT piece[:1], sum(length(piece))::BIGINT
        FROM (SELECT unnest(string_split(body, ':')) AS piece FROM queue_messages) GROUP BY ALL"""
    result_df = user_code.reduce_by_key_in_python(
        deliveries_df, *user_funcs, "initial string, letters bigint"
    )
    assert_rows(result_df, collect_rows(run_sql(expected_sql, tangled_dir)))


def test_transform_runs_on_each_micro_batch(spark, tmp_path):
    compute_max_word_length = partial(
        user_code.reduce_by_key,
        split=lambda body: split(body, " "),
        pair=lambda word: ({"queue_name": col("queue_name")}, F.length(word)),
        combine=lambda length: {"longest": F.max(length)},
    )
    source = StoredQueues(
        spark,
        write_tables(
            tmp_path / "data", queue_messages=[delivery(1, "a long one")], queues=[]
        ),
    )
    make_job = partial(
        TransformJob, source, str(tmp_path / "job"), compute_max_word_length
    )
    make_job().drain()
    write_tables(tmp_path / "data", queue_messages=[delivery(2, "ab c")])
    job = run_with_crashes(make_job, TransformJob.drain)
    assert_rows(job.result(), [("jobs", 4, 0), ("jobs", 2, 1)])
    assert_rows(job.acks.read().select("receipt_handle"), [("h1",), ("h2",)])


def test_handle_messages_sets_up_once_per_task_and_continues_on_error(spark, tmp_path):
    @contextmanager
    def set_up():
        with open(tmp_path / "log", "a") as log:
            log.write("open ")
            yield 12
            log.write("close")

    bodies = ["4", "0", None, "3"]
    df = frame(
        spark,
        "delivery_id bigint, queue_name string, receipt_handle string, body string",
        [(delivery_id, "jobs", "h", body) for delivery_id, body in enumerate(bodies)],
    )
    outcomes_df = user_code.handle_messages(
        df.coalesce(1), set_up, lambda dividend, body: str(dividend // int(body))
    )
    assert_rows(
        outcomes_df.select("delivery_id", "outcome", substring_index("error", "(", 1)),
        [
            (0, "3", None),
            (1, None, "ZeroDivisionError"),
            (2, None, "TypeError"),
            (3, "4", None),
        ],
    )
    assert (tmp_path / "log").read_text() == "open close"


def test_custom_source_resumes_with_out_of_order_file_and_stops_reader(spark, tmp_path):
    input_dir = tmp_path / "pages"
    stop_marker = tmp_path / "released"
    input_dir.mkdir()

    class StopTrackingReader(ParquetColumnReader):
        def stop(self):
            super().stop()
            stop_marker.touch()

    class FinelySplitSource(ParquetColumnSource):
        @classmethod
        def name(cls):
            return "finely_split"

        def streamReader(self, schema):
            return StopTrackingReader(str(input_dir), "html", split_bytes=300)

    for file_name, pages in {
        "2.parquet": ["a:b", None, "a", "", "c"],
        "1.parquet": ["a:d"],
    }.items():
        parquet.write_table(
            pa.table({"html": pages}), input_dir / file_name, row_group_size=1
        )
        job = TextWordCountJob(
            stream_custom_bodies(spark, FinelySplitSource), str(tmp_path / "job")
        ).drain()
    assert_rows(job.result(), [("a", 3), ("b", 1), ("", 1), ("c", 1), ("d", 1)])
    wait_until(stop_marker.exists, seconds=30)


def test_custom_source_requires_single_string_column(spark):
    class NumericSource(ParquetColumnSource):
        @classmethod
        def name(cls):
            return "numbers"

        def schema(self):
            return "value bigint"

    with pytest.raises(TypeError, match="one string column"):
        stream_custom_bodies(spark, NumericSource)
