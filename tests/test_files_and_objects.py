"""Tests for text file streaming and notification-driven object ingestion. Malformed inputs are synthetic."""

import gzip
import json

import pytest
from pyspark.sql.functions import input_file_name

from queuetide.sources.queues import StoredQueues
from queuetide.sources.text import stream_text_lines
from queuetide.streaming import ingest
from queuetide.streaming.ingest import ObjectIngestJob
from queuetide.streaming.lines import TextWordCountJob
from tests.crashes import run_with_crashes
from tests.support import assert_rows, delivery, write_tables


def make_notification(*keys: str | None, event: str = "ObjectCreated:Put") -> str:
    records = [
        {"eventName": event, "s3": {"bucket": {"name": "b"}, "object": {"key": key}}}
        for key in keys
    ]
    return json.dumps({"Records": records})


def test_leading_byte_order_mark_is_preserved(spark, tmp_path):
    input_dir = tmp_path / "100% text"
    input_dir.mkdir()
    (input_dir / "marked.txt").write_text("\ufeffa\n\ufeffa\na", "utf-8")
    (input_dir / "plain.txt").write_text("a\n\ufeffa", "utf-8")
    (input_dir / "packed.txt.gz").write_bytes(gzip.compress("\ufeff\n".encode()))
    job = TextWordCountJob(
        stream_text_lines(spark, str(input_dir)), str(tmp_path / "job")
    )
    assert_rows(job.drain().result(), [("\ufeffa", 3), ("a", 2), ("\ufeff", 1)])


def test_objects_are_ingested_exactly_once_and_invalid_input_is_quarantined(
    spark, tmp_path
):
    bucket = tmp_path / "store/b"
    bucket.mkdir(parents=True)
    for key, content in {
        "a b+c": '{"n":1}\r\n\n{"n":2}',
        "later": '{"n":3}\n{"n":\n',
        "silent": '{"n":4}',
    }.items():
        (bucket / key).write_text(content)
    (tmp_path / "outside").write_text('{"n":5}')

    def append_and_drain(first_id, *bodies):
        rows = [
            delivery(delivery_id, body)
            for delivery_id, body in enumerate(bodies, first_id)
        ]
        source = StoredQueues(
            spark, write_tables(tmp_path / "data", queue_messages=rows, queues=[])
        )
        job_args = source, str(tmp_path / "job"), str(tmp_path / "store"), "n int"
        return run_with_crashes(
            lambda: ObjectIngestJob(*job_args), ObjectIngestJob.drain
        )

    delete_notification = make_notification("silent", event="ObjectRemoved:Delete")
    append_and_drain(
        0,
        make_notification("a+b%2Bc", "a+b%2Bc", "gone"),
        "no JSON",
        delete_notification,
    )
    job = append_and_drain(
        3,
        make_notification("a%20b%2Bc", "later"),
        make_notification("../../outside", None),
    )
    assert_rows(job.result(), [("b", "a b+c", 1), ("b", "a b+c", 2), ("b", "later", 3)])
    assert_rows(
        job.quarantine.read().drop("bucket_name"),
        [
            (None, "gone", None, "missing_object"),
            (None, "later", '{"n":', "bad_line"),
            (1, None, "no JSON", "not_a_notification"),
            (4, "../../outside", None, "bad_key"),
            (4, None, None, "bad_key"),
        ],
    )
    assert_rows(
        job.acks.read().select("delivery_id"),
        [(delivery_id,) for delivery_id in range(5)],
    )


def run_ingest_job(spark, tmp_path, objects: dict[str, bytes]) -> ObjectIngestJob:
    bucket = tmp_path / "store/b"
    bucket.mkdir(parents=True)
    for key, content in objects.items():
        (bucket / key).write_bytes(content)
    data_dir = write_tables(
        tmp_path / "data",
        queue_messages=[delivery(0, make_notification(*objects))],
        queues=[],
    )
    return ObjectIngestJob(
        StoredQueues(spark, data_dir),
        str(tmp_path / "job"),
        str(bucket.parent),
        "n int",
    ).drain()


def make_json_lines(values: range, bytes_per_line: int) -> bytes:
    return b"".join((b'{"n":%d}' % n).ljust(bytes_per_line - 1) + b"\n" for n in values)


def test_large_object_is_split_across_tasks(spark, tmp_path):
    df = run_ingest_job(
        spark, tmp_path, {"large": make_json_lines(range(1600), 1 << 16)}
    ).result()
    assert_rows(df.select("n"), [(n,) for n in range(1600)])
    assert (
        max(count for _, count in df.groupBy(input_file_name()).count().collect())
        <= 1024
    )


@pytest.mark.alone
def test_task_count_scales_with_input_size_and_each_line_is_read_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "BYTES_PER_TASK", 64)
    monkeypatch.setattr(ingest, "OPENING_BYTES", 16)
    objects = {
        "aligned": make_json_lines(range(4), 16),
        "odd": make_json_lines(range(4, 21), 17),
        "empty": b"",
    }
    objects |= {
        "long": make_json_lines(range(21, 23), 50)
        + b'\r\n\n{"n":23}\r\n{"n":\n{"n":24}'
    }
    objects |= {"packed.gz": gzip.compress(make_json_lines(range(25, 28), 99))}
    job = run_ingest_job(spark, tmp_path, objects)
    assert_rows(job.result().select("n"), [(n,) for n in range(28)])
    assert_rows(
        job.quarantine.read().select("object_key", "content"), [("long", '{"n":')]
    )
    assert len(job.result().inputFiles()) > 12
