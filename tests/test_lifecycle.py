"""Tests for running, stopping and restarting jobs, and for the options that filter their input."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from queuetide.sources.client import QueueOptions
from queuetide.sources.polling import PollLimits
from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_table, stream_table
from queuetide.sources.text import stream_text_lines, socket_lines
from queuetide.streaming.counts import BodyCountJob, WordCountJob
from queuetide.streaming.landing import BodyLandingJob
from queuetide.streaming.lines import TextWordCountJob
from queuetide.streaming.publisher import PublishedQueues, PublisherJob
from queuetide.streaming.receiver import ReceiverJob
from tests.crashes import CRASH_MESSAGE
from tests.fake_queues import FakeQueues
from tests.support import assert_rows, at, delivery, wait_until, write_tables


class FailingJob(WordCountJob):
    """Word count job that raises before writing any output on its first ``failures`` attempts."""

    failures = 0

    def count(self, deliveries, *keys):
        self.failures -= 1
        if self.failures >= 0:
            raise RuntimeError(CRASH_MESSAGE)
        return super().count(deliveries, *keys)


@contextmanager
def running(job, restarts=5):
    stop_event = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job.run, "200 milliseconds", stop_event, restarts, restart_pause_s=0
        )
        try:
            yield future
        finally:
            stop_event.set()
        future.result()


def make_job(spark, tmp_path, rows, job_class=WordCountJob, **kwargs):
    source = StoredQueues(
        spark, write_tables(tmp_path / "data", queue_messages=rows, queues=[])
    )
    return job_class(source, str(tmp_path / "job"), **kwargs)


def test_job_restarts_after_failures_and_runs_until_stopped(spark, tmp_path):
    isolated_session = spark.newSession()
    job = make_job(isolated_session, tmp_path, [delivery(1, "a")], FailingJob)
    job.failures = 2
    with running(job) as future:
        wait_until(lambda: job.acks.has(0) or future.done())
        write_tables(tmp_path / "data", queue_messages=[delivery(2, "a:b")])
        wait_until(
            lambda: (tmp_path / "job/counts/level-0/batch_id=1").exists()
            or future.done()
        )
    assert isolated_session.streams.active == []
    assert_rows(job.result(), [("jobs", at(0), "a", 2), ("jobs", at(0), "b", 1)])
    assert_rows(job.acks.read().select("receipt_handle"), [("h1",), ("h2",)])


def test_publisher_and_consumer_run_concurrently_with_initially_empty_input(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        object_events=[],
        queues=[{"queue_name": "jobs", "queue_url": "u"}],
    )
    events = stream_table(spark, data_dir, "object_events")
    queues = read_table(spark, data_dir, "queues")
    publisher = PublisherJob(events, queues, str(tmp_path / "publisher"))
    job = WordCountJob(PublishedQueues(publisher), str(tmp_path / "job"))
    with running(job) as future:
        wait_until(lambda: (tmp_path / "job/checkpoint").exists() or future.done())
        event = {"invocation_id": 1, "queue_name": "jobs", "invoked_at": at(1)}
        write_tables(
            tmp_path / "data", object_events=[event | {"event_json": '"a:b"'}, event]
        )
        wait_until(lambda: job.acks.next_batch_id() or future.done())
    assert_rows(job.result(), [("jobs", at(0), '"a', 1), ("jobs", at(0), 'b"', 1)])


def test_receiver_recovers_from_separate_outages_on_idle_queue(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", jobs=[])
    job = ReceiverJob(
        spark,
        service.options(attempts=1),
        str(tmp_path / "job"),
        PollLimits(receivers=1),
    )

    def count_commits():
        return len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*")))

    def simulate_outage(future):
        service.fail("receive")
        wait_until(lambda: not service.faults_to_come() or future.done())
        commits_before = count_commits()
        wait_until(lambda: count_commits() > commits_before or future.done())

    with running(job, restarts=1) as future:
        simulate_outage(future)
        simulate_outage(future)
        assert not future.done()


def test_job_raises_without_acknowledging_when_restarts_are_exhausted(spark, tmp_path):
    job = make_job(spark, tmp_path, [delivery(1)], FailingJob)
    job.failures = 10
    with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
        job.run("0 seconds", restarts=2, restart_pause_s=0)
    assert job.failures == 7
    assert not job.acks.has(0)


def test_empty_batch_writes_and_displays_nothing(spark, tmp_path):
    displayed = []
    make_job(spark, tmp_path, [], display=displayed.append).drain()
    assert displayed == []
    assert [path.name for path in (tmp_path / "job").iterdir()] == ["checkpoint"]


def test_landed_bodies_are_replayable_and_empty_poll_writes_no_data(spark, tmp_path):
    make_job(spark, tmp_path, [], BodyLandingJob).drain()
    assert not list((tmp_path / "job").rglob("part-*"))
    job = make_job(
        spark, tmp_path, [delivery(1, "a:b"), delivery(2, "a")], BodyLandingJob
    ).drain()
    replay = TextWordCountJob(job.landing.follow(), str(tmp_path / "replay")).drain()
    assert_rows(replay.result(), [("a", 2), ("b", 1)])


def test_displays_top_ten_counts_and_stores_all(spark, tmp_path):
    displayed = []
    body = ":".join(f"w{count}" for count in range(1, 16) for _ in range(count))
    job = make_job(
        spark, tmp_path, [delivery(1, body)], display=displayed.append
    ).drain()
    title, *lines = "\n".join(displayed).splitlines()
    assert title == "batch 0"
    assert all(
        f'"word":"w{count}","n":{count}' in line
        for count, line in zip(range(15, 5, -1), lines, strict=True)
    )
    assert job.result().count() == 15


@pytest.mark.parametrize(
    ("options", "queues"),
    [
        (QueueOptions(queues=["Jobs", "un/listed é"]), ["Jobs", "un/listed é"]),
        (QueueOptions(region="north"), ["jobs", "dead"]),
        (
            QueueOptions(queues=["jobs", "Jobs"], region="south", poll_pause_ms=10),
            ["Jobs"],
        ),
    ],
)
def test_options_filter_stored_queues(spark, tangled_dir, tmp_path, options, queues):
    job = BodyCountJob(StoredQueues(spark, tangled_dir, options), str(tmp_path)).drain()
    for df in (job.result(), job.acks.read()):
        assert_rows(df.select("queue_name").distinct(), [(name,) for name in queues])


def test_file_stream_reads_new_files_incrementally_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "texts"
    input_dir.mkdir()
    # The invalid UTF-8 byte is synthetic test data.
    for name, content in {
        "first.txt": b"a:b\r\n\ra::\n",
        "second.txt": "é:a\n:\nb".encode() + b"\xff",
    }.items():
        (input_dir / name).write_bytes(content)
        job = TextWordCountJob(
            stream_text_lines(spark, str(input_dir)), str(tmp_path / "job")
        ).drain()
    assert_rows(job.result(), [("a", 3), ("b", 1), ("", 1), ("é", 1), ("b\ufffd", 1)])


def test_socket_lines_returns_stream_with_body_column(spark):
    stream = socket_lines(spark, "peer.invalid", 9)
    assert stream.isStreaming and stream.dtypes == [("body", "string")]
