"""Streaming jobs match the batch results on out-of-order input, across multiple micro-batches and restarts.

Each scenario ingests the `tangled` test tables in three slices. During the second, the job crashes after each of its
writes in turn and restarts from the checkpoint. The third runs against the compacted output of the first two.
"""

from collections.abc import Callable

import pytest

from queuetide.plans import consuming, deletes, objects, retained, sql, traffic
from queuetide.sinks.merge_tables import ChangeTable
from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_table, stream_table
from queuetide.streaming import (
    counts,
    landing,
    lines,
    matching,
    monitors,
    once,
    publisher,
)
from queuetide.streaming import retained as retained_jobs
from queuetide.streaming.job import StreamJob
from tests import brute_force, tangled
from tests.crashes import run_with_crashes, iter_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
)

NUM_SLICES = 3

ALL_DELIVERIES_SQL = "SELECT delivery_id, receipt_handle FROM queue_messages"
READABLE_ENVELOPES_SQL = f"SELECT envelope_id, receipt_handle FROM {sql.VALID_ENVELOPES} WHERE receipt_handle IS NOT NULL"
VERIFIED_ENVELOPES_SQL = f"{READABLE_ENVELOPES_SQL} AND message_id IS NOT NULL AND md5(body) = lower(md5_of_body)"


class Scenario:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.tables = tangled.tables(seed=2)
        self.data_dir = str(base_dir / "data")
        self.output = str(base_dir / "output")
        self._folder = base_dir / "data"
        add_file(self._folder, "queues", self.tables["queues"])

    def source(self):
        return StoredQueues(self.spark, self.data_dir)

    def stream(self, table_name):
        return stream_table(self.spark, self.data_dir, table_name)

    def queues(self):
        return read_table(self.spark, self.data_dir, "queues")

    def play(self, make_job: Callable[[], StreamJob]) -> StreamJob:
        def make_job_with_eager_compaction():
            job = make_job()
            for table in iter_tables(job):
                if isinstance(table, ChangeTable):
                    table.fan_in = 2
            return job

        for slice_index in range(NUM_SLICES):
            for table_name, rows in self.tables.items():
                if table_name != "queues":
                    add_file(self._folder, table_name, rows[slice_index::NUM_SLICES])
            job = (
                run_with_crashes(make_job_with_eager_compaction, StreamJob.drain)
                if slice_index == 1
                else make_job_with_eager_compaction().drain()
            )
        return job

    def assert_acknowledged(self, job, expected_sql):
        expected = collect_rows(run_sql(expected_sql, self.data_dir))
        assert_rows(job.acks.read().select("delivery_id", "receipt_handle"), expected)


JOBS = {
    counts.WordCountJob: (consuming.BATCH_WORD_COUNTS_SQL, ALL_DELIVERIES_SQL),
    counts.BodyCountJob: (consuming.BATCH_BODY_COUNTS_SQL, ALL_DELIVERIES_SQL),
    counts.SlidingWordCountJob: (consuming.SLIDING_WORD_COUNTS_SQL, None),
    counts.SentTimeWordCountJob: (consuming.SENT_TIME_WORD_COUNTS_SQL, None),
    counts.RunningWordTotalsJob: (consuming.QUEUE_WORD_TOTALS_SQL, None),
    landing.BodyLandingJob: (consuming.LANDED_BODIES_SQL, ALL_DELIVERIES_SQL),
    landing.FanOutJob: (consuming.FAN_OUT_COUNTS_SQL, ALL_DELIVERIES_SQL),
    retained_jobs.EnvelopeBodyCountJob: (
        retained.ENVELOPE_BODY_COUNTS_SQL,
        READABLE_ENVELOPES_SQL,
    ),
    retained_jobs.SlidingBodyCountJob: (retained.SLIDING_BODY_COUNTS_SQL, None),
    once.VerifiedWordCountJob: (
        retained.VERIFIED_WORD_COUNTS_SQL,
        VERIFIED_ENVELOPES_SQL,
    ),
    monitors.ObjectInventoryJob: (objects.OBJECT_INVENTORY_SQL, None),
    monitors.SenderSessionsJob: (traffic.SENDER_SESSIONS_SQL, None),
    monitors.SpikeAlertJob: (traffic.TRAFFIC_SPIKES_SQL, None),
}


@pytest.mark.parametrize("job_class", JOBS, ids=lambda job_class: job_class.__name__)
def test_queue_job_matches_sql_after_restarts(spark, tmp_path, job_class):
    scenario = Scenario(spark, tmp_path)
    result_sql, acks_sql = JOBS[job_class]
    job = scenario.play(lambda: job_class(scenario.source(), scenario.output))
    assert_matches_sql(job.result(), result_sql, scenario.data_dir)
    if acks_sql:
        scenario.assert_acknowledged(job, acks_sql)
    else:
        assert job.acks.next_batch_id() == 0
    if job_class in (
        retained_jobs.EnvelopeBodyCountJob,
        retained_jobs.SlidingBodyCountJob,
    ):
        quarantined_df = job.quarantine.read().drop("received_at")
        assert_matches_sql(
            quarantined_df, retained.INVALID_ENVELOPES_SQL, scenario.data_dir
        )


def test_ack_ledger(spark, tmp_path):
    scenario = Scenario(spark, tmp_path)
    job = scenario.play(
        lambda: retained_jobs.AckLedgerJob(
            scenario.source(), scenario.output, scenario.queues()
        )
    )
    assert_matches_sql(job.result(), retained.PENDING_DELETES_SQL, scenario.data_dir)
    request_cols = ["queue_name", "receipt_handle"]
    assert_rows(
        job.acks.read().select(*request_cols).distinct(),
        collect_rows(job.result().select(*request_cols)),
    )


def test_delete_matching(spark, tmp_path):
    scenario = Scenario(spark, tmp_path)

    def make_job():
        requests_df = scenario.stream("delete_requests")
        return matching.DeleteMatchJob(
            scenario.source(), scenario.output, requests_df, scenario.queues()
        )

    assert_matches_sql(
        scenario.play(make_job).result(), deletes.TIMELY_DELETES_SQL, scenario.data_dir
    )


def test_message_states(spark, tmp_path):
    scenario = Scenario(spark, tmp_path)

    def make_job():
        return matching.MessageStateJob(
            scenario.source(), scenario.output, scenario.stream("delete_requests")
        )

    assert_matches_sql(
        scenario.play(make_job).result(), deletes.MESSAGE_STATES_SQL, scenario.data_dir
    )


def test_message_log(spark, tmp_path):
    scenario = Scenario(spark, tmp_path)
    job = scenario.play(
        lambda: landing.MessageLogJob(scenario.source(), scenario.output)
    )
    expected = run_sql(consuming.MESSAGE_LOG_SQL, scenario.data_dir)
    assert_rows(job.result().select(*expected.column_names), collect_rows(expected))


def test_envelope_landing(spark, tmp_path):
    scenario = Scenario(spark, tmp_path)
    job = scenario.play(
        lambda: landing.EnvelopeLandingJob(scenario.source(), scenario.output)
    )
    assert_rows(
        job.result().drop("received_at"),
        collect_rows(run_sql(consuming.LANDED_ENVELOPES_SQL, scenario.data_dir)),
    )


def test_deduplication(spark, tmp_path):
    scenario = Scenario(spark, tmp_path)
    job = scenario.play(
        lambda: once.DeduplicationJob(scenario.source(), scenario.output)
    )
    deduplicated_rows = collect_rows(job.result())
    deliveries = {
        tuple(row[name] for name in job.result().columns)
        for row in scenario.tables["queue_messages"]
    }
    assert set(deduplicated_rows) <= deliveries
    assert [row[:2] for row in deduplicated_rows] == sorted(
        {row[:2] for row in deliveries}
    )
    scenario.assert_acknowledged(job, ALL_DELIVERIES_SQL)


def test_word_counts_per_micro_batch(spark, tmp_path):
    scenario = Scenario(spark, tmp_path)
    job = scenario.play(
        lambda: counts.MicroBatchWordCountJob(scenario.source(), scenario.output)
    )
    bodies = [row["body"] for row in scenario.tables["queue_messages"]]
    expected = [
        (word, count, batch_id)
        for batch_id in range(NUM_SLICES)
        for word, count in brute_force.word_counts(bodies[batch_id::NUM_SLICES]).items()
    ]
    assert_rows(job.counts.read(with_batch_id=True), expected)


def test_heavy_hitters(spark, tmp_path):
    scenario = Scenario(spark, tmp_path)
    job = scenario.play(
        lambda: counts.HeavyWordsJob(scenario.source(), scenario.output)
    )
    exact_counts = brute_force.word_counts(
        row["body"] for row in scenario.tables["queue_messages"]
    )
    total = exact_counts.total()
    assert_rows(
        job.result(),
        [
            (word, count, total)
            for word, count in exact_counts.items()
            if count >= 0.0045 * total
        ],
    )


def test_publisher_and_consumer(spark, tmp_path):
    scenario = Scenario(spark, tmp_path)

    def make_job():
        events_df = scenario.stream("object_events")
        source = publisher.PublishedQueues(
            publisher.PublisherJob(
                events_df, scenario.queues(), f"{scenario.output}/out"
            )
        )
        return counts.WordCountJob(source, f"{scenario.output}/in")

    job = scenario.play(make_job)
    messages = brute_force.published(
        scenario.tables["object_events"], scenario.tables["queues"]
    )
    assert_rows(job.result(), brute_force.published_word_counts(messages))
    (publisher_job,) = job.upstream
    assert_rows(
        job.acks.read().select("receipt_handle"),
        collect_rows(publisher_job.result().select("message_id")),
    )
    assert publisher_job.quarantine().count() == len(
        scenario.tables["object_events"]
    ) - len(messages)
    assert_rows(
        publisher_job.quarantine().select("reason").distinct(),
        [("not_json",), ("unknown_queue",)],
    )


@pytest.mark.parametrize("nearly_in_order", [False, True])
def test_socket_lines(spark, tmp_path, nearly_in_order):
    scenario = Scenario(spark, tmp_path)
    chunks = scenario.tables["socket_chunks"]
    if nearly_in_order:
        # Each slice gets the next third of the chunks; the last also gets late arrivals, including some duplicates.
        late_chunks = chunks[:12]
        ordered_chunks = sorted(chunks[12:], key=lambda chunk: chunk["chunk_no"])
        arrivals = iter(ordered_chunks + late_chunks)
        for slice_index in range(NUM_SLICES):
            chunks[slice_index::NUM_SLICES] = [
                next(arrivals) for _ in chunks[slice_index::NUM_SLICES]
            ]
    job = scenario.play(
        lambda: lines.SocketLineJob(scenario.stream("socket_chunks"), scenario.output)
    )
    assert_rows(job.result(), brute_force.socket_lines(chunks))
    incomplete_counts_df = (
        job.tails.read()
        .select("connection_id", "start")
        .distinct()
        .groupBy("connection_id")
        .count()
    )
    assert_rows(
        incomplete_counts_df, brute_force.count_incomplete_lines(chunks).items()
    )
