"""Tests that batch jobs are idempotent and can be rerun safely after a crash."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from queuetide import schemas
from queuetide.batch import reports
from queuetide.batch.archive import ArchiveMismatchError, MessageArchive
from queuetide.batch.quarantine import ReplayableBodyCounts, quarantine_envelopes
from queuetide.batch.recovery import DeadLetterRouter, Republisher
from queuetide.plans import deletes, publishing, retained, sql
from queuetide.sources.tables import read_table
from tests import brute_force
from tests.crashes import run_with_crashes
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    delivery,
    frame,
    load_rows,
    collect_rows,
    run_sql,
)


def test_envelope_quarantine_is_idempotent(spark, tangled_dir, tmp_path):
    envelopes = read_table(spark, tangled_dir, "envelopes")
    quarantine_envelopes(envelopes.filter("queue_name = 'jobs'"), str(tmp_path))
    quarantined = quarantine_envelopes(envelopes, str(tmp_path))
    assert_matches_sql(
        quarantined.drop("received_at"), retained.INVALID_ENVELOPES_SQL, tangled_dir
    )


def test_replay_moves_recovered_envelopes_from_quarantine_to_counts_exactly_once(
    spark, tangled_dir, tmp_path
):
    def make_job():
        return ReplayableBodyCounts(spark, str(tmp_path))

    make_job().load(read_table(spark, tangled_dir, "envelopes"))
    assert_matches_sql(
        make_job().counts.read().drop("n_recovered"),
        retained.ENVELOPE_BODY_COUNTS_SQL,
        tangled_dir,
    )
    job = run_with_crashes(make_job, ReplayableBodyCounts.replay)
    assert_matches_sql(
        job.counts.read(), retained.CORRECTED_BODY_COUNTS_SQL, tangled_dir
    )
    unrecovered_sql = f"SELECT envelope_id, envelope FROM {sql.DECODED_ENVELOPES} WHERE doc IS NULL OR wrong_type"
    assert_matches_sql(
        job.quarantine.read().select("envelope_id", "envelope"),
        unrecovered_sql,
        tangled_dir,
    )


def test_incremental_run_counts_new_envelopes_exactly_once(
    spark, tangled_dir, tmp_path
):
    def load_and_replay(job, df):
        job.load(df)
        job.replay()

    envelopes = read_table(spark, tangled_dir, "envelopes")
    load_and_replay(
        ReplayableBodyCounts(spark, str(tmp_path)),
        envelopes.filter("envelope_id % 2 = 0"),
    )
    rerun = run_with_crashes(
        lambda: ReplayableBodyCounts(spark, str(tmp_path)),
        lambda job: load_and_replay(job, envelopes),
    )
    assert_matches_sql(
        rerun.counts.read(), retained.CORRECTED_BODY_COUNTS_SQL, tangled_dir
    )
    unrecovered_sql = f"SELECT envelope_id FROM {sql.DECODED_ENVELOPES} WHERE doc IS NULL OR wrong_type"
    assert_matches_sql(
        rerun.quarantine.read().select("envelope_id"), unrecovered_sql, tangled_dir
    )


def test_poison_messages_are_routed_exactly_once(spark, tangled_dir, tmp_path):
    tables = [
        read_table(spark, tangled_dir, name)
        for name in ("queue_messages", "delete_requests", "queues")
    ]
    router = run_with_crashes(
        lambda: DeadLetterRouter(spark, str(tmp_path)), lambda job: job.route(*tables)
    )
    pending_sql = f"""SELECT queue_name, message_id, dead_letter_queue, body FROM ({deletes.POISON_MESSAGES_SQL})
        WHERE dead_letter_queue IS NOT NULL AND NOT arrived"""
    expected = collect_rows(run_sql(pending_sql, tangled_dir))
    assert expected
    assert_rows(router.outbox.messages.read().drop("queue"), expected)


def test_lost_events_are_republished_or_quarantined_exactly_once(
    spark, tangled_dir, tmp_path
):
    tables = [
        read_table(spark, tangled_dir, name)
        for name in ("object_events", "send_results")
    ]
    job = run_with_crashes(
        lambda: Republisher(spark, str(tmp_path)), lambda job: job.republish(*tables)
    )
    lost_ids = set(
        run_sql(publishing.LOST_EVENTS_SQL, tangled_dir)["invocation_id"].to_pylist()
    )
    events = [
        event
        for event in load_rows(tangled_dir, "object_events")
        if event["invocation_id"] in lost_ids
    ]
    stub_queues = [
        {"queue_name": event["queue_name"], "queue_url": None} for event in events
    ]
    published = {
        (row["invocation_id"], row["queue_name"], row["body"])
        for row in brute_force.published(events, stub_queues)
    }
    assert_rows(job.outbox.messages.read().drop("queue"), published)
    expected_quarantine = [
        (invocation_id, "not_json")
        for invocation_id in lost_ids - {row[0] for row in published}
    ]
    assert_rows(
        job.quarantine.read().select("invocation_id", "reason"), expected_quarantine
    )


def test_archive_preserves_unexpired_first_deliveries(spark, tmp_path):
    retained_rows = [
        delivery(1, received_at=at(3540), attributes={"SenderId": None}),
        delivery(2, None, received_at=at(3600)),
        delivery(3, queue_name="un/listed", received_at=at(0)),
    ]
    dropped_rows = [
        delivery(4, received_at=at(3539.999999)),
        delivery(0, "other", message_id="m1", received_at=at(3600)),
    ]
    deliveries = frame(spark, schemas.DELIVERIES, retained_rows + dropped_rows)
    queues = frame(spark, schemas.QUEUES, [{"queue_name": "jobs", "retention_s": 60}])
    archive = run_with_crashes(
        lambda: MessageArchive(spark, str(tmp_path)),
        lambda job: job.rebuild(deliveries, queues),
    )
    archived = archive.table.read()
    assert_rows(
        archived.select(*deliveries.columns),
        collect_rows(frame(spark, schemas.DELIVERIES, retained_rows)),
    )
    partitions = [
        (date(2025, 3, 11), "jobs"),
        (date(2025, 3, 12), "jobs"),
        (date(2025, 3, 11), "un_listed"),
    ]
    assert_rows(archived.select("received_date", "queue"), partitions)
    assert all(
        "/received_date=" in file and "/queue=" in file
        for file in archived.inputFiles()
    )


def test_archive_raises_on_row_count_mismatch(spark, tmp_path):
    archive = MessageArchive(spark, str(tmp_path))
    original_replace = archive.table.replace
    archive.table.replace = lambda df: original_replace(df.filter("delivery_id > 1"))
    with pytest.raises(ArchiveMismatchError, match="wrote 1 of 2"):
        archive.rebuild(
            frame(spark, schemas.DELIVERIES, [delivery(1), delivery(2)]),
            frame(spark, schemas.QUEUES, []),
        )


def test_rollup_overwrites_only_affected_date_partitions(spark, tmp_path):
    initial_rows = [
        delivery(1, "monday", received_at=at(0)),
        delivery(2, "typo", received_at=at(3600)),
    ]
    reports.write_word_rollup(
        frame(spark, schemas.DELIVERIES, initial_rows), str(tmp_path)
    )
    corrected = frame(
        spark, schemas.DELIVERIES, [delivery(2, "tuesday", received_at=at(3600))]
    )
    rollup = reports.write_word_rollup(corrected, str(tmp_path))
    assert_rows(rollup.groupBy("word").agg(F.sum("n")), [("monday", 4), ("tuesday", 4)])


def test_word_totals_overwrite_previous_run(spark, tmp_path):
    reports.write_word_totals(
        frame(spark, schemas.DELIVERIES, [delivery(1, "old:both")]), str(tmp_path)
    )
    totals = reports.write_word_totals(
        frame(spark, schemas.DELIVERIES, [delivery(1, "both:both")]), str(tmp_path)
    )
    assert_rows(totals, [("both", 2, 1, at(0), at(0))])
