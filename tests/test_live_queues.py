"""Polling, deleting and sending through a queue client. The credentials are made up for the tests."""

import sys
from collections import Counter
from contextlib import nullcontext
from datetime import timedelta
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from queuetide import schemas
from queuetide.batch.recovery import Redriver, Republisher
from queuetide.plans.deletes import pending_messages
from queuetide.plans.publishing import send_failures
from queuetide.sinks.outbox import Outbox
from queuetide.sinks.queue_calls import UnsentMessagesError
from queuetide.sources.boto_client import BotoClient
from queuetide.sources.client import (
    Credentials,
    Message,
    QueueError,
    QueueOptions,
    SendFailure,
)
from queuetide.sources.polling import PollLimits, QueueReader
from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_table, stream_table
from queuetide.streaming.counts import RunningWordTotalsJob, WordCountJob
from queuetide.streaming.publisher import PublisherJob, SenderJob
from queuetide.streaming.receiver import DeleteOnReceiptJob, LiveQueues, ReceiverJob
from queuetide.streaming.retained import AckLedgerJob, EnvelopeBodyCountJob
from queuetide.streaming.user_code import HandlerJob
from tests.crashes import CRASH_MESSAGE
from tests.fake_queues import UNDELETABLE_BODY, UNSENDABLE_BODY, FakeClient, FakeQueues
from tests.support import (
    START,
    assert_rows,
    delivery,
    frame,
    collect_rows,
    write_tables,
)

SECRET = "made-up-secret"
ONE_RECEIVER = PollLimits(receivers=1)
OUTGOING_SCHEMA = "number int, queue_name string, body string"


def receiver(spark, tmp_path, options, limits=ONE_RECEIVER):
    return ReceiverJob(spark, options, str(tmp_path / "receiver"), limits)


@pytest.mark.parametrize(
    ("receivers", "shares"),
    [(1, ["abc"]), (2, ["ac", "b"]), (5, ["a", "b", "c", "a", "b"])],
)
def test_every_queue_is_assigned_to_a_receiver(receivers, shares):
    reader = QueueReader(
        QueueOptions(list("abc"), client_factory=FakeClient), PollLimits(receivers)
    )
    assert [
        "".join(partition.queue_names)
        for partition in reader.partitions({}, {"second": 1})
    ] == shares


@pytest.mark.parametrize("receivers", [2, 4])
def test_every_message_is_ingested_once_and_deleted(spark, tmp_path, receivers):
    service = FakeQueues(
        tmp_path / "service",
        busy=[f"é:{i}" for i in range(45)],
        quiet=["", "x"],
        idle=[],
    )
    enqueued_bodies = service.bodies()
    job = DeleteOnReceiptJob(
        receiver(spark, tmp_path, service.options(), PollLimits(receivers, messages=20))
    ).drain()
    landed_df = read_table(spark, job.output, "queue_messages")
    assert_rows(landed_df.select("body"), [(body,) for body in enqueued_bodies])
    attributes = landed_df.select(
        "attributes.SenderId", "message_attributes.Priority.data_type"
    )
    assert_rows(attributes.distinct(), [("tester", "Number")])
    assert landed_df.select("delivery_id").distinct().count() == len(enqueued_bodies)
    commits = (tmp_path / "receiver/queue_messages.parquet/_spark_metadata").glob(
        "[0-9]*"
    )
    assert sum("part-" in commit.read_text() for commit in commits) > 1
    assert_rows(job.result(), [("busy", 45, 45, 45, 0), ("quiet", 2, 2, 2, 0)])
    assert service.bodies() == []


def test_busy_queue_gets_dedicated_receivers(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", busy=map(str, range(60)), quiet=["x"])
    limits = PollLimits(receivers=1, messages=10, dedicated={"busy": 2})
    partitions = QueueReader(service.options(), limits).partitions({}, {"second": 1})
    assert [partition.queue_names for partition in partitions] == [
        ["busy", "quiet"],
        ["busy"],
        ["busy"],
    ]
    job = DeleteOnReceiptJob(
        receiver(spark, tmp_path, service.options(), limits)
    ).drain()
    assert_rows(job.result(), [("busy", 60, 60, 60, 0), ("quiet", 1, 1, 1, 0)])


def test_poll_failure_is_recorded_without_blocking_other_queues(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", jobs=["a", "b"])
    receiver_job = receiver(
        spark, tmp_path, service.options(queues=["removed", "jobs"])
    )
    assert_rows(
        DeleteOnReceiptJob(receiver_job).drain().result(), [("jobs", 2, 2, 2, 0)]
    )
    assert receiver_job.failures == {"removed": "LookupError"}


def test_receiver_closes_all_connections(tmp_path):
    service = FakeQueues(tmp_path, jobs=["a"], other=["b"])
    service.fail("receive")
    reader = QueueReader(service.options(), ONE_RECEIVER)
    (partition,) = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert [batch["body"].to_pylist() for batch in reader.read(partition)] == [
        ["a", "b"]
    ]
    assert Counter(service.calls()) == {
        "connect anonymous": 2,
        "receive": 5,
        "close": 2,
    }


def test_empty_poll_writes_nothing(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", idle=[])
    assert (
        DeleteOnReceiptJob(receiver(spark, tmp_path, service.options()))
        .drain()
        .result()
        .isEmpty()
    )
    assert not list(tmp_path.rglob("part-*")) and "delete" not in service.calls()


def test_receiver_reconnects_pauses_and_records_failed_deletes(spark, tmp_path):
    service = FakeQueues(
        tmp_path / "service", jobs=[UNDELETABLE_BODY, *map(str, range(24))]
    )
    service.fail("receive", times=2)
    service.fail("delete")
    job = DeleteOnReceiptJob(
        receiver(spark, tmp_path, service.options(poll_pause_ms=100))
    ).drain()
    assert_rows(job.result(), [("jobs", 25, 25, 24, 1)])
    assert service.bodies() == [UNDELETABLE_BODY]
    assert_rows(
        pending_messages(spark, job.output).select("queue_name", "failed_deletes"),
        [("jobs", 1)],
    )
    landed_df = read_table(spark, job.output, "queue_messages")
    poll_times = [
        time for (time,) in collect_rows(landed_df.select("received_at").distinct())
    ]
    assert len(poll_times) == 3 and all(
        b - a >= timedelta(milliseconds=100) for a, b in pairwise(poll_times)
    )


def test_polled_messages_are_not_deleted_when_write_fails(spark, tmp_path):
    class FailingReceiverJob(ReceiverJob):
        def stream(self):
            return (
                super()
                .stream()
                .withColumn("body", raise_error(CRASH_MESSAGE).cast("string"))
            )

    service = FakeQueues(tmp_path / "service", jobs=["a", "b"])
    with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
        DeleteOnReceiptJob(
            FailingReceiverJob(
                spark, service.options(), str(tmp_path / "receiver"), ONE_RECEIVER
            )
        ).drain()
    assert service.bodies() == ["a", "b"]
    service.end_visibility_timeouts()
    job = DeleteOnReceiptJob(receiver(spark, tmp_path, service.options())).drain()
    assert_rows(job.result(), [("jobs", 2, 2, 2, 0)])
    assert service.bodies() == []


def test_landed_messages_are_deleted_after_restart_and_remain_replayable(
    spark, tmp_path
):
    service = FakeQueues(tmp_path / "service", jobs=["a", "a:b"])
    receiver(spark, tmp_path, service.options()).drain()
    job = DeleteOnReceiptJob(receiver(spark, tmp_path, service.options())).drain()
    assert_rows(job.result(), [("jobs", 2, 2, 2, 0)])
    assert service.bodies() == []
    replay = RunningWordTotalsJob(
        StoredQueues(spark, job.output), str(tmp_path / "replay")
    ).drain()
    assert_rows(replay.result().select("word", "n"), [("a", 2), ("b", 1)])


def test_credentials_are_passed_to_client_without_leaking(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", jobs=["a"])
    receiver(
        spark,
        tmp_path,
        service.options(credentials=lambda: Credentials("made-up-id", SECRET)),
    ).drain()
    assert {call for call in service.calls() if call.startswith("connect")} == {
        "connect made-up-id"
    }

    options = service.options(
        queues=["missing"], credentials=Credentials("made-up-id", SECRET)
    )
    with pytest.raises(QueueError, match="LookupError") as exc_info:
        receiver(spark, tmp_path, options).drain()
    assert SECRET not in f"{exc_info.value} {options} {options.credentials}"
    assert not any(
        SECRET.encode() in file.read_bytes()
        for file in tmp_path.rglob("*")
        if file.is_file()
    )


def test_live_queue_word_counts_accumulate_across_runs(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", jobs=[])
    for bodies in (["a:b", "a"], ["a:c"]):
        service.offer("jobs", bodies)
        job = WordCountJob(
            LiveQueues(receiver(spark, tmp_path, service.options())),
            str(tmp_path / "job"),
        ).drain()
    assert_rows(
        job.result().groupBy("word").agg(F.sum("n")), [("a", 3), ("b", 1), ("c", 1)]
    )
    assert service.bodies() == []


def test_retained_messages_are_deleted_by_job_instead_of_on_receipt(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", jobs=["a:b", "a:b", "c"])
    receiver_job = receiver(spark, tmp_path, service.options())
    job = EnvelopeBodyCountJob(
        LiveQueues(receiver_job, delete_on_receipt=False), str(tmp_path / "job")
    )
    for upstream_job in job.upstream:
        upstream_job.drain()
    assert len(service.bodies()) == 3
    job.drain()
    assert_rows(job.result().select("body", "n"), [("a:b", 2), ("c", 1)])
    assert service.bodies() == []


def test_failed_delete_stays_in_ledger_without_blocking_other_deletes(
    spark, tangled_dir, tmp_path
):
    service = FakeQueues(tmp_path / "service", jobs=["a", UNDELETABLE_BODY, "b"])
    source = LiveQueues(
        receiver(spark, tmp_path, service.options()), delete_on_receipt=False
    )
    job = AckLedgerJob(
        source, str(tmp_path / "job"), read_table(spark, tangled_dir, "queues")
    ).drain()
    assert job.result().count() == 3
    assert_rows(job.acks.read().select("error"), [(None,), (None,), ("Denied",)])
    assert service.bodies() == [UNDELETABLE_BODY]


def test_message_stays_in_queue_when_handler_fails(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", jobs=["2", "no number", "3"])
    source = LiveQueues(
        receiver(spark, tmp_path, service.options()), delete_on_receipt=False
    )
    job = HandlerJob(
        source,
        str(tmp_path / "job"),
        lambda: nullcontext(10),
        lambda factor, body: str(factor * int(body)),
    )
    assert_rows(
        job.drain().result().select("status", "outcome"),
        [("done", "20"), ("done", "30"), ("failed", None)],
    )
    assert service.bodies() == ["no number"]


def sender(spark, tmp_path, options, payloads):
    base_event = {"queue_name": "jobs", "invoked_at": START}
    events = [
        base_event | {"invocation_id": i, "event_json": payload}
        for i, payload in enumerate(payloads)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        object_events=events,
        queues=[{"queue_name": "jobs", "queue_url": "u"}],
    )
    stream = stream_table(spark, data_dir, "object_events")
    queues = read_table(spark, data_dir, "queues")
    return SenderJob(
        PublisherJob(stream, queues, str(tmp_path / "publisher")),
        options,
        str(tmp_path / "sender"),
    )


def test_sender_fails_when_retries_are_exhausted_and_resends_on_next_run(
    spark, tmp_path
):
    service = FakeQueues(tmp_path / "service", jobs=[])
    job = sender(spark, tmp_path, service.options(attempts=2), ['{ "a": 1 }'])
    service.fail("refusal", times=3)
    with pytest.raises(UnsentMessagesError, match="1 messages"):
        job.drain()
    assert service.bodies() == []
    assert_rows(
        job.drain().result().select("attempt_no", "error_code"),
        [(1, "Throttled"), (2, None)],
    )
    assert service.bodies() == ['{"a":1}']


def test_sender_does_not_resend_successful_messages_after_partial_failure(
    spark, tmp_path
):
    service = FakeQueues(tmp_path / "service", jobs=[])
    job = sender(
        spark, tmp_path, service.options(), [UNSENDABLE_BODY, *map(str, range(29))]
    )
    for _ in range(3):
        with pytest.raises(UnsentMessagesError, match="1 messages"):
            job.drain()
    assert service.bodies() == sorted(map(str, range(29)))
    failures = send_failures(spark, job.output).drop("first_seen", "last_seen")
    assert_rows(failures, [("jobs", "InvalidContents", 3, 1, 1)])


def test_outbox_does_not_resend_successful_messages_after_partial_failure(
    spark, tmp_path
):
    service = FakeQueues(tmp_path / "service", jobs=[])
    outbox = Outbox(spark, str(tmp_path / "outbox"), "number int")
    for bodies in (
        [UNSENDABLE_BODY, *map(str, range(20))],
        [],
        map(str, range(20, 29)),
    ):
        outbox.add(
            frame(spark, OUTGOING_SCHEMA, [(1, "jobs", body) for body in bodies])
        )
        with pytest.raises(UnsentMessagesError, match="1 messages"):
            outbox.send(service.options())
    assert service.bodies() == sorted(map(str, range(29)))
    assert_rows(
        outbox.receipts.read().groupBy("error_code").count(),
        [(None, 29), ("InvalidContents", 3)],
    )


def test_republisher_reports_its_own_failed_sends(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", jobs=[])
    events = frame(
        spark,
        schemas.OBJECT_EVENTS,
        [(1, "jobs", START, UNSENDABLE_BODY), (2, "jobs", START, "2")],
    )
    for _ in range(3):
        job = Republisher(spark, str(tmp_path / "job"))
        lost_events = job.republish(events, frame(spark, schemas.SEND_RESULTS, []))
        with pytest.raises(UnsentMessagesError):
            job.outbox.send(service.options())
    assert_rows(lost_events, [(1, "jobs", START, 2, "InvalidContents", True)])
    assert service.bodies() == ["2"]


def test_dead_letter_is_redriven_once_with_its_attributes(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", jobs=[])
    custom_attrs = {"Priority": {"string_value": "1", "data_type": "Number"}}
    rows = [
        delivery(1, "first"),
        delivery(
            2,
            "dead",
            message_id="m1",
            queue_name="dead",
            message_attributes=custom_attrs,
        ),
    ]
    queues = frame(
        spark,
        schemas.QUEUES,
        [{"queue_name": "jobs", "queue_url": "u", "dead_letter_queue": "dead"}],
    )
    for _ in range(2):
        job = Redriver(spark, str(tmp_path / "job"))
        result = job.redrive(
            frame(spark, schemas.DELIVERIES, rows),
            frame(spark, schemas.DELETE_REQUESTS, []),
            queues,
        )
        job.outbox.send(service.options())
    assert_rows(result, [("dead", "m1", "dead", "jobs", "u", "redriven")])
    assert (
        service.bodies() == ["dead"] and f"attributes {custom_attrs}" in service.calls()
    )


def test_outbox_sends_each_batch_once_within_request_limits(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", small=[], large=[])
    rows = [(i, "small", str(i)) for i in range(25)] + [
        (25, "large", "x" * 200_000)
    ] * 2
    outbox = Outbox(spark, str(tmp_path / "outbox"), "number int")
    outbox.add(frame(spark, OUTGOING_SCHEMA, rows).coalesce(1))
    service.fail("send")
    outbox.send(service.options())
    outbox.send(service.options())
    assert (
        service.bodies("small") == sorted(map(str, range(25)))
        and len(service.bodies("large")) == 2
    )
    call_counts = Counter(service.calls())
    assert (
        call_counts["send"] == 1 + 3 + 2
        and call_counts["connect anonymous"] == call_counts["close"]
    )
    assert outbox.receipts.read().select("sent_message_id").distinct().count() == len(
        rows
    )


def test_outbox_retains_unsent_batch_for_retry(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", jobs=[])
    outbox = Outbox(spark, str(tmp_path / "outbox"), "number int")
    outbox.add(frame(spark, OUTGOING_SCHEMA, [(1, "jobs", "a")]))
    service.fail("send")
    with pytest.raises(UnsentMessagesError):
        outbox.send(service.options(attempts=1))
    assert_rows(
        outbox.receipts.read().select("sent_message_id", "error_code"),
        [(None, "ConnectionError")],
    )
    outbox.send(service.options())
    assert service.bodies() == ["a"]


@pytest.mark.parametrize(
    "wrong", [{"queues": "jobs"}, {"poll_pause_ms": -1}, {"attempts": 0}]
)
def test_rejects_invalid_options(wrong):
    with pytest.raises((TypeError, ValueError)):
        QueueOptions(**wrong)


@pytest.mark.alone
def test_boto_client_maps_requests_and_responses(monkeypatch):
    boto3 = mock.Mock()
    monkeypatch.setitem(sys.modules, "boto3", boto3)
    service = boto3.Session.return_value.client.return_value
    custom_attrs = {"Preview": {"DataType": "Binary", "BinaryValue": b"x"}}
    received = {
        "MessageId": "m",
        "ReceiptHandle": "h",
        "Body": "a",
        "MD5OfBody": "f",
        "MessageAttributes": custom_attrs,
    }
    service.receive_message.side_effect = [{"Messages": [received]}, {}]
    service.delete_message_batch.return_value = {
        "Failed": [{"Id": "1", "Code": "Denied"}]
    }
    successful_entry = {"Id": "1", "MessageId": "new"}
    failed_entry = {"Id": "0", "Code": "Throttled"}
    service.send_message_batch.return_value = {
        "Successful": [successful_entry],
        "Failed": [failed_entry],
    }

    client = BotoClient("north", Credentials("made-up-id", SECRET))
    boto3.Session.assert_called_once_with(
        "made-up-id", SECRET, None, region_name="north"
    )
    message = Message(
        "m",
        "h",
        "a",
        "f",
        {},
        {"Preview": {"string_value": None, "data_type": "Binary"}},
    )
    assert (client.receive("url"), client.receive("url")) == ([message], [])
    assert client.delete("url", ["h1", "h2"]) == [None, "Denied"]
    attributes = [
        message.message_attributes,
        {"Priority": {"string_value": "1", "data_type": "Number"}},
    ]
    assert client.send("url", ["a", "b"], attributes) == [
        SendFailure("Throttled"),
        "new",
    ]
    sent_attrs = [
        entry["MessageAttributes"]
        for entry in service.send_message_batch.call_args.kwargs["Entries"]
    ]
    assert sent_attrs == [{}, {"Priority": {"StringValue": "1", "DataType": "Number"}}]
