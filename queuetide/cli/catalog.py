"""Catalog of named jobs and queries, and the wiring of each job to its inputs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from queuetide import plans
from queuetide.batch import reports
from queuetide.batch.archive import MessageArchive
from queuetide.batch.quarantine import ReplayableBodyCounts, quarantine_envelopes
from queuetide.batch.recovery import DeadLetterRouter, Redriver, Republisher
from queuetide.operators.publishing import rows_as_messages
from queuetide.sinks.outbox import Outbox
from queuetide.sources.client import QueueOptions
from queuetide.sources.polling import PollLimits
from queuetide.sources.queues import QueueSource, StoredQueues, list_queue_names
from queuetide.sources.tables import read_table, stream_table
from queuetide.sources.text import stream_text_lines, socket_lines
from queuetide.streaming import (
    counts,
    ingest,
    landing,
    lines,
    matching,
    monitors,
    once,
    retained,
)
from queuetide.streaming.job import StreamJob
from queuetide.streaming.publisher import PublishedQueues, PublisherJob, SenderJob
from queuetide.streaming.receiver import DeleteOnReceiptJob, LiveQueues, ReceiverJob


class UsageError(ValueError):
    """Raised when the command-line options are invalid for the job."""


@dataclass(frozen=True)
class Setup:
    """A job's input and output configuration. Uses real queues if ``live`` is set, and stored traffic otherwise."""

    spark: SparkSession
    output: str
    data_dir: str | None
    live: bool
    options: QueueOptions
    limits: PollLimits
    text_folder: str | None
    socket: tuple[str, int] | None
    store: str | None = None
    row_schema: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read a stored table."""
        return read_table(self.spark, self._data_dir(), name)

    def stream(self, name: str) -> DataFrame:
        """Read a stored table as a stream."""
        return stream_table(self.spark, self._data_dir(), name)

    def source(self, delete_on_receipt: bool) -> QueueSource:
        """Return the queue source to consume from."""
        if not self.live:
            return StoredQueues(self.spark, self._data_dir(), self.options)
        return LiveQueues(self.receiver(f"{self.output}/receiver"), delete_on_receipt)

    def receiver(self, output: str) -> ReceiverJob:
        """Build a receiver for the configured queues, defaulting to the region's queues in the ``queues`` table."""
        if not (self.live and (self.options.queues or self.data_dir)):
            raise UsageError(
                "polling needs --live, and either --queue or --data with a table of queues"
            )
        queues = self.options.queues or list_queue_names(
            self.table("queues"), self.options.region
        )
        return ReceiverJob(
            self.spark, replace(self.options, queues=queues), output, self.limits
        )

    def send(self, outbox: Outbox) -> None:
        """Send the outbox's pending messages if the queues are live."""
        if self.live:
            outbox.send(self.options)

    def _data_dir(self) -> str:
        if self.data_dir is None:
            raise UsageError("this job needs --data")
        return self.data_dir


class Entry(NamedTuple):
    """A one-line help summary and the function that builds the job or computes the result."""

    summary: str
    call: Callable


def _make_entry(func: Callable, doc_source: object = None) -> Entry:
    return Entry(inspect.getdoc(doc_source or func).partition("\n")[0], func)


def _make_delete_on_receipt_entry(job_class: type[StreamJob]) -> Entry:
    return _make_entry(
        lambda setup: job_class(setup.source(delete_on_receipt=True), setup.output),
        job_class,
    )


def _make_retaining_entry(
    job_class: type[StreamJob],
    *,
    streams: tuple[str, ...] = (),
    tables: tuple[str, ...] = (),
) -> Entry:
    def build_job(setup: Setup) -> StreamJob:
        source = setup.source(delete_on_receipt=False)
        return job_class(
            source, setup.output, *map(setup.stream, streams), *map(setup.table, tables)
        )

    return _make_entry(build_job, job_class)


def _receive(setup: Setup) -> StreamJob:
    """Record live queues in a data folder: poll in parallel, land the messages, and delete those that have landed."""
    return DeleteOnReceiptJob(setup.receiver(setup.output))


def _publish(setup: Setup) -> StreamJob:
    """Store each object-store event as a compact JSON message; with --live, also send it."""
    publisher = PublisherJob(
        setup.stream("object_events"),
        setup.table("queues"),
        f"{setup.output}/publisher",
    )
    return (
        SenderJob(publisher, setup.options, f"{setup.output}/sender")
        if setup.live
        else publisher
    )


def _publish_and_count(setup: Setup) -> StreamJob:
    """Publish object-store events, receive them, and count their words per queue and 5-second batch."""
    publisher = _publish(setup)
    if not setup.live:
        return counts.WordCountJob(PublishedQueues(publisher), setup.output)
    consumer = counts.WordCountJob(setup.source(delete_on_receipt=True), setup.output)
    consumer.upstream.insert(0, publisher)
    return consumer


def _text_word_count(setup: Setup) -> StreamJob:
    """Count words in lines read from --text-folder or --socket."""
    if setup.socket:
        return lines.TextWordCountJob(
            socket_lines(setup.spark, *setup.socket), setup.output
        )
    if setup.text_folder:
        return lines.TextWordCountJob(
            stream_text_lines(setup.spark, setup.text_folder), setup.output
        )
    raise UsageError("this job needs --text-folder or --socket")


def _ingest_objects(setup: Setup) -> StreamJob:
    """Ingest the JSON Lines objects in --store referenced by notifications, once per object, using --row-schema."""
    if not (setup.store and setup.row_schema):
        raise UsageError("this job needs --store and --row-schema")
    return ingest.ObjectIngestJob(
        setup.source(delete_on_receipt=False),
        setup.output,
        setup.store,
        setup.row_schema,
    )


STREAMING_JOBS = {
    "word-count": _make_delete_on_receipt_entry(counts.WordCountJob),
    "body-count": _make_delete_on_receipt_entry(counts.BodyCountJob),
    "micro-batch-word-count": _make_delete_on_receipt_entry(
        counts.MicroBatchWordCountJob
    ),
    "sliding-word-count": _make_delete_on_receipt_entry(counts.SlidingWordCountJob),
    "sent-time-word-count": _make_delete_on_receipt_entry(counts.SentTimeWordCountJob),
    "running-word-totals": _make_delete_on_receipt_entry(counts.RunningWordTotalsJob),
    "heavy-words": _make_delete_on_receipt_entry(counts.HeavyWordsJob),
    "land-bodies": _make_delete_on_receipt_entry(landing.BodyLandingJob),
    "message-log": _make_delete_on_receipt_entry(landing.MessageLogJob),
    "fan-out": _make_delete_on_receipt_entry(landing.FanOutJob),
    "deduplicate": _make_delete_on_receipt_entry(once.DeduplicationJob),
    "object-inventory": _make_delete_on_receipt_entry(monitors.ObjectInventoryJob),
    "sender-sessions": _make_delete_on_receipt_entry(monitors.SenderSessionsJob),
    "spike-alerts": _make_delete_on_receipt_entry(monitors.SpikeAlertJob),
    "land-envelopes": _make_retaining_entry(landing.EnvelopeLandingJob),
    "envelope-body-count": _make_retaining_entry(retained.EnvelopeBodyCountJob),
    "sliding-body-count": _make_retaining_entry(retained.SlidingBodyCountJob),
    "verified-word-count": _make_retaining_entry(once.VerifiedWordCountJob),
    "ack-ledger": _make_retaining_entry(retained.AckLedgerJob, tables=("queues",)),
    "delete-match": _make_retaining_entry(
        matching.DeleteMatchJob, streams=("delete_requests",), tables=("queues",)
    ),
    "message-state": _make_retaining_entry(
        matching.MessageStateJob, streams=("delete_requests",)
    ),
    "ingest-objects": _make_entry(_ingest_objects),
    "receive": _make_entry(_receive),
    "publish": _make_entry(_publish),
    "publish-and-count": _make_entry(_publish_and_count),
    "socket-lines": _make_entry(
        lambda setup: lines.SocketLineJob(setup.stream("socket_chunks"), setup.output),
        lines.SocketLineJob,
    ),
    "text-word-count": _make_entry(_text_word_count),
}


def _word_totals(setup: Setup) -> DataFrame:
    """Recompute the word totals table from all stored deliveries."""
    return reports.write_word_totals(setup.table("queue_messages"), setup.output)


def _word_rollup(setup: Setup) -> DataFrame:
    """Overwrite the hourly and daily word counts for the dates covered by the stored deliveries."""
    return reports.write_word_rollup(setup.table("queue_messages"), setup.output)


def _archive(setup: Setup) -> DataFrame:
    """Rebuild the archive with one row per unexpired message."""
    return MessageArchive(setup.spark, setup.output).rebuild(
        setup.table("queue_messages"), setup.table("queues")
    )


def _quarantine(setup: Setup) -> DataFrame:
    """Quarantine envelopes that fail to decode, skipping those already quarantined."""
    return quarantine_envelopes(setup.table("envelopes"), setup.output)


def _quarantine_replay(setup: Setup) -> DataFrame:
    """Count envelope bodies with strict decoding, then replay those rejected only for unknown members."""
    body_counts = ReplayableBodyCounts(setup.spark, setup.output)
    body_counts.load(setup.table("envelopes"))
    body_counts.replay()
    return body_counts.counts.read()


def _dead_letters(setup: Setup) -> DataFrame:
    """Route poison messages to their dead-letter queues, once per message."""
    router = DeadLetterRouter(setup.spark, setup.output)
    poison_df = router.route(
        setup.table("queue_messages"),
        setup.table("delete_requests"),
        setup.table("queues"),
    )
    setup.send(router.outbox)
    return poison_df


def _redrive(setup: Setup) -> DataFrame:
    """Redrive dead-letter messages to their source queues, once per message."""
    redriver = Redriver(setup.spark, setup.output)
    dead_letters_df = redriver.redrive(
        setup.table("queue_messages"),
        setup.table("delete_requests"),
        setup.table("queues"),
    )
    setup.send(redriver.outbox)
    return dead_letters_df


def _republish(setup: Setup) -> DataFrame:
    """Republish events that never reached a queue, once per event."""
    republisher = Republisher(setup.spark, setup.output)
    lost_df = republisher.republish(
        setup.table("object_events"), setup.table("send_results")
    )
    setup.send(republisher.outbox)
    return lost_df


def _publish_rows(setup: Setup) -> DataFrame:
    """Publish every row of the events table as a JSON message to one --queue."""
    if len(setup.options.queues) != 1:
        raise UsageError("this job needs exactly one --queue")
    outbox = Outbox(setup.spark, setup.output, "event_id bigint")
    messages = outbox.add(
        rows_as_messages(setup.table("events"), *setup.options.queues)
    )
    setup.send(outbox)
    return messages


BATCH_JOBS = {
    "word-totals": _make_entry(_word_totals),
    "word-rollup": _make_entry(_word_rollup),
    "archive": _make_entry(_archive),
    "quarantine": _make_entry(_quarantine),
    "quarantine-replay": _make_entry(_quarantine_replay),
    "dead-letters": _make_entry(_dead_letters),
    "redrive": _make_entry(_redrive),
    "republish": _make_entry(_republish),
    "publish-rows": _make_entry(_publish_rows),
}


def _find_queries() -> dict[str, Entry]:
    """Discover the public functions in :mod:`queuetide.plans` whose first parameters are ``spark`` and ``data_dir``."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, func in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                func.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(func).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                queries[name] = _make_entry(func)
    return dict(sorted(queries.items()))


QUERIES = _find_queries()
