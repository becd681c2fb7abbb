"""Argument parsing and command handlers."""

import argparse
import logging
import pkgutil
import signal
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from queuetide.cli.catalog import BATCH_JOBS, QUERIES, STREAMING_JOBS, Setup, UsageError
from queuetide.session import build_session, scratch_space
from queuetide.sinks.console import show_rows
from queuetide.sources.boto_client import BotoClient
from queuetide.sources.client import QueueOptions
from queuetide.sources.polling import PollLimits
from queuetide.streaming.job import BATCH_INTERVAL, MAX_RESTARTS, StreamJob


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or in a new one that is stopped afterwards."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if args.command is _list_catalog:
            _list_catalog()
        elif spark is not None:
            args.command(spark, args)
        else:
            logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
            logging.getLogger("queuetide").setLevel(logging.INFO)
            with build_session(f"queuetide {args.name}") as session:
                args.command(session, args)
    except UsageError as error:
        parser.error(str(error))


def _list_catalog() -> None:
    sections = {
        "Streaming jobs (run, drain, show)": STREAMING_JOBS,
        "Batch jobs": BATCH_JOBS,
        "Queries": QUERIES,
    }
    for title, entries in sections.items():
        print(
            title,
            *(f"  {name:28}{entry.summary}" for name, entry in entries.items()),
            "",
            sep="\n",
        )


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    with _stop_on_signal() as stop_event:
        _build_streaming_job(spark, args).run(
            args.batch_interval, stop_event, args.restarts
        )


def _drain_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _build_streaming_job(spark, args).drain()


def _show_streaming_result(spark: SparkSession, args: argparse.Namespace) -> None:
    _export_or_show(_build_streaming_job(spark, args).result(), args)


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    with scratch_space(spark):
        _export_or_show(
            BATCH_JOBS[args.name].call(_build_job_context(spark, args)), args
        )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    with scratch_space(spark):
        _export_or_show(QUERIES[args.name].call(spark, args.data), args)


def _build_streaming_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    return STREAMING_JOBS[args.name].call(_build_job_context(spark, args))


def _build_job_context(spark: SparkSession, args: argparse.Namespace) -> Setup:
    client_factory = args.client if args.live else None
    options = QueueOptions(
        args.queue, args.region, args.poll_pause_ms, args.credentials, client_factory
    )
    limits = PollLimits(receivers=args.receivers, dedicated=Counter(args.busy_queue))
    inputs = args.text_folder, args.socket, args.store, args.row_schema
    return Setup(spark, args.output, args.data, args.live, options, limits, *inputs)


def _export_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.export:
        df.write.parquet(args.export)
    else:
        show_rows(f"{args.name}: first rows; --export writes them all", df, print)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, allowing a graceful shutdown instead of exiting mid-batch."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "queuetide", description="Consume, publish and analyse message-queue traffic."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list all jobs and queries").set_defaults(
        command=_list_catalog
    )

    def add_command(
        name: str, handler, entries: dict, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.add_argument(
            "name", choices=entries, metavar="NAME", help="see `queuetide list`"
        )
        subparser.set_defaults(command=handler)
        return subparser

    job_parser = _build_job_options_parser()
    export_parser = argparse.ArgumentParser(add_help=False)
    export_parser.add_argument(
        "--export",
        metavar="FOLDER",
        help="write the whole result to this new folder, as Parquet",
    )
    run_parser = add_command(
        "run",
        _run_streaming_job,
        STREAMING_JOBS,
        "run a streaming job until Ctrl-C or SIGTERM",
        job_parser,
    )
    run_parser.add_argument(
        "--batch-interval",
        default=BATCH_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    run_parser.add_argument(
        "--restarts",
        type=int,
        default=MAX_RESTARTS,
        help="restarts in a row at most (default: %(default)s)",
    )
    add_command(
        "drain",
        _drain_streaming_job,
        STREAMING_JOBS,
        "run a streaming job over the input at hand, then stop",
        job_parser,
    )
    add_command(
        "show",
        _show_streaming_result,
        STREAMING_JOBS,
        "read what a streaming job has stored, without running it",
        job_parser,
        export_parser,
    )
    add_command(
        "batch",
        _run_batch_job,
        BATCH_JOBS,
        "run a batch job",
        job_parser,
        export_parser,
    )
    query_parser = add_command(
        "query", _run_query, QUERIES, "run a query over stored traffic", export_parser
    )
    query_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the folder with the tables"
    )
    return parser


def _build_job_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="the job's tables and checkpoint",
    )
    parser.add_argument(
        "--data", metavar="FOLDER", help="the folder with the stored tables"
    )
    queue_group = parser.add_argument_group("queues")
    queue_group.add_argument(
        "--live", action="store_true", help="poll, delete from and send to real queues"
    )
    queue_group.add_argument(
        "--queue",
        action="append",
        default=[],
        help="a queue to use; repeat it for several",
    )
    queue_group.add_argument(
        "--region", help="one region for reading, deleting and sending"
    )
    queue_group.add_argument(
        "--poll-pause-ms",
        type=int,
        default=0,
        metavar="N",
        help="pause after each poll (default: 0)",
    )
    queue_group.add_argument(
        "--receivers",
        type=int,
        default=PollLimits.receivers,
        metavar="N",
        help="polling tasks (default: %(default)s)",
    )
    queue_group.add_argument(
        "--busy-queue",
        action="append",
        default=[],
        help="give a queue a receiver of its own; repeat it for more",
    )
    import_kwargs = {"type": _import_object, "metavar": "MODULE:NAME"}
    queue_group.add_argument(
        "--client",
        default=BotoClient,
        help="a client factory (default: boto3)",
        **import_kwargs,
    )
    queue_group.add_argument(
        "--credentials",
        help="a function giving Credentials (default: left to the client)",
        **import_kwargs,
    )
    text_group = parser.add_argument_group("text lines").add_mutually_exclusive_group()
    text_group.add_argument(
        "--text-folder", metavar="FOLDER", help="a folder of UTF-8 text files to watch"
    )
    text_group.add_argument(
        "--socket",
        type=_parse_address,
        metavar="HOST:PORT",
        help="a TCP peer that sends UTF-8 lines",
    )
    object_group = parser.add_argument_group("announced objects")
    object_group.add_argument(
        "--store", metavar="FOLDER", help="where objects lie, as BUCKET/KEY"
    )
    object_group.add_argument(
        "--row-schema",
        metavar="DDL",
        help='the members of their JSON lines, as in "id bigint"',
    )
    return parser


def _import_object(name: str) -> object:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_address(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    if not (host and port.isdecimal()):
        raise argparse.ArgumentTypeError("expected HOST:PORT")
    return host, int(port)
