"""Fault injection helpers that crash a job between writes."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import TypeVar

from pyspark.errors import StreamingQueryException

from queuetide.sinks.batch_tables import BatchTable, SnapshotTable
from queuetide.sinks.merge_tables import ChangeTable, UpsertTable
from queuetide.sinks.outbox import Outbox

CRASH_MESSAGE = "crash made up for the test"

Job = TypeVar("Job")


def iter_tables(owner: object) -> Iterator[object]:
    """Recursively yield the tables stored in the attributes of a job or table."""
    for value in vars(owner).values():
        for item in value if isinstance(value, list) else [value]:
            if isinstance(
                item, BatchTable | SnapshotTable | ChangeTable | UpsertTable | Outbox
            ):
                yield item
                yield from iter_tables(item)


def run_with_crashes(
    job_factory: Callable[[], Job], run_job: Callable[[Job], object]
) -> Job:
    """Run a job, injecting a crash after the first write to each table and restarting with a new instance each time."""
    crashed_paths = set()

    def write_then_crash(table, df, batch_id):
        written_df = BatchTable.write(table, df, batch_id)
        if table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise RuntimeError(CRASH_MESSAGE)
        return written_df

    while True:
        job = job_factory()
        tables = [table for table in iter_tables(job) if isinstance(table, BatchTable)]
        for table in tables:
            table.write = partial(write_then_crash, table)
        try:
            run_job(job)
        except (RuntimeError, StreamingQueryException) as error:
            if CRASH_MESSAGE not in str(error):
                raise
        else:
            assert crashed_paths or not tables
            return job
