"""Apply user-defined aggregations and handlers to messages."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import reduce
from operator import itemgetter
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, make_valid_utf8, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_KEYS_IN_MEMORY = 100_000

OUTCOME_SCHEMA = "delivery_id bigint, queue_name string, receipt_handle string, outcome string, error string"

Shared = TypeVar("Shared")
ResourceFactory = Callable[[], AbstractContextManager[Shared]]
Handler = Callable[[Shared, str | None], str | None]


def reduce_by_key(
    rows: DataFrame,
    split: Callable[[Column], Column],
    pair: Callable[[Column], tuple[Mapping[str, Column], Column]],
    combine: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Split bodies and aggregate by key using user-defined column expressions, which run entirely in the JVM.

    :param split: splits ``body`` into an array of items
    :param pair: maps an item to named key columns and a value; may reference the row's other columns
    :param combine: builds named aggregates from the value
    """
    keys, value = pair(col("item"))
    return (
        rows.withColumn("item", explode(split(col("body"))))
        .select(*(key.alias(name) for name, key in keys.items()), value.alias("_value"))
        .groupBy(*keys)
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in combine(col("_value")).items())
        )
    )


def reduce_by_key_in_python(
    rows: DataFrame,
    split: Callable[[str], Iterable],
    pair: Callable[[Any], tuple[Any, Any]],
    combine: Callable[[Any, Any], Any],
    schema: str,
) -> DataFrame:
    """Split bodies and aggregate by key using Python functions, for logic that column expressions cannot express.

    :param split: splits a non-null body into items
    :param pair: maps an item to a scalar key and a value
    :param combine: an associative and commutative function of two values
    :param schema: DDL schema of the key column and the value column

    Each task does a map-side combine, so a hot key shuffles few rows. A key's values are never collected into a list.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(pairs: Iterable[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*pairs)], schema=arrow_schema
        )

    def combine_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregates = {}
        items = (
            item
            for batch in batches
            for body in batch["body"].to_pylist()
            for item in split(body)
        )
        for key, value in map(pair, items):
            aggregates[key] = (
                combine(aggregates[key], value) if key in aggregates else value
            )
            if len(aggregates) >= MAX_KEYS_IN_MEMORY:
                yield to_record_batch(aggregates.items())
                aggregates = {}
        if aggregates:
            yield to_record_batch(aggregates.items())

    def combine_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            entry
            for batch in batches
            for entry in zip(*(column.to_pylist() for column in batch.columns))
        )
        groups = itertools.groupby(pairs, itemgetter(0))
        aggregates = (
            (key, reduce(combine, map(itemgetter(1), group))) for key, group in groups
        )
        while chunk := list(itertools.islice(aggregates, MAX_KEYS_IN_MEMORY)):
            yield to_record_batch(chunk)

    key_name = arrow_schema.names[0]
    partial_aggregates = (
        rows.select("body").dropna().mapInArrow(combine_map_side, schema)
    )
    return (
        partial_aggregates.repartition(key_name)
        .sortWithinPartitions(key_name)
        .mapInArrow(combine_sorted, schema)
    )


def handle_messages(
    deliveries: DataFrame,
    resource_factory: ResourceFactory[Shared],
    handler: Handler[Shared],
) -> DataFrame:
    """Call ``handler(resource, body)`` for every delivery and record its ``outcome`` or the ``error`` it raised.

    ``resource_factory`` returns a context manager that is entered once per task and yields a resource shared across
    messages, such as a connection. A setup failure fails the task, since it cannot be attributed to any message.
    """

    def try_handle(
        resource: Shared, body: str | None
    ) -> tuple[bytes | None, str | None]:
        try:
            outcome = handler(resource, body)
            return None if outcome is None else outcome.encode(), None
        except Exception as error:
            return None, ascii(error)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with resource_factory() as resource:
            for batch in batches:
                results = [
                    try_handle(resource, body) for body in batch["body"].to_pylist()
                ]
                yield (
                    batch.drop_columns("body")
                    .append_column(
                        "outcome",
                        pa.array([outcome for outcome, _ in results], pa.string()),
                    )
                    .append_column(
                        "error", pa.array([error for _, error in results], pa.string())
                    )
                )

    bodies = deliveries.select(
        "delivery_id",
        "queue_name",
        "receipt_handle",
        make_valid_utf8("body").alias("body"),
    )
    return bodies.mapInArrow(process_partition, OUTCOME_SCHEMA)


def filter_successful_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the rows from :func:`handle_messages` whose handler succeeded; only these may be acknowledged."""
    return outcomes.where(col("error").isNull())


def derive_delivery_statuses(outcomes: DataFrame) -> DataFrame:
    """Mark each delivery as ``done``, with its outcome and the handle to acknowledge, or ``failed``, with neither."""
    succeeded = col("error").isNull()
    return outcomes.select(
        "delivery_id",
        when(succeeded, "done").otherwise("failed").alias("status"),
        "outcome",
        when(succeeded, col("receipt_handle")).alias("ack_handle"),
    )
