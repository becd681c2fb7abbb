"""Jobs that apply a user-defined transformation or handler to a stream of deliveries."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from queuetide.operators.user_code import (
    OUTCOME_SCHEMA,
    Handler,
    ResourceFactory,
    handle_messages,
    filter_successful_outcomes,
    derive_delivery_statuses,
)
from queuetide.sinks.batch_tables import BatchTable
from queuetide.sinks.merge_tables import LogTable
from queuetide.sources.queues import QueueSource
from queuetide.streaming.job import QueueJob


class TransformJob(QueueJob):
    """Apply a DataFrame transformation to each batch, store the result by batch ID, then acknowledge the batch.

    ``transform`` receives rows matching ``schemas.DELIVERIES``. One example is
    :func:`~queuetide.operators.user_code.reduce_by_key` with its user-defined functions bound.
    """

    def __init__(
        self,
        source: QueueSource,
        output: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(source, output)
        self._transform = transform
        self.results = BatchTable(
            self.spark, f"{self.output}/results", transform(self.stream()).schema
        )

    def stream(self) -> DataFrame:
        return self.source.deliveries()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.results.write(self._transform(batch_df), batch_id)
        self.acknowledge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.results.read(with_batch_id=True)


class HandlerJob(QueueJob):
    """Call a handler for every message, record its outcome or error, and acknowledge only the successful ones.

    A message whose handler failed stays in its queue and is redelivered. See
    :func:`~queuetide.operators.user_code.handle_messages` for details on the resource factory and handler.
    """

    def __init__(
        self,
        source: QueueSource,
        output: str,
        resource_factory: ResourceFactory,
        handler: Handler,
    ):
        super().__init__(source, output)
        self._set_up = resource_factory
        self._handler = handler
        self.outcomes = LogTable(self.spark, f"{self.output}/outcomes", OUTCOME_SCHEMA)

    def stream(self) -> DataFrame:
        return self.source.deliveries(
            "delivery_id", "queue_name", "receipt_handle", "body"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        outcomes_df = self.outcomes.write_once(
            handle_messages(batch_df, self._set_up, self._handler), batch_id
        )
        self.acknowledge(filter_successful_outcomes(outcomes_df), batch_id)

    def result(self) -> DataFrame:
        return derive_delivery_statuses(self.outcomes.read())
