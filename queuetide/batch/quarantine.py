"""Quarantine envelopes that fail to decode, and replay those rejected only for unknown JSON members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from queuetide.operators import envelopes
from queuetide.operators.counting import count_bodies, with_batch_start
from queuetide.session import cached
from queuetide.sinks.batch_tables import BatchTable, SnapshotTable
from queuetide.sinks.merge_tables import LogTable, build_count_table


def quarantine_envelopes(df: DataFrame, path: str) -> DataFrame:
    """Append rejected envelopes not already in the table at ``path``, and return the full table."""
    table = BatchTable(df.sparkSession, path, envelopes.QUARANTINE_SCHEMA)
    table.append_new(envelopes.filter_rejected(envelopes.decode(df)), ["envelope_id"])
    return table.read()


class ReplayableBodyCounts:
    """Body counts per queue and 5-second batch, with a quarantine table that can be replayed into the counts.

    Each step writes the loaded ids, then the counts, and finally the quarantine, all under one batch id. An
    interrupted step is retried with the same batch id, which overwrites its partial output.
    """

    def __init__(self, spark: SparkSession, output: str):
        key_schema = "queue_name string, batch_start timestamp, body string"
        self.loaded = LogTable(spark, f"{output}/loaded", "envelope_id bigint")
        self.counts = build_count_table(
            spark, f"{output}/counts", key_schema, ["n", "n_recovered"]
        )
        self.quarantine = SnapshotTable(
            spark, f"{output}/quarantine", envelopes.QUARANTINE_SCHEMA
        )

    def load(self, df: DataFrame) -> None:
        """Strictly decode and count the envelopes that haven't been loaded yet."""
        batch_id = self.quarantine.versions.next_batch_id()
        new_df = df.join(
            self.loaded.changes(before=batch_id), "envelope_id", "left_anti"
        )
        self._step(envelopes.decode(new_df), recovered=False)

    def replay(self) -> None:
        """Move quarantined envelopes into the counts if they decode once unknown members are ignored."""
        if self.quarantine.current_folders():
            self._step(
                envelopes.decode(self.quarantine.read(), allow_unknown_members=True),
                recovered=True,
            )

    def _step(self, decoded_df: DataFrame, recovered: bool) -> None:
        with cached(envelopes.select_cache_columns(decoded_df)) as cached_df:
            counts = count_bodies(
                with_batch_start(envelopes.filter_valid(cached_df)),
                "queue_name",
                "batch_start",
            )
            batch_id = self.quarantine.versions.next_batch_id()
            rejected_df = envelopes.filter_rejected(cached_df)
            self.loaded.append(cached_df.filter(lit(not recovered)), batch_id)
            self.counts.upsert_merged(
                counts.withColumn("n_recovered", col("n") * int(recovered)), batch_id
            )
            self.quarantine.replace(
                rejected_df
                if recovered
                else rejected_df.unionByName(self.quarantine.read())
            )
