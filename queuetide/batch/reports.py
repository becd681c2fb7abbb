"""Reports and summaries persisted as tables for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from queuetide.functions import times
from queuetide.operators import word_reports
from queuetide.sinks.batch_tables import PartitionedSnapshotTable, write_snapshot


def write_word_totals(deliveries: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the word totals of ``deliveries``, and return them."""
    return write_snapshot(word_reports.word_totals(deliveries), path)


def write_word_rollup(deliveries: DataFrame, path: str) -> DataFrame:
    """Overwrite the date partitions covered by ``deliveries`` in the rollup at ``path``, and return the full table."""
    rollup_df = word_reports.word_rollup(deliveries).withColumn(
        "period_date", times.utc_date(col("period_start"))
    )
    table = PartitionedSnapshotTable(
        deliveries.sparkSession, path, rollup_df.schema, "period_date"
    )
    return table.replace(rollup_df).drop("period_date")
