"""Select the most frequent rows of a counts table, limited to a size that can be broadcast."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log2


def split_by_frequency(
    counts: DataFrame, count_col: str, max_rows: int
) -> tuple[pa.Table, DataFrame]:
    """Collect up to ``max_rows`` rows with the highest ``count_col`` and return them along with the remaining rows.

    Expects a materialized table with positive counts. The threshold comes from a log-scale histogram with four
    buckets per doubling, which avoids sorting the table and keeps ties together.
    """
    bucket = floor(log2(count_col) * 4)
    cumulative_rows, cutoff_bucket = 0, -1
    for bucket_id, row_count in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > max_rows:
            cutoff_bucket = bucket_id
            break
    return counts.filter(bucket > cutoff_bucket).toArrow(), counts.filter(
        bucket <= cutoff_bucket
    )
