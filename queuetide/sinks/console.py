"""Console sink for previewing the results of a running job."""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, left, lit, struct, to_json

MAX_DISPLAY_ROWS = 10
MAX_DISPLAY_WIDTH = 60

DisplayFn = Callable[[str], None]


def to_stderr(text: str) -> None:
    """Print to stderr alongside Spark's logs, leaving stdout free for the caller."""
    print(text, file=sys.stderr, flush=True)


def show_rows(title: str, df: DataFrame, display: DisplayFn) -> None:
    """Display up to ten rows, one JSON object per line. Long strings are truncated for display only."""
    display_cols = [
        (
            left(name, lit(MAX_DISPLAY_WIDTH)).alias(name)
            if data_type == "string"
            else name
        )
        for name, data_type in df.dtypes
    ]
    json_rows = (
        df.limit(MAX_DISPLAY_ROWS)
        .select(to_json(struct(*display_cols), {"ignoreNullFields": "false"}))
        .collect()
    )
    display("\n".join([title, *(f"  {line}" for (line,) in json_rows)]))


def show_counts(counts: DataFrame, batch_id: int, display: DisplayFn) -> None:
    """Display the ten largest counts of a batch."""
    show_rows(f"batch {batch_id}", counts.orderBy(desc("n"), *counts.columns), display)
