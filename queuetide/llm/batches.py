"""Helpers for converting Arrow batches to flat NumPy arrays and adding Arrow UDF results as columns.

A *ragged* array is a flat array of values plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string for UDF input, replacing nulls with '' and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns listed in ``field_names``.

    Using a generator stops the optimizer from inlining the struct into downstream filters and re-evaluating it.
    """
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .drop(*field_names)
        .select("*", inline(array(temp_col)))
        .drop(temp_col)
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    batch_fn: Callable[[pa.Array], Iterable[Sequence]],
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only ``input_col`` is serialized to Python.

    ``batch_fn`` takes a batch of ``input_col`` and yields its output columns in any number of chunks.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in batch_fn(batch):
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        pa.default_memory_pool().release_unused()

    return with_struct_fields(
        df, arrow_udf(process_batches, output_schema)(input_col), output_schema.names
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def chunk_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices covering at most ``max_values`` values each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(
                np.searchsorted(offsets, int(offsets[start]) + max_values, side="right")
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def positions_in_rows(offsets: np.ndarray) -> np.ndarray:
    """Return each value's index within its row of a ragged array."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=sums.dtype
    )
    return sums


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary array as a ragged byte array without copying the data."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (byte_offsets, values))],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
