"""Helpers for building test tables and comparing results."""

import math
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queuetide import schemas

START = datetime(2025, 3, 11, 23, 0, tzinfo=timezone.utc)

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "tangled", "empty"])


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, which is one hour before midnight UTC."""
    return START + timedelta(seconds=seconds)


def delivery(number: int, body: str | None = "a:b", **columns) -> dict:
    """Build a ``queue_messages`` row with default values, overridden by ``columns``."""
    defaults = {
        "delivery_id": number,
        "queue_name": "jobs",
        "poll_id": number,
        "poll_pos": 0,
        "received_at": START,
        "message_id": f"m{number}",
        "receipt_handle": f"h{number}",
        "body": body,
    }
    return defaults | columns


def frame(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def evaluate(
    spark: SparkSession, column_fn: Callable, texts: Iterable[str | None]
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = frame(spark, "place int, text string", enumerate(texts)).repartition(2)
    return [
        value
        for _, value in sorted(df.select("place", column_fn(df["text"])).collect())
    ]


def wait_until(condition: Callable[[], object], seconds: float = 300) -> None:
    """Poll until another thread makes ``condition`` true, failing after ``seconds``."""
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline, "waited too long"
        time.sleep(0.2)


def add_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a table. Columns missing from a row are null."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.BY_TABLE[table]))
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / f".{uuid.uuid4().hex}"
    parquet.write_table(pa.Table.from_pylist(list(rows), schema), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir())):05}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append a file to each of the given tables and return the data directory."""
    for table, rows in tables.items():
        add_file(data_dir, table, rows)
    return str(data_dir)


def load_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table into a list of dicts."""
    return parquet.read_table(f"{data_dir}/{table}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(query).to_arrow_table()


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual = collect_rows(result)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the DuckDB reference query."""
    expected = run_sql(query, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
