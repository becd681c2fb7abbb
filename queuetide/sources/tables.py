"""Batch and streaming table readers. Each table is a ``NAME.parquet`` file or directory under a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from queuetide import schemas, storage

BATCH_BYTES_PER_CORE = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with only its declared columns, dropping any extra partition columns."""
    schema = StructType.fromDDL(schemas.BY_TABLE[name])
    return schemas.select_columns(
        spark.read.schema(schema).parquet(table_path(data_dir, name)), schema.names
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``queue_messages``, the input to most reports, with one row per stored message delivery."""
    return read_table(spark, data_dir, "queue_messages")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *columns: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, optionally selecting a subset of columns; see :func:`stream_files`."""
    table_schema = StructType.fromDDL(schemas.BY_TABLE[name])
    schema = StructType(
        [table_schema[column] for column in columns or table_schema.names]
    )
    stream_df = stream_files(
        spark, table_path(data_dir, name), schema, files_per_batch=files_per_batch
    )
    return schemas.select_columns(stream_df, schema.names)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a single file, or the files in a directory as they arrive, processing each exactly once.

    Unless ``files_per_batch`` is set, a backlog is processed in batches sized by the cluster's default parallelism.
    """
    # By default Spark skips new files timestamped over a week before the newest one, which can drop backfills.
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(maxFileAge="36500d", **options)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE,
        )
    if storage.is_file(spark, path):
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        parent_dir, _, file_name = storage.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.load(path)
