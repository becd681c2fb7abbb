"""Spark session setup and shared work directories for intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

from queuetide.storage import OwnedDirectories

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Duplicate keys in a JSON object resolve to the last value. Spark only exposes this as a session config.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Only the first setting affects query results.
SESSION_DEFAULTS = {
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no Parquet statistics, which prevents file skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Rows for a hot key are similar and compress well, so partition size in bytes understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    # Reduce fixed micro-batch overhead: compile generated code once instead of once per streaming query,
    # and skip recording the Python call site of each expression.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch", default=None)


def build_session(app_name: str = "queuetide") -> SparkSession:
    """Return a session that applies ``SESSION_DEFAULTS`` without overriding the deployment's config.

    Master, memory and parallelism are always left to the deployment.
    """
    deployment_conf = SparkContext.getOrCreate(
        SparkConf().setAppName(app_name)
    ).getConf()
    missing_defaults = {
        key: value
        for key, value in SESSION_DEFAULTS.items()
        if not deployment_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()


def new_work_dir_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach and which outlives them.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = (
        _SCRATCH_DIR.get()
        or spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or sc.getCheckpointDir()
    )
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="queuetide-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Place this thread's new work directories under a scratch directory that is deleted on exit.

    DataFrames built inside the block may read from that directory, so write them elsewhere before the block exits.
    """
    owned_dirs = OwnedDirectories(spark)
    scratch_dir = new_work_dir_path(spark, "scratch")
    owned_dirs.create(scratch_dir)
    token = _SCRATCH_DIR.set(scratch_dir)
    try:
        yield
    finally:
        _SCRATCH_DIR.reset(token)
        owned_dirs.discard(scratch_dir)


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss."""
    path = new_work_dir_path(rows.sparkSession, label)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
