"""Shared Spark session and data fixtures, and hooks for running tests concurrently.

Small Spark jobs spend most of their time planning and waiting on one core, so tests run in threads that share a
session. Set ``TEST_THREADS=1`` to run them serially. Concurrent tests may use ``tmp_path`` and the fixtures in this
file. Tests that need anything else, such as ``monkeypatch`` or the main thread, are marked ``alone`` and run last.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from queuetide import schemas
from queuetide.session import SESSION_DEFAULTS
from queuetide.sinks import console
from tests import long_tail, tangled
from tests.support import write_tables

THREADS = int(os.environ.get("TEST_THREADS", min(8, os.cpu_count())))

# Thousands of small queries each run once, so the optimizing JIT compiler would cost more than it saves.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=512m"

_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_DEFAULTS)
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "20")
        # Concurrent tests emit so many events that the listener bus would otherwise drop some.
        .config("spark.scheduler.listenerbus.eventqueue.capacity", "200000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset with six hours of realistic traffic."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    """Write small edge-case tables with ties, duplicates and nulls, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("tangled"), **tangled.tables(seed=1))


@pytest.fixture(scope="session")
def data_dirs(sample_dir, tangled_dir, tmp_path_factory):
    """Map dataset names to directories, for tests parametrized over several datasets."""
    return {
        "sample": sample_dir,
        "tangled": tangled_dir,
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.BY_TABLE, ())
        ),
        "long_tail": long_tail.write(tmp_path_factory.mktemp("long-tail")),
    }


@pytest.fixture(scope="session")
def quiet_console():
    """Suppress the jobs' default console output, which pytest cannot attribute to individual tests."""
    with mock.patch.object(console, "print", lambda *_, **__: None, create=True):
        yield


@pytest.fixture(scope="session", autouse=True)
def side_by_side(request, spark, quiet_console, tmp_path_factory):
    """Submit the selected tests to a thread pool. Each result is reported when pytest reaches that test."""

    def resolve_arg(item, name):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if name in params:
            return params[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(THREADS)
    for item in request.session.items:
        if THREADS > 1 and not _is_serial_test(item) and _OUTCOME not in item.stash:
            kwargs = {
                name: resolve_arg(item, name)
                for name in inspect.signature(item.obj).parameters
            }
            item.stash[_OUTCOME] = pool.submit(item.obj, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    items.sort(key=_is_serial_test)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if _OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME].result()
    return True


def _is_serial_test(item) -> bool:
    return item.get_closest_marker("alone") is not None
