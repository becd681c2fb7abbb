"""Tests for the CLI, run in-process with the shared test SparkSession."""

import signal
import threading
from pathlib import Path

import pytest

from queuetide.cli import main
from queuetide.cli.catalog import BATCH_JOBS, QUERIES, STREAMING_JOBS, Setup
from queuetide.plans import consuming, words
from queuetide.sources.polling import PollLimits
from tests.fake_queues import FakeQueues
from tests.support import (
    START,
    assert_matches_sql,
    assert_rows,
    wait_until,
    write_tables,
)


def call(spark, *args):
    main([str(arg) for arg in args], spark)


def live_options(service):
    return [
        "--live",
        "--client",
        "tests.fake_queues:FakeClient",
        "--region",
        service.root,
        "--receivers",
        1,
    ]


def test_query_exports_full_result(spark, tangled_dir, tmp_path):
    call(
        spark,
        "query",
        "colon_split",
        "--data",
        tangled_dir,
        "--export",
        tmp_path / "result",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        words.WORD_POSITIONS_SQL,
        tangled_dir,
    )


def test_show_exports_result_of_drained_job(spark, tangled_dir, tmp_path):
    job_args = [
        "word-count",
        "--data",
        tangled_dir,
        "--output",
        tmp_path / "job",
        "--queue",
        "jobs",
        "--queue",
        "Jobs",
    ]
    call(spark, "drain", *job_args, "--region", "north", "--poll-pause-ms", 1)
    call(spark, "show", *job_args, "--export", tmp_path / "result")
    expected_sql = f"FROM ({consuming.BATCH_WORD_COUNTS_SQL}) WHERE queue_name = 'jobs'"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), expected_sql, tangled_dir
    )


def test_pipeline_runs_end_to_end_with_live_queues(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", jobs=[])
    event = {
        "invocation_id": 1,
        "queue_name": "jobs",
        "invoked_at": START,
        "event_json": '{ "a": 1 }',
    }
    data_dir = write_tables(
        tmp_path / "data",
        object_events=[event],
        queues=[{"queue_name": "jobs", "queue_url": "u"}],
    )
    job_args = [
        "publish-and-count",
        "--data",
        data_dir,
        "--output",
        tmp_path / "job",
        "--queue",
        "jobs",
    ]
    call(spark, "drain", *job_args, *live_options(service))
    call(spark, "show", *job_args, "--export", tmp_path / "result")
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")).select("word", "n"),
        [('{"a"', 1), ("1}", 1)],
    )
    assert "send" in service.calls() and service.bodies() == []


def test_receive_defaults_to_configured_queues_in_region(spark, tmp_path):
    service = FakeQueues(tmp_path / "service", near=["a"], far=["b"], unlisted=["c"])
    queues = [
        {"queue_name": "near", "region_name": str(service.root)},
        {"queue_name": "far", "region_name": "other"},
    ]
    data_dir = write_tables(tmp_path / "data", queues=queues)
    call(
        spark,
        "drain",
        "receive",
        "--data",
        data_dir,
        "--output",
        tmp_path / "job",
        *live_options(service),
    )
    assert service.bodies() == ["b", "c"]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_every_streaming_job_builds_a_streaming_dataframe(
    spark, tangled_dir, tmp_path, name
):
    options = FakeQueues(tmp_path / "service", jobs=[]).options()
    source_kwargs = {
        "text_folder": str(tmp_path),
        "socket": None,
        "store": str(tmp_path),
        "row_schema": "n int",
    }
    context = Setup(
        spark,
        str(tmp_path / "job"),
        tangled_dir,
        True,
        options,
        PollLimits(),
        **source_kwargs,
    )
    assert STREAMING_JOBS[name].call(context).stream().isStreaming


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_every_batch_job_runs(spark, sample_dir, tmp_path, name):
    job_args = [
        name,
        "--data",
        sample_dir,
        "--output",
        tmp_path / "job",
        "--queue",
        "rows",
    ]
    call(spark, "batch", *job_args, "--export", tmp_path / "result")
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()


@pytest.mark.alone
@pytest.mark.parametrize(
    "arguments",
    [
        ["drain", "no-such-job"],
        ["drain", "word-count"],
        ["drain", "word-count", "--live"],
        ["drain", "word-count", "--client", "no_such_module:client"],
        ["drain", "text-word-count"],
        ["drain", "text-word-count", "--socket", "no-port"],
        ["batch", "publish-rows"],
    ],
    ids=" ".join,
)
def test_invalid_arguments_exit_with_usage_error(spark, tmp_path, arguments):
    with pytest.raises(SystemExit, match="2"):
        call(spark, *arguments, "--output", tmp_path)


def test_every_job_and_query_is_documented():
    docs = "".join(
        file.read_text("utf-8") for file in Path(__file__).parents[1].glob("docs/*.md")
    )
    assert [
        name
        for name in STREAMING_JOBS | BATCH_JOBS | QUERIES
        if f"`{name}`" not in docs
    ] == []


@pytest.mark.alone
def test_list_and_query_print_to_stdout(spark, tangled_dir, capsys):
    call(spark, "list")
    call(spark, "query", "top_words", "--data", tangled_dir)
    stdout = capsys.readouterr().out
    assert "envelope-body-count" in stdout and '{"place":10,' in stdout


@pytest.mark.alone
def test_sigterm_stops_gracefully_after_current_batch(spark, tangled_dir, tmp_path):
    def send_sigterm_mid_batch():
        wait_until((tmp_path / "counts").exists)
        signal.raise_signal(signal.SIGTERM)

    threading.Thread(target=send_sigterm_mid_batch, daemon=True).start()
    call(
        spark,
        "run",
        "body-count",
        "--data",
        tangled_dir,
        "--output",
        tmp_path,
        "--batch-interval",
        "1 second",
    )
    assert (tmp_path / "checkpoint/commits/0").exists()
    assert spark.streams.active == []
