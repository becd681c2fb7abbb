"""Tests for restart-safe tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from queuetide import session, storage
from queuetide.sinks.batch_tables import BatchTable, SnapshotTable
from queuetide.sinks.merge_tables import ChangeTable, UpsertTable, build_count_table
from tests.support import assert_rows, at, frame

WORD_COUNT_SCHEMA = "word string, n bigint"


def test_replayed_batch_overwrites_previous_output(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), WORD_COUNT_SCHEMA)
    for word, batch_id in [("first", 0), ("other", 1), ("again", 0)]:
        table.write(frame(spark, WORD_COUNT_SCHEMA, [(word, 1)]), batch_id)
    assert_rows(
        table.write_once(frame(spark, WORD_COUNT_SCHEMA, [("ignored", 1)]), 1),
        [("other", 1)],
    )
    assert_rows(table.read(with_batch_id=True), [("again", 1, 0), ("other", 1, 1)])


def test_uncommitted_write_is_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), WORD_COUNT_SCHEMA)
    uncommitted_df = frame(spark, WORD_COUNT_SCHEMA, [("torn", 1)])
    no_marker_writer = uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{table.batch_path(0)}/attempt=0")
    assert_rows(table.read(), [])
    assert_rows(
        table.write_once(frame(spark, WORD_COUNT_SCHEMA, [("whole", 1)]), 0),
        [("whole", 1)],
    )


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), WORD_COUNT_SCHEMA)
    table.replace(frame(spark, WORD_COUNT_SCHEMA, [("old", 1)]))
    with pytest.raises(Exception, match="made up"):
        table.replace(
            table.read().withColumn(
                "word", raise_error("made up for the test").cast("string")
            )
        )
    assert_rows(table.read(), [("old", 1)])
    assert_rows(
        table.replace(frame(spark, WORD_COUNT_SCHEMA, [("new", 2)])), [("new", 2)]
    )


def test_compaction_preserves_sums_and_deletes_only_owned_directories(spark, tmp_path):
    def upsert_batches(batch_ids):
        table = build_count_table(spark, str(tmp_path), "word string")
        table.fan_in = 2
        for batch_id in batch_ids:
            table.upsert(
                frame(spark, WORD_COUNT_SCHEMA, [("all", 1), (f"only {batch_id}", 1)]),
                batch_id,
            )
        return table

    upsert_batches([0])
    table = upsert_batches([0, 1, 2, 3, 4, 4, 5, 6])
    assert_rows(
        table.read(), [("all", 7), *((f"only {batch_id}", 1) for batch_id in range(7))]
    )
    assert_rows(
        table.read(before=6, matching=frame(spark, "word string", [("all",)])),
        [("all", 6)],
    )
    assert table.changes().filter("word = 'all'").count() == 3
    assert sorted(
        batch_dir.name[-1] for batch_dir in (tmp_path / "level-0").iterdir()
    ) == ["0", "4", "5", "6"]


def test_time_predicate_skips_older_batch_files(spark, tmp_path):
    no_aqe_spark = spark.newSession()
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    table = ChangeTable(no_aqe_spark, str(tmp_path), "time timestamp", lambda df: df)
    table.append(
        frame(no_aqe_spark, "time timestamp", [(at(second),) for second in range(100)]),
        0,
    )
    latest_batch_df = table.append(
        frame(no_aqe_spark, "time timestamp", [(at(100),), (at(101),)]), 1
    )
    recent_df = table.changes(
        where=col("time") >= latest_batch_df.agg(F.min("time")).scalar()
    )
    assert len(recent_df.collect()) == 2
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2


def test_upsert_updates_and_deletes_existing_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), WORD_COUNT_SCHEMA, ["word"])
    table.upsert(
        frame(spark, WORD_COUNT_SCHEMA, [("stays", 1), ("changes", 9), ("goes", 1)]), 0
    )
    delete_keys_df = frame(spark, "word string", [("changes",), ("goes",)])
    table.upsert(
        frame(spark, WORD_COUNT_SCHEMA, [("changes", 2)]), 1, remove=delete_keys_df
    )
    assert_rows(table.read(), [("stays", 1), ("changes", 2)])
    assert_rows(table.read(before=1), [("stays", 1), ("changes", 9), ("goes", 1)])


def test_discard_preserves_preexisting_directory(spark, tmp_path):
    owned_dirs = storage.OwnedDirectories(spark)
    owned_dirs.create(str(tmp_path))
    owned_dirs.discard(str(tmp_path))
    assert tmp_path.exists()


def test_materialize_writes_to_checkpoint_directory(spark):
    (file,) = session.materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get(session.CHECKPOINT_DIR_CONF) in file


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_CONF):
        session.new_work_dir_path(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    existing_df = session.materialize(spark.range(1), "earlier")
    with pytest.raises(ZeroDivisionError), session.scratch_space(spark):
        outer_df = session.materialize(spark.range(2), "outer")
        with session.scratch_space(spark):
            inner_file = session.materialize(outer_df, "inner").inputFiles()[0]
        assert not storage.is_file(spark, inner_file) and outer_df.count() == 2
        raise ZeroDivisionError
    assert not storage.is_file(spark, outer_df.inputFiles()[0])
    assert existing_df.count() == 1 and "scratch" not in session.new_work_dir_path(
        spark, "later"
    )
