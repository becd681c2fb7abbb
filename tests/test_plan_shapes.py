"""Check query plans for unnecessary scans and shuffles, which comparing results would not detect."""

import re
from datetime import date

from queuetide.operators import sketches
from queuetide.plans import consuming, deletes, traffic
from queuetide.sinks.merge_tables import LogTable
from queuetide.sources.queues import StoredQueues
from queuetide.sources.tables import read_deliveries
from queuetide.streaming.landing import BodyLandingJob
from tests.support import assert_matches_sql, assert_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_delivery_scans(df) -> int:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        "queue_messages" in leaves.apply(i).relation().inputFiles()[0]
        for i in range(leaves.size())
    )


def test_count_min_sketch_shuffles_by_cell_only(spark, sample_dir):
    plan = get_executed_plan(
        sketches.build_count_min_sketch(read_deliveries(spark, sample_dir))
    )
    assert re.findall(r"Exchange hashpartitioning\(([a-z]+)", plan) == ["cell"]


def test_receiver_outages_and_delete_audit_plans_scan_deliveries_once(
    spark, sample_dir
):
    assert count_delivery_scans(traffic.receiver_outages(spark, sample_dir)) == 1
    assert count_delivery_scans(deletes.delete_audit(spark, sample_dir)) == 1


def test_handling_times_are_ranked_in_1024_ms_buckets(spark, sample_dir):
    plan = get_executed_plan(deletes.visibility_timeout_advice(spark, sample_dir))
    assert re.search(r"shiftright\(handling_ms#\w+, 10\)", plan)


def test_start_date_filter_is_pushed_down_to_body_and_ack_scans(
    spark, sample_dir, tmp_path
):
    recent_df = (
        BodyLandingJob(StoredQueues(spark, sample_dir), str(tmp_path))
        .drain()
        .result(since=date(2025, 3, 12))
    )
    scans = [
        line for line in get_executed_plan(recent_df).splitlines() if "FileScan" in line
    ]
    assert len(scans) == 2 and all(
        re.search(r"Filters: \[[^\]]*received_date", scan) for scan in scans
    )
    statement = f"FROM ({consuming.LANDED_BODIES_SQL}) WHERE received_at >= TIMESTAMPTZ '2025-03-12 00:00:00+00'"
    assert_matches_sql(recent_df, statement, sample_dir)


def test_log_compaction_limits_directories_read(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), "id bigint")
    table.fan_in = 3
    for batch_id in range(11):
        table.write_once(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_rows(table.write_once(spark.range(99, 100), 10), [(10,)])
    assert_rows(table.read(), [(batch_id,) for batch_id in range(11)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
