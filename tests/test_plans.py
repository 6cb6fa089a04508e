"""Physical plans: pruning reaches the scan, partial aggregation precedes shuffles, no Python runs."""

from __future__ import annotations

import pytest

from sessionlake.operators import marts
from sessionlake.operators.partitioning import INPUT_PARTITIONS, spread_rows
from sessionlake.plans import reports
from sessionlake.plans.stages import read_silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def partitioned_silver(spark, small_dir):
    import tempfile

    folder = tempfile.mkdtemp(prefix="sessionlake-plan-")
    spark.read.parquet(f"{small_dir}/graded_sessions.parquet").write.partitionBy("row_quality").parquet(
        f"{folder}/silver")
    return read_silver(spark, f"{folder}/silver")


@pytest.mark.parametrize("build", [marts.daily_kpis, marts.visitor_summary, marts.device_performance])
def test_gold_aggregates_read_only_the_clean_partition(partitioned_silver, build):
    plan = _plan(build(partitioned_silver))
    assert "PartitionFilters: [isnotnull(row_quality" in plan and "= CLEAN)]" in plan


def test_daily_kpis_read_only_the_fields_they_use(partitioned_silver):
    plan = _plan(marts.daily_kpis(partitioned_silver))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "device_parsed" not in read_schema
    assert "visits" not in read_schema and "hits" not in read_schema
    assert "totals_parsed:struct<page" in read_schema


def test_aggregates_combine_before_every_shuffle(partitioned_silver):
    plan = _plan(marts.visitor_summary(partitioned_silver))
    assert "partial_count" in plan and "partial_sum" in plan and "partial_min" in plan


def test_the_latest_record_merge_aggregates_map_side(spark, small_dir):
    plan = _plan(reports.current_sessions(spark, small_dir))
    assert "partial_max" in plan
    assert "Window" not in plan


@pytest.mark.parametrize("job", [reports.raw_daily_kpis, reports.raw_device_performance, reports.validated_sessions,
                                 reports.current_sessions, reports.gold_consistency_check])
def test_no_python_runs_inside_the_jobs(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_each_totals_text_is_parsed_once_on_the_raw_path(spark, small_dir):
    plan = _plan(reports.raw_daily_kpis(spark, small_dir))
    assert plan.count("from_json") == 1


def test_no_cross_joins(spark, small_dir):
    for job in (reports.gold_consistency_check, reports.load_audit):
        plan = _plan(job(spark, small_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_raw_rows_are_dealt_out_only_where_the_session_asks_for_it(spark, small_dir):
    assert "RoundRobinPartitioning" not in _plan(reports.raw_daily_kpis(spark, small_dir))
    spark.conf.set(INPUT_PARTITIONS, "6")
    try:
        plan = _plan(reports.raw_daily_kpis(spark, small_dir))
    finally:
        spark.conf.unset(INPUT_PARTITIONS)
    # The plan prints top-down: the parse generator and the grade filter sit above the deal.
    assert plan.index("Generate inline") < plan.index("RoundRobinPartitioning(6)")
    assert plan.count("from_json") == 1


def test_spreading_does_not_look_at_the_input(spark):
    for partitions in (1, 16):
        df = spark.range(0, 1000, numPartitions=partitions)
        assert spread_rows(df) is df
        assert spread_rows(df, 8).rdd.getNumPartitions() == 8
