"""The bronze, silver and gold stages, whole runs, restarts and the command line."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from sessionlake.functions.parsing import utc_text
from sessionlake.operators import marts
from sessionlake.operators.sessions import SessionSchemaError, session_facts, validate_sessions
from sessionlake.plans.stages import (
    GOLD_TABLES,
    SILVER_READ_SCHEMA,
    StageRunner,
    bronze_stage,
    gold_stage,
    silver_stage,
)
from sessionlake.sources.io import TableWriteError, write_table

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/raw_sessions.parquet")


def _land_csv(raw, folder):
    as_text = raw.withColumn("landed_at", utc_text(F.col("landed_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    write_table(as_text.repartition(4), folder, "csv")
    return as_text


def _multiset(df):
    return sorted(map(repr, df.collect()))


def _tables(spark, runner):
    layout = runner.layout
    result = {"bronze": _multiset(spark.read.parquet(layout.bronze)),
              "silver": _multiset(spark.read.parquet(layout.silver).select(*SILVER_READ_SCHEMA.fieldNames()))}
    for name in GOLD_TABLES:
        result[name] = _multiset(spark.read.parquet(layout.gold(name)))
    return result


def test_a_run_lands_grades_and_publishes_and_a_rerun_changes_nothing(spark, scratch, raw):
    as_text = _land_csv(raw, f"{scratch}/landing")
    runner = StageRunner(spark, f"{scratch}/landing", f"{scratch}/lake")
    runner.run()
    first = _tables(spark, runner)
    manifest = {(r.zone, r.table_name): r.rows for r in runner.manifest().collect()}
    runner.run()
    assert _tables(spark, runner) == first
    rows = raw.count()
    assert manifest[("bronze", "sessions")] == manifest[("silver", "sessions")] == rows
    assert manifest[("gold", "session_facts")] == rows
    assert first["bronze"] == _multiset(as_text)
    silver = validate_sessions(as_text)
    assert first["daily_kpis"] == _multiset(marts.daily_kpis(silver))
    assert first["visitor_summary"] == _multiset(marts.visitor_summary(silver))
    assert first["device_performance"] == _multiset(marts.device_performance(silver))


def test_restart_after_a_stop_during_gold_repairs_every_table(spark, scratch, raw):
    landing = f"{scratch}/landing"
    _land_csv(raw, landing)
    uninterrupted = StageRunner(spark, landing, f"{scratch}/uninterrupted")
    uninterrupted.run()
    # An older run on other data leaves every gold table holding different rows.
    older_landing = f"{scratch}/older"
    _land_csv(raw.where(F.col("source_file") < "sessions_20240401"), older_landing)
    root = f"{scratch}/lake"
    StageRunner(spark, older_landing, root).run()
    runner = StageRunner(spark, landing, root)
    run_id = runner.start()
    runner.run_stage("bronze", run_id)
    runner.run_stage("silver", run_id)
    gold_stage(spark, runner.layout.silver, runner.layout.gold_root, GOLD_TABLES[:2])
    assert runner.unfinished(run_id) == ["gold"]
    assert runner.resume() == run_id
    assert runner.unfinished(run_id) == []
    assert _tables(spark, runner) == _tables(spark, uninterrupted)


def test_resume_rebuilds_what_a_newer_bronze_made_stale(spark, scratch, raw):
    landing = f"{scratch}/landing"
    _land_csv(raw.where(F.col("source_file") < "sessions_20240401"), landing)
    runner = StageRunner(spark, landing, f"{scratch}/lake")
    run_id = runner.run()
    newer = f"{scratch}/newer"
    _land_csv(raw, newer)
    runner = StageRunner(spark, newer, f"{scratch}/lake")
    runner.run_stage("bronze", runner.current_run())
    assert runner.unfinished(run_id) == ["silver", "gold"]
    runner.resume()
    whole = StageRunner(spark, newer, f"{scratch}/whole")
    whole.run()
    assert _tables(spark, runner) == _tables(spark, whole)


@pytest.mark.parametrize("header", ["b,a", "a,b,extra"])
def test_files_with_another_header_are_refused_and_bronze_stays(spark, scratch, header):
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/1.csv", "w") as file:
        file.write("a,b\n" + "1,2\n" * 50)
    bronze_stage(spark, f"{scratch}/landing", f"{scratch}/bronze")
    with open(f"{scratch}/landing/2.csv", "w") as file:
        file.write(header + "\n3,4,5\n")
    with pytest.raises(TableWriteError):
        bronze_stage(spark, f"{scratch}/landing", f"{scratch}/bronze")
    assert spark.read.parquet(f"{scratch}/bronze").count() == 50
    assert sorted(os.listdir(scratch)) == ["bronze", "landing"]


def test_bronze_writes_each_row_once_and_packed(spark, scratch, raw, monkeypatch):
    landed = _land_csv(raw, f"{scratch}/landing")
    rows = []

    def counting(df, *args, **options):
        rows.append(df.count())
        write_table(df, *args, **options)

    monkeypatch.setattr("sessionlake.plans.stages.write_table", counting)
    for _ in range(2):
        bronze_stage(spark, f"{scratch}/landing", f"{scratch}/bronze")
        assert _multiset(spark.read.parquet(f"{scratch}/bronze")) == _multiset(landed)
    assert sum(rows) == 2 * landed.count()
    assert all(".zstd." in name for name in os.listdir(f"{scratch}/bronze") if name.endswith(".parquet"))


def test_silver_refuses_inputs_without_text_session_columns(spark, scratch, small_dir):
    with pytest.raises(SessionSchemaError):
        silver_stage(spark, f"{small_dir}/sessions_export_v2.parquet", f"{scratch}/silver")
    assert not os.path.exists(f"{scratch}/silver")


def test_empty_silver_gives_empty_gold_tables_with_full_schemas(spark, scratch, raw):
    empty = validate_sessions(raw.limit(0))
    write_table(empty, f"{scratch}/silver", partition_by="row_quality")
    gold_stage(spark, f"{scratch}/silver", f"{scratch}/gold")
    graded = spark.createDataFrame([], SILVER_READ_SCHEMA)
    expected = {"daily_kpis": marts.daily_kpis(graded), "visitor_summary": marts.visitor_summary(graded),
                "device_performance": marts.device_performance(graded), "session_facts": session_facts(graded)}
    for name, frame in expected.items():
        table = spark.read.parquet(f"{scratch}/gold/{name}")
        assert table.count() == 0
        assert table.columns == frame.columns


def test_gold_trusts_the_stored_grade(spark, scratch, small_dir):
    graded = f"{small_dir}/graded_sessions.parquet"
    gold_stage(spark, graded, f"{scratch}/gold", ["session_facts", "visitor_summary"])
    source = spark.read.parquet(graded)
    assert spark.read.parquet(f"{scratch}/gold/session_facts").count() == source.count()
    clean = source.where(F.col("row_quality") == "CLEAN")
    assert spark.read.parquet(f"{scratch}/gold/visitor_summary").count() == clean.select(
        "fullVisitorId").distinct().count()


def test_the_command_line_exits_non_zero_when_a_stage_fails(scratch):
    env = dict(os.environ, PYTHONPATH=REPO)
    result = subprocess.run(
        [sys.executable, "-m", "sessionlake.plans.stages", "--root", f"{scratch}/lake",
         "--landing", f"{scratch}/no-such-landing", "bronze"],
        env=env, capture_output=True, text=True, timeout=300)
    assert result.returncode == 1
    assert "stage bronze failed" in result.stderr


def test_a_landing_of_headers_only_runs_through_to_its_manifest(spark, scratch, raw):
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/1.csv", "w") as file:
        file.write(",".join(raw.columns) + "\n")
    runner = StageRunner(spark, f"{scratch}/landing", f"{scratch}/lake")
    runner.run()
    assert {row.table_name: row.rows for row in runner.manifest().where("zone = 'gold'").collect()} == dict.fromkeys(GOLD_TABLES, 0)
    assert runner.manifest().where("rows = 0").count() == 2 + len(GOLD_TABLES)
