"""Repairing failed sessions of a small silver table made up for the test, with stops at every step."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from sessionlake.operators.sessions import validate_sessions
from sessionlake.plans.repair import SessionRepair
from sessionlake.plans.rewrites import PartitionedTable
from sessionlake.plans.stages import GOLD_BUILDERS, gold_stage
from tests.conftest import spark_rows

# Visitor, visit id, start text, totals, landing day, and the start day and grade after the repair.
ROWS = [
    ("visitor-a", "7", "20240301", "{}", "2024-03-01", "2024-03-01", "CLEAN"),
    ("visitor-a", "8", "2024-03-02", "{}", "2024-03-01", "2024-03-02", "CLEAN"),
    ("visitor-a", "8", "2024-03-02", "{}", "2024-03-01", "2024-03-02", "CLEAN"),
    ("visitor-a", "9", "1709337600", '{"bounces":1}', "2024-03-02", "2024-03-02", "CLEAN"),
    ("visitor-a", "9", "1709337600", '{"bounces":1,"pageviews":3}', "2024-03-02", "2024-03-02", "WARN"),
    ("visitor-b", "1709337601.0", None, "{}", "2024-03-02", "2024-03-02", "CLEAN"),
    ("visitor-b", "1709337601", "20240231", "{}", "2024-03-02", "2024-03-02", "CLEAN"),
    ("visitor-b", "99999999", "2024-02-31", "{}", "2024-03-02", None, "FAIL"),
    ("b", "1709337601", None, "{}", "2024-03-02", "2024-03-02", "FAIL"),
    ("visitor-b", "0", "20240301", "{}", "2024-03-03", "2024-03-01", "FAIL"),
    ("visitor-b", "n/a", None, None, "2024-03-03", None, "FAIL"),
    ("visitor-b", "5", "20240301", "{}", "2024-03-03", "2024-03-01", "CLEAN"),
]
SCHEMA = "fullVisitorId string, visitId string, visitStartTime string, totals string, landing_date string, day string, expected string"


class Lake:
    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        rows = spark.createDataFrame(ROWS, SCHEMA).withColumns({"visitNumber": F.lit("1"), "device": F.lit(None).cast("string")})
        self.silver = PartitionedTable(f"{root}/silver", ["row_quality", "landing_date"])
        validate_sessions(rows).write.partitionBy(*self.silver.partition_by).parquet(self.silver.path)

    def repair(self, name="one"):
        SessionRepair(self.spark, f"{self.root}/repairs", name).run(
            self.silver, lambda: gold_stage(self.spark, self.silver.path, f"{self.root}/gold"))

    def check(self):
        silver = self.spark.read.parquet(self.silver.path)
        found = silver.select("fullVisitorId", "visitId", "visitStartTime", "totals", F.col("landing_date").cast("string"),
                              F.date_format("visitStartTime_ts", "yyyy-MM-dd"), "row_quality")
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, ROWS))
        assert silver.where("is_valid_timestamp <> (day is not null)").count() == 0
        for name, build in GOLD_BUILDERS.items():
            assert spark_rows(self.spark.read.parquet(f"{self.root}/gold/{name}")) == spark_rows(build(silver))

    def files(self):
        return {path: os.stat(path).st_ino for path in glob.glob(f"{self.root}/silver/**/*.parquet", recursive=True)}


@pytest.fixture(autouse=True)
def utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield
    spark.conf.unset("spark.sql.session.timeZone")


def test_repaired_rows_return_to_silver_and_gold(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    before = lake.files()
    lake.repair()
    lake.check()
    after = lake.files()
    untouched = [path for path in before if "landing_date=2024-03-03" in path]
    assert untouched and all(after.get(path) == before[path] for path in untouched)
    lake.repair("again")
    assert lake.files() == after


def test_a_repair_leaves_rows_where_they_are_read(spark, scratch, monkeypatch):
    lake = Lake(spark, f"{scratch}/lake")
    hints, frame = [], type(spark.range(1))
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, *args: hints.append(args[0]) or hint(df, *args))
    lake.repair()
    lake.check()
    assert "rebalance" not in hints  # no whole row is dealt out again


@pytest.mark.parametrize("last_step", range(3))
def test_a_stopped_repair_is_completed(spark, scratch, monkeypatch, last_step):
    lake = Lake(spark, f"{scratch}/lake")
    steps, once = [], SessionRepair._once

    def stopping(self, step, work):
        def half():
            work()
            if len(steps) == last_step:
                raise KeyboardInterrupt  # the work is done but not recorded
            steps.append(step)
        once(self, step, half)

    monkeypatch.setattr(SessionRepair, "_once", stopping)
    with pytest.raises(KeyboardInterrupt):
        lake.repair()
    monkeypatch.undo()
    lake.repair()
    lake.check()
