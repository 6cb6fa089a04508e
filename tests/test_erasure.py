"""Erasing visitors from a small lake made up for the test, with stops at every step."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from sessionlake.operators.sessions import validate_sessions
from sessionlake.plans.erasure import VisitorErasure
from sessionlake.plans.rewrites import PartitionedTable
from sessionlake.plans.stages import GOLD_BUILDERS, gold_stage
from tests.conftest import spark_rows

ROWS = [(visitor, str(100 * day + i), number, f"2024030{day}", '{"browser":"B"}', totals, f"2024-03-0{day}")
        for day in (1, 2, 3, 4) for i, (visitor, number, totals) in enumerate([
            ("0012345", "1", '{"hits":1,"pageviews":2}'), (" 0012345 ", "1", "x"), ("12345678", "0", "{}"), (None, "1", None),
            ("9999999", "1", '{"pageviews":3,"bounces":1}'), ("9999999", "1", '{"transactions":1,"transactionRevenue":70}')])
        if not (day == 2 and visitor != "0012345") and not (day == 3 and "0012345" in (visitor or ""))]
SCHEMA = "fullVisitorId string, visitId string, visitNumber string, visitStartTime string, device string, totals string, landing_date string"


class Lake:
    def __init__(self, spark, root, rows):
        self.spark, self.root = spark, root
        bronze = spark.createDataFrame(rows, SCHEMA)
        bronze.write.partitionBy("landing_date").parquet(f"{root}/bronze")
        validate_sessions(bronze).write.partitionBy("row_quality", "landing_date").parquet(f"{root}/silver")
        self.publish()
        self.tables = {"bronze": PartitionedTable(f"{root}/bronze", ["landing_date"]),
                       "silver": PartitionedTable(f"{root}/silver", ["row_quality", "landing_date"])}

    def publish(self):
        gold_stage(self.spark, f"{self.root}/silver", f"{self.root}/gold")

    def erase(self, ids, name="one"):
        asked = self.spark.createDataFrame([(i,) for i in ids], "id string")
        VisitorErasure(self.spark, f"{self.root}/erasures", name).run(asked, self.tables, self.publish)

    def content(self):
        names = ["bronze", "silver", *(f"gold/{name}" for name in GOLD_BUILDERS)]
        tables = {name: self.spark.read.parquet(f"{self.root}/{name}") for name in names}
        return {name: spark_rows(df.select(*[F.col(c).cast("string") for c in sorted(df.columns)])) for name, df in tables.items()}

    def files(self):
        return {path: os.stat(path).st_ino for path in glob.glob(f"{self.root}/[bs]*/**/*.parquet", recursive=True)}


ASKED = ["0012345  ", "0012345", None, "absent"]


@pytest.fixture(scope="module")
def without(spark, tmp_path_factory):
    rows = [row for row in ROWS if (row[0] or "").strip(" ") != "0012345"]
    return Lake(spark, str(tmp_path_factory.mktemp("without")), rows).content()


def test_every_zone_is_as_if_they_had_never_come(spark, scratch, without):
    lake = Lake(spark, f"{scratch}/lake", ROWS)
    before = lake.files()
    lake.erase(ASKED)
    assert lake.content() == without
    after = lake.files()
    untouched = [path for path in before if "landing_date=2024-03-03" in path or "FAIL" in path]
    assert untouched and all(after.get(path) == before[path] for path in untouched)
    held = spark.read.parquet(*after).where(F.trim("fullVisitorId") == "0012345")
    assert held.count() == 0
    lake.erase(ASKED, "again")
    assert lake.files() == after and lake.content() == without


@pytest.mark.parametrize("in_memory", [0, 10])
def test_only_long_lists_of_visitors_move_rows(spark, scratch, without, monkeypatch, in_memory):
    monkeypatch.setattr("sessionlake.plans.erasure.VISITORS_IN_MEMORY", in_memory)
    lake = Lake(spark, f"{scratch}/lake", ROWS)
    hints, frame = [], type(spark.range(1))
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, *args: hints.append(args[0]) or hint(df, *args))
    lake.erase(ASKED)
    assert lake.content() == without
    assert hints.count("rebalance") == (0 if in_memory else len(lake.tables))


@pytest.mark.parametrize("last_step", range(6))
def test_a_stopped_erasure_is_completed(spark, scratch, without, monkeypatch, last_step):
    lake = Lake(spark, f"{scratch}/lake", ROWS)
    steps, once = [], VisitorErasure._once

    def stopping(self, step, work):
        def half():
            work()
            if len(steps) == last_step:
                raise KeyboardInterrupt  # the work is done but not recorded
            steps.append(step)
        once(self, step, half)

    monkeypatch.setattr(VisitorErasure, "_once", stopping)
    with pytest.raises(KeyboardInterrupt):
        lake.erase(ASKED)
    monkeypatch.undo()
    lake.erase([])  # the visitors of the first call count, unless it stopped before it had written them down
    if last_step == 0:
        lake.erase(ASKED, "once more")
    assert lake.content() == without
