"""Jobs that keep state between runs: daily loads, snapshots, the incremental summary and keyed merges."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from sessionlake.operators.marts import visitor_summary
from sessionlake.operators.upsert import latest_by_key, merge_latest, without_key
from sessionlake.plans.current_sessions import CurrentSessionsTable
from sessionlake.plans import incremental
from sessionlake.sources.snapshots import SnapshotNotFound, SnapshotTable
from sessionlake.sources.storage import Ledger

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/raw_sessions.parquet")


def _multiset(df):
    return sorted(map(repr, df.collect()))


def test_ledger_records_and_reads_back(spark, scratch):
    ledger = Ledger(spark, f"{scratch}/ledger")
    assert ledger.entries() == []
    ledger.record("day", "2024-03-01", rows=5)
    ledger.record_many("day", ["2024-03-02", "2024-03-03"])
    assert ledger.keys("day") == {"2024-03-01", "2024-03-02", "2024-03-03"}
    assert Ledger(spark, f"{scratch}/ledger").keys("day") == ledger.keys("day")


def test_snapshots_read_as_of_a_version(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/snapshots")
    with pytest.raises(SnapshotNotFound):
        table.read()
    assert table.append(spark.range(0, 3)) == 0
    assert table.append(spark.range(3, 5)) == 1
    assert sorted(r.id for r in table.read(0).collect()) == [0, 1, 2]
    assert table.read().count() == 5
    assert table.read(7).count() == 5
    numbered = spark.range(5, 11).withColumn("load", (F.col("id") % 2).cast("int"))
    assert table.append_many(numbered, "load", 2) == [2, 3]
    assert table.read(1).count() == 5
    assert table.read(3).count() == 11
    with pytest.raises(SnapshotNotFound):
        table.read(-1)


def _brute_force_latest(rows: pd.DataFrame) -> pd.DataFrame:
    """Latest landing per key by sorting in pandas: the slow, obvious way."""
    keyed = rows.dropna(subset=["fullVisitorId", "visitId"])
    order = ["landed_at", "source_file", "totals", "device"] + [
        c for c in rows.columns if c not in ("landed_at", "source_file", "totals", "device")]

    def sort_key(column):
        # NULL lowest, text by code point.
        return column.map(lambda v: (0, "") if v is None or (isinstance(v, float) and pd.isna(v)) else (1, v))

    best = keyed.sort_values(order, key=sort_key).groupby(["fullVisitorId", "visitId"], sort=False).tail(1)
    return best[list(rows.columns)]


def test_latest_record_per_key_matches_brute_force(spark, raw):
    as_text = raw.withColumn("landed_at", F.col("landed_at").cast("string"))
    expected = _brute_force_latest(as_text.toPandas())
    actual = latest_by_key(as_text).toPandas()
    canon = lambda df: sorted(map(repr, df.astype(object).where(df.notna(), None).itertuples(index=False)))
    assert canon(actual) == canon(expected)


def test_merging_is_idempotent_and_sets_aside_rows_without_a_key(spark, raw):
    current = latest_by_key(raw)
    again = merge_latest(current, raw)
    assert _multiset(again) == _multiset(current)
    quarantined = without_key(raw).count()
    assert quarantined == raw.where(F.col("fullVisitorId").isNull() | F.col("visitId").isNull()).count()


def test_ties_on_landing_time_break_by_source_file_then_totals(spark):
    landed = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [("v1", "1", "a.csv", '{"hits":1}', landed), ("v1", "1", "b.csv", None, landed),
            ("v1", "1", "b.csv", '{"hits":2}', landed), ("v2", "1", "a.csv", None, landed),
            ("v2", "1", "a.csv", '{"hits":0}', landed - dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "fullVisitorId string, visitId string, source_file string, totals string, "
                                     "landed_at timestamp")
    best = {r.fullVisitorId: (r.source_file, r.totals) for r in latest_by_key(df).collect()}
    assert best == {"v1": ("b.csv", '{"hits":2}'), "v2": ("a.csv", None)}


def test_current_sessions_table_merges_batches_and_quarantines_rows_without_a_key(spark, scratch, raw):
    cutoff = F.lit(dt.datetime(2024, 4, 15, tzinfo=UTC))
    early, late = raw.where(F.col("landed_at") < cutoff), raw.where(F.col("landed_at") >= cutoff)
    table = CurrentSessionsTable(spark, f"{scratch}/current", raw.schema)
    assert table.merge(early, "early") == 0
    assert table.merge(late, "late") == 1
    merged = _multiset(table.current())
    assert merged == _multiset(latest_by_key(raw))
    assert table.merge(late, "late") == 2
    assert _multiset(table.current()) == merged
    keyless = raw.where(F.col("fullVisitorId").isNull() | F.col("visitId").isNull())
    assert table.quarantine().count() == keyless.count()


def _files(folder):
    return {path: os.stat(path).st_ino for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_a_merge_leaves_weeks_without_new_sessions_alone(spark, scratch, raw):
    table = CurrentSessionsTable(spark, f"{scratch}/current", raw.schema)
    table.merge(raw, "all")
    before = _files(f"{scratch}/current/parts")
    recent = raw.where(F.col("visitId").between("1713139200", "1713743999") & (F.length("visitId") == 10))  # one week of starts
    assert recent.count()
    table.merge(recent.withColumn("landed_at", F.col("landed_at") + F.expr("interval 99 days")), "restated")
    after = _files(f"{scratch}/current/parts")
    assert before.items() <= after.items()
    assert {path.split("part=")[1][:10] for path in after.keys() - before.keys()} == {"2024-04-15"}
    assert table.current().count() == latest_by_key(raw).count()
    assert table.merge(raw.where("false"), "nothing") == 2 and _files(f"{scratch}/current/parts") == after


def test_files_of_snapshots_grow_with_the_data(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/snapshots")
    table.append_many(spark.range(0, 4000, 1, 16).withColumn("load", (F.col("id") % 20).cast("int")), "load", 20)
    assert len(_files(f"{scratch}/snapshots/data")) == 20
