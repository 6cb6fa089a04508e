"""The streaming jobs end where the batch jobs do, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from sessionlake.functions.parsing import utc_date
from sessionlake.streaming.kpis import DailyKpiState, distinct_pairs

SILVER_COLUMNS = ("fullVisitorId", "visitId", "visitNumber", "visitStartTime", "source_file", "landed_at",
                  "visitStartTime_ts", "row_quality")


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/raw_sessions.parquet")


def _land(raw, folder, days):
    rows = raw.withColumn("landing_day", utc_date(F.col("landed_at"))).where(F.col("landing_day").isin(days))
    rows.repartition(F.col("landing_day")).write.mode("append").partitionBy("landing_day").parquet(folder)


def _multiset(df):
    return sorted(map(repr, df.collect()))


def test_readers_see_one_batch_as_a_whole(spark, scratch):
    state = DailyKpiState(spark, f"{scratch}/state")
    assert state.kpis().count() == 0 and not os.path.exists(f"{scratch}/state")
    schema = ("date date, total_sessions long, total_users long, bounced long, with_visit_id long, "
              "total_pageviews long, transactions long, revenue long")
    day = dt.date(2024, 3, 1)
    batches = [spark.createDataFrame([(day, n, n, 1, 2 * n, n, n, n)], schema) for n in (1, 2, 4)]
    for batch_id, n in ((0, 1), (1, 2), (1, 2), (2, 4)):  # the second batch is replayed
        state.write_batch(batches[batch_id], batch_id)
        assert [tuple(r) for r in state.kpis().collect()] == [(day, n, n, n, 1 / (2 * n), n, n)]
    assert len(glob.glob(f"{scratch}/state/slot=*/*.parquet")) == 2


def test_a_busy_visitor_is_counted_once(spark):
    sessions = spark.range(2000).select(
        F.lit(dt.date(2024, 3, 1)).alias("date"), F.lit("crawler").alias("fullVisitorId"), (F.col("id") % 500).cast("string").alias("visitId"),
        F.timestamp_seconds("id").alias("landed_at"))
    found = distinct_pairs(sessions).groupBy("kind").count()
    assert {row["kind"]: row["count"] for row in found.collect()} == {"visit": 500, "visitor": 1}
