"""The purchase model on visitors made up for the test, whose habits are known."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sessionlake.plans.propensity import purchase_propensity
from sessionlake.sources.io import audited

SCHEMA = ("fullVisitorId string, visitStartTime_ts timestamp, row_quality string, "
          "totals_parsed struct<pageviews:int, bounces:int, transactions:int>")
START = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def _sessions():
    """90 days of 3000 visitors; every fifth comes and buys much more often than the others."""
    rng = random.Random(8)
    for visitor in range(3000):
        eager = visitor % 5 == 0
        for day in range(90):
            if rng.random() < (0.12 if eager else 0.03):
                yield (f"v{visitor}", START + dt.timedelta(day), "CLEAN", (rng.randrange(9), 0, int(rng.random() < (0.3 if eager else 0.05)) or None))


@pytest.fixture(scope="module")
def silver(spark):
    rows = list(_sessions()) + [("v0", START + dt.timedelta(89), "CLEAN", None), (None, START, "CLEAN", (1, 1, 1)), ("x", None, "CLEAN", (1, 1, 1)),
                                ("y", START + dt.timedelta(200), "WARN", (1, 1, 1)), ("late", START + dt.timedelta(70), "CLEAN", (1, 0, 1))]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_buyers_rank_higher_and_chances_are_honest(silver):
    found = purchase_propensity(silver).toPandas()
    known = silver.where("fullVisitorId is not null and row_quality = 'CLEAN'").where(F.col("visitStartTime_ts") < START + dt.timedelta(59, 43200))
    assert sorted(found.fullVisitorId) == sorted(row[0] for row in known.select("fullVisitorId").distinct().collect())
    rank, bought = found.purchase_probability.rank(), found.bought
    ahead = (rank[bought].sum() - bought.sum() * (bought.sum() + 1) / 2) / (bought.sum() * (~bought).sum())
    assert bought.sum() > 200 and ahead > 0.65
    assert bought.mean() / 2 < found.purchase_probability.mean() < bought.mean() * 2


def test_later_sessions_change_no_chance(spark, silver):
    cutoff = START + dt.timedelta(59, 43200)
    last = silver.where("row_quality = 'CLEAN'").agg(F.max("visitStartTime_ts").alias("t"))
    other = spark.createDataFrame([(f"v{i}", cutoff + dt.timedelta(i % 20), "CLEAN", (1, 0, 1)) for i in range(1500)], SCHEMA) \
        .unionByName(last.select(F.lit("new").alias("fullVisitorId"), F.col("t").alias("visitStartTime_ts"), F.lit("CLEAN").alias("row_quality"),
                                 F.lit(None).cast(silver.schema["totals_parsed"].dataType).alias("totals_parsed")))
    chances = [{row[0]: row[1] for row in purchase_propensity(df).collect()}
               for df in (silver, silver.where(F.col("visitStartTime_ts") < cutoff).unionByName(other))]
    assert chances[0] == pytest.approx(chances[1], abs=1e-9)


def test_nothing_to_learn_from(spark, silver):
    assert purchase_propensity(silver.where("false")).count() == 0
    quiet = silver.where("fullVisitorId in ('v1', 'v2', 'v5')").withColumn("totals_parsed", F.lit(None).cast(silver.schema["totals_parsed"].dataType))
    rows = purchase_propensity(quiet).collect()
    assert rows and all(0 <= row.purchase_probability <= 1 and row.bought is False for row in rows)
    assert purchase_propensity(spark.createDataFrame([("v", START, "CLEAN", (1, 0, 1))], SCHEMA)).count() == 0


def test_a_session_that_has_audited_a_load_can_predict(silver):
    counted, observation = audited(silver, "silver")
    counted.write.format("noop").mode("overwrite").save()
    assert observation.get["rows"] == silver.count()
    chances = [row.purchase_probability for row in purchase_propensity(silver).collect()]
    assert chances and all(0 < chance < 1 for chance in chances)
