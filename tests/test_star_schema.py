"""Facts and dimensions over two loads made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from sessionlake.operators.sessions import validate_sessions
from sessionlake.plans.star_schema import DIMENSIONS, StarSchema, flat_sessions
from tests.conftest import spark_rows

RAW = ("fullVisitorId string, visitId string, visitNumber string, visitStartTime string, device string, totals string, "
       "channelGrouping string, geoNetwork string, trafficSource string")


def _session(visit_id, browser=None, system=None, country=None, channel=None, source=None, start="20240301"):
    device = json.dumps({"browser": browser, "operatingSystem": system})
    return ("visitor-a", visit_id, "1", start, device, '{"pageviews":2}', channel, country and json.dumps({"country": country}),
            source and json.dumps({"source": source, "medium": None}))


def _keys(star):
    return {(name, *tuple(row)[1:]): row[0] for name in DIMENSIONS for row in star.dimension(name).collect()}


def _check(star, validated):
    found = star.sessions()
    keys = [f"{name}_key" for name in DIMENSIONS]
    assert spark_rows(found.drop(*keys)) == spark_rows(flat_sessions(validated).select(*found.drop(*keys).columns))
    assert found.where(" or ".join(f"{key} is null" for key in keys)).count() == 0
    for name, columns in DIMENSIONS.items():
        table = star.dimension(name)
        assert table.count() == table.select(f"{name}_key").distinct().count() == table.select(*columns).distinct().count()


def test_combinations_keep_their_keys(spark, scratch):
    first = [_session("1", "B", None, "X", "mail", "ads"), _session("1", "B", None, "X", "mail", "ads"), _session("2", None, "B"),
             _session("3", "B", "B", "x", "ads", "mail"), _session("4", "F", start="bad")]
    second = [_session("5", "B", None, "Y", "mail", "ads"), _session("6", "F", None, "X"), _session("7", "", "B")]
    one, two = (validate_sessions(spark.createDataFrame(rows, RAW)) for rows in (first, second))
    star = StarSchema(spark, f"{scratch}/star")
    star.load(one, "one")
    _check(star, one)
    before = _keys(star)
    assert ("device", "F", None, None) not in before and ("device", None, "B", None) in before
    for _ in range(2):  # a repeated load replaces itself
        star.load(two, "two")
        _check(star, one.unionByName(two))
        after = _keys(star)
        assert before.items() <= after.items() and len(after) == len(before) + 3  # two devices and a place
    assert {row.date for row in star.facts().collect()} == {dt.date(2024, 3, 1)}


def test_raw_sessions_and_an_empty_load(spark, scratch, odd_dir):
    validated = validate_sessions(spark.read.parquet(f"{odd_dir}/raw_sessions.parquet"))
    star = StarSchema(spark, f"{scratch}/star")
    star.load(validated.where(F.lit(False)), "nothing")
    assert star.sessions().count() == 0
    star.load(validated, "all")
    _check(star, validated)


def test_a_load_reads_its_sessions_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    sessions = spark.sparkContext.parallelize([_session("1", "B"), _session("2", "F"), _session("3", "F")]).map(counted)
    StarSchema(spark, f"{scratch}/star").load(validate_sessions(spark.createDataFrame(sessions, RAW)), "one")
    assert read.value == 3
    assert sorted(os.listdir(f"{scratch}/star")) == ["dimensions", "facts"]
