"""Retention and credited purchases on small histories made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionlake.operators.sessions import validate_sessions
from sessionlake.operators.visitors import active_users, attribute_purchases, visitor_retention

RAW = "fullVisitorId string, visitId string, visitNumber string, visitStartTime string, device string, totals string, trafficSource string"


def test_retention_by_hand(spark):
    days = [("anna", 1), ("anna", 3), ("anna", 15), ("ben", 7), ("ben", 8), ("ben", 8), ("cleo", 8), ("dora", 29), (None, 1), ("eve", None)]
    rows = [(who, day and dt.datetime(2024, 1, day, 23, 59, tzinfo=dt.timezone.utc), "CLEAN") for who, day in days]
    rows.append(("fail", rows[0][1], "FAIL"))
    silver = spark.createDataFrame(rows, "fullVisitorId string, visitStartTime_ts timestamp, row_quality string")
    week = [dt.date(2024, 1, day) for day in (1, 8, 15, 22, 29)]
    assert sorted(tuple(row) for row in visitor_retention(silver).collect()) == [
        (week[0], 0, 2, 2, 1.0), (week[0], 1, 1, 2, 0.5), (week[0], 2, 1, 2, 0.5), (week[1], 0, 1, 1, 1.0), (week[4], 0, 1, 1, 1.0)]
    assert visitor_retention(silver.where("false")).count() == 0


def test_active_users_equal_a_count_over_each_period(spark):
    rng = random.Random(2)
    first = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    seen = [(f"v{rng.randrange(12)}", rng.choice([0, 1, 2, 3, 9, 10, 40, 41])) for _ in range(60)]
    rows = [(who, first + dt.timedelta(days=day, hours=rng.randrange(24)), "CLEAN") for who, day in seen]
    rows += [(None, first, "CLEAN"), ("v1", None, "CLEAN"), ("v1", first + dt.timedelta(days=60), "FAIL")]
    silver = spark.createDataFrame(rows, "fullVisitorId string, visitStartTime_ts timestamp, row_quality string")
    expected = {}
    for day in range(42):
        counts = tuple(len({who for who, on in seen if day - period < on <= day}) for period in (1, 5))
        if counts[1]:
            expected[first.date() + dt.timedelta(days=day)] = counts
    found = active_users(silver, periods=(1, 5))
    assert found.columns == ["date", "users_1d", "users_5d"]
    assert {row.date: tuple(row)[1:] for row in found.collect()} == expected
    assert active_users(silver.where("false")).count() == 0


def _session(visitor, day, visit_id, source, medium=None, bought=0):
    totals = {"hits": 1, "pageviews": 1} | ({"transactions": bought, "transactionRevenue": 10 * bought} if bought else {})
    traffic = None if source is None else json.dumps({"source": source, "medium": medium})
    return visitor, visit_id, "1", f"202401{day:02}", None, json.dumps(totals), traffic


def _credited(spark, rows, **options):
    validated = validate_sessions(spark.createDataFrame(rows, RAW))
    return {tuple(row)[:3]: tuple(row)[3:] for row in attribute_purchases(validated, **options).collect()}


def test_last_indirect_source_gets_the_credit(spark):
    rows = [
        _session("visitor-a", 1, "1000", "ads", "cpc"), _session("visitor-a", 2, "9000", "(direct)", "(none)", bought=1),
        _session("visitor-a", 3, "n/a", None, bought=2), _session("visitor-a", 3, "20000", "mail", None), _session("visitor-a", 3, "20001", "(direct)", bought=3),
        _session("visitor-b", 2, "9000", "(direct)", "(none)", bought=4), _session("visitor-b", 2, "9001", "ads", "cpc", bought=5),
    ]
    first, second, third = (dt.date(2024, 1, day) for day in (1, 2, 3))
    assert _credited(spark, rows) == {
        (second, "ads", "cpc"): (2, 6, 60), (second, "(direct)", "(none)"): (1, 4, 40),
        (third, "ads", "cpc"): (1, 2, 20), (third, "mail", None): (1, 3, 30)}


@pytest.mark.parametrize("block_seconds", [1, 50, 3600])
def test_credit_equals_a_plain_loop(spark, block_seconds):
    rng = random.Random(4)
    rows = {}
    for _ in range(800):
        visitor, visit_id = rng.choice(["crawler", "crawler", "visitor-c", "visitor-d"]), rng.choice(["", "0"]) + str(rng.randrange(1, 400))
        if rng.random() < 0.05:
            visit_id = rng.choice(["n/a", "x", ".5x"])
        rows[visitor, visit_id] = _session(visitor, rng.randrange(1, 5), visit_id, rng.choice(["(direct)", "(direct)", None, "ads", "mail"]),
                                           rng.choice(["m", None]), rng.choice([0, 0, 1, 2]))
    expected, last = Counter(), {}
    number = lambda text: int(text) if text.isdigit() else -1
    for visitor, visit_id, _, day, _, totals, traffic in sorted(rows.values(), key=lambda r: (r[3], number(r[1]), r[1])):
        own = tuple(json.loads(traffic).values()) if traffic else (None, None)
        if own[0] not in (None, "(direct)"):
            last[visitor] = own
        bought = json.loads(totals).get("transactions", 0)
        if bought:
            expected[(dt.datetime.strptime(day, "%Y%m%d").date(), *last.get(visitor, own))] += bought
    found = _credited(spark, list(rows.values()), block_seconds=block_seconds)
    assert {key: value[1] for key, value in found.items()} == dict(expected)


def test_no_task_holds_all_sessions_of_a_visitor(spark):
    validated = validate_sessions(spark.createDataFrame([_session("visitor-a", 1, "1", "ads")], RAW))
    plan = attribute_purchases(validated)._jdf.queryExecution().optimizedPlan().toString()
    per_visitor = [line for line in plan.splitlines() if "Window" in line and "[fullVisitorId#" in line and "], [date" in line]
    assert len(per_visitor) == 1 and "asks" in per_visitor[0]


def test_sessions_are_read_and_parsed_once_to_credit_purchases(spark):
    validated = validate_sessions(spark.createDataFrame([_session("visitor-a", 1, "1", "ads")], RAW))
    plan = attribute_purchases(validated)._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1 and "Join" not in plan.toString()
