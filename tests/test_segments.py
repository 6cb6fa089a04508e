"""Scores of buyers on purchases made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from sessionlake.operators.segments import visitor_segments

SESSIONS = ("fullVisitorId string, visitStartTime_ts timestamp, row_quality string, "
            "totals_parsed struct<transactions: int, transactionRevenue: int>")


def _bought(visitor, day, revenue, transactions=1, grade="CLEAN"):
    return visitor, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day), grade, (transactions, revenue)


def test_scores_equal_a_plain_ranking(spark):
    rng = random.Random(7)
    rows = [_bought(f"v{rng.randrange(90)}", rng.randrange(-20000, 30), rng.choice([None, 5, 5, rng.randrange(1, 2_000_000_000)]))
            for _ in range(200)]
    ignored = [_bought("v1", 99, 1, grade="WARN"), _bought("v1", 99, 1, transactions=None), _bought("other", 99, 1, transactions=0), _bought(None, 99, 1)]
    buyers = {}
    for visitor, start, _, (_, revenue) in rows:
        last, purchases, total = buyers.get(visitor, (dt.date.min, 0, 0))
        buyers[visitor] = max(last, start.date()), purchases + 1, total + (revenue or 0)
    expected = {visitor: (*own, *[1 + 5 * sum(other[i] < own[i] for other in buyers.values()) // len(buyers) for i in range(3)])
                for visitor, own in buyers.items()}
    found = visitor_segments(spark.createDataFrame(rows + ignored, SESSIONS)).collect()
    assert {row[0]: tuple(row)[1:] for row in found} == expected


def test_one_buyer_and_none(spark):
    one = spark.createDataFrame([_bought("v", 0, None)], SESSIONS)
    assert [tuple(row) for row in visitor_segments(one).collect()] == [("v", dt.date(2024, 1, 1), 1, 0, 1, 1, 1)]
    assert visitor_segments(one.where("false")).count() == 0
