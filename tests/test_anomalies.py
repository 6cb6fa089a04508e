"""Channels that fall silent or jump, on daily sessions made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionlake.operators.anomalies import kpi_anomalies

SESSIONS = ("fullVisitorId string, visitId string, channelGrouping string, visitStartTime_ts timestamp, row_quality string, "
            "totals_parsed struct<transactions: int, transactionRevenue: int>")
FIRST = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _sessions(channel, day, count):
    return [("v", f"{channel}-{day}-{i}", channel, FIRST + dt.timedelta(days=day), "CLEAN", (None, None)) for i in range(count)]


def test_silence_and_jumps_are_reported(spark):
    rows = []
    for day in range(12):
        rows += _sessions("steady", day, 2)
        rows += _sessions("mail", day, 1 + day % 2) if day < 6 else []
        rows += _sessions(None, day, 9 if day == 10 else 1 + day % 2) if day > 4 else []
    found = {(row.channelGrouping, (row.date - FIRST.date()).days): row
             for row in kpi_anomalies(spark.createDataFrame(rows, SESSIONS), days_before=4).where("measure = 'sessions'").collect()}
    assert sorted(day for channel, day in found if channel == "steady") == list(range(4, 12))
    # Silent from day 6 on; reported as long as one of the four days before had sessions.
    assert sorted(day for channel, day in found if channel == "mail") == list(range(4, 10))
    assert sorted(day for channel, day in found if channel is None) == list(range(5, 12))

    steady = found["steady", 8]
    assert (steady.value, steady.expected, steady.deviation, steady.is_anomaly) == (2, 2.0, None, False)
    silent = found["mail", 6]
    assert (silent.value, silent.expected, silent.deviation, silent.is_anomaly) == (0, 1.5, pytest.approx(-3.0), False)
    jump = found[None, 10]
    assert (jump.value, jump.expected, jump.deviation, jump.is_anomaly) == (9, 1.5, pytest.approx(15.0), True)
    new = found[None, 5]
    assert (new.value, new.expected, new.deviation, new.is_anomaly) == (2, 0.0, None, True)


def test_short_and_empty_tables_have_no_rows(spark):
    rows = spark.createDataFrame(_sessions("steady", 0, 1) + _sessions("steady", 27, 1), SESSIONS)
    assert kpi_anomalies(rows).count() == 0
    assert kpi_anomalies(rows.where("false")).count() == 0
