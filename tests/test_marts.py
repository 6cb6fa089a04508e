"""The reporting tables on small graded rows built here, and their invariants on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlake.operators import marts
from sessionlake.operators.sessions import session_facts
from sessionlake.plans import reports

GRADED_SCHEMA = (
    "fullVisitorId string, visitId string, visitStartTime_ts timestamp, visitNumber string, row_quality string, "
    "totals_parsed struct<visits:int, hits:int, pageviews:int, bounces:int, transactions:int, "
    "transactionRevenue:int>, "
    "device_parsed struct<browser:string, operatingSystem:string, deviceCategory:string>"
)

UTC = dt.timezone.utc


def _ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def _totals(pageviews=None, bounces=None, transactions=None, revenue=None):
    return (1, 1, pageviews, bounces, transactions, revenue)


def _graded(spark, rows):
    return spark.createDataFrame(rows, GRADED_SCHEMA)


def test_gold_example_two_sessions(spark):
    rows = [
        ("1001", "1", _ts(1, 10), "1", "CLEAN", _totals(5, 0, 1, 100), ("Chrome", "Windows", "desktop")),
        ("1002", "2", _ts(1, 12), "1", "CLEAN", _totals(3, 1, 0, 0), ("Safari", "iOS", "mobile")),
    ]
    df = _graded(spark, rows)
    kpis = marts.daily_kpis(df).collect()
    assert len(kpis) == 1
    kpi = kpis[0]
    assert (kpi.date, kpi.total_sessions, kpi.total_users, kpi.total_pageviews, kpi.bounce_rate,
            kpi.transactions, kpi.revenue) == (dt.date(2024, 1, 1), 2, 2, 8, 0.5, 1, 100)
    assert {r.fullVisitorId for r in marts.visitor_summary(df).collect()} == {"1001", "1002"}
    assert {(r.device_category, r.browser) for r in marts.device_performance(df).collect()} == {
        ("desktop", "Chrome"), ("mobile", "Safari")}
    facts = session_facts(df)
    assert facts.count() == 2
    assert {"deviceCategory", "browser", "transactionRevenue"} <= set(facts.columns)


def test_only_clean_rows_count_and_facts_keep_every_grade(spark):
    rows = [
        ("1001", "1", _ts(1), "1", "CLEAN", _totals(1), ("Chrome", "Windows", "desktop")),
        ("1002", "2", _ts(1), "1", "WARN", _totals(9), ("Chrome", "Windows", "desktop")),
        ("1003", "3", _ts(1), "1", "FAIL", _totals(9), ("Chrome", "Windows", "desktop")),
        ("1004", "4", _ts(1), "1", "clean", _totals(9), ("Chrome", "Windows", "desktop")),
    ]
    df = _graded(spark, rows)
    assert marts.daily_kpis(df).first().total_pageviews == 1
    assert session_facts(df).count() == 4


def test_null_visit_ids_count_in_the_bounce_numerator_only(spark):
    rows = [
        ("1001", None, _ts(2), "1", "CLEAN", _totals(1, 1), ("Chrome", "Windows", "desktop")),
        ("1001", None, _ts(2), "1", "CLEAN", _totals(1, 1), ("Chrome", "Windows", "desktop")),
        ("1002", "7", _ts(3), "1", "CLEAN", _totals(1, 1), ("Chrome", "Windows", "desktop")),
        ("1003", None, _ts(3), "1", "CLEAN", _totals(1, 1), ("Chrome", "Windows", "desktop")),
    ]
    by_day = {r.date: r for r in marts.daily_kpis(_graded(spark, rows)).collect()}
    assert by_day[dt.date(2024, 1, 2)].total_sessions == 0
    assert by_day[dt.date(2024, 1, 2)].bounce_rate is None
    assert by_day[dt.date(2024, 1, 3)].bounce_rate == 2.0


def test_groups_without_values_sum_to_null(spark):
    rows = [("1001", "1", _ts(4), "1", "CLEAN", _totals(2), ("Chrome", "Windows", "desktop")),
            ("1001", "2", _ts(4), "1", "CLEAN", None, None)]
    df = _graded(spark, rows)
    kpi = marts.daily_kpis(df).first()
    assert kpi.transactions is None and kpi.revenue is None and kpi.total_pageviews == 2
    visitor = marts.visitor_summary(df).first()
    assert visitor.total_transactions is None and visitor.totals_visits == 2
    devices = {(r.device_category, r.browser): r for r in marts.device_performance(df).collect()}
    assert devices[(None, None)].avg_pageviews is None and devices[(None, None)].total_sessions == 1


def test_mean_rounds_half_up(spark):
    # 201 pageviews over 200 sessions: a mean of 1.005, which rounds to 1.01.
    rows = [("1001", str(i), _ts(5), "1", "CLEAN", _totals(2 if i == 0 else 1), ("Chrome", "Windows", "desktop"))
            for i in range(200)]
    rows[1] = rows[1][:5] + (_totals(0),) + rows[1][6:]
    rows[2] = rows[2][:5] + (_totals(2),) + rows[2][6:]
    df = _graded(spark, rows)
    total = sum(r[5][2] for r in rows)
    assert total == 201
    assert marts.device_performance(df).first().avg_pageviews == 1.01
    assert marts.mean_pageviews_by_browser(df).first().avg_pageviews == 1.01


def test_visit_ids_are_distinct_per_day_but_not_per_device(spark):
    rows = [("1001", "1", _ts(6), "1", "CLEAN", _totals(1), ("Chrome", "Windows", "desktop")),
            ("1002", "1", _ts(6), "1", "CLEAN", _totals(1), ("Chrome", "Windows", "desktop"))]
    df = _graded(spark, rows)
    assert marts.daily_kpis(df).first().total_sessions == 1
    assert marts.device_performance(df).first().total_sessions == 2


def test_first_seen_is_the_utc_day(spark):
    rows = [("1001", "1", dt.datetime(2024, 1, 7, 23, 30, tzinfo=UTC), "1", "CLEAN", _totals(1), None),
            ("1001", "2", dt.datetime(2024, 1, 8, 1, 0, tzinfo=UTC), "1", "CLEAN", _totals(1), None)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        first = marts.visitor_summary(_graded(spark, rows)).first().first_seen_date
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert first == dt.date(2024, 1, 7)


def test_gold_tables_agree_on_revenue_and_transactions(spark, medium_dir):
    rows = reports.gold_consistency_check(spark, medium_dir).collect()
    assert {r.measure for r in rows} == {"transactions", "revenue"}
    assert all(r.consistent for r in rows)


def test_merging_partial_visitor_summaries_equals_one_summary(spark, small_dir):
    graded = spark.read.parquet(f"{small_dir}/graded_sessions.parquet")
    day = F.to_date(F.col("visitStartTime_ts"))
    first_half = graded.where(day < F.lit(dt.date(2024, 4, 15)))
    rest = graded.where(~(day < F.lit(dt.date(2024, 4, 15))) | day.isNull())
    merged = marts.merge_visitor_summaries(marts.visitor_summary(first_half), marts.visitor_summary(rest))
    whole = marts.visitor_summary(graded)
    assert sorted(merged.collect()) == sorted(whole.collect())


@pytest.mark.parametrize("job,group", [
    (reports.approx_daily_users_table, "date"),
    (reports.approx_device_users_table, "device"),
])
def test_approximate_users_stay_within_five_percent(spark, medium_dir, job, group):
    approx = job(spark, medium_dir).collect()
    if group == "date":
        exact = {r.date: r.distinct_visitors for r in reports.distinct_counts_by_day(spark, medium_dir).collect()}
        keyed = {r.date: r.approx_users for r in approx}
        sessions = {r.date: r.with_visit_id for r in reports.bounce_rate_by_day(spark, medium_dir).collect()}
        assert {r.date: r.exact_sessions for r in approx} == sessions
    else:
        exact = {(r.device_category, r.browser): r.total_users
                 for r in reports.device_performance_table(spark, medium_dir).collect()}
        keyed = {(r.device_category, r.browser): r.approx_users for r in approx}
    assert keyed.keys() == exact.keys()
    for key, value in exact.items():
        assert abs(keyed[key] - value) <= 0.05 * value, key


def test_copies_are_told_apart_by_every_column(spark):
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("a", "b", "f", day), ("a", "b", "f", day), ("ab", "", "f", day), ("ab", None, "f", day),
            (None, "ab", "f", day), ("a", "b", "f", day + dt.timedelta(microseconds=1)), ("a", "b", "g", day)]
    raw = spark.createDataFrame(rows, "x string, y string, source_file string, landed_at timestamp")
    report = marts.exact_copy_report(raw)
    assert {tuple(row) for row in report.collect()} == {("f", 6, 1), ("g", 1, 0)}
    # Rows are moved as digests, not whole.
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "sha2(" in plan and "hashpartitioning(x" not in plan


def test_restated_totals_are_read_after_the_landings_are_chosen(spark):
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("v", "1", '{"hits":2}', "sessions_1.csv", day), ("v", "1", '{"hits":"5"}', "sessions_restated_1.csv", day + dt.timedelta(days=1)),
            ("v", "2", '{"hits":2}', "sessions_1.csv", day)]
    raw = spark.createDataFrame(rows, "fullVisitorId string, visitId string, totals string, source_file string, landed_at timestamp")
    report = marts.restated_sessions(raw)
    assert [(r.visitId, r.landings, r.hits_change, r.pageviews_change) for r in report.collect()] == [("1", 2, 3, None)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("from_json") < plan.index("Aggregate")
