"""Every report job against its expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from sessionlake.plans import reports, reports_sql
from tests.conftest import assert_same_rows

CASES = [
    (reports.device_fields_report, reports_sql.DEVICE_FIELDS_SQL),
    (reports.totals_fields_report, reports_sql.TOTALS_FIELDS_SQL),
    (reports.lenient_totals_report, reports_sql.LENIENT_TOTALS_SQL),
    (reports.visit_time_report, reports_sql.VISIT_TIME_SQL),
    (reports.visit_time_epoch_report, reports_sql.VISIT_TIME_EPOCH_SQL),
    (reports.visitor_id_check_report, reports_sql.VISITOR_ID_CHECK_SQL),
    (reports.visit_id_check_report, reports_sql.VISIT_ID_CHECK_SQL),
    (reports.visit_number_check_report, reports_sql.VISIT_NUMBER_CHECK_SQL),
    (reports.timestamp_check_report, reports_sql.TIMESTAMP_CHECK_SQL),
    (reports.transactions_check_report, reports_sql.TRANSACTIONS_CHECK_SQL),
    (reports.bounces_check_report, reports_sql.BOUNCES_CHECK_SQL),
    (reports.graded_rows, reports_sql.GRADED_ROWS_SQL),
    (reports.strictly_graded_rows, reports_sql.STRICTLY_GRADED_ROWS_SQL),
    (reports.rule_failure_counts, reports_sql.RULE_FAILURE_COUNTS_SQL),
    (reports.grade_counts_by_day, reports_sql.GRADE_COUNTS_BY_DAY_SQL),
    (reports.validated_sessions, reports_sql.VALIDATED_SESSIONS_SQL),
    (reports.clean_graded_sessions, reports_sql.CLEAN_GRADED_SESSIONS_SQL),
    (reports.session_facts_table, reports_sql.SESSION_FACTS_SQL),
    (reports.daily_kpis_table, reports_sql.DAILY_KPIS_SQL),
    (reports.visitor_summary_table, reports_sql.VISITOR_SUMMARY_SQL),
    (reports.device_performance_table, reports_sql.DEVICE_PERFORMANCE_SQL),
    (reports.distinct_counts_by_day, reports_sql.DISTINCT_COUNTS_BY_DAY_SQL),
    (reports.session_counts_by_device, reports_sql.SESSION_COUNTS_BY_DEVICE_SQL),
    (reports.totals_by_day, reports_sql.TOTALS_BY_DAY_SQL),
    (reports.bounce_rate_by_day, reports_sql.BOUNCE_RATE_BY_DAY_SQL),
    (reports.mean_pageviews_by_browser, reports_sql.MEAN_PAGEVIEWS_BY_BROWSER_SQL),
    (reports.first_seen_by_visitor, reports_sql.FIRST_SEEN_BY_VISITOR_SQL),
    (reports.gold_consistency_check, reports_sql.GOLD_CONSISTENCY_SQL),
    (reports.raw_daily_kpis, reports_sql.RAW_DAILY_KPIS_SQL),
    (reports.raw_visitor_summary, reports_sql.RAW_VISITOR_SUMMARY_SQL),
    (reports.raw_device_performance, reports_sql.RAW_DEVICE_PERFORMANCE_SQL),
    (reports.export_v2_in_raw_layout, reports_sql.EXPORT_V2_IN_RAW_LAYOUT_SQL),
    (reports.conformed_export_v2, reports_sql.CONFORMED_EXPORT_V2_SQL),
    (reports.current_sessions, reports_sql.CURRENT_SESSIONS_SQL),
    (reports.load_audit, reports_sql.LOAD_AUDIT_SQL),
    (reports.channel_daily_kpis, reports_sql.CHANNEL_DAILY_KPIS_SQL),
    (reports.landing_delay_profile, reports_sql.LANDING_DELAY_PROFILE_SQL),
    (reports.exact_copy_report, reports_sql.EXACT_COPY_REPORT_SQL),
    (reports.restated_sessions, reports_sql.RESTATED_SESSIONS_SQL),
    (reports.traffic_source_kpis, reports_sql.TRAFFIC_SOURCE_KPIS_SQL),
    (reports.geo_kpis, reports_sql.GEO_KPIS_SQL),
    (reports.visitor_retention_table, reports_sql.VISITOR_RETENTION_SQL),
    (reports.revenue_attribution, reports_sql.REVENUE_ATTRIBUTION_SQL),
    (reports.active_users_table, reports_sql.ACTIVE_USERS_SQL),
    (reports.visitor_segments_table, reports_sql.VISITOR_SEGMENTS_SQL),
    (reports.kpi_anomalies_table, reports_sql.KPI_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_matches_expected_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_matches_expected_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


ANSI_CASES = [
    (reports.graded_rows, reports_sql.GRADED_ROWS_SQL),
    (reports.raw_daily_kpis, reports_sql.RAW_DAILY_KPIS_SQL),
    (reports.raw_device_performance, reports_sql.RAW_DEVICE_PERFORMANCE_SQL),
    (reports.device_performance_table, reports_sql.DEVICE_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("job,sql", ANSI_CASES, ids=[job.__name__ for job, _ in ANSI_CASES])
def test_report_matches_expected_sql_with_ansi_off_and_another_time_zone(spark, odd_dir, job, sql):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(job(spark, odd_dir), sql, odd_dir)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
        spark.conf.unset("spark.sql.session.timeZone")
