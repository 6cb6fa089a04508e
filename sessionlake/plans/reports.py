"""Report jobs over a folder of session tables.

Each function takes a ``SparkSession`` and the folder holding
``raw_sessions``, ``graded_sessions`` and ``sessions_export_v2`` and returns a
lazy ``DataFrame``; the caller decides whether to show, collect or write it.
They fall in four groups:

* text-level views of the raw parsers and checks, one row per distinct text,
  for inspecting what a rule makes of each value;
* grading of raw sessions and its quality reports;
* the reporting tables and their single measures, over graded sessions or
  straight from raw sessions;
* conversions of the typed export and whole-table checks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.functions import checks
from sessionlake.functions.parsing import (
    DEVICE_FIELDS,
    TOTALS_FIELDS,
    parse_device,
    parse_totals,
    parse_totals_lenient,
    parse_visit_time,
    parse_visit_time_epoch,
)
from sessionlake.operators import marts, visitors
from sessionlake.operators.anomalies import kpi_anomalies
from sessionlake.operators.partitioning import input_partitions, spread_rows
from sessionlake.operators.quality import keep_grade, rule_outcomes
from sessionlake.operators.segments import visitor_segments
from sessionlake.operators.sessions import (
    conform_export_v2,
    export_v2_as_raw,
    session_column_report,
    session_facts,
    validate_sessions,
)
from sessionlake.operators.upsert import latest_by_key
from sessionlake.plans.propensity import purchase_propensity
from sessionlake.sources import tables

log = logging.getLogger("sessionlake.reports")

_GRADE_INPUT_COLUMNS = ("fullVisitorId", "visitId", "visitNumber", "visitStartTime", "totals")


def _raw_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows, dealt into as many partitions as the session asks for."""
    return spread_rows(tables.raw_sessions(spark, tables_dir), input_partitions(spark))


def _distinct(df: DataFrame, column: str, keep_null: bool = True) -> DataFrame:
    values = df.select(column)
    if not keep_null:
        values = values.where(F.col(column).isNotNull())
    return values.distinct()


# --- text-level views of the parsers and checks -----------------------------------------

def device_fields_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct device text with the browser, OS and category read from it."""
    texts = _distinct(tables.raw_sessions(spark, tables_dir), "device", keep_null=False)
    parsed = parse_device("device")
    return texts.select("device", *[parsed[name].alias(name) for name in DEVICE_FIELDS])


def totals_fields_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct totals text with its six 32-bit totals."""
    texts = _distinct(tables.raw_sessions(spark, tables_dir), "totals", keep_null=False)
    parsed = parse_totals("totals")
    return texts.select("totals", *[parsed[name].alias(name) for name in TOTALS_FIELDS])


def lenient_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct totals text with its six totals read leniently as 64-bit integers."""
    texts = _distinct(tables.raw_sessions(spark, tables_dir), "totals", keep_null=False)
    parsed = parse_totals_lenient("totals")
    return texts.select("totals", *[parsed[name].alias(name) for name in TOTALS_FIELDS])


def visit_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct start text with the timestamp read from it (yyyyMMdd only)."""
    texts = _distinct(tables.raw_sessions(spark, tables_dir), "visitStartTime")
    return texts.select("visitStartTime", parse_visit_time("visitStartTime").alias("visitStartTime_ts"))


def visit_time_epoch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct start text with the timestamp read from it, epoch seconds accepted."""
    texts = _distinct(tables.raw_sessions(spark, tables_dir), "visitStartTime")
    return texts.select("visitStartTime", parse_visit_time_epoch("visitStartTime").alias("visitStartTime_ts"))


def visitor_id_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct visitor id with its presence-and-length flag."""
    texts = _distinct(tables.raw_sessions(spark, tables_dir), "fullVisitorId")
    return texts.select("fullVisitorId", checks.visitor_id_present().alias("is_valid_fullVisitorId"))


def visit_id_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct visit id with its positive-number flag."""
    texts = _distinct(tables.raw_sessions(spark, tables_dir), "visitId")
    return texts.select("visitId", checks.visit_id_positive().alias("is_valid_visitId"))


def visit_number_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct visit number with its at-least-one flag."""
    texts = _distinct(tables.raw_sessions(spark, tables_dir), "visitNumber")
    return texts.select("visitNumber", checks.visit_number_positive().alias("is_valid_visitNumber"))


def timestamp_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct start text with whether it parses as a yyyyMMdd date."""
    texts = _distinct(tables.raw_sessions(spark, tables_dir), "visitStartTime")
    parsed = texts.withColumn("visitStartTime_ts", parse_visit_time("visitStartTime"))
    return parsed.select("visitStartTime", checks.start_parsed().alias("is_valid_timestamp"))


def transactions_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct totals text with whether its purchases carry revenue."""
    texts = _distinct(tables.raw_sessions(spark, tables_dir), "totals")
    parsed = texts.withColumn("totals_parsed", parse_totals("totals"))
    return parsed.select("totals", checks.purchase_has_revenue().alias("is_valid_transactions"))


def bounces_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct totals text with whether a bounce has exactly one pageview."""
    texts = _distinct(tables.raw_sessions(spark, tables_dir), "totals")
    parsed = texts.withColumn("totals_parsed", parse_totals("totals"))
    return parsed.select("totals", checks.bounce_has_one_pageview().alias("is_valid_bounces"))


# --- grading of raw sessions ------------------------------------------------------------

def validated_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw session with parsed fields, six flags and its grade."""
    return validate_sessions(_raw_sessions(spark, tables_dir))


def graded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw session's key columns with its grade; an unknown flag passes."""
    return validated_sessions(spark, tables_dir).select(*_GRADE_INPUT_COLUMNS, "row_quality")


def strictly_graded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw session's key columns with a grade in which an unknown flag fails."""
    graded = validate_sessions(_raw_sessions(spark, tables_dir), null_fails=True)
    return graded.select(*_GRADE_INPUT_COLUMNS, "row_quality")


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session rule: raw rows that pass, fail or cannot be evaluated."""
    return rule_outcomes(validated_sessions(spark, tables_dir), checks.SESSION_FLAGS)


def grade_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per UTC start day and grade."""
    return marts.grade_counts_by_day(validated_sessions(spark, tables_dir))


# --- reporting tables over graded sessions ----------------------------------------------

def clean_graded_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded sessions whose grade is exactly CLEAN."""
    return keep_grade(tables.graded_sessions(spark, tables_dir))


def session_facts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-column fact table of every graded session."""
    return session_facts(tables.graded_sessions(spark, tables_dir))


def daily_kpis_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs of CLEAN graded sessions."""
    return marts.daily_kpis(tables.graded_sessions(spark, tables_dir))


def visitor_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-visitor summary of CLEAN graded sessions."""
    return marts.visitor_summary(tables.graded_sessions(spark, tables_dir))


def device_performance_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device category and browser performance of CLEAN graded sessions."""
    return marts.device_performance(tables.graded_sessions(spark, tables_dir))


def approx_daily_users_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per day of CLEAN graded sessions."""
    return marts.approx_daily_users(tables.graded_sessions(spark, tables_dir))


def approx_device_users_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per device category and browser of CLEAN graded sessions."""
    return marts.approx_device_users(tables.graded_sessions(spark, tables_dir))


def distinct_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visit ids and visitors per day of CLEAN graded sessions."""
    return marts.distinct_counts_by_day(tables.graded_sessions(spark, tables_dir))


def session_counts_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and rows per device category of CLEAN graded sessions."""
    return marts.session_counts_by_device(tables.graded_sessions(spark, tables_dir))


def totals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of every totals field per day of CLEAN graded sessions."""
    return marts.totals_by_day(tables.graded_sessions(spark, tables_dir))


def bounce_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bounce rate of CLEAN graded sessions with numerator and divisor."""
    return marts.bounce_rate_by_day(tables.graded_sessions(spark, tables_dir))


def mean_pageviews_by_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pageviews per browser of CLEAN graded sessions."""
    return marts.mean_pageviews_by_browser(tables.graded_sessions(spark, tables_dir))


def first_seen_by_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day seen per visitor of CLEAN graded sessions."""
    return marts.first_seen_by_visitor(tables.graded_sessions(spark, tables_dir))


def gold_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and revenue totals of the three aggregate tables, side by side."""
    graded = tables.graded_sessions(spark, tables_dir)
    return marts.gold_consistency(marts.daily_kpis(graded), marts.visitor_summary(graded),
                                  marts.device_performance(graded))


# --- reporting tables straight from raw sessions ----------------------------------------

def raw_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs of raw sessions graded CLEAN on the fly."""
    return marts.daily_kpis(validated_sessions(spark, tables_dir))


def raw_visitor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor summary of raw sessions graded CLEAN on the fly."""
    return marts.visitor_summary(validated_sessions(spark, tables_dir))


def raw_device_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device performance of raw sessions graded CLEAN on the fly."""
    return marts.device_performance(validated_sessions(spark, tables_dir))


def channel_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs per marketing channel of raw sessions graded CLEAN on the fly."""
    return marts.channel_daily_kpis(validated_sessions(spark, tables_dir))


def traffic_source_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sessions, transactions and revenue per traffic source and medium of raw sessions graded CLEAN on the fly."""
    return marts.traffic_source_kpis(validated_sessions(spark, tables_dir))


def geo_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sessions and revenue per continent and country of raw sessions graded CLEAN on the fly."""
    return marts.geo_kpis(validated_sessions(spark, tables_dir))


def visitor_retention_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen in a week, how many come back in each later week, over CLEAN graded sessions."""
    return visitors.visitor_retention(tables.graded_sessions(spark, tables_dir))


def active_users_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors of each day and of the 7 and 28 days that end with it, over CLEAN graded sessions."""
    return visitors.active_users(tables.graded_sessions(spark, tables_dir))


def visitor_segments_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers scored by how recently, how often and for how much they bought, over the latest record of each session."""
    return visitor_segments(validate_sessions(current_sessions(spark, tables_dir)))


def kpi_anomalies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a channel departs strongly from its previous four weeks, over raw sessions graded CLEAN on the fly."""
    return kpi_anomalies(validated_sessions(spark, tables_dir))


def purchase_propensity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known visitor's chance of a purchase in the last 30 days as predicted before them, over CLEAN graded sessions."""
    return purchase_propensity(tables.graded_sessions(spark, tables_dir))


def revenue_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per day, credited to the visitor's last source that was not direct, over the latest record of each session."""
    return visitors.attribute_purchases(validate_sessions(current_sessions(spark, tables_dir)))


def landing_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per grade and landing delay in whole days."""
    return marts.landing_delay_profile(validated_sessions(spark, tables_dir))


def exact_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and exact copies per landed source file."""
    return marts.exact_copy_report(_raw_sessions(spark, tables_dir))


def restated_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions landed again in a restated file, with the change in their totals."""
    return marts.restated_sessions(_raw_sessions(spark, tables_dir))


# --- the typed export, current sessions and whole-table checks --------------------------

def export_v2_in_raw_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed export re-encoded in the thirteen raw text columns."""
    return export_v2_as_raw(tables.sessions_export_v2(spark, tables_dir))


def conformed_export_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed export in the flat silver shape, graded by the session rules."""
    return conform_export_v2(tables.sessions_export_v2(spark, tables_dir))


def current_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (visitor, visit id): its latest landed record; rows missing a key are left out."""
    return latest_by_key(_raw_sessions(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and top-level columns of each session table, also written to the job log.

    The counts of all three tables come from one job; the result holds one
    row per table, so bringing it to the driver for the log is bounded.
    """
    parts = []
    for name in (tables.RAW_SESSIONS, tables.GRADED_SESSIONS, tables.SESSIONS_EXPORT_V2):
        df = tables.load(spark, tables_dir, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows"), F.lit(len(df.columns)).alias("columns")))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    rows = counts.collect()
    for row in rows:
        log.info("%s loaded with %d rows and %d columns", row.table_name, row.rows, row.columns)
    return spark.createDataFrame(rows, counts.schema)


def raw_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the raw and export tables: whether each session column exists and is text."""
    rows = []
    for name in (tables.RAW_SESSIONS, tables.SESSIONS_EXPORT_V2):
        schema = tables.load(spark, tables_dir, name).schema
        rows += [(name, column, present, is_text) for column, present, is_text in session_column_report(schema)]
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("is_text", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)
