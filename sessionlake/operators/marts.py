"""The reporting (gold) tables and the single measures they are made of.

Every table here reads graded sessions (the seven columns of
:data:`sessionlake.operators.sessions.GRADED_COLUMNS`, or a full validated
frame), trusts ``row_quality`` as given and, except for the fact table, keeps
only ``CLEAN`` rows. Groupings are plain ``groupBy`` aggregates, so Spark
combines map-side before shuffling and a visitor or day holding a large share
of the rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.checks import CLEAN
from sessionlake.functions.measures import (
    approx_distinct_count,
    bounce_rate,
    bounced_rows,
    distinct_count,
    first_seen,
    mean_rounded,
    sessions_with_visit_id,
    total_of,
)
from sessionlake.functions.parsing import TOTALS_FIELDS, parse_text_fields, parse_totals_lenient, utc_date
from sessionlake.operators.quality import keep_grade
from sessionlake.sources.io import TEXT_TIMESTAMP_FORMAT


def clean_sessions(silver: DataFrame) -> DataFrame:
    """Rows graded exactly ``CLEAN``; WARN and FAIL are both dropped."""
    return keep_grade(silver, CLEAN)


def _clean_by_day(silver: DataFrame) -> DataFrame:
    return clean_sessions(silver).withColumn("date", utc_date(F.col("visitStartTime_ts")))


def _device_keys():
    return (F.col("device_parsed.deviceCategory").alias("device_category"),
            F.col("device_parsed.browser").alias("browser"))


def daily_kpis(silver: DataFrame) -> DataFrame:
    """Per UTC start day: distinct visit ids and visitors, pageviews, bounce rate, transactions, revenue."""
    return _clean_by_day(silver).groupBy("date").agg(
        distinct_count("visitId").alias("total_sessions"),
        distinct_count("fullVisitorId").alias("total_users"),
        total_of("pageviews").alias("total_pageviews"),
        bounce_rate().alias("bounce_rate"),
        total_of("transactions").alias("transactions"),
        total_of("transactionRevenue").alias("revenue"),
    )


def visitor_summary(silver: DataFrame) -> DataFrame:
    """Per visitor: first day seen, sessions with a visit id, transactions and revenue."""
    return clean_sessions(silver).groupBy("fullVisitorId").agg(
        first_seen().alias("first_seen_date"),
        sessions_with_visit_id().alias("totals_visits"),
        total_of("transactions").alias("total_transactions"),
        total_of("transactionRevenue").alias("total_revenue"),
    )


def device_performance(silver: DataFrame) -> DataFrame:
    """Per device category and browser: sessions, users, mean pageviews, bounce rate, transactions, revenue."""
    return clean_sessions(silver).groupBy(*_device_keys()).agg(
        sessions_with_visit_id().alias("total_sessions"),
        distinct_count("fullVisitorId").alias("total_users"),
        mean_rounded("totals_parsed.pageviews", 2).alias("avg_pageviews"),
        bounce_rate().alias("bounce_rate"),
        total_of("transactions").alias("transactions"),
        total_of("transactionRevenue").alias("revenue"),
    )


def approx_daily_users(silver: DataFrame) -> DataFrame:
    """Per UTC start day: estimated distinct visitors next to exact sessions with a visit id."""
    return _clean_by_day(silver).groupBy("date").agg(
        approx_distinct_count("fullVisitorId").alias("approx_users"),
        sessions_with_visit_id().alias("exact_sessions"),
    )


def approx_device_users(silver: DataFrame) -> DataFrame:
    """Per device category and browser: estimated distinct visitors."""
    return clean_sessions(silver).groupBy(*_device_keys()).agg(
        approx_distinct_count("fullVisitorId").alias("approx_users"),
    )


def distinct_counts_by_day(silver: DataFrame) -> DataFrame:
    """Per UTC start day: exact distinct visit ids and visitors in one aggregate."""
    return _clean_by_day(silver).groupBy("date").agg(
        distinct_count("visitId").alias("distinct_visit_ids"),
        distinct_count("fullVisitorId").alias("distinct_visitors"),
    )


def session_counts_by_device(silver: DataFrame) -> DataFrame:
    """Per device category: sessions (non-NULL visit ids) next to all rows."""
    return clean_sessions(silver).groupBy(F.col("device_parsed.deviceCategory").alias("device_category")).agg(
        sessions_with_visit_id().alias("sessions"),
        F.count(F.lit(1)).alias("rows"),
    )


def totals_by_day(silver: DataFrame) -> DataFrame:
    """Per UTC start day: the 64-bit sum of every parsed totals field, NULL when a day has none."""
    return _clean_by_day(silver).groupBy("date").agg(*[total_of(name).alias(name) for name in TOTALS_FIELDS])


def bounce_rate_by_day(silver: DataFrame) -> DataFrame:
    """Per UTC start day: the bounce rate with its numerator and divisor."""
    return _clean_by_day(silver).groupBy("date").agg(
        bounced_rows().alias("bounced"),
        sessions_with_visit_id().alias("with_visit_id"),
        bounce_rate().alias("bounce_rate"),
    )


def mean_pageviews_by_browser(silver: DataFrame) -> DataFrame:
    """Per exact browser text: mean pageviews rounded half-up to two places."""
    return clean_sessions(silver).groupBy(F.col("device_parsed.browser").alias("browser")).agg(
        mean_rounded("totals_parsed.pageviews", 2).alias("avg_pageviews"),
    )


def first_seen_by_visitor(silver: DataFrame) -> DataFrame:
    """Per visitor: the UTC day of the earliest start."""
    return clean_sessions(silver).groupBy("fullVisitorId").agg(first_seen().alias("first_seen_date"))


def grade_counts_by_day(graded: DataFrame) -> DataFrame:
    """Rows per UTC start day and grade, to watch quality over time."""
    return graded.groupBy(utc_date(F.col("visitStartTime_ts")).alias("date"), F.col("row_quality")).agg(
        F.count(F.lit(1)).alias("rows"))


def channel_daily_kpis(silver: DataFrame) -> DataFrame:
    """Per UTC start day and marketing channel: distinct visit ids and visitors, transactions, revenue."""
    return _clean_by_day(silver).groupBy("date", F.col("channelGrouping").alias("channel")).agg(
        distinct_count("visitId").alias("total_sessions"),
        distinct_count("fullVisitorId").alias("total_users"),
        total_of("transactions").alias("transactions"),
        total_of("transactionRevenue").alias("revenue"),
    )


def traffic_source_kpis(validated: DataFrame) -> DataFrame:
    """Per UTC start day, traffic source and medium: distinct visit ids, transactions and revenue of ``CLEAN`` sessions."""
    traffic = parse_text_fields("trafficSource", ("source", "medium"))
    return _clean_by_day(validated).select("*", F.inline(F.array(traffic))).groupBy("date", "source", "medium").agg(
        distinct_count("visitId").alias("total_sessions"),
        total_of("transactions").alias("transactions"),
        total_of("transactionRevenue").alias("revenue"),
    )


def geo_kpis(validated: DataFrame) -> DataFrame:
    """Per UTC start day, continent and country: distinct visit ids and revenue of ``CLEAN`` sessions."""
    place = parse_text_fields("geoNetwork", ("continent", "country"))
    return _clean_by_day(validated).select("*", F.inline(F.array(place))).groupBy("date", "continent", "country").agg(
        distinct_count("visitId").alias("total_sessions"),
        total_of("transactionRevenue").alias("revenue"),
    )


def landing_delay_profile(validated: DataFrame) -> DataFrame:
    """Rows per grade and whole days between the UTC start day and the UTC landing day.

    Shows how late sessions arrive, to size how long a stream must accept
    late rows; rows without a parsed start have a NULL delay.
    """
    delay = F.datediff(utc_date(F.col("landed_at")), utc_date(F.col("visitStartTime_ts")))
    return validated.groupBy(delay.alias("delay_days"), F.col("row_quality")).agg(F.count(F.lit(1)).alias("rows"))


def exact_copy_report(raw: DataFrame) -> DataFrame:
    """Per source file: rows, and rows that repeat an identical row (every column equal).

    Identical rows share their source file, so each group of copies is
    counted in its own file; the grouping combines map-side, so one group
    holding a large share of the rows costs one row per task. Rows are compared
    by their SHA-256 digest, which is a small part of a row to move.
    """
    whole_row = F.to_json(F.struct(*[F.col(name) for name in raw.columns]), {"timestampFormat": TEXT_TIMESTAMP_FORMAT})
    rows = raw.select("source_file", F.unhex(F.sha2(whole_row.cast("binary"), 256)).alias("digest"))
    copies = rows.groupBy("source_file", "digest").agg(F.count(F.lit(1)).alias("occurrences"))
    return copies.groupBy("source_file").agg(
        F.sum("occurrences").alias("rows"),
        F.sum(F.col("occurrences") - 1).alias("copies"),
    )


def restated_sessions(raw: DataFrame) -> DataFrame:
    """Sessions landed again in a restated file: first and latest landing and how the totals changed.

    Totals are read as 64-bit lenient totals, and only those of the two landings compared.
    A session is a (visitor, visit id) key present in some file named
    ``sessions_restated_*``; its first and latest landings are the records
    with the smallest and greatest (landed_at, source_file, totals). A
    change is NULL when either side is unknown.
    """
    keyed = raw.where(F.col("fullVisitorId").isNotNull() & F.col("visitId").isNotNull())
    order = [F.col("landed_at"), F.col("source_file"), F.col("totals")]
    per_key = keyed.groupBy("fullVisitorId", "visitId").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_if(F.col("source_file").startswith("sessions_restated_")).alias("restated"),
        F.min(F.struct(*order)).alias("first"),
        F.max(F.struct(*order)).alias("latest"),
    ).where((F.col("restated") > 0) & (F.col("landings") > 1))
    changes = [
        (F.col(f"latest_totals.{field}") - F.col(f"first_totals.{field}")).alias(f"{field}_change")
        for field in ("hits", "pageviews", "transactions", "transactionRevenue")
    ]
    totals = F.struct(*[parse_totals_lenient(F.col(f"{side}.totals")).alias(f"{side}_totals") for side in ("first", "latest")])
    return per_key.select("*", F.inline(F.array(totals))).select(
        "fullVisitorId", "visitId", "landings",
        F.col("first.landed_at").alias("first_landed_at"),
        F.col("latest.landed_at").alias("latest_landed_at"),
        F.col("latest.source_file").alias("latest_source_file"),
        *changes,
    )


def merge_visitor_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge partial visitor summaries into one, as if built from all their rows at once.

    Minimum of first days, sums of counts; sums stay NULL when every part is NULL.
    """
    combined = summaries[0]
    for part in summaries[1:]:
        combined = combined.unionByName(part)
    return combined.groupBy("fullVisitorId").agg(
        F.min("first_seen_date").alias("first_seen_date"),
        F.sum("totals_visits").alias("totals_visits"),
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def gold_consistency(daily: DataFrame, visitors: DataFrame, devices: DataFrame) -> DataFrame:
    """Compare transaction and revenue totals across the three aggregate tables.

    Output: ``measure, from_daily, from_visitors, from_devices, consistent``.
    Each table is reduced to one row before the comparison; no join is needed.
    """
    def sums(df: DataFrame, source: str, transactions: str, revenue: str) -> DataFrame:
        return df.agg(F.sum(transactions).alias("transactions"), F.sum(revenue).alias("revenue")).select(
            F.inline(F.array(
                F.struct(F.lit("transactions").alias("measure"), F.lit(source).alias("source"),
                         F.col("transactions").alias("value")),
                F.struct(F.lit("revenue").alias("measure"), F.lit(source).alias("source"),
                         F.col("revenue").alias("value")),
            )))

    parts = sums(daily, "daily", "transactions", "revenue").unionByName(
        sums(visitors, "visitors", "total_transactions", "total_revenue")).unionByName(
        sums(devices, "devices", "transactions", "revenue"))
    wide = parts.groupBy("measure").agg(*[
        F.max(F.when(F.col("source") == source, F.col("value"))).alias(f"from_{source}")
        for source in ("daily", "visitors", "devices")
    ])
    return wide.withColumn(
        "consistent",
        F.col("from_daily").eqNullSafe(F.col("from_visitors")) & F.col("from_visitors").eqNullSafe(
            F.col("from_devices")),
    )
