"""Questions that need a visitor's sessions together: who comes back, and which source earned a purchase.

No step puts all sessions of one visitor into one task. A visitor is first reduced to something that only the
calendar bounds (the weeks or the hours in which they came), so a crawler with a third of all rows is no hot spot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.functions.parsing import parse_text_fields, read_integer_text, utc_date
from sessionlake.operators.marts import clean_sessions

DIRECT = "(direct)"


def monday_of(day: Column) -> Column:
    """The Monday of the week that holds a date."""
    return F.date_sub(day, F.weekday(day))


def visitor_retention(silver: DataFrame) -> DataFrame:
    """Of the visitors first seen in a week, how many have a session in that week and in each later one.

    Weeks run from Monday to Sunday in UTC and only ``CLEAN`` sessions with a visitor and a start count. Weeks in which
    nobody of a cohort came back have no row. Returns ``cohort_week`` (its Monday), ``weeks_since``, ``visitors``,
    ``cohort_size`` and ``retention``, the one divided by the other.
    """
    seen = clean_sessions(silver).where(F.col("fullVisitorId").isNotNull() & F.col("visitStartTime_ts").isNotNull()) \
        .select("fullVisitorId", monday_of(utc_date("visitStartTime_ts")).alias("week"))
    # A visitor's weeks are at most those of the calendar; the first one is the cohort.
    weeks = seen.groupBy("fullVisitorId").agg(F.collect_set("week").alias("weeks"))
    visits = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counted = visits.groupBy("cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")) \
        .agg(F.count("*").alias("visitors"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))


def active_users(silver: DataFrame, periods: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """For each day, the exact number of distinct visitors active in the periods of so many days that end with it.

    Only ``CLEAN`` sessions with a visitor and a start count. Returns ``date`` and a column such as ``users_7d`` for each
    period. Days without a session of their own have a row as long as the longest period holds one; none follows the last
    active day.

    A visitor counts from an active day until the period has passed or their next active day, which counts them on. So
    each active day adds one visitor and takes one away later, whatever the length of the period, and only these changes,
    one row per day, are summed along the calendar.
    """
    seen = clean_sessions(silver).where(F.col("fullVisitorId").isNotNull() & F.col("visitStartTime_ts").isNotNull()) \
        .select("fullVisitorId", utc_date("visitStartTime_ts").alias("date"))
    # A visitor's active days are at most those of the calendar.
    visitors = seen.groupBy("fullVisitorId").agg(F.sort_array(F.collect_set("date")).alias("days"))
    active = visitors.select(F.inline(F.arrays_zip(F.col("days").alias("date"), F.slice("days", F.lit(2), F.size("days")).alias("next"))))

    def change(day: Column, by: int, changed: Sequence[int]) -> Column:
        return F.struct(day.alias("date"), F.lit(by > 0).alias("active"),
                        *[F.lit(by if days in changed else 0).alias(f"users_{days}d") for days in periods])

    ends = [change(F.least("next", F.date_add("date", days)), -1, [days]) for days in periods]
    names = [f"users_{days}d" for days in periods]
    changes = active.select(F.inline(F.array(change(F.col("date"), 1, periods), *ends))) \
        .groupBy("date").agg(F.max("active").alias("active"), *[F.sum(name).alias(name) for name in names])
    calendar = Window.orderBy("date")
    levels = changes.select(
        "date", *[F.sum(name).over(calendar).alias(name) for name in names], F.lead("date").over(calendar).alias("until"),
        F.max(F.when(F.col("active"), F.col("date"))).over(Window.partitionBy()).alias("latest"))
    # Between two changes the numbers stay as they are.
    held = levels.where((F.col("date") <= F.col("latest")) & (F.col(f"users_{max(periods)}d") > 0))
    return held.select(F.explode(F.sequence("date", F.least(F.date_sub("until", 1), "latest"))).alias("date"), *names)


def attribute_purchases(validated: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Purchases and revenue per day, credited to the visitor's last traffic source that was not direct.

    ``validated`` holds each session once, as :func:`~sessionlake.operators.sessions.validate_sessions` returns them; only
    ``CLEAN`` ones count. A session is direct when its source is ``(direct)`` or unknown. A purchase goes to its own
    source and medium or, if it is direct, to those of the visitor's latest earlier session that is not, however old;
    without one it keeps its own. Sessions are ordered by start day, visit id as a number (unknown first) and visit id
    text. Crediting moves purchases between sources of a day, never between days.

    Visit ids are start times in seconds, so each visitor's sessions fall into blocks of ``block_seconds`` that keep
    their order. The last source is looked up within a block first. Only what a block bought by each source and its last
    source are compared across a visitor's whole history. All of that comes from one pass over the sessions, so they are
    parsed and moved once.
    """
    traffic = parse_text_fields("trafficSource", ("source", "medium"))
    sessions = clean_sessions(validated).select(
        "fullVisitorId", utc_date("visitStartTime_ts").alias("date"), read_integer_text("visitId").alias("number"), "visitId",
        F.inline(F.array(F.struct(traffic.alias("traffic")))), "totals_parsed.transactions", "totals_parsed.transactionRevenue")
    sessions = sessions.withColumn("block", F.floor(F.col("number") / block_seconds))
    indirect = F.when(F.col("traffic.source") != DIRECT, F.col("traffic"))
    is_purchase = F.coalesce(F.col("transactions") > 0, F.lit(False))

    keys = ["fullVisitorId", "date", "block"]
    block = Window.partitionBy(*keys).orderBy("number", "visitId")
    known = F.last(indirect, ignorenulls=True).over(block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    looked_up = sessions.select("*", known.alias("known"), F.lead(F.lit(True), 1, False).over(block).alias("continues"))

    # What each block bought by source, whether that still looks for an earlier source, and the source that the block ends with.
    ends = ~F.col("continues") & F.col("known").isNotNull()
    bought = looked_up.where(is_purchase | ends).groupBy(
        *keys, F.col("known").isNull().alias("asks"), F.coalesce("known", "traffic").alias("credit")).agg(
        F.bool_or(ends).alias("ends"), F.count_if(is_purchase).alias("purchases"),
        *[F.sum(F.when(is_purchase, F.col(name))).alias(name) for name in ("transactions", "transactionRevenue")])
    # Purchases that look for a source come before the one their own block ends with.
    history = Window.partitionBy("fullVisitorId").orderBy("date", "block", F.desc("asks"))
    earlier = F.last(F.when(F.col("ends"), F.col("credit")), ignorenulls=True).over(history)
    credited = bought.withColumn("earlier", earlier).where("purchases > 0").withColumn(
        "credit", F.when(F.col("asks"), F.coalesce("earlier", "credit")).otherwise(F.col("credit")))
    return credited.groupBy("date", F.col("credit.source").alias("source"), F.col("credit.medium").alias("medium")).agg(
        F.sum("purchases").alias("purchases"), F.sum("transactions").alias("transactions"), F.sum("transactionRevenue").alias("revenue"))
