"""Session-specific transforms: parse, validate, flatten and conform.

Each function maps a ``DataFrame`` to a ``DataFrame`` and composes with
``df.transform``. Nothing here triggers a Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.functions.checks import CLEAN, FAIL, SESSION_FLAGS, SESSION_RULES, WARN, Rule
from sessionlake.functions.parsing import (
    parse_device,
    parse_totals,
    parse_visit_time,
    utc_midnight_of_epoch,
)
from sessionlake.operators.quality import add_flags, grade

# Columns the silver stage needs, each as text.
REQUIRED_SESSION_COLUMNS = ("fullVisitorId", "visitId", "visitNumber", "visitStartTime", "device", "totals")

# Columns of the landed raw layout, in order.
RAW_COLUMNS = (
    "fullVisitorId", "visitId", "visitNumber", "visitStartTime", "device", "totals", "date",
    "channelGrouping", "socialEngagementType", "geoNetwork", "trafficSource", "source_file", "landed_at",
)

# Columns added by validation, in order.
VALIDATION_COLUMNS = ("device_parsed", "totals_parsed", "visitStartTime_ts") + SESSION_FLAGS + ("row_quality",)

# Columns of a graded session as the reporting tables read it.
GRADED_COLUMNS = (
    "fullVisitorId", "visitId", "visitNumber", "visitStartTime_ts", "device_parsed", "totals_parsed", "row_quality",
)


class SessionSchemaError(ValueError):
    """Raised when an input lacks the session columns validation needs."""


def session_column_report(schema: T.StructType, required: Sequence[str] = REQUIRED_SESSION_COLUMNS) -> list[tuple]:
    """For each required column: ``(name, present, is_text)`` from a schema."""
    fields = {field.name: field.dataType for field in schema.fields}
    return [(name, name in fields, isinstance(fields.get(name), T.StringType)) for name in required]


def require_session_columns(df: DataFrame, source: str = "input") -> DataFrame:
    """Refuse, before any grading, an input whose session columns are missing or not text."""
    problems = [
        f"{name} is {'not text' if present else 'missing'}"
        for name, present, is_text in session_column_report(df.schema)
        if not is_text
    ]
    if problems:
        raise SessionSchemaError(f"{source} cannot be graded: " + ", ".join(problems))
    return df


def parse_sessions(df: DataFrame,
                   totals_parser: Callable[[Column], Column] = parse_totals,
                   start_parser: Callable[[Column], Column] = parse_visit_time) -> DataFrame:
    """Add ``device_parsed``, ``totals_parsed`` and ``visitStartTime_ts``.

    The totals and the start, which every rule and report reads, come out of
    a one-row generator (``inline`` of a one-element array). That makes them
    real columns to the optimizer: each text is parsed exactly once, and a
    later filter on the grade is not copied below the parse. Without it, a
    filter on ``row_quality`` is rewritten into several per-field JSON parses
    and can be pushed under a repartition into the scan's tasks. The
    generator always yields exactly one row per input row.
    """
    parsed = F.struct(totals_parser(F.col("totals")).alias("totals_parsed"),
                      start_parser(F.col("visitStartTime")).alias("visitStartTime_ts"))
    with_parsed = df.select("*", F.inline(F.array(parsed)))
    return with_parsed.select(*df.columns, parse_device(F.col("device")).alias("device_parsed"),
                              "totals_parsed", "visitStartTime_ts")


def validate_sessions(df: DataFrame, rules: Sequence[Rule] = SESSION_RULES, null_fails: bool = False,
                      totals_parser: Callable[[Column], Column] = parse_totals,
                      start_parser: Callable[[Column], Column] = parse_visit_time) -> DataFrame:
    """Parse, flag and grade every session, keeping every input row and column.

    Adds the parsed device, totals and start, one flag per rule and
    ``row_quality``: ``FAIL`` when a FAIL rule is false, else ``WARN`` when a
    WARN rule is false, else ``CLEAN``. A NULL flag passes unless
    ``null_fails`` is set.
    """
    parsed = parse_sessions(df, totals_parser, start_parser)
    flagged = add_flags(parsed, rules)
    return flagged.withColumn("row_quality", grade(rules, null_fails))


def session_facts(silver: DataFrame) -> DataFrame:
    """Flatten graded sessions into the twelve-column fact table; no quality filter."""
    device = F.col("device_parsed")
    totals = F.col("totals_parsed")
    return silver.select(
        F.col("fullVisitorId"),
        F.col("visitId"),
        F.col("visitStartTime_ts"),
        F.col("visitNumber"),
        device["deviceCategory"].alias("deviceCategory"),
        device["browser"].alias("browser"),
        device["operatingSystem"].alias("operatingSystem"),
        totals["pageviews"].alias("pageviews"),
        totals["bounces"].alias("bounces"),
        totals["transactions"].alias("transactions"),
        totals["transactionRevenue"].alias("transactionRevenue"),
        F.col("row_quality"),
    )


def export_v2_as_raw(export: DataFrame) -> DataFrame:
    """Re-encode the typed export in the raw text layout, so both feeds share one bronze table.

    Ids become decimal text, the start becomes its UTC ``yyyyMMdd`` day, and
    device and totals become compact JSON with NULL fields left out.
    """
    start_day = F.date_from_unix_date(F.floor(F.col("visitStartTime") / F.lit(86400)).try_cast("int"))
    device = F.col("device")
    totals = F.col("totals")
    device_json = F.to_json(F.struct(
        device["browser"].alias("browser"),
        device["operatingSystem"].alias("operatingSystem"),
        device["isMobile"].alias("isMobile"),
        device["deviceCategory"].alias("deviceCategory"),
    ))
    totals_json = F.to_json(F.struct(*[totals[name].alias(name) for name in (
        "visits", "hits", "pageviews", "bounces", "transactions", "transactionRevenue")]))
    return export.select(
        F.col("fullVisitorId"),
        F.col("visitId").cast("string").alias("visitId"),
        F.col("visitNumber").cast("string").alias("visitNumber"),
        F.date_format(start_day, "yyyyMMdd").alias("visitStartTime"),
        F.when(device.isNotNull(), device_json).alias("device"),
        F.when(totals.isNotNull(), totals_json).alias("totals"),
        F.col("date"),
        F.col("channelGrouping"),
        F.lit(None).cast("string").alias("socialEngagementType"),
        F.lit(None).cast("string").alias("geoNetwork"),
        F.lit(None).cast("string").alias("trafficSource"),
        F.lit("sessions_export_v2").alias("source_file"),
        F.col("landed_at"),
    )


def conform_export_v2(export: DataFrame) -> DataFrame:
    """Bring the typed export into the flat silver shape and grade it by the session rules.

    Starts are epoch seconds and revenue is 64-bit, so nothing is lost to
    parsing; a visit number beyond 32 bits fails. Comparisons with NULL never
    fail a row.
    """
    visitor = F.col("fullVisitorId")
    visit_id = F.col("visitId")
    visit_number = F.col("visitNumber")
    start = utc_midnight_of_epoch(F.col("visitStartTime"))
    device = F.col("device")
    totals = F.col("totals")

    def is_true(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    fails = (visitor.isNull() | is_true(F.length(visitor) <= 5) | is_true(visit_id <= 0)
             | is_true(visit_number < 1) | is_true(visit_number > 2147483647) | start.isNull())
    warns = (is_true((totals["transactions"] > 0) & (totals["transactionRevenue"] <= 0))
             | is_true((totals["bounces"] == 1) & (totals["pageviews"] != 1)))
    quality = F.when(fails, F.lit(FAIL)).when(warns, F.lit(WARN)).otherwise(F.lit(CLEAN))
    return export.select(
        visitor.alias("fullVisitorId"),
        visit_id.cast("string").alias("visitId"),
        visit_number.cast("string").alias("visitNumber"),
        start.alias("visitStartTime_ts"),
        device["browser"].alias("browser"),
        device["operatingSystem"].alias("operatingSystem"),
        device["deviceCategory"].alias("deviceCategory"),
        totals["pageviews"].alias("pageviews"),
        totals["bounces"].alias("bounces"),
        totals["transactions"].alias("transactions"),
        totals["transactionRevenue"].alias("transactionRevenue"),
        quality.alias("row_quality"),
    )
