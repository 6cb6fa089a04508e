"""Named aggregate expressions shared by the reporting tables.

All are built-in aggregates, so Spark plans them with a partial aggregation
before the shuffle: a hot visitor or day is reduced to one row per task before
any data moves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlake.functions.parsing import utc_date

# Base-2 logarithm of the registers in a sketch of distinct values. Small groups are
# counted exactly; for large ones the relative standard deviation is below 1%.
SKETCH_REGISTERS_LOG2 = 14


def distinct_count(column: str) -> Column:
    """Exact number of distinct non-NULL values, compared as exact text."""
    return F.count_distinct(F.col(column))


def approx_distinct_count(column: str, registers_log2: int = SKETCH_REGISTERS_LOG2) -> Column:
    """HyperLogLog estimate of the number of distinct non-NULL values."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), registers_log2)), F.lit(0))


def sessions_with_visit_id() -> Column:
    """Rows whose visit id is not NULL (not distinct)."""
    return F.count(F.col("visitId"))


def bounced_rows() -> Column:
    """Rows whose parsed bounces equal 1, whatever their visit id."""
    return F.count_if(F.col("totals_parsed.bounces") == 1)


def bounce_rate() -> Column:
    """Bounced rows over rows with a visit id, half-up to 4 places; NULL for 0."""
    return F.round(F.try_divide(bounced_rows(), sessions_with_visit_id()), 4)


def total_of(field: str) -> Column:
    """64-bit sum of one ``totals_parsed`` field; NULL when every value is NULL."""
    return F.sum(F.col(f"totals_parsed.{field}").cast("long"))


def mean_rounded(column: str, places: int = 2) -> Column:
    """Mean of the non-NULL values, half-up to ``places`` decimals."""
    return F.round(F.avg(F.col(column)), places)


def first_seen(ts_column: str = "visitStartTime_ts") -> Column:
    """UTC day of the earliest timestamp; NULL when all are NULL."""
    return utc_date(F.min(F.col(ts_column)))
