"""The six session quality rules, declared as data.

A rule names the boolean flag column it adds, the grade a row gets when the
flag is false, and the expression computing the flag from a parsed session
(the columns added by :func:`sessionlake.operators.sessions.parse_sessions`).
Flags are three-valued: NULL means the rule could not be evaluated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlake.functions.parsing import read_integer_text

FAIL = "FAIL"
WARN = "WARN"
CLEAN = "CLEAN"

# Grades from most to least severe; a row gets the first one whose rule it breaks.
SEVERITY_ORDER = (FAIL, WARN)


@dataclass(frozen=True)
class Rule:
    """A named quality check and the grade its failure gives."""

    name: str
    severity: str
    flag: Callable[[], Column]
    description: str = ""


def visitor_id_present() -> Column:
    """The visitor id exists and has more than five characters, blanks counted."""
    visitor = F.col("fullVisitorId")
    return visitor.isNotNull() & (F.length(visitor) > 5)


def visit_id_positive() -> Column:
    """The visit id read as a 64-bit number is positive; NULL when unreadable."""
    return read_integer_text(F.col("visitId"), "long") > 0


def visit_number_positive() -> Column:
    """The visit number read as a 32-bit number is at least 1; NULL when unreadable."""
    return read_integer_text(F.col("visitNumber"), "int") >= 1


def start_parsed() -> Column:
    """The session start parsed as a yyyyMMdd date."""
    return F.col("visitStartTime_ts").isNotNull()


def purchase_has_revenue() -> Column:
    """A session with transactions has positive revenue; NULL when revenue is unknown."""
    totals = F.col("totals_parsed")
    return F.when(totals["transactions"] > 0, totals["transactionRevenue"] > 0).otherwise(F.lit(True))


def bounce_has_one_pageview() -> Column:
    """A bounced session has exactly one pageview; NULL when pageviews are unknown."""
    totals = F.col("totals_parsed")
    return F.when(totals["bounces"] == 1, totals["pageviews"] == 1).otherwise(F.lit(True))


SESSION_RULES = (
    Rule("is_valid_fullVisitorId", FAIL, visitor_id_present, "visitor id present, six or more characters"),
    Rule("is_valid_visitId", FAIL, visit_id_positive, "visit id is a positive number"),
    Rule("is_valid_visitNumber", FAIL, visit_number_positive, "visit number is at least 1"),
    Rule("is_valid_timestamp", FAIL, start_parsed, "session start is a yyyyMMdd date"),
    Rule("is_valid_transactions", WARN, purchase_has_revenue, "purchases carry revenue"),
    Rule("is_valid_bounces", WARN, bounce_has_one_pageview, "bounces have one pageview"),
)

SESSION_FLAGS = tuple(rule.name for rule in SESSION_RULES)
