"""Flagging and grading of any table against a set of declarative rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.checks import CLEAN, SEVERITY_ORDER, Rule


def add_flags(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add one boolean flag column per rule, in rule order."""
    return df.withColumns({rule.name: rule.flag() for rule in rules})


def broken(flag: Column, null_fails: bool = False) -> Column:
    """Whether a flag counts as broken.

    By default only a false flag is broken and a NULL (unknown) flag passes.
    With ``null_fails`` anything but true is broken.
    """
    if null_fails:
        return ~flag.eqNullSafe(F.lit(True))
    return flag.eqNullSafe(F.lit(False))


def grade(rules: Sequence[Rule], null_fails: bool = False, passed: str = CLEAN,
          severity_order: Sequence[str] = SEVERITY_ORDER) -> Column:
    """The grade of a flagged row: the most severe grade among its broken rules.

    Expects the flag columns of ``rules`` to exist. Never NULL.
    """
    expression = None
    for severity in severity_order:
        flags = [broken(F.col(rule.name), null_fails) for rule in rules if rule.severity == severity]
        if not flags:
            continue
        condition = reduce(lambda left, right: left | right, flags)
        expression = F.when(condition, F.lit(severity)) if expression is None else expression.when(
            condition, F.lit(severity))
    if expression is None:
        return F.lit(passed)
    return expression.otherwise(F.lit(passed))


def keep_grade(df: DataFrame, grade_value: str = CLEAN, column: str = "row_quality") -> DataFrame:
    """Rows whose grade is exactly ``grade_value`` (case-sensitive)."""
    return df.where(F.col(column) == F.lit(grade_value))


def rule_outcomes(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Per flag, the rows where it is true, false and NULL, in one pass.

    Output: ``rule, passed, failed, unknown`` with one row per flag.
    """
    counts = []
    for name in flags:
        flag = F.col(name)
        counts += [
            F.count_if(flag.eqNullSafe(F.lit(True))).alias(f"{name}__passed"),
            F.count_if(flag.eqNullSafe(F.lit(False))).alias(f"{name}__failed"),
            F.count_if(flag.isNull()).alias(f"{name}__unknown"),
        ]
    totals = df.agg(*counts)
    rows = [
        F.struct(
            F.lit(name).alias("rule"),
            F.col(f"{name}__passed").alias("passed"),
            F.col(f"{name}__failed").alias("failed"),
            F.col(f"{name}__unknown").alias("unknown"),
        )
        for name in flags
    ]
    return totals.select(F.inline(F.array(*rows)))
