"""The chance that a known visitor buys within the next weeks, learned from how earlier visitors went on.

The model stands at two days of the past. At the earlier one it looks back over some weeks of sessions and learns who
bought in the weeks after it; at the later one, the cutoff, it looks back the same way and predicts. What lies behind
the cutoff is never read for a feature or a label, only to report who did buy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.parsing import utc_date
from sessionlake.operators.marts import clean_sessions

FEATURES = ("sessions", "pageviews", "bounces", "purchases", "days_since_last", "bought_before", "rate")


def _between(first: dt.date | None, last: dt.date | None) -> Column:
    """Whether a session is dated after ``first`` and not after ``last``; None leaves a side open."""
    after = F.lit(True) if first is None else F.col("date") > F.lit(first)
    return after if last is None else after & (F.col("date") <= F.lit(last))


def _history(start: dt.date, cutoff: dt.date, days: int) -> Column:
    """What is known of a visitor at the end of ``cutoff``; NULL for those who had not come yet.

    Records begin at ``start``; sessions over all that time count as a rate, so that it may be of any length.
    """
    recent, known = _between(cutoff - dt.timedelta(days), cutoff), _between(None, cutoff)

    def total(value: Column, of: Column = recent) -> Column:
        return F.coalesce(F.sum(F.when(of, value)), F.lit(0))

    bought = (F.col("transactions") > 0).cast("int")
    age = F.date_diff(F.lit(cutoff), F.max(F.when(known, F.col("date"))))
    return F.when(F.count_if(known) > 0, F.struct(*[value.cast("double").alias(name) for name, value in zip(FEATURES, (
        F.log1p(F.count_if(recent)), F.log1p(total(F.greatest("pageviews", F.lit(0)))), F.log1p(total((F.col("bounces") == 1).cast("int"))),
        F.log1p(total(bought)), F.least(age, F.lit(days)) / days, F.least(total(bought, known), F.lit(1)),
        F.log1p(F.count_if(known) * days / max(1, (cutoff - start).days + 1))))]))


def purchase_propensity(silver: DataFrame, horizon_days: int = 30, history_days: int = 30) -> DataFrame:
    """For each visitor known ``horizon_days`` before the latest session: the predicted chance of a purchase since, and whether they bought.

    ``CLEAN`` sessions with a visitor and a start count. Returns ``fullVisitorId``, ``purchase_probability`` and
    ``bought``, neither ever NULL. Where nobody bought up to the cutoff, or there is no earlier time to learn from, all
    visitors get the same chance.

    Sessions are reduced to one row per visitor before anything else, in one pass and one shuffle.
    """
    totals = F.col("totals_parsed")
    sessions = clean_sessions(silver).where(F.col("fullVisitorId").isNotNull() & F.col("visitStartTime_ts").isNotNull()).select(
        "fullVisitorId", utc_date("visitStartTime_ts").alias("date"), *[totals[name].cast("long").alias(name) for name in ("pageviews", "bounces", "transactions")])
    start, latest = sessions.agg(F.min("date"), F.max("date")).first()
    start, latest = start or dt.date(1970, 1, 1), latest or dt.date(1970, 1, 1)
    cutoff = latest - dt.timedelta(horizon_days)
    before = cutoff - dt.timedelta(horizon_days)

    def buys(when: Column) -> Column:
        return F.coalesce(F.max(when & (F.col("transactions") > 0)), F.lit(False))

    visitors = sessions.groupBy("fullVisitorId").agg(
        _history(start, before, history_days).alias("then"), buys(_between(before, cutoff)).cast("double").alias("label"),
        _history(start, cutoff, history_days).alias("now"), buys(_between(cutoff, None)).alias("bought"))

    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = visitors.where("then is not null").select("label", "then.*")
    n, bought = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    known = visitors.where("now is not null").select("fullVisitorId", "now.*", "bought")
    if not 0 < bought < n:
        return known.select("fullVisitorId", F.lit((bought + 0.5) / (n + 1)).alias("purchase_probability"), "bought")
    model = LogisticRegression(regParam=1e-4).fit(vector.transform(examples))
    # The model holds its training summary and with that the session, which cannot be sent to tasks once it has observed a
    # load. So the chance is worked out from the model's weights.
    score = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return known.select("fullVisitorId", (1 / (1 + F.exp(-score))).alias("purchase_probability"), "bought")
