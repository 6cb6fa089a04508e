"""Buyers scored by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.functions.parsing import utc_date
from sessionlake.operators.marts import clean_sessions

#: Score column and the measure that it ranks; more is better.
SCORES = {"recency_score": "last_purchase", "frequency_score": "purchases", "value_score": "revenue"}


def _number(measure: str) -> Column:
    return F.unix_date(measure).cast("long") if measure == "last_purchase" else F.col(measure)


def buyers(validated: DataFrame) -> DataFrame:
    """Per visitor with a purchase: day of the last one, number of purchases and revenue.

    ``validated`` holds each session once; only ``CLEAN`` ones with transactions count, and unknown revenue counts as 0.
    """
    bought = clean_sessions(validated).where(F.col("fullVisitorId").isNotNull() & (F.col("totals_parsed.transactions") > 0))
    return bought.groupBy("fullVisitorId").agg(
        F.max(utc_date("visitStartTime_ts")).alias("last_purchase"),
        F.count("*").alias("purchases"),
        F.sum(F.coalesce("totals_parsed.transactionRevenue", F.lit(0)).cast("long")).alias("revenue"),
    )


def score_starts(rows: DataFrame, levels: int) -> DataFrame:
    """The smallest value of every score that occurs: ``measure``, ``score`` and ``start``.

    A value scores 1 plus the whole part of ``levels * lower / all``, ``lower`` being the number of rows with a smaller one.

    Equal values are counted first. Counts are then summed along the values in blocks whose width grows with the square
    root of the value, so that neither the number of blocks nor the values within one grow beyond twice the root of the
    largest; no task sorts all values.
    """
    measures = [F.struct(F.lit(name).alias("measure"), _number(name).alias("value")) for name in SCORES.values()]
    counts = rows.select(F.inline(F.array(*measures))).groupBy("measure", "value").agg(F.count("*").alias("held")) \
        .withColumn("block", F.floor(F.signum("value") * F.sqrt(F.abs("value"))).cast("long"))
    along = Window.partitionBy("measure").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("measure", "block").agg(F.sum("held").alias("held")).select(
        "measure", "block", F.coalesce(F.sum("held").over(along), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy("measure")).alias("all"))
    within = Window.partitionBy("measure", "block").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("before") + F.coalesce(F.sum("held").over(within), F.lit(0))
    ranked = counts.join(blocks, ["measure", "block"]).select(
        "measure", "value", (1 + F.floor(levels * lower / F.col("all"))).cast("int").alias("score"))
    return ranked.groupBy("measure", "score").agg(F.min("value").alias("start"))


def visitor_segments(validated: DataFrame, levels: int = 5) -> DataFrame:
    """Every buyer with three scores from 1 to ``levels``: by last purchase, number of purchases and revenue.

    The scores split the buyers into parts of equal size as far as equal values allow; those always score the same.
    ``validated`` is read as by :func:`buyers`.
    """
    rows = buyers(validated)
    # One short list: at most one start for each measure and score.
    starts = score_starts(rows, levels).agg(F.collect_list(F.struct("measure", "score", "start"))).scalar()

    def score(measure: str) -> Column:
        reached = F.filter("starts", lambda s: (s["measure"] == measure) & (s["start"] <= _number(measure)))
        return F.array_max(F.transform(reached, lambda s: s["score"]))

    scored = rows.withColumn("starts", starts)
    return scored.select(*rows.columns, *[score(measure).alias(name) for name, measure in SCORES.items()])
