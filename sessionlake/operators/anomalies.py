"""Days on which a marketing channel departs strongly from what it did before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.operators.marts import channel_daily_kpis

#: Name of each watched measure and its column in the daily KPIs per channel.
MEASURES = {"sessions": "total_sessions", "transactions": "transactions", "revenue": "revenue"}


def kpi_anomalies(validated: DataFrame, days_before: int = 28, limit: float = 3.0) -> DataFrame:
    """Sessions, transactions and revenue of each channel and day against the ``days_before`` days before it.

    ``expected`` is the mean of those days and ``deviation`` the distance from it in their standard deviations, NULL if
    they were all alike. A day is an anomaly beyond ``limit`` deviations either way, or if it differs from days that were
    all alike. A day without sessions counts as 0, so a channel that falls silent is reported too, until all the days
    before are silent as well. The first ``days_before`` days of the table have no row.
    """
    daily = channel_daily_kpis(validated).withColumnRenamed("channel", "channelGrouping")
    # From here on there is one row per channel and day.
    everything, channel = Window.partitionBy(), Window.partitionBy("channelGrouping").orderBy("date")
    spans = daily.select(
        "*", F.min("date").over(everything).alias("earliest"), F.max("date").over(everything).alias("latest"),
        F.lag("date").over(channel).alias("previous"), F.lead("date").over(channel).alias("next"))
    start = F.when(F.col("previous").isNull(), F.date_sub("date", days_before)).otherwise(F.col("date"))
    end = F.coalesce(F.date_sub("next", 1), "latest")
    filled = spans.withColumn("day", F.explode(F.sequence(start, end))).withColumn("own", F.col("day") == F.col("date"))
    measures = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.when(F.col("own"), F.coalesce(column, F.lit(0))).otherwise(0).cast("long").alias("value"))
        for name, column in MEASURES.items()])
    values = filled.select(F.col("day").alias("date"), "channelGrouping", "own", "earliest", F.inline(measures))

    along = Window.partitionBy("channelGrouping", "measure").orderBy("date")
    before = along.rowsBetween(-days_before, -1)
    spread = F.stddev_pop("value").over(before)
    judged = values.select(
        "*", F.avg("value").over(before).alias("expected"), F.when(spread > 0, spread).alias("spread"),
        F.max("own").over(along.rowsBetween(-days_before, 0)).alias("known"))
    judged = judged.where(F.col("known") & (F.col("date") >= F.date_add("earliest", days_before))) \
        .withColumn("deviation", (F.col("value") - F.col("expected")) / F.col("spread"))
    return judged.select(
        "date", "channelGrouping", "measure", "value", "expected", "deviation",
        F.coalesce(F.abs("deviation") > limit, F.col("value") != F.col("expected")).alias("is_anomaly"))
