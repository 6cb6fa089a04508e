"""Partitioning helpers for CPU-heavy row work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Session setting with the number of partitions that reports deal raw rows into before parsing them.
INPUT_PARTITIONS = "sessionlake.input.partitions"


def spread_rows(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the rows round-robin into ``partitions`` before CPU-heavy per-row work; by default leave them.

    A scan yields one task per row group at most, so a table stored as a few large row groups parses its
    JSON on a few cores. Such tables gain from a count near the cluster's cores; all others are better
    read as they are, as the deal moves every row. Values do not matter, so no key makes one partition
    larger than the others.
    """
    return df if partitions is None else df.repartition(partitions)


def input_partitions(spark: SparkSession) -> int | None:
    """The count set in ``sessionlake.input.partitions``, if any."""
    count = spark.conf.get(INPUT_PARTITIONS, None)
    return int(count) if count else None
