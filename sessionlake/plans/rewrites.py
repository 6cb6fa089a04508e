"""Replacing some partitions of Parquet tables in steps that can be stopped at any moment.

A rewrite has a name and a state folder of its own. The new rows of all partitions that change are first written beside
the table. From then on the partitions can be replaced from that copy as often as needed, so running the rewrite again
completes it without losing or repeating a row. Partitions without a change keep their files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.sources.io import PARQUET_WRITE_OPTIONS, open_directories
from sessionlake.sources.storage import Ledger

#: Directories that a task keeps open while it puts copied rows in place; together they hold no more than the task reads.
COPIED_DIRECTORIES = 64


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table and the columns that name its directories, outermost first."""

    path: str
    partition_by: Sequence[str]


def partition_text(columns: Sequence[str]) -> Column:
    # Made of partition columns alone, so that Spark leaves other directories out of a scan.
    return F.concat_ws("/", *[F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit(""))) for name in columns])


class PartitionRewrite:
    """The steps of one named rewrite and what they leave for each other."""

    def __init__(self, spark: SparkSession, state_path: str, name: str):
        self.spark = spark
        self.path = f"{state_path.rstrip('/')}/{name}"
        self.ledger = Ledger(spark, f"{self.path}/_steps")

    def _once(self, step: str, work: Callable[[], None]) -> None:
        if step not in self.ledger.keys("step"):
            work()
            self.ledger.record("step", step)

    def _empty(self, folder: str) -> None:
        schema = self.spark.read.parquet(folder).schema
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)

    def touched(self, name: str) -> list[str]:
        """The partitions of a table that change, such as ``landing_date=2024-03-01``."""
        return [row.partition for row in self.spark.read.schema("partition string").json(f"{self.path}/{name}/touched").collect()]

    def _copy(self, name: str, table: PartitionedTable, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Write down the partitions named in ``touched``, and all their rows as ``change`` leaves them.

        Files of the table hold one directory each. A change that mixes their rows must bring those of a directory together
        again, or it leaves many small files.
        """
        touched.distinct().coalesce(1).write.mode("overwrite").json(f"{self.path}/{name}/touched")
        partitions = self.touched(name)  # one short text for each directory
        rows = self.spark.read.parquet(table.path).where(partition_text(table.partition_by).isin(partitions))
        change(rows).write.options(**PARQUET_WRITE_OPTIONS).mode("overwrite").parquet(f"{self.path}/{name}/rest")

    def _replace(self, name: str, table: PartitionedTable) -> None:
        """Put the copied rows in place of the partitions that change."""
        partitions = self.touched(name)
        if not partitions:
            return
        rest = self.spark.read.parquet(f"{self.path}/{name}/rest")
        # The copy already holds the rows of a directory together, so they are not moved again.
        with open_directories(self.spark, COPIED_DIRECTORIES):
            rest.write.options(**PARQUET_WRITE_OPTIONS).mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy(*table.partition_by).parquet(table.path)
        # A partition of which nothing stays is not part of that write, so its files are replaced by an empty one.
        filled = {row.partition for row in rest.select(partition_text(table.partition_by).alias("partition")).distinct().collect()}
        nothing = self.spark.createDataFrame([], rest.drop(*table.partition_by).schema).coalesce(1)
        for partition in sorted(set(partitions) - filled):
            if not re.fullmatch(r"(/?\w+=[\w.-]+)+", partition):
                raise ValueError(f"cannot tell the directory of partition {partition!r}")
            nothing.write.mode("overwrite").parquet(f"{table.path.rstrip('/')}/{partition}")
