"""Numbered snapshots of an append-only table, readable as of any complete version.

Version ``v`` is the table after its first ``v + 1`` loads. Each load is
written once into its own ``version=`` directory; a version counts only after
its load is fully written and recorded in the table's ledger. Reading as of a
version scans the directories of that version and every earlier one
(partition pruning skips the rest), so the storage grows with the data and
not with the number of versions, and writing a later version can never change
an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.sources.storage import Ledger

VERSION = "version"


class SnapshotNotFound(LookupError):
    """No complete snapshot exists at or before the requested version."""


class SnapshotTable:
    """An append-only table whose every load is a numbered, immutable snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/data"
        self.ledger = Ledger(spark, f"{self.path}/_versions")

    def versions(self) -> list[int]:
        """Complete versions, ascending."""
        return sorted(int(key) for key in self.ledger.keys("version"))

    def append(self, load: DataFrame) -> int:
        """Write ``load`` as the next version and return its number.

        A retry after a failed attempt rewrites the same version directory, so
        a half-written attempt never becomes part of a snapshot.
        """
        complete = self.versions()
        version = complete[-1] + 1 if complete else 0
        (load.withColumn(VERSION, F.lit(version))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(VERSION)
         .parquet(self.data_path))
        self.ledger.record("version", str(version))
        return version

    def append_many(self, loads: DataFrame, version_column: str, count: int) -> list[int]:
        """Write ``count`` loads in one job and return their version numbers.

        ``version_column`` numbers the loads 0 to ``count - 1``; they become
        the versions after the newest one. Each is recorded, oldest first, once
        the whole job has succeeded. Rows are dealt out by version first, large
        versions to several tasks, so files grow with the data and not with tasks.
        """
        complete = self.versions()
        base = complete[-1] + 1 if complete else 0
        (loads.withColumn(VERSION, F.col(version_column) + F.lit(base)).drop(version_column)
         .hint("rebalance", VERSION)
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(VERSION)
         .parquet(self.data_path))
        written = list(range(base, base + count))
        self.ledger.record_many("version", [str(version) for version in written])
        return written

    def resolve(self, version: int | None = None) -> int:
        """The newest complete version at or before ``version`` (the newest overall for None)."""
        complete = self.versions()
        eligible = [v for v in complete if version is None or v <= version]
        if not eligible:
            raise SnapshotNotFound(f"{self.path} has no complete snapshot at or before version {version}")
        return eligible[-1]

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of the newest complete version at or before ``version``."""
        chosen = self.resolve(version)
        complete = [v for v in self.versions() if v <= chosen]
        df = self.spark.read.parquet(self.data_path)
        return df.where(F.col(VERSION).isin(complete)).drop(VERSION)
