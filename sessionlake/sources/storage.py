"""Where jobs keep tables they make for themselves, and a small ledger of completed work.

Intermediate and bookkeeping tables live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never on a machine-local path,
so that they outlive any one executor.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingCheckpointDir(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise MissingCheckpointDir("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, on whatever storage it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself, on whatever storage it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


LEDGER_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType(), False),
    T.StructField("key", T.StringType(), False),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("rows", T.LongType(), True),
    T.StructField("recorded_at", T.TimestampType(), False),
])


class Ledger:
    """An append-only record of completed units of work (a loaded day, a finished stage).

    Entries are written by Spark as small JSON files, so the ledger lives on
    the same storage as the tables it describes. It holds one row per unit
    of work, so reading it whole is cheap. Opening it writes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def entries(self, kind: str | None = None) -> list[Row]:
        """All recorded entries, optionally of one kind, oldest first; none before the first is recorded."""
        if not folder_exists(self.spark, self.path):
            return []
        df = self.spark.read.schema(LEDGER_SCHEMA).json(self.path)
        if kind is not None:
            df = df.where(df.kind == kind)
        return sorted(df.collect(), key=lambda row: (row.recorded_at, row.key))

    def keys(self, kind: str, run_id: str | None = None) -> set[str]:
        """Keys recorded for ``kind`` (and ``run_id`` when given)."""
        return {row.key for row in self.entries(kind) if run_id is None or row.run_id == run_id}

    def record(self, kind: str, key: str, run_id: str | None = None, rows: int | None = None) -> None:
        """Append one entry; call only after the work it records is fully written."""
        self.record_many(kind, [key], run_id, rows)

    def record_many(self, kind: str, keys: list[str], run_id: str | None = None, rows: int | None = None) -> None:
        """Append several entries of one kind in a single small write.

        The rows are built from literals inside the JVM, so recording costs one
        tiny write job and no Python worker.
        """
        now = dt.datetime.now(dt.timezone.utc)
        entries = self.spark.range(1).select(
            F.lit(kind).alias("kind"),
            F.explode(F.array(*[F.lit(key) for key in keys])).alias("key"),
            F.lit(run_id).cast("string").alias("run_id"),
            F.lit(rows).cast("long").alias("rows"),
            F.lit(now).alias("recorded_at"),
        )
        entries.coalesce(1).write.mode("append").json(self.path)
