"""Intermediate tables in the folder that driver and executors share, and results beside a table's own columns."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Whether Spark removes the shuffle files of a query once it has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folder of every table that :func:`materialize` has made.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; on a cluster, where a temporary
    folder of one machine is invisible to the others, the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="sessionlake-shared-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, queries leave no shuffle files behind once they have ended."""
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    Later steps neither compute it again nor depend on the executors that made it, so the shuffle
    files behind it go as soon as it is written.
    """
    spark = df.sparkSession
    folder = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    with short_lived_shuffles(spark):
        df.write.option("compression", "zstd").parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table


def discard(table: DataFrame) -> None:
    """Remove a table that :func:`materialize` made, once all that was read from it is written elsewhere."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def with_results(joined: DataFrame, columns: list[str], results: dict) -> DataFrame:
    """The fields ``columns`` of the struct ``input``, and the results, which replace fields of the same name.

    Keeping a table's own columns in one struct until the end lets them have any name.
    """
    packed = joined.select("input", F.struct(*[column.alias(name) for name, column in results.items()]).alias("result"))
    return packed.select(*[F.col(f"result.{c}" if c in results else f"input.`{c}`").alias(c)
                           for c in [*columns, *(name for name in results if name not in columns)]])
