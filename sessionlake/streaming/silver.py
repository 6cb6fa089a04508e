"""Continuous grading: landed raw files stream into silver, partitioned by grade.

The file sink and the checkpoint together make the stream exactly-once: a
stopped query restarted on the same checkpoint neither loses nor repeats a
row, and readers of the silver folder see only committed micro-batches.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sessionlake.operators.sessions import validate_sessions


def start_silver_stream(spark: SparkSession, landing_path: str, silver_path: str, checkpoint_path: str,
                        schema: T.StructType, source_format: str = "parquet",
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start grading every file landing under ``landing_path`` into ``silver_path``.

    With ``available_now`` the query processes what has landed and stops
    (a scheduled catch-up); otherwise it keeps running. Late rows are graded
    like any other and repeated rows are kept.
    """
    reader = spark.readStream.schema(schema).format(source_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    graded = validate_sessions(reader.load(landing_path))
    writer = (graded.writeStream.format("parquet")
              .outputMode("append")
              .partitionBy("row_quality")
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(silver_path)
