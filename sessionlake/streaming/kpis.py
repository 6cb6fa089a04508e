"""Daily session KPIs kept current from the raw session stream.

One streaming query reads the landing folder and keeps its state in Spark's checkpointed state store, which is
partitioned by key across the cluster. It counts each (day, visit id) and (day, visitor id) pair once, which makes the
exact distinct sessions and users, and sums pageviews, bounces, transactions and revenue per day.

No watermark is set, so nothing is dropped for lateness: a session landing weeks late updates the row of its own start
day. The state holds every distinct pair, as exact distinct counting requires, so it is kept in RocksDB, on disk, and not
in executor memory. A checkpoint made with another state store keeps that one.

After every micro-batch the whole per-day result (one row per day, a size bounded by the calendar) is written as one file,
tagged with the batch id, into one of two alternating slot folders. Readers take the slot with the newest batch. So counts
and sums always come from the same batch, a batch replayed after a failure rewrites its own slot, and storage never grows
with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sessionlake.functions.measures import bounced_rows, sessions_with_visit_id, total_of
from sessionlake.functions.parsing import utc_date
from sessionlake.operators.marts import clean_sessions
from sessionlake.operators.sessions import validate_sessions
from sessionlake.sources.storage import folder_exists

KPI_COLUMNS = ("date", "total_sessions", "total_users", "total_pageviews", "bounce_rate", "transactions", "revenue")

#: Tasks over which the sessions of one visitor and day are spread before they are counted once.
SPREAD = 16

#: Settings of the query's state: in RocksDB, of which a micro-batch writes down its changes only.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_VISIT, _VISITOR = "visit", "visitor"


def distinct_pairs(clean: DataFrame) -> DataFrame:
    """Each (day, visit id) and (day, visitor id) once, as ``date``, ``kind`` and ``value``.

    Repeats are dropped twice: first within one of ``SPREAD`` shares of a pair's rows, then over all. A crawler with a
    third of the stream so reaches a single task with one row per share only.
    """
    pairs = clean.select("date", F.pmod(F.xxhash64("fullVisitorId", "visitId", "landed_at"), F.lit(SPREAD)).alias("share"), F.inline(F.array(
        F.struct(F.lit(_VISIT).alias("kind"), F.col("visitId").alias("value")),
        F.struct(F.lit(_VISITOR).alias("kind"), F.col("fullVisitorId").alias("value")),
    ))).where(F.col("value").isNotNull())
    return pairs.dropDuplicates(["date", "kind", "value", "share"]).drop("share").dropDuplicates(["date", "kind", "value"])


def kpi_parts_by_day(stream: DataFrame) -> DataFrame:
    """Per start day of the ``CLEAN`` sessions, the counts and sums that make its KPI row."""
    clean = clean_sessions(validate_sessions(stream)).withColumn("date", utc_date(F.col("visitStartTime_ts")))
    rows = clean.select("date", "visitId", "totals_parsed")
    return rows.unionByName(distinct_pairs(clean), allowMissingColumns=True).groupBy("date").agg(
        F.count_if(F.col("kind") == _VISIT).alias("total_sessions"),
        F.count_if(F.col("kind") == _VISITOR).alias("total_users"),
        bounced_rows().alias("bounced"),
        sessions_with_visit_id().alias("with_visit_id"),
        total_of("pageviews").alias("total_pageviews"),
        total_of("transactions").alias("transactions"),
        total_of("transactionRevenue").alias("revenue"),
    )


_PARTS_SCHEMA = T.StructType([T.StructField("date", T.DateType())] + [T.StructField(name, T.LongType()) for name in (
    "total_sessions", "total_users", "bounced", "with_visit_id", "total_pageviews", "transactions", "revenue", "batch_id")])


class DailyKpiState:
    """What the stream has published, and the KPI rows made from it. Opening it writes nothing."""

    def __init__(self, spark: SparkSession, state_path: str):
        self.spark = spark
        self.path = state_path.rstrip("/")

    def write_batch(self, parts: DataFrame, batch_id: int) -> None:
        """Publish the result after a micro-batch; its single file appears as a whole or not at all."""
        (parts.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition(1)
         .write.mode("overwrite").parquet(f"{self.path}/slot={batch_id % 2}"))

    def kpis(self) -> DataFrame:
        """The current KPI row of every day seen so far; no rows before the first batch."""
        if folder_exists(self.spark, self.path):
            rows = self.spark.read.schema(_PARTS_SCHEMA).parquet(self.path)
        else:
            rows = self.spark.createDataFrame([], _PARTS_SCHEMA)
        newest = rows.agg(F.max("batch_id").alias("batch_id"))
        rate = F.round(F.try_divide(F.col("bounced"), F.col("with_visit_id")), 4)
        return rows.join(newest, "batch_id").withColumn("bounce_rate", rate).select(*KPI_COLUMNS)


def start_daily_kpi_stream(spark: SparkSession, landing_path: str, state_path: str, checkpoint_path: str,
                           schema: T.StructType, source_format: str = "parquet",
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the query keeping the daily KPIs of ``landing_path`` current; read them with :meth:`DailyKpiState.kpis`."""
    reader = spark.readStream.schema(schema).format(source_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (kpi_parts_by_day(reader.load(landing_path)).writeStream
              .outputMode("complete")
              .foreachBatch(DailyKpiState(spark, state_path).write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        return writer.start()  # the query keeps the settings that it started with
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
