"""CLEAN sessions for reporting tools: one fact table with integer keys into device, place and traffic dimensions.

Layout under one folder::

    <path>/dimensions/dimension=<name>   each combination of the dimension's texts once, with its key
    <path>/facts/load=<name>             one row per CLEAN session row of a load

A load first adds the combinations that no earlier load had and then writes its facts. Combinations are never changed or
numbered again, so their keys stay valid. A load that stopped can be repeated under its name: it finds the combinations
it had added and replaces its own facts. Run one load at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.functions.parsing import parse_text_fields, utc_date
from sessionlake.operators.marts import clean_sessions
from sessionlake.sources.io import read_table, write_table
from sessionlake.sources.storage import folder_exists, remove_own_folder

DIMENSIONS = {
    "device": ("browser", "operatingSystem", "deviceCategory"),
    "place": ("continent", "country", "city"),
    "traffic": ("channelGrouping", "source", "medium", "campaign"),
}
MEASURES = ("pageviews", "transactions", "transactionRevenue")

_TEXTS = [column for columns in DIMENSIONS.values() for column in columns]


def flat_sessions(validated: DataFrame) -> DataFrame:
    """``CLEAN`` sessions with the texts of all dimensions and the measures as plain columns."""
    # Going through a generator keeps one parse per JSON text although several fields are taken from it.
    parsed = clean_sessions(validated).select("*", F.inline(F.array(F.struct(
        parse_text_fields("geoNetwork", DIMENSIONS["place"]).alias("place"),
        parse_text_fields("trafficSource", DIMENSIONS["traffic"][1:]).alias("traffic")))))
    return parsed.select("fullVisitorId", "visitId", utc_date("visitStartTime_ts").alias("date"), "device_parsed.*", "place.*",
                         "channelGrouping", "traffic.*", *[F.col(f"totals_parsed.{name}") for name in MEASURES])


def _same(left: DataFrame, right: DataFrame, columns: list[str] | tuple[str, ...]) -> list[Column]:
    return [left[column].eqNullSafe(right[column]) for column in columns]


class StarSchema:
    """The fact table and its dimensions under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _combinations(self) -> DataFrame:
        schema = "key long, " + ", ".join(f"{column} string" for column in _TEXTS) + ", dimension string"
        if not folder_exists(self.spark, f"{self.path}/dimensions"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/dimensions")

    def dimension(self, name: str) -> DataFrame:
        """Every combination of a dimension once, with its key, such as ``device_key``."""
        return self._combinations().where(F.col("dimension") == name).select(F.col("key").alias(f"{name}_key"), *DIMENSIONS[name])

    def facts(self) -> DataFrame:
        """One row per session row, with a key into each dimension."""
        return self.spark.read.parquet(f"{self.path}/facts").drop("load")

    def sessions(self) -> DataFrame:
        """The facts with the texts that their keys stand for."""
        rows = self.facts()
        for name in DIMENSIONS:
            rows = rows.join(self.dimension(name), f"{name}_key")
        texts = [column for name, columns in DIMENSIONS.items() for column in (f"{name}_key", *columns)]
        return rows.select("fullVisitorId", "visitId", "date", *texts, *MEASURES)

    def load(self, validated: DataFrame, name: str) -> None:
        """Add graded raw sessions under a name of their own; only ``CLEAN`` ones are kept, repeated rows included."""
        incoming = f"{self.path}/incoming-{uuid.uuid4().hex}"
        try:
            # Read twice below; written down, the sessions are graded and their texts parsed once.
            flat = flat_sessions(validated)
            write_table(flat, incoming)
            self._write(read_table(self.spark, incoming, "parquet", schema=flat.schema), name)
        finally:
            remove_own_folder(self.spark, incoming)

    def _write(self, rows: DataFrame, name: str) -> None:
        self._add_combinations(rows)
        for dimension, columns in DIMENSIONS.items():
            known = self.dimension(dimension)
            rows = rows.join(known, _same(rows, known, columns), "left").select(*[rows[c] for c in rows.columns], f"{dimension}_key")
        keys = [f"{dimension}_key" for dimension in DIMENSIONS]
        rows.select("fullVisitorId", "visitId", "date", *keys, *MEASURES).write.mode("overwrite").parquet(f"{self.path}/facts/load={name}")

    def _add_combinations(self, rows: DataFrame) -> None:
        """Give a key to each combination that has none, those of all dimensions in one pass over the rows."""
        def combination(name: str) -> Column:
            return F.struct(F.lit(name).alias("dimension"), *[
                (F.col(column) if column in DIMENSIONS[name] else F.lit(None).cast("string")).alias(column) for column in _TEXTS])

        found = rows.select(F.inline(F.array(*[combination(name) for name in DIMENSIONS]))).distinct()
        known = self._combinations()
        last = known.agg(F.max("key")).first()[0] or 0
        new = found.join(known, _same(found, known, ["dimension", *_TEXTS]), "left_anti")
        # Unique without counting the rows of other tasks; what a load has written is never numbered again.
        new.withColumn("key", F.monotonically_increasing_id() + F.lit(last + 1)) \
            .write.mode("append").partitionBy("dimension").parquet(f"{self.path}/dimensions")
