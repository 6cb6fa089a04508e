"""A current-sessions table kept by merging landed batches, the latest landing winning per key.

The table is split by the week in which a session started, read from its visit id, so that all records of a
key lie in one part. Sessions land soon after they happen: a daily batch touches the last few weeks, and only
those parts are written anew. A merge reads each touched part, merges the batch's keyed rows into it with
:func:`sessionlake.operators.upsert.merge_latest` and writes the result into the other of the part's two
slots. All slots of a merge become current together, with one record in the table's ledger.
Rows missing a key column are not merged: they are written to a quarantine folder under the batch's name.
Merging the same batch again gives the same table and rewrites the same quarantine folder, so a retried
merge never duplicates anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.functions.parsing import read_integer_text, utc_date
from sessionlake.operators.upsert import SESSION_KEY, merge_latest, with_key, without_key
from sessionlake.operators.visitors import monday_of
from sessionlake.sources.io import open_directories
from sessionlake.sources.storage import Ledger

#: Visit ids beyond this many seconds (the year 2100) are no start times.
_LAST_START = 4102444800


def start_week(visit_id: str = "visitId") -> Column:
    """The Monday of the week that a visit id names, as text; ``other`` for ids that are no start time."""
    seconds = read_integer_text(visit_id)
    monday = F.date_format(monday_of(utc_date(F.timestamp_seconds(seconds))), "yyyy-MM-dd")
    return F.when(seconds.between(0, _LAST_START), monday).otherwise(F.lit("other"))


class CurrentSessionsTable:
    """The latest record of every (visitor, visit id) key, in numbered versions."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.ledger = Ledger(spark, f"{self.path}/_versions")

    def _slots(self) -> tuple[list[int], dict[str, int]]:
        """All versions, and the current slot of each part."""
        merges = sorted((int(version), part, slot) for version, part, slot in (key.split("/") for key in self.ledger.keys("version")))
        return sorted({version for version, _, _ in merges}), {part: int(slot) for _, part, slot in merges if part}

    def versions(self) -> list[int]:
        return self._slots()[0]

    def _read(self, slots: dict[str, int]) -> DataFrame:
        if not slots:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("part", T.StringType()), T.StructField("slot", T.IntegerType())])
        chosen = F.concat_ws("/", "part", "slot").isin([f"{part}/{slot}" for part, slot in slots.items()])
        return self.spark.read.schema(stored).parquet(f"{self.path}/parts").where(chosen).drop("part", "slot")

    def current(self) -> DataFrame:
        """The table after the last recorded merge (empty before the first)."""
        return self._read(self._slots()[1])

    def quarantine(self) -> DataFrame:
        """Every quarantined row, with the name of the batch it came in."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/quarantine")

    def merge(self, batch: DataFrame, batch_name: str) -> int:
        """Merge one landed batch and return the new version number."""
        batch = batch.select(*self.schema.fieldNames())
        (without_key(batch, SESSION_KEY).withColumn("batch", F.lit(batch_name))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{self.path}/quarantine"))
        versions, slots = self._slots()
        version = versions[-1] + 1 if versions else 0
        keyed = with_key(batch, SESSION_KEY)
        touched = [row.part for row in keyed.select(start_week().alias("part")).distinct().collect()]  # one row a week
        if touched:
            after = {part: 1 - slots.get(part, 1) for part in touched}
            merged = merge_latest(self._read({part: slots[part] for part in touched if part in slots}), keyed)
            slot = F.create_map(*[F.lit(x) for pair in after.items() for x in pair])[F.col("part")]
            with open_directories(self.spark):
                (merged.withColumn("part", start_week()).withColumn("slot", slot).hint("rebalance", "part")
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("part", "slot").parquet(f"{self.path}/parts"))
        self.ledger.record_many("version", [f"{version}/{part}/{after[part]}" for part in touched] or [f"{version}//"], run_id=batch_name)
        return version
