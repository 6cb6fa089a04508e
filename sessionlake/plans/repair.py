"""Recovering sessions that failed grading only because their start day was missing or written differently.

The start day is looked for in other notations of the start and, failing that, in the visit id, which is the start in
seconds. Failed rows are graded again with what was found, by the flags that silver keeps, so no text is parsed twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.checks import FAIL, SESSION_RULES, start_parsed
from sessionlake.functions.parsing import parse_visit_time, parse_visit_time_epoch, read_integer_text, utc_midnight_of_epoch
from sessionlake.operators.quality import grade
from sessionlake.plans.rewrites import PartitionedTable, PartitionRewrite, partition_text


def recovered_start() -> Column:
    """Midnight UTC of the start day: from ``yyyyMMdd``, epoch seconds, ``yyyy-MM-dd`` or a visit id of 9 to 11 digits."""
    start, visit = F.col("visitStartTime"), read_integer_text("visitId")
    dashed = F.when(start.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), parse_visit_time(F.replace(start, F.lit("-"), F.lit(""))))
    return F.coalesce(utc_midnight_of_epoch(F.unix_seconds(parse_visit_time_epoch(start))), dashed,
                      F.when(visit.between(100_000_000, 99_999_999_999), utc_midnight_of_epoch(visit)))


def regrade_failed(silver: DataFrame) -> DataFrame:
    """Silver with a recovered start and a new grade for its ``FAIL`` rows; all other rows as they are.

    Rows that break another rule stay ``FAIL``, and so do those whose start day is not found anywhere.
    """
    failed = F.col("row_quality") == FAIL
    return silver.withColumn("visitStartTime_ts", F.when(failed, recovered_start()).otherwise(F.col("visitStartTime_ts"))) \
        .withColumn("is_valid_timestamp", F.when(failed, start_parsed()).otherwise(F.col("is_valid_timestamp"))) \
        .withColumn("row_quality", F.when(failed, grade(SESSION_RULES)).otherwise(F.col("row_quality")))


class SessionRepair(PartitionRewrite):
    """One repair of a silver table, carried out once; after a stop, running it again completes it."""

    def run(self, silver: PartitionedTable, publish: Callable[[], None]) -> None:
        """Move repaired rows to the partition of their new grade, then ``publish`` what is built from silver.

        ``silver`` is partitioned by ``row_quality`` and, so that a repair costs no more than the days it changes, best by
        landing day too. Repairing a table again under another name finds nothing to change and publishes nothing.
        """
        if "done" in self.ledger.keys("step"):
            return
        self._once("silver copied", lambda: self._copy("silver", silver, self._changed(silver), regrade_failed))
        self._once("silver replaced", lambda: self._replace("silver", silver))
        if self.touched("silver"):
            self._once("published", publish)
        self._empty(f"{self.path}/silver/rest")
        self.ledger.record("step", "done")

    def _changed(self, silver: PartitionedTable) -> DataFrame:
        """The partitions that a repaired row leaves or enters."""
        failed = self.spark.read.parquet(silver.path).where(F.col("row_quality") == FAIL)
        repaired = regrade_failed(failed.withColumn("old_start", F.col("visitStartTime_ts")))
        changed = repaired.where((F.col("row_quality") != FAIL) | ~F.col("visitStartTime_ts").eqNullSafe(F.col("old_start")))
        sides = changed.withColumn("row_quality", F.explode(F.array("row_quality", F.lit(FAIL))))
        return sides.select(partition_text(silver.partition_by).alias("partition"))
