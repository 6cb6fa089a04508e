"""The visitor summary maintained from daily raw landings, one merge per landing day.

Each landing day's rows are graded and reduced to a per-visitor summary of their CLEAN sessions, the day's
delta, which gets a folder of its own and is then recorded in a ledger. So a merge writes in proportion to
its day, however many visitors there are. Readers add the open deltas to the main summary. Once there are
more than ``fold_after`` of them, they are folded into a new main summary. Main summaries alternate between
two slot folders: a fold reads one and replaces the other, which counts only once recorded. A restart
therefore resumes after the last merged day, and whatever stopped half-way is simply done again.

Catching up on several days grades the whole backlog and stores every day's delta in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.functions.measures import first_seen, sessions_with_visit_id, total_of
from sessionlake.functions.parsing import utc_date
from sessionlake.operators.marts import merge_visitor_summaries, visitor_summary
from sessionlake.operators.partitioning import input_partitions, spread_rows
from sessionlake.operators.sessions import validate_sessions
from sessionlake.sources.landing import LANDING_DATE, has_ended, landing_days, rows_landed_on
from sessionlake.sources.storage import Ledger

SUMMARY_SCHEMA = T.StructType([
    T.StructField("fullVisitorId", T.StringType()),
    T.StructField("first_seen_date", T.DateType()),
    T.StructField("totals_visits", T.LongType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("total_revenue", T.LongType()),
])

DELTA_SCHEMA = T.StructType([*SUMMARY_SCHEMA.fields, T.StructField(LANDING_DATE, T.DateType())])


class IncrementalVisitorSummary:
    """A visitor summary kept current by merging one landing day at a time."""

    def __init__(self, spark: SparkSession, state_path: str, day_column: str | None = None, fold_after: int = 30):
        """``day_column`` names the landing's per-day partition column, if it has one."""
        self.spark = spark
        self.day_column = day_column
        self.fold_after = fold_after
        self.state_path = state_path.rstrip("/")
        self.deltas_path = f"{self.state_path}/deltas"
        self.ledger = Ledger(spark, f"{self.state_path}/_merges")
        entries = self.ledger.entries()
        self._merged = sorted(dt.date.fromisoformat(e.key) for e in entries if e.kind == "merged_day")
        self._folded = {dt.date.fromisoformat(e.key) for e in entries if e.kind == "folded_day"}
        self._folds = max((int(e.run_id) for e in entries if e.kind == "folded_day"), default=0)

    def _slot_path(self, fold: int) -> str:
        return f"{self.state_path}/summary/slot={fold % 2}"

    def merged_days(self) -> list[dt.date]:
        return list(self._merged)

    def open_days(self) -> list[dt.date]:
        """Merged days whose deltas are not part of the main summary yet."""
        return [day for day in self._merged if day not in self._folded]

    def current(self) -> DataFrame:
        """The summary after the last merged day (empty before the first)."""
        parts = [self.spark.createDataFrame([], SUMMARY_SCHEMA)]
        if self._folds:
            parts.append(self.spark.read.schema(SUMMARY_SCHEMA).parquet(self._slot_path(self._folds)))
        if self.open_days():
            deltas = self.spark.read.schema(DELTA_SCHEMA).parquet(self.deltas_path)
            parts.append(deltas.where(F.col(LANDING_DATE).isin(self.open_days())).drop(LANDING_DATE))
        return merge_visitor_summaries(*parts)

    def _merge(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Store the deltas of the days that ``rows`` landed on, record them, and fold if many are open."""
        graded = validate_sessions(rows).withColumn(LANDING_DATE, utc_date(F.col("landed_at")))
        (daily_visitor_deltas(graded.where(F.col(LANDING_DATE).isin(days))).hint("rebalance", LANDING_DATE)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LANDING_DATE).parquet(self.deltas_path))
        self.ledger.record_many("merged_day", [day.isoformat() for day in days])
        self._merged = sorted(self._merged + days)
        if len(self.open_days()) > self.fold_after:
            self.fold()

    def fold(self) -> None:
        """Write a new main summary that holds every merged day."""
        days = self.open_days()
        if not days:
            return
        self.current().write.mode("overwrite").parquet(self._slot_path(self._folds + 1))
        self.ledger.record_many("folded_day", [day.isoformat() for day in days], run_id=str(self._folds + 1))
        self._folded.update(days)
        self._folds += 1

    def merge_day(self, raw: DataFrame, day: dt.date) -> bool:
        """Merge the CLEAN sessions landed on ``day``; False when that day was merged already or has not ended."""
        if day in self._merged or not has_ended(day):
            return False
        self._merge(rows_landed_on(raw, day, day_column=self.day_column), [day])
        return True

    def catch_up(self, raw: DataFrame) -> DataFrame:
        """Merge every ended landing day of ``raw`` that is not merged yet."""
        pending = [day for day in landing_days(raw) if day not in self._merged and has_ended(day)]
        if pending:
            if self.day_column is not None:
                raw = raw.where(F.col(self.day_column).isin(pending)).drop(self.day_column)
            self._merge(spread_rows(raw, input_partitions(self.spark)), pending)
        return self.current()


def daily_visitor_deltas(graded: DataFrame) -> DataFrame:
    """Per landing day, the visitor summary of that day's CLEAN sessions."""
    clean = graded.where(F.col("row_quality") == "CLEAN")
    return clean.groupBy(LANDING_DATE, "fullVisitorId").agg(
        first_seen().alias("first_seen_date"),
        sessions_with_visit_id().alias("totals_visits"),
        total_of("transactions").alias("total_transactions"),
        total_of("transactionRevenue").alias("total_revenue"),
    )
