"""The bronze, silver and gold stages, and a restartable run of all three.

Layout under one root folder::

    <root>/bronze/sessions          raw rows as Parquet, values unchanged
    <root>/silver/sessions          every row graded, partitioned by row_quality
    <root>/gold/<table>             daily_kpis, visitor_summary, device_performance, session_facts
    <root>/_runs                    ledger of started runs and finished stages

Every write replaces its table, so running a stage again never duplicates
rows. A run records each stage once it has finished; :meth:`StageRunner.resume`
reruns the latest run from its first unfinished stage, which repairs a gold
zone left half-replaced by a failure.

Each stage is also runnable alone from the command line::

    python -m sessionlake.plans.stages --root ROOT --landing LANDING {bronze,silver,gold,all,resume}

The process exits non-zero when a stage fails.
"""

from __future__ import annotations

import argparse
import logging
import sys
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.functions.parsing import DEVICE_SCHEMA, TOTALS_SCHEMA
from sessionlake.operators import marts
from sessionlake.operators.partitioning import spread_rows
from sessionlake.operators.sessions import require_session_columns, session_facts, validate_sessions
from sessionlake.sources.io import audited, log_audit, move_table, read_table, write_table
from sessionlake.sources.storage import Ledger, remove_own_folder

log = logging.getLogger("sessionlake.stages")

STAGES = ("bronze", "silver", "gold")

GOLD_TABLES = ("daily_kpis", "visitor_summary", "device_performance", "session_facts")

GOLD_BUILDERS = {
    "daily_kpis": marts.daily_kpis,
    "visitor_summary": marts.visitor_summary,
    "device_performance": marts.device_performance,
    "session_facts": session_facts,
}

# What gold reads from silver. Reading with a known schema means an empty
# silver zone gives empty gold tables instead of a schema-inference error.
SILVER_READ_SCHEMA = T.StructType([
    T.StructField("fullVisitorId", T.StringType()),
    T.StructField("visitId", T.StringType()),
    T.StructField("visitNumber", T.StringType()),
    T.StructField("visitStartTime_ts", T.TimestampType()),
    T.StructField("device_parsed", DEVICE_SCHEMA),
    T.StructField("totals_parsed", TOTALS_SCHEMA),
    T.StructField("row_quality", T.StringType()),
])


@dataclass(frozen=True)
class Layout:
    """Table locations of one lakehouse root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root.rstrip('/')}/bronze/sessions"

    @property
    def silver(self) -> str:
        return f"{self.root.rstrip('/')}/silver/sessions"

    @property
    def gold_root(self) -> str:
        return f"{self.root.rstrip('/')}/gold"

    def gold(self, table: str) -> str:
        return f"{self.gold_root}/{table}"

    @property
    def runs(self) -> str:
        return f"{self.root.rstrip('/')}/_runs"


def bronze_stage(spark: SparkSession, landing_path: str, bronze_path: str) -> int:
    """Land the raw CSV folder as the bronze Parquet table, values unchanged; returns rows landed.

    The files are first converted in a folder beside bronze, so one that cannot be read, or whose
    header differs from the others', leaves the old bronze as it was.
    """
    raw, observation = audited(read_table(spark, landing_path, "csv"), "raw")
    incoming = f"{bronze_path.rstrip('/')}-incoming-{uuid.uuid4().hex}"
    try:
        write_table(raw, incoming, "parquet", "error")
        move_table(spark, incoming, bronze_path, raw.schema)
    finally:
        remove_own_folder(spark, incoming)
    return log_audit(f"raw sessions from {landing_path}", raw, observation)


def silver_stage(spark: SparkSession, bronze_path: str, silver_path: str, partitions: int | None = None) -> int:
    """Grade every bronze row and replace silver, partitioned by grade; returns rows graded.

    An input without the six session columns as text is refused before grading. ``partitions`` deals
    the rows out first, for a bronze table of a few large row groups.
    """
    bronze = require_session_columns(read_table(spark, bronze_path, "parquet"), bronze_path)
    silver, observation = audited(validate_sessions(spread_rows(bronze, partitions)), "silver")
    write_table(silver, silver_path, "parquet", "overwrite", partition_by="row_quality")
    return log_audit(f"graded sessions in {silver_path}", silver, observation)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver as gold reads it: the graded columns, with a known schema."""
    return read_table(spark, silver_path, "parquet", schema=SILVER_READ_SCHEMA)


def gold_stage(spark: SparkSession, silver_path: str, gold_root: str,
               tables: Sequence[str] = GOLD_TABLES) -> None:
    """Read silver once and replace each requested gold table under ``gold_root`` in turn.

    Grades are trusted as stored. The aggregate tables read only the CLEAN
    partition of silver; the fact table reads every grade. A failure part-way
    leaves earlier tables replaced and later ones old, until the stage is run
    again.
    """
    silver = read_silver(spark, silver_path)
    for name in tables:
        path = f"{gold_root.rstrip('/')}/{name}"
        write_table(GOLD_BUILDERS[name](silver), path, "parquet", "overwrite")
        log.info("gold table %s written to %s", name, path)


class StageRunner:
    """Bronze, silver and gold over one landing folder and one root, restartable."""

    def __init__(self, spark: SparkSession, landing_path: str, root: str):
        self.spark = spark
        self.landing_path = landing_path
        self.layout = Layout(root)
        self.ledger = Ledger(spark, self.layout.runs)

    def start(self) -> str:
        """Record a new run and return its id."""
        run_id = uuid.uuid4().hex
        self.ledger.record("run", run_id)
        return run_id

    def run_stage(self, stage: str, run_id: str) -> None:
        """Run one stage and record it as finished for ``run_id``."""
        if stage == "bronze":
            bronze_stage(self.spark, self.landing_path, self.layout.bronze)
        elif stage == "silver":
            silver_stage(self.spark, self.layout.bronze, self.layout.silver)
        elif stage == "gold":
            gold_stage(self.spark, self.layout.silver, self.layout.gold_root)
        else:
            raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}")
        self.ledger.record("stage", stage, run_id=run_id)

    def current_run(self) -> str:
        """The latest recorded run, or a new one when none exists."""
        runs = self.ledger.entries("run")
        return runs[-1].key if runs else self.start()

    def run(self) -> str:
        """A whole new run, stopping at the first failing stage."""
        run_id = self.start()
        for stage in STAGES:
            self.run_stage(stage, run_id)
        return run_id

    def unfinished(self, run_id: str) -> list[str]:
        """Stages of ``run_id`` that did not finish after the stage before them, from the first such stage on."""
        finished = {entry.key: entry.recorded_at for entry in self.ledger.entries("stage") if entry.run_id == run_id}
        before = None
        for position, stage in enumerate(STAGES):
            at = finished.get(stage)
            if at is None or (before is not None and at < before):
                return list(STAGES[position:])
            before = at
        return []

    def resume(self) -> str:
        """Finish the latest run: rerun its first unfinished stage and every later one.

        Starts a new run when none was recorded.
        """
        runs = self.ledger.entries("run")
        if not runs:
            return self.run()
        run_id = runs[-1].key
        for stage in self.unfinished(run_id):
            self.run_stage(stage, run_id)
        return run_id

    def manifest(self) -> DataFrame:
        """Rows of every table of the root, read back: ``zone, table_name, rows``."""
        parts = [("bronze", "sessions", self.layout.bronze), ("silver", "sessions", self.layout.silver)]
        parts += [("gold", name, self.layout.gold(name)) for name in GOLD_TABLES]
        return table_row_counts(self.spark, parts)


def table_row_counts(spark: SparkSession, tables: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rows of each ``(zone, table_name, path)`` Parquet table, read back, in one job; 0 for an empty folder."""
    # Counting reads no column. Any schema will do, and with one given an empty table needs no file to name it.
    frames = [
        spark.read.schema("any_column int").parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), F.col("rows"))
        for zone, name, path in tables
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--root", required=True, help="lakehouse root folder (any Hadoop URI)")
    parser.add_argument("--landing", required=True, help="folder of landed raw CSV files")
    parser.add_argument("stage", choices=STAGES + ("all", "resume"))
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"sessionlake-{args.stage}").getOrCreate()
    runner = StageRunner(spark, args.landing, args.root)
    try:
        if args.stage == "all":
            runner.run()
        elif args.stage == "resume":
            runner.resume()
        else:
            runner.run_stage(args.stage, runner.current_run())
    except Exception:
        log.exception("stage %s failed", args.stage)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
