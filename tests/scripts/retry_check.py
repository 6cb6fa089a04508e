"""Run the raw daily KPIs twice: once normally, once with every task failing on its first attempt.

Prints the number of injected failures, then ``same`` when both runs give the same rows. Run with
the repository on PYTHONPATH, the folder of test tables and an empty folder for failure markers.
"""

from __future__ import annotations

import os
import sys
import uuid

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.operators import marts
from sessionlake.operators.partitioning import spread_rows
from sessionlake.operators.sessions import validate_sessions


MARKERS = sys.argv[2] if len(sys.argv) > 2 else "."


def _fail_first_attempt(_value):
    # A made-up fault for the check: every task's first attempt dies, as if its executor was lost.
    if TaskContext.get().attemptNumber() == 0:
        open(os.path.join(MARKERS, uuid.uuid4().hex), "w").close()
        raise RuntimeError("injected task failure")
    return True


# Deterministic: pushed down into the scan, so it fails the tasks that write the shuffle.
fail_in_scan = F.udf(_fail_first_attempt, T.BooleanType())
# Non-deterministic: kept above the shuffle, so it fails the tasks that read it.
fail_after_shuffle = F.udf(_fail_first_attempt, T.BooleanType()).asNondeterministic()


def main() -> None:
    tables_dir = sys.argv[1]
    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "6").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    raw = spark.read.parquet(f"{tables_dir}/raw_sessions.parquet")
    clean_run = marts.daily_kpis(validate_sessions(spread_rows(raw))).collect()
    spread = spread_rows(raw.where(fail_in_scan(F.col("visitId"))), partitions=6)
    faulty = spread.where(fail_after_shuffle(F.col("fullVisitorId")))
    faulty_run = marts.daily_kpis(validate_sessions(faulty)).collect()
    print(len(os.listdir(MARKERS)))
    print("same" if sorted(map(repr, clean_run)) == sorted(map(repr, faulty_run)) else "different")


if __name__ == "__main__":
    main()
