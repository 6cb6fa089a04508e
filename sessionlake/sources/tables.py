"""Loading the session tables of a folder that holds one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SESSIONS = "raw_sessions"
GRADED_SESSIONS = "graded_sessions"
SESSIONS_EXPORT_V2 = "sessions_export_v2"


def table_location(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with the schema its files carry."""
    return spark.read.parquet(table_location(tables_dir, name))


def raw_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed session records, every session column as text."""
    return load(spark, tables_dir, RAW_SESSIONS)


def graded_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions graded by an earlier silver run."""
    return load(spark, tables_dir, GRADED_SESSIONS)


def sessions_export_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions from the newer, typed export."""
    return load(spark, tables_dir, SESSIONS_EXPORT_V2)
