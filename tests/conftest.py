"""Shared fixtures: one local Spark session, the test-table folders and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_NAMES = ("raw_sessions", "graded_sessions", "sessions_export_v2")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given in TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sessionlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sessionlake-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's tables."""
    return tempfile.mkdtemp(prefix="sessionlake-test-")


def _spark_normal(column, data_type):
    if isinstance(data_type, T.TimestampType) or isinstance(data_type, T.TimestampNTZType):
        return F.unix_micros(column.cast("timestamp"))
    if isinstance(data_type, T.DateType):
        return column.cast("string")
    if isinstance(data_type, T.StructType):
        return F.when(column.isNotNull(), F.struct(*[
            _spark_normal(column[f.name], f.dataType).alias(f.name) for f in data_type.fields]))
    return column


def _py_normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(_py_normal(v) for v in value.values())
    if isinstance(value, (tuple, list)):
        return tuple(_py_normal(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> Counter:
    """A multiset of normalised rows of a Spark result."""
    normal = df.select(*[_spark_normal(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])
    return Counter(_py_normal(tuple(row)) for row in normal.collect())


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    """Column names and a multiset of normalised rows of a DuckDB result over the test tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    rows = Counter(_py_normal(tuple(row)) for row in result.fetchall())
    con.close()
    return names, rows


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str) -> None:
    names, expected = duck_rows(sql, tables_dir)
    assert df.columns == names
    actual = spark_rows(df)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
