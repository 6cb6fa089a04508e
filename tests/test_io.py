"""Reading and writing tables: formats, dialect round trips, save modes, partitions and guards."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from sessionlake.functions.parsing import utc_text
from sessionlake.sources.io import (
    TableReadError,
    TableWriteError,
    audited,
    log_audit,
    read_table,
    table_path,
    write_table,
)
from sessionlake.sources.schema_guard import SchemaMismatch, append_matching, schema_differences

TEXT_SCHEMA = "fullVisitorId string, visitId string, device string, totals string, note string"

# Made-up raw rows for the test: embedded JSON with quotes, commas, tabs, an escaped
# quote and non-ASCII letters, padded ids, NULLs and a repeated row.
ODD_TEXT_ROWS = [
    ("0001234567890123456", "1709266097", '{"browser":"Chrome","operatingSystem":"Windows"}',
     '{"visits":1,\t"hits":"4"}', "plain"),
    ("  000042  ", "n/a", '{"browser":"Ch\\"rome ","deviceCategory":"désktop, tablet"}', None, 'say "hi", ok'),
    (None, None, None, "not json", None),
    ("12345", "0.9", '{"browser":"Opera"', "{}", " "),
    ("12345", "0.9", '{"browser":"Opera"', "{}", " "),
]


def test_table_path_joins_with_single_slashes():
    assert table_path("s3a://bucket/", "raw/", "file.csv") == "s3a://bucket/raw/file.csv"
    assert table_path("/data", "raw", None) == "/data/raw"
    assert table_path("/data", "raw", "/abs.csv") == "/data/raw/abs.csv"


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    frame = spark.createDataFrame(ODD_TEXT_ROWS, TEXT_SCHEMA)
    path = f"{scratch}/csv"
    write_table(frame.repartition(3), path, "csv")
    back = read_table(spark, path, "csv")
    assert back.columns == frame.columns
    assert sorted(back.collect(), key=repr) == sorted(frame.collect(), key=repr)


def test_csv_dialect_reads_an_empty_string_as_null(spark, scratch):
    # The landing dialect has a single empty marker: an empty field, quoted or not, is NULL.
    frame = spark.createDataFrame([("a", ""), ("b", None)], "k string, v string")
    write_table(frame, f"{scratch}/csv", "csv")
    assert sorted(read_table(spark, f"{scratch}/csv", "csv").collect()) == [("a", None), ("b", None)]


@pytest.mark.parametrize("format", ["json", "orc", "parquet"])
def test_other_formats_round_trip(spark, scratch, format):
    frame = spark.createDataFrame(ODD_TEXT_ROWS, TEXT_SCHEMA)
    write_table(frame, f"{scratch}/{format}", format)
    back = read_table(spark, f"{scratch}/{format}", format, schema=frame.schema)
    assert frame.exceptAll(back).count() == 0 and back.exceptAll(frame).count() == 0


@pytest.mark.parametrize("format", ["csv", "json"])
def test_text_files_are_compressed(spark, scratch, format):
    rows = spark.range(0, 20_000, 1, 1).select(F.concat(F.lit('{"browser":"Chrome","language":"'), "id", F.lit('"}')).alias("device"))
    write_table(rows, f"{scratch}/text", format)
    size = sum(os.path.getsize(f"{scratch}/text/{name}") for name in os.listdir(f"{scratch}/text"))
    assert size < 20_000 * 36 / 4
    assert read_table(spark, f"{scratch}/text", format, schema=rows.schema).exceptAll(rows).isEmpty()


def test_few_directories_are_written_without_a_sort(spark, scratch):
    def open_at_once(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"grade": ["CLEAN", "FAIL"], "open": [
                int(TaskContext.get().getLocalProperty("spark.sql.maxConcurrentOutputFileWriters") or 0)] * 2})

    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_table(spark.range(0, 1, 1, 1).mapInArrow(open_at_once, "grade string, open long"), f"{scratch}/table", partition_by="grade")
    assert [row.open >= 3 for row in spark.read.parquet(f"{scratch}/table").collect()] == [True, True]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_unknown_formats_are_refused_before_reading(spark, scratch):
    for format in ("CSV", "Parquet", "avro", "delta", "text", ""):
        with pytest.raises(TableReadError, match="is not one of"):
            read_table(spark, f"{scratch}/does-not-exist", format)


def test_read_failures_name_the_source(spark, scratch):
    with pytest.raises(TableReadError, match="does-not-exist"):
        read_table(spark, f"{scratch}/does-not-exist", "parquet")


def test_one_named_file_or_the_whole_folder(spark, scratch):
    frame = spark.createDataFrame(ODD_TEXT_ROWS, TEXT_SCHEMA)
    write_table(frame.where(F.col("fullVisitorId") == "12345"), table_path(scratch, "landing", "a"), "parquet")
    write_table(frame.where(F.col("fullVisitorId") != "12345"), table_path(scratch, "landing", "b"), "parquet")
    assert read_table(spark, table_path(scratch, "landing", "a"), "parquet").count() == 2
    assert read_table(spark, table_path(scratch, "landing", "b"), "parquet").count() == 2
    both = read_table(spark, [table_path(scratch, "landing", "a"), table_path(scratch, "landing", "b")], "parquet")
    assert both.count() == 4


def test_save_modes(spark, scratch):
    frame = spark.range(5).withColumnRenamed("id", "n")
    outcomes = {}
    for mode, expected in (("overwrite", 3), ("append", 8), ("ignore", 5), ("error", 5)):
        path = f"{scratch}/{mode}"
        write_table(frame, path)
        try:
            write_table(frame.limit(3), path, mode=mode)
            outcomes[mode] = True
        except TableWriteError:
            outcomes[mode] = False
        assert spark.read.parquet(path).count() == expected, mode
    assert outcomes == {"overwrite": True, "append": True, "ignore": True, "error": False}


def test_partitioned_overwrite_replaces_every_partition(spark, scratch):
    path = f"{scratch}/by_grade"
    first = spark.createDataFrame([("a", "OLD"), ("b", "OLD")], "v string, grade string")
    second = spark.createDataFrame([("c", "NEW")], "v string, grade string")
    write_table(first, path, partition_by="grade")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(second, path, mode="overwrite", partition_by="grade")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert sorted(name for name in os.listdir(path) if not name.startswith((".", "_"))) == ["grade=NEW"]


def test_unknown_partition_column_is_refused_before_writing(spark, scratch):
    path = f"{scratch}/guarded"
    with pytest.raises(TableWriteError, match="quality_band"):
        write_table(spark.range(3), path, partition_by="quality_band")
    assert not os.path.exists(path)


def _data_files(folder):
    return [name for name in os.listdir(folder) if name.startswith("part-")]


def test_single_file_writes(spark, scratch):
    frame = spark.range(100).withColumn("grade", (F.col("id") % 3).cast("string")).repartition(7)
    write_table(frame, f"{scratch}/flat", single_file=True)
    write_table(frame, f"{scratch}/parts", partition_by="grade", single_file=True)
    assert len(_data_files(f"{scratch}/flat")) == 1
    for grade in ("0", "1", "2"):
        assert len(_data_files(f"{scratch}/parts/grade={grade}")) == 1


def test_load_audit_counts_during_the_write(spark, scratch):
    frame, observation = audited(spark.range(42), "numbers")
    write_table(frame, f"{scratch}/audited")
    assert log_audit("numbers", frame, observation) == 42


def test_schema_checked_append(spark, scratch):
    target = f"{scratch}/target"
    base = spark.createDataFrame([("a", 1, dt.datetime(2024, 1, 1))], "s string, n long, t timestamp")
    base.write.parquet(target)
    append_matching(spark, base.select("t", "n", "s"), target)
    assert spark.read.parquet(target).count() == 2
    for batch, message in (
        (base.withColumn("n", F.col("n").cast("int")), "column n is int, expected bigint"),
        (base.drop("t"), "missing column t"),
        (base.withColumnRenamed("s", "S"), "unexpected column S"),
    ):
        with pytest.raises(SchemaMismatch, match=message):
            append_matching(spark, batch, target)
    assert spark.read.parquet(target).count() == 2


def test_schema_comparison_ignores_nullability(spark):
    nullable = spark.createDataFrame([("a",)], "s string").schema
    required = spark.range(1).selectExpr("'a' AS s").schema
    assert schema_differences(nullable, required) == []


def test_odd_raw_rows_round_trip_through_landing_csv(spark, scratch, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_sessions.parquet")
    as_text = raw.withColumn("landed_at", utc_text(F.col("landed_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    write_table(as_text.repartition(5), f"{scratch}/landing", "csv")
    back = read_table(spark, f"{scratch}/landing", "csv")
    assert back.columns == as_text.columns
    assert as_text.exceptAll(back).count() == 0 and back.exceptAll(as_text).count() == 0


@pytest.mark.parametrize("format", ["json", "orc", "parquet"])
def test_odd_typed_export_round_trips(spark, scratch, odd_dir, format):
    export = spark.read.parquet(f"{odd_dir}/sessions_export_v2.parquet")
    write_table(export, f"{scratch}/{format}", format)
    back = read_table(spark, f"{scratch}/{format}", format, schema=export.schema)
    assert export.exceptAll(back).count() == 0 and back.exceptAll(export).count() == 0
