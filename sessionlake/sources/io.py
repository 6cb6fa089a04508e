"""Reading and writing tables on any Hadoop-compatible path.

``read_table`` accepts csv, parquet, orc and json only. CSV is read with the
raw landing dialect: header names, every column as text, one record per line,
double quotes with a doubled quote as the escape, so embedded JSON survives.
``write_table`` writes any Spark format; CSV is written in that same dialect so
that it reads back unchanged. CSV and JSON files are compressed with gzip, and
hold a bounded number of rows so that large tables are still read in parallel.

Failures surface as :class:`TableReadError` / :class:`TableWriteError` naming
the path, chained to the underlying error. Argument problems are detected
before any file is touched.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("sessionlake.io")

# Formats the reader accepts, compared case-sensitively.
READ_FORMATS = ("csv", "parquet", "orc", "json")

# The landing CSV dialect, used for reading and for writing.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "inferSchema": "false",
    # Files whose header differs from the table's columns are an error, not read by position.
    "enforceSchema": "false",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Text is several times the size of the same rows in Parquet; a gzip file is read by one task.
TEXT_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000000"}

# Session rows hold much repeated text, which zstd packs a third smaller than Spark's default.
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}

# Text formats write timestamps with every microsecond and the zone offset, so
# that they read back as the same instant.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: Directories that one task writes to at the same time before it sorts its remaining rows by directory.
OPEN_DIRECTORIES = 8
_OPEN_DIRECTORIES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


class TableReadError(RuntimeError):
    """A table could not be read."""


class TableWriteError(RuntimeError):
    """A table could not be written."""


def table_path(root: str, folder: str | None = None, name: str | None = None) -> str:
    """Join a root URI, a folder and an optional file or table name.

    With no name the whole folder is addressed. Parts are joined with exactly
    one slash, so a name starting with ``/`` stays inside the folder.
    """
    parts = [root.rstrip("/")]
    for part in (folder, name):
        if part:
            parts.append(part.strip("/"))
    return "/".join(parts)


def read_table(spark: SparkSession, path: str | Sequence[str], format: str = "csv",
               schema: T.StructType | str | None = None,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a file or a folder of files as one table; nothing is scanned yet.

    ``path`` may also be a list of files or folders, read together in one
    scan. Raises :class:`TableReadError` for a format outside
    :data:`READ_FORMATS` before touching any path.
    """
    if format not in READ_FORMATS:
        raise TableReadError(
            f"cannot read {path}: format {format!r} is not one of {', '.join(READ_FORMATS)}")
    reader = spark.read.format(format)
    if format == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    if options:
        reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path if isinstance(path, str) else list(path))
    except Exception as error:
        raise TableReadError(f"cannot read {path}") from error


def audited(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in during the next action on ``df``.

    Counting while the table is written avoids a separate scan just to log
    its size; call :func:`log_audit` after the action.
    """
    observation = Observation(f"load_{name}")
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def log_audit(name: str, df: DataFrame, observation: Observation) -> int:
    """Log the observed row count and the column count of a loaded table."""
    rows = int(observation.get["rows"])
    log.info("%s loaded with %d rows and %d columns", name, rows, len(df.columns))
    return rows


@contextmanager
def open_directories(spark: SparkSession, count: int = OPEN_DIRECTORIES) -> Iterator[None]:
    """Within it, a task that writes to few partition directories does not sort its rows first.

    The sort would hold the task's whole rows in memory and spill them, however few directories there are.
    """
    before = spark.conf.get(_OPEN_DIRECTORIES_SETTING)
    spark.conf.set(_OPEN_DIRECTORIES_SETTING, str(count))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_DIRECTORIES_SETTING, before)


def write_table(df: DataFrame, path: str, format: str = "parquet", mode: str = "overwrite",
                partition_by: str | None = None, single_file: bool = False,
                options: Mapping[str, str] | None = None) -> None:
    """Write ``df`` to ``path``.

    ``partition_by`` names one column to split directories by; an unknown name
    is refused before anything is written. An overwrite replaces every old
    partition. ``single_file`` writes one file, or one per partition
    directory, by repartitioning (so the upstream work stays parallel).
    """
    if mode not in SAVE_MODES:
        raise TableWriteError(f"cannot write {path}: unknown save mode {mode!r}")
    if partition_by is not None and partition_by not in df.columns:
        raise TableWriteError(f"cannot write {path}: partition column {partition_by!r} is not in the table")
    if single_file:
        df = df.repartition(1) if partition_by is None else df.repartition(F.col(partition_by))
    writer = df.write.format(format).mode(mode)
    if format == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    if format == "parquet":
        writer = writer.options(**PARQUET_WRITE_OPTIONS)
    if format in ("csv", "json"):
        writer = writer.options(**TEXT_WRITE_OPTIONS).option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if partition_by is not None:
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "static")
    if single_file:
        writer = writer.option("maxRecordsPerFile", "0")
    if options:
        writer = writer.options(**options)
    try:
        with open_directories(df.sparkSession):
            writer.save(path)
    except Exception as error:
        raise TableWriteError(f"cannot write {path}") from error


def move_table(spark: SparkSession, source: str, path: str, schema: T.StructType) -> None:
    """Replace the Parquet table at ``path`` by the finished files of the flat one at ``source``, without writing a row again."""
    write_table(spark.createDataFrame([], schema), path, "parquet", "overwrite")
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    try:
        files = to_path(source).getFileSystem(spark._jsc.hadoopConfiguration())
        for file in files.globStatus(to_path(f"{source}/*.parquet")):
            if not files.rename(file.getPath(), to_path(path, file.getPath().getName())):
                raise OSError(f"cannot move {file.getPath()}")
    except Exception as error:
        raise TableWriteError(f"cannot write {path}") from error
