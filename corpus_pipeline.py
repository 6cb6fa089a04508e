"""From raw documents to a training mix: five stages, each over all that the one before it kept.

``run(spark, tables_dir)`` applies them to the table ``documents`` of a folder that also holds ``labels``
(``doc_id``, ``quality``) and ``benchmark`` (``item_id``, ``text``). Every stage takes the session, the
documents and the folder, and its result is written to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm.decontamination import without_leaks
from sessionlake.llm.line_dedup import drop_repeated_lines
from sessionlake.llm.near_duplicates import drop_near_duplicates
from sessionlake.llm.reports import KEEP_SCORE, quality_scores
from sessionlake.llm.source_mix import mix_sources
from sessionlake.llm.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    return quality_scores(spark, docs, tables_dir).where(F.col("score") >= KEEP_SCORE).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the lines that many of them share; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: every document as often as the weights of the sources ask, numbered by ``copy``."""
    mixed = mix_sources(docs.drop("copy")).where("copies > 0")
    return mixed.select(*[c for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the documents in a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), "documents")
    return docs
