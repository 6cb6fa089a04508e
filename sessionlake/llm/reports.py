"""The corpus operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm.decontamination import benchmark_leaks
from sessionlake.llm.licences import licence_texts
from sessionlake.llm.line_dedup import drop_repeated_lines
from sessionlake.llm.near_duplicates import near_duplicates
from sessionlake.llm.near_vectors import near_vectors
from sessionlake.llm.periodic_runs import collapse_runs
from sessionlake.llm.personal_data import replace_personal_data
from sessionlake.llm.phrases import collocations
from sessionlake.llm.quality import fit_quality, score_quality
from sessionlake.llm.quality_rules import apply_rules
from sessionlake.llm.repeated_passages import drop_repeated_passages
from sessionlake.llm.repeated_strings import drop_repeated_strings
from sessionlake.llm.source_mix import WORD, mix_sources

#: Documents that score less are of low quality.
KEEP_SCORE = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _text_digest(column: str = "text"):
    return F.sha2(F.coalesce(F.col(column), F.lit("")).cast("binary"), 256).alias("kept_sha256")


def _words_joined(column: str):
    return F.array_join(F.regexp_extract_all(column, F.lit(WORD), F.lit(0)), " ")


def repeated_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many go because other documents hold them, and a digest of what stays."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", _text_digest())


def near_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set, its group of near duplicates and whether it stays."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def held_out():
    """Whether a document is in the fifth, by a checksum of its id, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with the ``score`` of a model that the labels of the other four fifths taught."""
    return score_quality(documents, fit_quality(documents, _table(spark, tables_dir, "labels").where(~held_out())))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability that its text is of good quality, and whether its label was held out."""
    return quality_scores(spark, _table(spark, tables_dir, "documents").select("doc_id", "text"), tables_dir) \
        .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document or line that is the text or notice of a known licence."""
    return licence_texts(_table(spark, tables_dir, "documents"))


def benchmark_leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark text that a document holds, small changes included."""
    return benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those of its source, the source's target and how many words the mix takes."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with stand-ins for the personal data and secrets in its text."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(documents, key="sessionlake reports").select("doc_id", "text", "n_replaced")


def near_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding: its links to near vectors of the same label, its group and whether it stays."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def repeated_strings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those in strings of 400 bytes that stand elsewhere too, and a digest of what stays."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_strings(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", _text_digest())


def quality_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of its words, symbols and repeats, whether it fails the basic rules, and whether it stays."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return apply_rules(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                         "base_failed", "kept", "broken")


def collocations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: the 2000 phrases of two to five words that belong together most."""
    return collocations(_table(spark, tables_dir, "documents"))


def periodic_runs_report(documents: DataFrame) -> DataFrame:
    """Per document: its runs of repeating words, the one repeated most often, and digests of all runs and of the words that stay."""
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(
        run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    found = collapse_runs(documents.select("doc_id", "text")).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.coalesce(_words_joined("text"), F.lit("")).cast("binary"), 256).alias("collapsed_sha256"))


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those in 13-word passages of earlier documents, and a digest of the words that stay."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(documents).withColumn("text", _words_joined("text")).select("doc_id", "n_words", "n_removed", _text_digest())
