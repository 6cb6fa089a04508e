"""Removing lines that many documents share, such as menus, footers and notices."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.repeat_filter import seen_again, suspects
from sessionlake.llm.storage import with_results
from sessionlake.llm.text_arrays import IS_SPACE, Texts, slices


def _line_keys(texts: Texts, min_chars: int) -> tuple[np.ndarray, ...]:
    """Text number, line number, key start and key end of every line whose key is long enough."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]))
    first = np.searchsorted(breaks, texts.offsets) + np.arange(len(texts) + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    solid = np.concatenate([[-1], np.flatnonzero(~IS_SPACE[texts.data]), [len(texts.data)]])
    key_starts = np.minimum(solid[np.searchsorted(solid, starts)], ends)
    key_ends = np.maximum(solid[np.searchsorted(solid, ends) - 1] + 1, key_starts)
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    long = np.flatnonzero((key_ends > key_starts) & (chars[key_ends] - chars[key_starts] >= min_chars))
    return text[long], (np.arange(len(text)) - first[text])[long], key_starts[long], key_ends[long]


def drop_repeated_lines(documents: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them hold.

    A line's key is the line without white space at both ends and with A-Z in lower case; only keys of
    at least ``min_chars`` characters count. A repeated line stays in the document with the largest
    ``doc_id`` that holds it, each time it stands there, and goes from all others.

    Returns the input's columns with ``text`` cut, and ``n_lines`` (before) and ``n_dropped``, which
    replace input columns of those names. A NULL or empty text is one empty line and stays as it is.
    Rows are documents even where they repeat a ``doc_id``; if the largest one repeats, its lines stay
    in all its rows. A NULL ``doc_id`` counts as the smallest.

    A Bloom filter of repeated lines finds the suspects (:mod:`~sessionlake.llm.repeat_filter`). Only those
    are shuffled, under a 128-bit digest of the key, to count their documents.
    """
    def hashes_of(batch):
        for texts in slices(batch["text"]):
            *_, starts, ends = _line_keys(texts, min_chars)
            yield texts.lowered().hashes(starts, ends)

    repeated = seen_again(documents.select("text"), hashes_of)

    def suspected(batches):
        for batch in batches:
            rows, lines, digests, first = [], [], [], []
            for texts in slices(batch["text"]):
                texts = texts.lowered()
                found = _line_keys(texts, min_chars)
                keep = suspects(repeated.value, texts.hashes(*found[2:]))
                data, seen = texts.data.tobytes(), set()
                for row, line, start, end in zip(*(x[keep].tolist() for x in found)):
                    digest = hashlib.blake2b(data[start:end], digest_size=16).digest()
                    rows.append(row + texts.first_row)
                    lines.append(line)
                    digests.append(digest)
                    first.append((row, digest) not in seen)
                    seen.add((row, digest))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), batch["text_key"].take(pa.array(rows, pa.int64())),
                 pa.array(lines, pa.int32()), pa.array(digests, pa.binary()), pa.array(first, pa.bool_())],
                ["doc_id", "text_key", "line", "digest", "first"])

    keyed = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    lines = keyed.mapInArrow(suspected, "doc_id long, text_key long, line int, digest binary, first boolean")
    shared = lines.groupBy("digest").agg(F.count_if("first").alias("docs"), F.max("doc_id").alias("keeper")) \
        .where(F.col("docs") >= min_docs)
    dropped = lines.join(shared, "digest").where(~F.col("doc_id").eqNullSafe(F.col("keeper"))) \
        .groupBy(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_key")) \
        .agg(F.collect_set("line").alias("dropped"))
    whole = documents.select(F.struct("*").alias("input"))
    joined = whole.join(dropped, F.col("input.doc_id").cast("long").eqNullSafe(F.col("dropped_id"))
                        & (F.xxhash64("input.text") == F.col("dropped_key")), "left")
    text = F.col("input.text")
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("dropped", i)), "\n")
    return with_results(joined, documents.columns, {
        "text": F.when(F.col("dropped").isNull(), text).otherwise(kept),
        "n_lines": (F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))), F.lit(0)) + 1).cast("long"),
        "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long")})
