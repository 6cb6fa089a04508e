"""Removing every byte string of 400 bytes or more that a corpus holds twice, by refining buckets of shorter strings."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.arrow_groups import whole_groups
from sessionlake.llm.repeat_filter import seen_again, suspects
from sessionlake.llm.storage import materialize
from sessionlake.llm.text_arrays import SLICE_BYTES, Texts, mix, slices
from sessionlake.llm.text_cuts import covered, cut_spans, document_keys

LENGTH = 400
#: Strings of this length make the first buckets. Doubling it must lead to ``ANCHOR`` and ``LENGTH``.
FIRST = 25
ANCHOR = 50
#: Distinct pieces with one anchor that meet in a task at once.
BLOCK = 1000


def _buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and anchor of every string of ``LENGTH`` bytes within one text, each text's offsets among them, and
    whether the anchor starts the string.

    The bucket of a string twice as long is that of its first half refined by the bucket found at the later
    offset. The anchor is the least bucket of ``ANCHOR`` bytes within the string.
    """
    counts = np.maximum(np.diff(texts.offsets) - LENGTH + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), offsets, np.zeros(0, bool)
    at = np.arange(offsets[-1]) + np.repeat(texts.offsets[:-1] - offsets[:-1], counts)
    first = np.arange(len(texts.data) - FIRST + 1)
    bucket, size = texts.hashes(first, first + FIRST), FIRST
    while size < LENGTH:
        bucket = mix(bucket[:-size] * np.uint64(0x9E3779B97F4A7C15) + bucket[size:])
        size *= 2
        if size == ANCHOR:
            short = bucket
    least, span, whole = short, 1, LENGTH - ANCHOR + 1
    while 2 * span <= whole:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    anchors = np.minimum(least[at], least[at + whole - span])
    return bucket[at], mix(anchors), offsets, short[at] == anchors  # the least hashes alone would crowd one part of a filter


def _new(anchors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each anchor differs from the one before it in the same text."""
    new = np.ones(len(anchors), bool)
    new[1:] = anchors[1:] != anchors[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return new


def _runs(anchors: np.ndarray, offsets: np.ndarray, leads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and size of every run of strings with one anchor, and whether the anchor stands twice in it."""
    new = _new(anchors, offsets)
    starts = np.flatnonzero(new)
    # An anchor that starts a string and is still the anchor of the next one has a copy behind it.
    return starts, np.diff(np.append(starts, len(new))), np.logical_or.reduceat(leads & ~np.append(new[1:], True), starts)


def _anchors(batch):
    """The anchors of all texts, twice where one stands twice within reach of itself."""
    for texts in slices(batch["text"]):
        _, anchors, offsets, leads = _buckets(texts)
        if len(anchors):
            starts, _, twice = _runs(anchors, offsets, leads)
            yield np.concatenate([anchors[starts], anchors[starts][twice]])


def _pieces(repeated):
    """The text of every run whose anchor may stand elsewhere too."""
    def pieces(batches):
        for batch in batches:
            for texts in slices(batch["text"]):
                _, anchors, offsets, leads = _buckets(texts)
                if not len(anchors):
                    continue
                starts, sizes, twice = _runs(anchors, offsets, leads)
                chosen = suspects(repeated.value, anchors[starts])
                starts, sizes, twice = starts[chosen], sizes[chosen], twice[chosen]
                row = np.searchsorted(offsets, starts, side="right") - 1
                places, data = starts - offsets[row], texts.data.tobytes()
                found = [data[a:a + n + LENGTH - 1] for a, n in zip((texts.offsets[row] + places).tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].take(pa.array(row + texts.first_row)) for c in ("of_id", "of_text")), pa.array(places), pa.array(sizes),
                     pa.array(anchors[starts].view(np.int64)), pa.array(twice),
                     pa.array([hashlib.blake2b(piece, digest_size=16).digest() for piece in found], pa.binary()), pa.array(found, pa.binary())],
                    ["of_id", "of_text", "start", "size", "anchor", "twice", "digest", "piece"])
    return pieces


def _repeats(batches):
    """For the pieces of each meeting: where strings start that stand in it twice, as pairs of first and last-but-one."""
    for rows, bounds in whole_groups(batches, "meeting"):
        size = np.concatenate([[0], np.cumsum([len(p) for p in rows["piece"].to_pylist()])])
        start = 0
        while start < len(rows):
            # Whole meetings of about a slice together, or a single larger one.
            end = int(bounds[max(np.searchsorted(size[bounds], size[start] + SLICE_BYTES, side="right") - 1, np.searchsorted(bounds, start, side="right"))])
            part = rows.slice(start, end - start)
            buckets, _, offsets, _ = _buckets(next(slices(part["piece"], 1 << 62)))
            meeting = np.repeat(part["meeting"].to_numpy().view(np.uint64), np.diff(offsets))
            _, same, times = np.unique(mix(buckets + meeting * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
            again = np.concatenate([[False], times[same] > 1, [False]])
            ends = np.zeros(len(again), bool)
            ends[offsets] = True
            edge = again[1:-1] & (~again[:-2] | ends[:-2])
            first = np.flatnonzero(edge)
            last = np.flatnonzero(again[1:-1] & (~again[2:] | ends[1:-1])) + 1
            row = np.searchsorted(offsets, first, side="right") - 1
            yield pa.RecordBatch.from_arrays([part["digest"].combine_chunks().take(pa.array(row)), pa.array(first - offsets[row]), pa.array(last - offsets[row])],
                                             ["digest", "first", "last"])
            start = end


def _cut(texts: Texts, spans: pa.ListArray) -> tuple:
    """Bytes that stay, and each text's length, removed bytes and removed runs."""
    gone = covered(spans, texts.offsets, len(texts.data), LENGTH)
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    inner = texts.offsets[texts.offsets < len(gone)]
    begins[inner] = gone[inner]
    removed, runs = (np.concatenate([[0], np.cumsum(x)])[texts.offsets] for x in (gone, begins))
    return ~gone, np.diff(texts.offsets), np.diff(removed), np.diff(runs)


def drop_repeated_strings(documents: DataFrame) -> DataFrame:
    """Documents without any byte covered by a string of 400 bytes that starts at least twice in the corpus.

    Texts are UTF-8 bytes; strings never cross documents but may repeat within one, overlap included, and are
    judged on the input. All copies go. Returns the input's columns with ``text`` cut, and ``n_bytes`` (before),
    ``n_removed`` and ``n_spans`` (removed runs), which replace input columns of those names. A cut may fall
    inside a character; ``make_valid_utf8`` repairs such texts. NULL texts stay NULL, shorter texts stay whole.
    Rows alike in ``doc_id`` and text are copies of each other.

    Two Bloom filters over sparse anchors leave out what occurs once. Pieces of text with one anchor that repeat as
    a whole need no closer look than their digest. Distinct pieces with an anchor in common meet, block by block if
    they are many, and their strings are told apart by buckets: those of 25 bytes, refined by the buckets at later
    offsets until they stand for 400 bytes.
    """
    texts = documents.select(*[c.alias(n) for n, c in document_keys().items()], "text")
    repeated = seen_again(texts.select("text"), _anchors)
    pieces = materialize(texts.mapInArrow(_pieces(repeated), "of_id long, of_text long, start long, size long, anchor long, "
                                          "twice boolean, digest binary, piece binary"), "pieces")
    distinct = materialize(pieces.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.first("twice").alias("twice"), F.first("piece").alias("piece")), "distinct-pieces")

    crowds = distinct.groupBy(F.col("anchor").alias("of")).agg(F.count("*").alias("n"), F.max("twice").alias("any")) \
        .where("n > 1 or any").select("of", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    meetings = distinct.join(crowds, F.col("anchor") == F.col("of")).withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("digest", "piece", F.xxhash64("anchor", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"))
    parts = materialize(meetings.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_repeats, "digest binary, first long, last long"), "repeats") \
        .groupBy("digest").agg(F.collect_set(F.struct("first", "last")).alias("places"))
    known = distinct.select("digest", "copies").join(parts, "digest", "left").where("copies > 1 or places is not null")

    start = F.col("start")
    spans = F.when(F.col("copies") > 1, F.array(start, start + F.col("size"))) \
        .otherwise(F.flatten(F.transform("places", lambda p: F.array(start + p["first"], start + p["last"]))))
    found = pieces.select("of_id", "of_text", "start", "size", "digest").join(known, "digest") \
        .groupBy("of_id", "of_text").agg(F.flatten(F.collect_list(spans)).alias("spans"))
    return cut_spans(documents, found, _cut, ("n_bytes", "n_removed", "n_spans"))
