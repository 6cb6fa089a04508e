"""Removing passages that stand in an earlier document, over a compacted graph of word sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.repeat_filter import seen_again, suspects
from sessionlake.llm.storage import discard, materialize
from sessionlake.llm.text_arrays import Texts, mix, slices, word_runs
from sessionlake.llm.text_cuts import covered, cut_spans, document_keys

WINDOW = 13
#: Words of the run that stands for a window: the one with the least hash of those within it.
ANCHOR = 8


def _windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and anchor of every window, and each text's offsets among them."""
    starts, ends, bounds = texts.words()
    words = texts.hashes(starts, ends)
    hashes, offsets = word_runs(words, bounds, WINDOW)
    runs, run_offsets = word_runs(words, bounds, ANCHOR)
    at = np.arange(len(hashes)) + np.repeat(run_offsets[:-1] - offsets[:-1], np.diff(offsets))
    anchors = runs[at] if len(at) else np.zeros(0, np.uint64)
    for step in range(1, WINDOW - ANCHOR + 1):
        anchors = np.minimum(anchors, runs[at + step]) if len(at) else anchors
    return hashes, mix(anchors), offsets  # the least hashes alone would crowd one part of a filter


def _new(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it in the same text."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return new


def _anchors(batch):
    for texts in slices(batch["text"]):
        _, anchors, offsets = _windows(texts)
        yield anchors[_new(anchors, offsets)]


def _paths(repeated):
    """Paths of consecutive windows that may repeat, cut at places which the words themselves decide.

    Windows that occur once are 0 in them.
    """
    def paths(batches):
        for batch in batches:
            for texts in slices(batch["text"]):
                hashes, anchors, offsets = _windows(texts)
                if not len(hashes):
                    continue
                text_starts = offsets[:-1][np.diff(offsets) > 0]
                cut = _new(anchors, offsets) & (anchors & np.uint64(0x700) == 0)
                cut[text_starts] = True
                starts = np.flatnonzero(cut)
                sizes = np.diff(np.append(starts, len(hashes)))
                place = (np.arange(len(hashes)) - np.repeat(starts, sizes)).astype(np.uint64)
                keys = [np.add.reduceat(mix(hashes + (place + np.uint64(1)) * np.uint64(salt)), starts).view(np.int64)
                        for salt in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
                suspected = suspects(repeated.value, anchors)
                chosen = np.flatnonzero(np.logical_or.reduceat(suspected, starts))
                row = np.searchsorted(offsets, starts[chosen], side="right") - 1
                data = np.where(suspected, hashes, 0).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].take(pa.array(row + texts.first_row)) for c in ("of_id", "of_text")),
                     pa.array((starts[chosen] - offsets[row]).astype(np.int32)), pa.array(sizes[chosen].astype(np.int32)),
                     *(pa.array(k[chosen]) for k in keys),
                     pa.array([data[8 * s:8 * (s + n)] for s, n in zip(starts[chosen].tolist(), sizes[chosen].tolist())], pa.binary())],
                    ["of_id", "of_text", "start", "size", "key_a", "key_b", "windows"])
    return paths


def _stored(batch):
    """The windows of paths that may repeat."""
    hashes = np.frombuffer(b"".join(batch["windows"].to_pylist()), np.uint64)
    return [hashes[hashes != 0]]


def _edges(repeated):
    """The windows of distinct paths that may stand in several of them."""
    def edges(batches):
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch["windows"].to_pylist()), np.uint64)
            sizes = batch["size"].to_numpy()
            row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keep = suspects(repeated.value, hashes) & (hashes != 0)
            taken = batch.select(["key_a", "key_b", "first_id"]).take(pa.array(row[keep]))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(place[keep].astype(np.int32)), pa.array(hashes[keep].view(np.int64))],
                                             ["key_a", "key_b", "first_id", "place", "window"])
    return edges


def _cut(texts: Texts, spans: pa.ListArray) -> tuple:
    """Bytes that stay when all covered words go with the white space after them."""
    starts, _, bounds = texts.words()
    gone = covered(spans, bounds, len(starts), WINDOW)
    following = np.append(starts[1:], len(texts.data))
    last = bounds[1:][np.diff(bounds) > 0] - 1
    following[last] = texts.offsets[1:][np.diff(bounds) > 0]
    change = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(change, starts[gone], 1)
    np.add.at(change, following[gone], -1)
    removed = np.concatenate([[0], np.cumsum(gone)])
    return np.cumsum(change[:-1]) == 0, np.diff(bounds), removed[bounds[1:]] - removed[bounds[:-1]]


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Documents without the words of any 13 consecutive words that also start in a document with a smaller ``doc_id``.

    Words end at ASCII white space and count as they are. Windows are judged on the input, not on what is left.
    Returns the input's columns with ``text`` cut, white space after removed words included, and ``n_words``
    (before) and ``n_removed``, which replace input columns of those names. NULL texts stay NULL, texts of fewer
    than 13 words stay whole, a NULL ``doc_id`` counts as the smallest and rows that repeat one are no smaller
    than each other.

    Windows are the edges of a graph whose nodes are the words that two neighbours share. Two Bloom filters
    (:mod:`~sessionlake.llm.repeat_filter`) leave out what occurs once. Of paths that repeat as a whole, one copy
    stays: all others are removed by their key alone. Only windows found in several different paths, which is
    where paths branch, are joined one by one, and lead back to each source by its place in the document.
    """
    texts = documents.select(*[c.alias(n) for n, c in document_keys().items()], "text")
    repeated = seen_again(texts.select("text"), _anchors)
    whole = materialize(texts.mapInArrow(
        _paths(repeated), "of_id long, of_text long, start int, size int, key_a long, key_b long, windows binary"), "whole-paths")
    distinct = materialize(whole.groupBy("key_a", "key_b").agg(
        F.min("of_id").alias("first_id"), F.first("size").alias("size"), F.first("windows").alias("windows")), "distinct-paths")
    paths = materialize(whole.drop("windows"), "paths")
    discard(whole)

    branching = seen_again(distinct.select("windows"), _stored)
    edges = materialize(distinct.mapInArrow(_edges(branching), "key_a long, key_b long, first_id long, place int, window long"), "edges")
    lowest = edges.groupBy("window").agg(F.min("first_id").alias("lowest"), F.max("first_id").alias("highest")).where("lowest < highest")
    parts = materialize(edges.join(lowest, "window").where("lowest < first_id")
                        .groupBy("key_a", "key_b").agg(F.collect_set("place").alias("places")), "places")
    discard(edges)
    known = distinct.select("key_a", "key_b", "first_id").join(parts, ["key_a", "key_b"], "left")

    start = F.col("start")
    spans = F.when(F.col("of_id") > F.col("first_id"), F.array(start, start + F.col("size"))) \
        .otherwise(F.flatten(F.transform("places", lambda p: F.array(start + p, start + p + 1))))
    found = paths.join(known, ["key_a", "key_b"]).where("of_id > first_id or places is not null") \
        .groupBy("of_id", "of_text").agg(F.flatten(F.collect_list(spans)).alias("spans"))
    spans = materialize(found, "spans")
    for table in (paths, distinct, parts):
        discard(table)
    return cut_spans(documents, spans, _cut, ("n_words", "n_removed"))
