"""Documents that share most of their five-word shingles, found by min-max hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.arrow_groups import whole_groups
from sessionlake.llm.components import connected_components, local_components
from sessionlake.llm.repeat_filter import seen_again, suspects
from sessionlake.llm.storage import materialize
from sessionlake.llm.text_arrays import Texts, mix, slices, word_runs

SHINGLE_WORDS = 5
#: A pair at the threshold shares no band once in 6,500 times; one at 0.85 once in 2 million.
BANDS, BAND_ROWS = 16, 3
#: Of a signature's 48 places, a pair at the threshold shares at least so many but for one time in 50,000.
PLAUSIBLE = 22
#: Documents of one bucket that meet in a task at once.
BLOCK = 1000

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, BANDS * BAND_ROWS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and each text's offsets among them.

    A text of fewer than ``n`` words has its whole word sequence as its one shingle, an empty one none.
    """
    texts = texts.lowered()
    starts, ends, bounds = texts.words()
    words = texts.hashes(starts, ends)
    runs, offsets = word_runs(words, bounds, n)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        runs[start:end].sort()
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    sets, offsets = runs[new], np.concatenate([[0], np.cumsum(new)])[offsets]
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = [mix(np.array([int(w) * 3 + int(counts[i]) & (1 << 64) - 1 for w in
                           [_sequence(words[bounds[i]:bounds[i + 1]])]], np.uint64))[0] for i in short]
    return np.insert(sets, offsets[short], np.array(whole, np.uint64)), \
        offsets + np.searchsorted(short, np.arange(len(offsets)))


def _sequence(words: np.ndarray) -> int:
    total = 0
    for word in words.tolist():
        total = (total * 0x9E3779B97F4A7C15 + word) & (1 << 64) - 1
    return total


def signatures(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per non-empty set: its minimum and its maximum under each of 24 permutations, 16 bits of each."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    out = np.empty((len(starts), 2 * len(_MULTIPLIERS)), np.uint16)
    half = len(_MULTIPLIERS)
    for i, multiplier in enumerate(_MULTIPLIERS if len(starts) else ()):
        permuted = sets * multiplier
        for at, pick in ((i, np.minimum), (half + i, np.maximum)):
            out[:, at] = mix(pick.reduceat(permuted, starts)).astype(np.uint16)
    return out


def _sketch(batches):
    for batch in batches:
        for texts in slices(batch["text"]):
            sets, offsets = shingle_sets(texts)
            sizes = np.diff(offsets)
            full = sizes > 0
            marks = np.zeros((len(texts), BANDS * BAND_ROWS), np.uint16)
            marks[full] = signatures(sets, offsets)
            digest = np.zeros((2, len(texts)), np.uint64)
            if len(sets):
                digest[0, full] = np.add.reduceat(mix(sets), offsets[:-1][full])
                digest[1, full] = np.bitwise_xor.reduceat(mix(sets + np.uint64(1)), offsets[:-1][full])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(texts.first_row, len(texts)), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digest),
                 pa.array([m.tobytes() for m in marks], pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "marks"])


def _band_keys(batches):
    """The buckets of each document: band number and the 48 bits of the signature in that band."""
    for batch in batches:
        marks = np.frombuffer(b"".join(batch["marks"].to_pylist()), np.uint16).reshape(-1, BANDS, BAND_ROWS).astype(np.int64)
        keys = marks[:, :, 0] | marks[:, :, 1] << 16 | marks[:, :, 2] << 32 | np.arange(BANDS) << 48
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(batch["doc_id"].to_numpy(), BANDS))],
                                         ["bucket", "doc_id"])


def _plausible(batches):
    """The documents of each bucket that may be near another one, counting each pair in its first common band."""
    for rows, bounds in whole_groups(batches, "meeting"):
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint16).reshape(-1, BANDS * BAND_ROWS)
        size, band = rows["n_shingles"].to_numpy(), rows["bucket"].to_numpy() >> 48
        block, same_block = rows["block"].to_numpy(), rows["same_block"].to_numpy()
        end, near = np.repeat(bounds[1:], np.diff(bounds)), np.zeros(len(size), bool)
        i, step = np.arange(len(size)), 1
        while len(i := i[i + step < end[i]]):
            j = i + step
            fit = (4 * np.minimum(size[i], size[j]) >= 3 * np.maximum(size[i], size[j])) & (same_block[i] | (block[i] != block[j]))
            a, b = i[fit], j[fit]
            equal = marks[a] == marks[b]
            found = (equal.sum(1) >= PLAUSIBLE) & (equal.reshape(-1, BANDS, BAND_ROWS).all(2).argmax(1) == band[a])
            near[a[found]] = near[b[found]] = True
            step += 1
        yield from rows.filter(pa.array(near)).select(["meeting", "doc_id"]).to_batches()


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share."""
    if len(sets) == 2:
        both = np.sort(np.concatenate(sets))
        shared = np.count_nonzero(both[1:] == both[:-1])
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = holders[value] > 1
    column = (np.cumsum(holders > 1) - 1)[value[repeated]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[repeated][order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        holds = np.zeros((len(sets), 2048), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        total += holds @ holds.T
    return total.astype(np.int64)


def _confirm(percent):
    def links(batches):
        for rows, bounds in whole_groups(batches, "meeting"):
            ids, sets = rows["doc_id"].to_numpy(), rows["shingles"].to_pylist()
            left, right = [], []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                group = [np.frombuffer(s, np.uint64) for s in sets[start:end]]
                if len(group) < 2:
                    continue
                sizes, common = np.array([len(s) for s in group]), _common(group)
                linked = np.argwhere(np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1))
                root = local_components(len(group), *linked.T)
                own = ids[start:end]
                low = np.full(len(group), np.iinfo(np.int64).max)
                np.minimum.at(low, root, own)
                tied = low[root] != own
                left.append(own[tied])
                right.append(low[root][tied])
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])
    return links


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more of their shingle sets.

    A-Z count as a-z and words end at ASCII white space. Returns ``doc_id``, ``n_shingles`` (the size of
    the set), ``component_id`` (the smallest ``doc_id`` reachable over links, itself included) and ``kept``
    (whether that is the document itself), one row per input row. A NULL or empty text has an empty set and
    links with nothing, and so does a row without ``doc_id``, which is kept. Rows that repeat a ``doc_id``
    are one document: they get the same group.

    Equal sets become one first. A signature of minima and maxima then puts documents into buckets, where
    signatures rule out most pairs; what is left is compared on full sets. Tasks return at most one link per
    document and bucket, never all pairs. Buckets of more than ``BLOCK`` documents meet block by block, so
    that no task holds more than two blocks.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, marks binary"), "sketches")
    in_play = sketches.where("n_shingles > 0 and doc_id is not null")
    same = ["set_a", "set_b", "n_shingles"]
    first = materialize(in_play.groupBy(*same).agg(F.min(F.struct("doc_id", "marks")).alias("first"))
                        .select("first.*", *same), "distinct")
    members = first.select("doc_id", "marks").mapInArrow(_band_keys, "bucket long, doc_id long")
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    meetings = members.join(crowded, "bucket") \
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))) \
        .select("bucket", "doc_id", "block", (F.col("block") == F.col("other")).alias("same_block"), F.xxhash64(
            "bucket", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"))
    plausible = materialize(
        meetings.join(first.select("doc_id", "marks", "n_shingles"), "doc_id").repartition("meeting")
        .sortWithinPartitions("meeting").mapInArrow(_plausible, "meeting long, doc_id long"), "plausible")

    wanted = seen_again(plausible.select("doc_id"), lambda batch: [mix(batch["doc_id"].to_numpy().view(np.uint64))] * 2)

    def full_sets(batches):
        for batch in batches:
            ids = batch["doc_id"].fill_null(0).to_numpy()
            batch = batch.filter(pa.array(suspects(wanted.value, mix(ids.view(np.uint64)))))
            for part in slices(batch["text"]):
                sets, offsets = shingle_sets(part)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first_row, len(part)),
                     pa.array([s.tobytes() for s in np.split(sets, offsets[1:-1])], pa.binary())], ["doc_id", "shingles"])

    links = plausible.join(texts.mapInArrow(full_sets, "doc_id long, shingles binary"), "doc_id") \
        .repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_confirm(percent), "a long, b long")
    groups = connected_components(links)
    lowest = first.join(groups, F.col("doc_id") == F.col("id"), "left") \
        .select(*same, F.coalesce("component", "doc_id").alias("component"))
    found = sketches.join(lowest, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The documents that :func:`near_duplicates` keeps, one of each group, unchanged.

    Of rows alike in ``doc_id`` and text one stays.
    """
    dropped = near_duplicates(documents, percent).where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id")).distinct()
    return documents.join(dropped, F.col("doc_id") == F.col("dropped_id"), "left_anti").dropDuplicates(["doc_id", "text"])
