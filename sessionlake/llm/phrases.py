"""Word sequences that stand together more often than their parts would by chance.

The corpus is cut into shards, each small enough for one task. A shard's words are numbered and indexed in both
directions (an FM-index for either reading direction, kept in step), so that a phrase grows by one word at either end
without a look at the text. Shards report how often they hold a phrase; Spark adds the figures up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.llm.storage import materialize
from sessionlake.llm.text_arrays import LOWER, mix, slices
from sessionlake.llm.word_ids import encode_words

#: A shard ends with the text that brings it to this size.
SHARD_BYTES = 8 << 20

_BREAKS, _BLANKS = np.zeros(256, bool), np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_BLANKS[list(b" \t")] = True


def _number(texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts as numbers from 1 in reading order, with a 0 around every piece, and the distinct words."""
    parts = []
    for data, offsets in texts:
        ended = np.full(len(data) + len(offsets) - 1, 10, np.uint8)  # a line feed behind each text ends its last piece
        ended[np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))] = LOWER[data]
        parts.append(ended)
    data = np.concatenate(parts)
    inside = ~(_BREAKS[data] | _BLANKS[data])
    edges = np.diff(np.concatenate([[False], inside]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    ids, words = encode_words(data, inside, starts, ends)
    piece = np.cumsum(_BREAKS[data])[starts]
    place = np.arange(1, len(ids) + 1) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    numbers = np.zeros(place[-1] + 2 if len(ids) else 1, np.int32)
    numbers[place] = ids + 1
    return numbers, words


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of a task as numbered shards of one language each."""
    held, size, made = {}, 0, 0

    def flush():
        nonlocal made
        for lang, texts in held.items():
            numbers, words = _number(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([(TaskContext.get().partitionId() << 32) + made]), pa.array([lang]), pa.array([np.count_nonzero(numbers)]),
                 pa.array([zlib.compress(b"\n".join(words.to_pylist()), 1)], pa.binary()),
                 pa.array([_pack(numbers)], pa.binary()), pa.array([len(numbers)])], ["shard", "lang", "n_words", "words", "numbers", "size"])
            made += 1

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for part in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                held.setdefault(lang, []).append((part.data, part.offsets))
                size += len(part.data)
                if size >= SHARD_BYTES:
                    yield from flush()
                    held, size = {}, 0
    yield from flush()


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all lowest bytes first, which takes about half the room."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), np.uint8).reshape(4, n).T.copy().view(np.int32)[:, 0]


class _Reading:
    """The index of one reading direction, for phrases of up to ``depth`` words: rows are the places of the shard,
    sorted by the words from there on. ``before`` is the word that precedes a row's place, ``to`` the row of that word.
    """

    def __init__(self, numbers: np.ndarray, depth: int):
        name, size = numbers.astype(np.int64), 1
        while size < depth:
            step = min(size, depth - size)
            _, name = np.unique(name * (int(name.max()) + 1) + np.roll(name, -step), return_inverse=True)
            size += step
        order = np.argsort(name, kind="stable")
        row = np.empty(len(order), np.int64)
        row[order] = np.arange(len(order))
        self.before, self.to = numbers[order - 1], row[order - 1]


class ShardIndex:
    """Phrases of a shard as ranges of rows in both reading directions: ``(ahead, back, size, words)``, where ``words``
    has a column for each word of the phrases."""

    def __init__(self, numbers: np.ndarray, depth: int):
        self.ahead, self.back = _Reading(numbers, depth), _Reading(numbers[::-1], depth)
        counts = np.bincount(numbers)
        known = np.flatnonzero(counts)[1:] if counts[0] else np.flatnonzero(counts)
        first = (np.cumsum(counts) - counts)[known]
        self.single = first, first, counts[known], known[:, None]

    def grow(self, phrases: tuple, right: bool) -> tuple:
        """Every phrase with every word that stands at its right (or left) end somewhere within the same piece."""
        ahead, back, size, words = phrases
        reading, own, other = (self.back, back, ahead) if right else (self.ahead, ahead, back)
        begin = np.cumsum(size) - size
        phrase = np.repeat(np.arange(len(size)), size)
        rows = np.arange(len(phrase)) + (own - begin)[phrase]
        key = phrase * (int(reading.before.max(initial=0)) + 1) + reading.before[rows]
        sort = np.argsort(key, kind="stable")
        key = key[sort]
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        of, word, count = phrase[sort[start]], reading.before[rows[sort[start]]], np.diff(np.append(start, len(key)))
        lowest = np.minimum.reduceat(reading.to[rows[sort]], start) if len(start) else start
        grown = lowest, other[of] + start - begin[of], count
        keep = word > 0
        joined = np.concatenate([words[of], word[:, None]] if right else [word[:, None], words[of]], axis=1)
        own, other, count = (x[keep] for x in grown)
        return (other, own, count, joined[keep]) if right else (own, other, count, joined[keep])


def _pair_hashes(lang: str, words: pa.Array, pairs: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of words, the same in every shard."""
    texts = next(slices(pa.concat_arrays([pa.array([lang], pa.binary()), words]).cast(pa.string()), 1 << 62))
    hashes = texts.hashes(texts.offsets[:-1], texts.offsets[1:])
    return mix(hashes[0] + hashes[pairs[:, 0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[pairs[:, 1]]).view(np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(len(batch)):
            words = pa.array(zlib.decompress(batch["words"][i].as_py()).split(b"\n"), pa.binary())  # no word holds a line feed
            yield (batch["lang"][i].as_py(), words, _unpack(batch["numbers"][i].as_py(), batch["size"][i].as_py()),
                   batch.slice(i, 1))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each shard holds each pair of neighbouring words."""
    for lang, words, numbers, row in _rows(batches):
        index = ShardIndex(numbers, 2)
        _, _, count, pairs = index.grow(index.single, right=True)
        shard = np.full(len(count), row["shard"][0].as_py())
        yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(_pair_hashes(lang, words, pairs)), pa.array(count)], ["shard", "pair", "n"])


def _phrases(max_words: int):
    def phrases(batches):
        """How often each shard holds each word, and each phrase whose neighbouring words are all frequent pairs."""
        for lang, words, numbers, row in _rows(batches):
            index = ShardIndex(numbers, max_words)
            found = index.grow(index.single, right=True)
            frequent = np.isin(_pair_hashes(lang, words, found[3]), row["frequent"][0].values.to_numpy())
            found, base = tuple(x[frequent] for x in found), len(words) + 1
            known = np.sort(found[3][:, 0].astype(np.int64) * base + found[3][:, 1])
            for length in range(1, max_words + 1):
                if length > 2:
                    right = length % 2 == 1
                    found = index.grow(found, right)
                    end = found[3][:, -2:] if right else found[3][:, :2]
                    keep = np.isin(end[:, 0].astype(np.int64) * base + end[:, 1], known)
                    found = tuple(x[keep] for x in found)
                _, _, count, spelt = index.single if length == 1 else found
                text = pc.binary_join_element_wise(*[words.take(pa.array(column - 1)) for column in spelt.T], b" ") if len(spelt) else pa.array([], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(count), pa.string()), text.cast(pa.string()), pa.array(np.full(len(count), length, np.int32)), pa.array(count)],
                    ["lang", "phrase", "length", "n"])
    return phrases


def count_phrases(documents: DataFrame, min_count: int = 100, max_words: int = 5) -> tuple[DataFrame, DataFrame]:
    """Per language, ``phrase``, ``length`` and ``count`` of every phrase found ``min_count`` times; and ``lang`` and ``n``, all words.

    A first count of pairs, by hash, tells each shard which pairs can be part of a frequent phrase; hashes that
    collide only let more through. The counts returned are of the words themselves.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shards = materialize(texts.mapInArrow(_shards, "shard long, lang string, n_words long, words binary, numbers binary, size long"), "shards")
    pairs = shards.mapInArrow(_pairs, "shard long, pair long, n long")
    frequent = pairs.withColumn("total", F.sum("n").over(Window.partitionBy("pair"))).where(F.col("total") >= min_count) \
        .groupBy("shard").agg(F.collect_list("pair").alias("frequent"))
    frequent = materialize(frequent, "frequent-pairs")
    told = shards.join(frequent, "shard", "left").withColumn("frequent", F.coalesce("frequent", F.array().cast("array<long>")))
    counted = told.mapInArrow(_phrases(max_words), "lang string, phrase string, length int, n long") \
        .groupBy("lang", "phrase", "length").agg(F.sum("n").alias("count")).where(F.col("count") >= min_count)
    return materialize(counted, "phrases"), materialize(shards.groupBy("lang").agg(F.sum("n_words").alias("n")), "languages")


def collocations(documents: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A-Z count as a-z. Texts are cut into pieces at ``. , ; : ! ?`` and line ends and those into words at spaces and tabs;
    phrases of 2 to ``max_words`` words lie within a piece. A phrase found ``a`` times among ``n`` words is cut in two
    where that gives the lowest ``1000 * a * n / (l * r)``, rounded down; ``l`` and ``r`` are the counts of the two parts
    and the first such place counts. A phrase that a longer one holds just as often is left out for it.

    Returns ``lang`` (NULL counts as ``und``), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, the best
    first; ties go to the more frequent phrase, then to the first by its bytes. NULL texts are empty, repeated rows count
    each time, and other columns don't matter.
    """
    known, languages = count_phrases(documents, min_count, max_words)
    words = F.split("phrase", " ")
    cut = known.where("length > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))) \
        .select("lang", "phrase", "length", F.col("count").alias("a"), "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
                F.array_join(F.slice(words, F.col("k") + 1, F.col("length")), " ").alias("rest"))
    parts = materialize(cut.join(known.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
                        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
                        .join(languages, "lang"), "phrase-parts")

    exact = {name: F.col(name).cast("decimal(38,0)") for name in ("a", "l", "r", "n")}
    score = F.call_function("div", exact["a"] * exact["n"] * 1000, exact["l"] * exact["r"])
    scored = parts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A phrase is held by a longer one as often as by itself only if one word more, before or behind it, is enough.
    absorbed = parts.where("k = 1 and a >= r").select("lang", F.col("rest").alias("phrase")) \
        .union(parts.where("k = length - 1 and a >= l").select("lang", "first")).distinct()

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    left = scored.join(absorbed, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # The best of each partition first, so that the last step gets a bounded number of rows for each.
    few = left.withColumn("part", F.spark_partition_id()) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
