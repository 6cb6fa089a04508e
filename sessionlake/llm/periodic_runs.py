"""Stretches of text that repeat the same words over and over, found by matching blocks of a text with its own windows.

Long repetitions are typical of broken page dumps and looping generated text. A text is handled on its own, so nothing
is shuffled; NumPy works on many texts of a task at once. A task needs about 150 bytes for each word of the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.llm.storage import with_results
from sessionlake.llm.text_arrays import IS_SPACE, slices
from sessionlake.llm.word_ids import encode_words

#: A run has at least this many words and holds its period at least so many times.
MIN_LENGTH, MIN_TIMES = 24, 3
#: The shortest block looked up. Every run of ``MIN_LENGTH`` words with a period up to this holds a whole aligned one twice.
BLOCK_LOG2 = 3


RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


class SuffixOrder:
    """The suffixes of a sequence in order, and names for its blocks of 1, 2, 4 ... symbols: alike means equal names."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        slots, key, self.names, size = np.arange(n), symbols[self.order], [], 1
        name = np.empty(n + 1, np.int64)
        name[n] = -1
        while True:
            new = np.concatenate([[True], key[1:] != key[:-1]])
            name[self.order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
            self.names.append(name.astype(np.int32))
            # Only suffixes that still share a name are sorted further; a block that leaves the sequence is like no other.
            slots = slots[~(new & np.append(new[1:], True))]
            if not len(slots):
                return
            at = self.order[slots]
            later = np.where(at + size < n, name[np.minimum(at + size, n)], n + at)
            key = name[at] * (2 * n) + later
            ranked = np.argsort(key, kind="stable")
            self.order[slots], key, size = at[ranked], key[ranked], 2 * size

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, where ``a < b``."""
        done, last = np.zeros(len(a), np.int64), len(self.order)
        for level in reversed(range(len(self.names))):
            name = self.names[level]
            done += (name[a + done] == name[np.minimum(b + done, last)]).astype(np.int64) << level
        return done

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` equal those before ``b``, where ``a < b``."""
        done = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.names))):
            name, left = self.names[level], a - done - (1 << level)
            done += ((left >= 0) & (name[np.maximum(left, 0)] == name[np.maximum(b - done - (1 << level), 0)])).astype(np.int64) << level
        return done


class WaveletTree:
    """An array of numbers below ``2 ** bits`` that finds the next larger number within any of its ranges."""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits, self.ones = bits, []
        for bit in reversed(range(bits)):
            one = (values >> bit) & 1 == 1
            self.ones.append(np.concatenate([[0], np.cumsum(one)]))
            values = np.concatenate([values[~one], values[one]])

    def _levels(self, low, high):
        """Per bit, from the highest: the ranges' numbers without it, and a function that enters one half."""
        ranges = [low, high]
        for bit, ones in zip(reversed(range(self.bits)), self.ones):
            before = [ones[x] for x in ranges]
            without = (ranges[1] - ranges[0]) - (before[1] - before[0])

            def enter(one, before=before, zeros=len(ones) - 1 - ones[-1]):
                ranges[:] = [np.where(one, zeros + ones, x - ones) for x, ones in zip(ranges, before)]
            yield bit, without, enter

    def successor(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """For each range ``[low, high)`` the least number in it above ``than``, or -1."""
        rank = np.zeros(len(low), np.int64)
        for bit, without, enter in self._levels(low, high):
            one = ((than + 1) >> bit) & 1 == 1
            rank += np.where(one, without, 0)
            enter(one)
        exists, found = (rank < high - low) & (than + 1 < 1 << self.bits), np.zeros(len(low), np.int64)
        rank = np.where(exists, rank, 0)
        for bit, without, enter in self._levels(low, high):
            one = rank >= without
            rank -= np.where(one, without, 0)
            found |= one.astype(np.int64) << bit
            enter(one)
        return np.where(exists, found, -1)


def _blocks(longest: int):
    """Lengths of the blocks to look up and the distance of their starts, for all periods up to a third of ``longest``.

    A block is at least as long as the periods it stands for, so its next occurrence within a run lies one period on.
    Starts are so dense that every run holds a block and that next occurrence.
    """
    yield 1 << BLOCK_LOG2, 1 << BLOCK_LOG2
    half = 1 << (BLOCK_LOG2 - 1)
    while 6 * half < longest:
        yield 3 * half, half
        yield 4 * half, 2 * half
        half *= 2


def find_runs(symbols: np.ndarray, min_length: int = MIN_LENGTH, min_times: int = MIN_TIMES) -> np.ndarray:
    """Start, length and period of every run in a sequence of numbers, by start and then period.

    A run is a longest possible stretch with a smallest period, at least ``min_length`` long and ``min_times`` its period.
    """
    if min_length < MIN_LENGTH or min_times < MIN_TIMES:
        raise ValueError(f"runs shorter than {MIN_LENGTH} or {MIN_TIMES} periods are not all found")
    none = np.zeros((0, 3), np.int64)
    if len(symbols) < min_length:
        return none
    suffixes = SuffixOrder(symbols)
    if len(suffixes.names) <= BLOCK_LOG2 + 1:
        return none
    name = suffixes.names[BLOCK_LOG2][suffixes.order]
    same = name[1:] == name[:-1]
    at = suffixes.order[np.append(same, False) | np.append(False, same)]  # suffixes that start with a repeated block
    if not len(at):
        return none
    shared = np.concatenate([[0], suffixes.common(np.minimum(at[1:], at[:-1]), np.maximum(at[1:], at[:-1])), [0]])
    tree, found = WaveletTree(at, int(len(symbols)).bit_length()), []
    for size, step in _blocks(len(symbols)):
        edges = np.flatnonzero(shared < size)
        asked = np.flatnonzero(at % step == 0)
        group = np.searchsorted(edges, asked, side="right")
        low, high = edges[group - 1], edges[group]
        asked, low, high = (x[high - low > 1] for x in (asked, low, high))
        if not len(asked):
            continue
        first = at[asked]
        following = tree.successor(low, high, first)
        near = (following >= 0) & (following - first <= size)
        first, following = first[near], following[near]
        start = first - suffixes.common_before(first, following)
        end = following + suffixes.common(first, following)
        found.append(np.stack([start, end - start, following - first], axis=1))
    runs = np.unique(np.concatenate([none, *found]), axis=0)
    runs = runs[np.maximum(min_length, min_times * runs[:, 2]) <= runs[:, 1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(documents: DataFrame, min_length: int = MIN_LENGTH, min_times: int = MIN_TIMES) -> DataFrame:
    """Documents in which every run of repeating words is cut down to its first period.

    Words are what stands between white space, compared as they are. Returns the input's columns with ``text`` cut, and
    ``runs``, an array of ``start`` (number of the word, from 0), ``length`` and ``period`` in words, ordered by start
    and period, which replaces an input column of that name. A word goes with the white space behind it if any run
    holds it past that run's first period. NULL texts stay NULL, texts without runs stay as they are, and repeated
    rows are handled alike.
    """
    def collapse(batches):
        for batch in batches:
            texts, counts, found = [], [], []
            for part in slices(batch["input"].field("text")):
                starts, ends, words = part.words()
                ids, distinct = encode_words(part.data, ~IS_SPACE[part.data], starts, ends)
                text = np.repeat(np.arange(len(part)), np.diff(words))
                runs = find_runs(text * (len(distinct) + 1) + ids, min_length, min_times)
                stays = np.ones(len(part.data), bool)
                if len(runs):
                    change = np.zeros(len(starts) + 1, np.int64)
                    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                    gone = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                    until = np.append(starts[1:], len(part.data))[gone]
                    until = np.minimum(until, part.offsets[text[gone] + 1])
                    edge = np.zeros(len(part.data) + 1, np.int64)
                    np.add.at(edge, starts[gone], 1)
                    np.add.at(edge, until, -1)
                    stays = np.cumsum(edge[:-1]) == 0
                of = text[runs[:, 0]]
                counts.append(np.bincount(of, minlength=len(part)))
                found.append(runs - np.stack([words[of], 0 * of, 0 * of], axis=1))
                offsets = np.concatenate([[0], np.cumsum(stays)])[part.offsets]
                texts.append(pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(part.data[stays])]))
            runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
            offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))]).astype(np.int32)
            each = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch["input"], pa.concat_arrays(texts) if texts else pa.array([], pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), each)],
                ["input", "cut", "runs"])

    whole = documents.select(F.struct("*").alias("input"))
    schema = T.StructType([*whole.schema.fields, T.StructField("cut", T.BinaryType()), T.StructField("runs", RUNS)])
    return with_results(whole.mapInArrow(collapse, schema), documents.columns, {
        "text": F.when(F.col("input.text").isNotNull(), F.col("cut").cast("string")), "runs": F.col("runs")})
