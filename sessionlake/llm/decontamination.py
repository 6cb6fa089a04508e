"""Finding texts of benchmarks in documents, small changes included, by q-gram counts and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.text_arrays import LOWER, Texts, mix, slices

Q = 8
#: Benchmark texts searched for in one pass over the documents, in bytes; it bounds what is broadcast.
BLOCK_BYTES = 2 << 20
_PRESENT_LOG2 = 24
#: Longer texts are also searched for in passages of this many bytes that count, each half a passage after the last.
PASSAGE = 160

#: Bytes that count: digits, letters and everything beyond ASCII. Case, white space and punctuation do not.
COUNTS = np.zeros(256, bool)
COUNTS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _bare(texts: Texts) -> Texts:
    data = LOWER[texts.data]
    keep = COUNTS[data]
    return Texts(data[keep], np.concatenate([[0], np.cumsum(keep)])[texts.offsets], texts.first_row)


def _word_starts(texts: Texts) -> np.ndarray:
    """For each byte that counts: whether the one before it in the text does not."""
    keep = COUNTS[LOWER[texts.data]]
    starts = np.append(True, ~keep[:-1])[:len(keep)]
    starts[texts.offsets[texts.offsets < len(keep)]] = True
    return starts[keep]


def _passages(size: int) -> list[tuple[int, int]]:
    """Start and end of the parts of a text to look for, itself first."""
    return [(0, size), *((start, start + PASSAGE) for start in sorted({*range(0, size - PASSAGE, PASSAGE // 2), size - PASSAGE}) if size > PASSAGE)]


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number."""
    return np.ndarray(max(0, len(data) - Q + 1), "<u8", data.tobytes(), strides=(1,)) if len(data) >= Q else np.zeros(0, np.uint64)


class _Items:
    """Benchmark texts, their passages and all q-grams. ``edits``: how many changes are allowed; ``least``: q-grams shared
    at least then. Texts of fewer than ``min_chars`` bytes must be ``exact``."""

    def __init__(self, ids: list[int], texts: list[np.ndarray], percent: int, min_chars: int):
        parts = [(i, text[start:end]) for i, text in zip(ids, texts) for start, end in _passages(len(text))]
        self.ids, texts = np.array([i for i, _ in parts]), [text for _, text in parts]
        self.texts, self.sizes = texts, np.array([len(t) for t in texts])
        self.exact = self.sizes < min_chars
        self.edits = np.where(self.exact, 0, self.sizes * percent // 100)
        self.least = np.maximum(self.sizes + 1 - Q * (self.edits + 1), 1)
        grams = [_grams(t) for t in texts]
        order = np.argsort(every := np.concatenate(grams), kind="stable")
        self.grams = every[order]
        self.item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.present = np.zeros(1 << _PRESENT_LOG2, bool)
        self.present[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (mix(grams) >> np.uint64(64 - _PRESENT_LOG2)).astype(np.int64)

    def shared(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, item and place in the item of every q-gram that the text shares with an item."""
        at = np.flatnonzero(self.present[self._slot(grams)])
        low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        times = high - low
        every = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(at, times), self.item[every], self.place[every]


def _distances(data: np.ndarray, items: list[np.ndarray], starts: np.ndarray, lows: np.ndarray, highs: np.ndarray, width: int) -> np.ndarray:
    """Edits between each item and the part of its text that fits it best, over the diagonals ``starts`` to ``starts + width``."""
    sizes = np.array([len(i) for i in items])
    longest = int(sizes.max())
    wanted = np.zeros((len(items), longest), np.uint8)
    for row, item in zip(wanted, items):
        row[:len(item)] = item
    at = starts[:, None] + np.arange(longest + width)
    near = np.where((at >= lows[:, None]) & (at < highs[:, None]), data[np.clip(at, 0, len(data) - 1)], 1)
    steps, cost, out = np.arange(width), np.zeros((len(items), width), np.int64), np.zeros(len(items), np.int64)
    for i in range(longest):
        best = cost + (near[:, i:i + width] != wanted[:, i:i + 1])
        best[:, :-1] = np.minimum(best[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(best - steps, axis=1) + steps
        ends = sizes == i + 1
        out[ends] = cost[ends].min(1)
    return out


def _stands_alone(texts: Texts, bare: Texts, text: int, item: np.ndarray, start: int) -> bool:
    """Whether the item stands at ``start`` or the byte behind it, as whole words."""
    end = bare.offsets[text + 1]
    one = Texts(texts.data[texts.offsets[text]:texts.offsets[text + 1]], np.array([0, texts.offsets[text + 1] - texts.offsets[text]]))
    words = np.append(_word_starts(one), True)
    for at in (start, start + 1):
        place = at - bare.offsets[text]
        if place >= 0 and at + len(item) <= end and words[place] and words[place + len(item)] and np.array_equal(bare.data[at:at + len(item)], item):
            return True
    return False


def _leaks(texts: Texts, items: _Items) -> np.ndarray:
    """Text number, id, edits and size of every item that a text holds, as rows; for a part of an item, of its best one."""
    bare, found = _bare(texts), []
    at, item, place = items.shared(_grams(bare.data))
    text = bare.text_of(at)
    inside = at + Q <= bare.offsets[text + 1]
    at, item, place, text = at[inside], item[inside], place[inside], text[inside]
    step = items.edits[item] + 1
    band = (at - place + len(bare.data)) // step
    bands = 2 * len(bare.data) + 2
    keys, counts = np.unique(((text * len(items.ids) + item) * bands + band + np.array([[0], [1]])).ravel(), return_counts=True)
    item = keys // bands % len(items.ids)
    dense = counts >= items.least[item]
    keys, item = keys[dense], item[dense]
    text, start = keys // bands // len(items.ids), (keys % bands - 1) * (items.edits[item] + 1) - len(bare.data)
    order = np.argsort(items.sizes[item], kind="stable")
    for part in np.array_split(order, len(order) // 64 + 1):
        if len(part):
            edits = _distances(bare.data, [items.texts[i] for i in item[part]], start[part], bare.offsets[text[part]],
                               bare.offsets[text[part] + 1], 2 * int(items.edits[item[part]].max()) + 2)
            near = edits <= items.edits[item[part]]
            for i in np.flatnonzero(near & items.exact[item[part]]):
                near[i] = _stands_alone(texts, bare, text[part[i]], items.texts[item[part[i]]], start[part[i]])
            found.append(np.stack([text[part], items.ids[item[part]], edits, items.sizes[item[part]]], 1)[near])
    found = np.concatenate([np.zeros((0, 4), np.int64), *found])
    found = found[np.lexsort((found[:, 2], -found[:, 3], found[:, 1], found[:, 0]))]
    return found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(1)])] if len(found) else found


def _blocks(benchmark: DataFrame, percent: int, min_chars: int, min_exact: int) -> Iterator[Broadcast]:
    """The items of at least ``min_exact`` bytes that count, a bounded number of bytes at a time."""
    ids, texts = [], []

    def block():
        return benchmark.sparkSession.sparkContext.broadcast(_Items(ids, texts, percent, min_chars))

    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct() \
            .toLocalIterator():
        text = _bare(next(slices(pa.array([row["text"]])))).data
        if len(text) >= max(Q, min_exact):
            ids.append(row["item_id"])
            texts.append(text)
        if sum(map(len, texts)) >= BLOCK_BYTES:
            yield block()
            ids, texts = [], []
    if ids:
        yield block()


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = 8, min_chars: int = 40, min_exact: int = 16) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``size`` for every benchmark text that a document holds, whole or in part.

    A document holds a text if some part of it turns into the text by changing, adding or removing at most
    ``percent`` percent of its bytes, where only digits, letters and bytes beyond ASCII count and A-Z equal a-z.
    Of an item longer than ``PASSAGE`` such bytes one passage is enough, so whoever copies one and a half passages
    of it in a row is found; ``size`` tells how much was found, the whole item if possible. Items of fewer than
    ``min_chars`` bytes count only unchanged and as whole words; those of fewer than ``min_exact`` are not looked for,
    as they may stand anywhere by chance, nor are rows without ``item_id`` or text. NULL and empty documents hold
    nothing; repeated rows give repeated results.

    Such a part shares a known least number of q-grams with the item within a narrow band of diagonals,
    so only bands with that many are aligned. Benchmarks larger than ``BLOCK_BYTES`` take further passes.
    """
    found = None
    for items in _blocks(benchmark, percent, min_chars, min_exact):
        def search(batches, items=items):
            for batch in batches:
                for texts in slices(batch["text"]):
                    text, item, edits, size = _leaks(texts, items.value).T
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(text + texts.first_row)), *map(pa.array, (item, edits, size))],
                                                     ["doc_id", "item_id", "edits", "size"])
        part = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, edits long, size long")
        found = part if found is None else found.union(part)
    return found if found is not None else documents.sparkSession.createDataFrame([], "doc_id long, item_id long, edits long, size long")


def without_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = 8, min_chars: int = 40, min_exact: int = 16) -> DataFrame:
    """The documents that hold no benchmark text, as :func:`benchmark_leaks` finds them, unchanged."""
    for items in _blocks(benchmark, percent, min_chars, min_exact):
        def clean(batches, items=items):
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for texts in slices(batch.column(at)):
                    keep[_leaks(texts, items.value)[:, 0] + texts.first_row] = False
                yield batch.filter(pa.array(keep))
        at = documents.columns.index("text")
        documents = documents.mapInArrow(clean, documents.schema)
    return documents
