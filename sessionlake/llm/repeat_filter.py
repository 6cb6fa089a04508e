"""Which hashes occur more than once in a corpus: an exact list of them, and a Bloom filter made from it.

Tasks send their hashes, eight bytes each and at most twice each, to the task that finds the repeats in
their part. The filter takes its size from the number of repeats, so it stays selective however large the
corpus is: a hash that it does not hold occurs once at most, and most of a corpus never has to be shuffled
to find its repeats. A hash that it holds is a suspect to be confirmed exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.storage import discard, materialize

PARTS_LOG2 = 8
#: Bits of the filter for each repeated hash, of which it sets two.
BITS_EACH = 8
#: The least and the largest filter, of 128 KB and 128 MB. Above that, suspects grow and results do not change.
LEAST_LOG2, MOST_LOG2 = 20, 30


def _bits(hashes: np.ndarray, part_log2: int) -> Iterator[np.ndarray]:
    """The two positions of each hash within its part."""
    mask = np.uint64((1 << part_log2) - 1)
    yield (hashes & mask).astype(np.int64)
    yield ((hashes >> np.uint64(29)) & mask).astype(np.int64)


def seen_again(corpus: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> Broadcast:
    """The filter of the repeats among the hashes that ``hashes_of`` finds in the rows, for :func:`suspects`."""
    def deal(batches):
        for batch in batches:
            hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes_of(batch)]), return_counts=True)
            hashes = np.sort(np.concatenate([hashes, hashes[counts > 1]]))
            cuts = np.searchsorted(hashes, np.arange(1, 1 << PARTS_LOG2, dtype=np.uint64) << np.uint64(64 - PARTS_LOG2))
            rows = [(i, h.tobytes()) for i, h in enumerate(np.split(hashes, cuts)) if len(h)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                              pa.array([r[1] for r in rows], pa.binary())], ["part", "hashes"])

    def repeats(batches):
        parts = {}
        for batch in batches:
            for part, hashes in zip(batch["part"].to_pylist(), batch["hashes"].to_pylist()):
                parts.setdefault(part, []).append(hashes)
        while parts:
            part, hashes = parts.popitem()
            hashes = np.sort(np.frombuffer(b"".join(hashes), np.uint64))
            again = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([again.tobytes()], pa.binary())], ["part", "hashes"])

    repeated = materialize(corpus.mapInArrow(deal, "part int, hashes binary").repartition("part")
                           .mapInArrow(repeats, "part int, hashes binary"), "repeats")
    count = (repeated.agg(F.sum(F.octet_length("hashes").cast("long"))).first()[0] or 0) // 8
    part_log2 = min(max((count * BITS_EACH).bit_length(), LEAST_LOG2), MOST_LOG2) - PARTS_LOG2

    def fill(batches):
        for batch in batches:
            for part, hashes in zip(batch["part"].to_pylist(), batch["hashes"].to_pylist()):
                bits = np.zeros(1 << part_log2, bool)
                for at in _bits(np.frombuffer(hashes, np.uint64), part_log2):
                    bits[at] = True
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())],
                                                 ["part", "bits"])

    whole = np.zeros((1 << PARTS_LOG2, (1 << part_log2) // 8), np.uint8)
    for part, bits in repeated.mapInArrow(fill, "part int, bits binary").toLocalIterator():
        whole[part] = np.frombuffer(bits, np.uint8)
    discard(repeated)
    return corpus.sparkSession.sparkContext.broadcast(whole)


def suspects(filter_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may occur more than once in the corpus; False is certain."""
    part = (hashes >> np.uint64(64 - PARTS_LOG2)).astype(np.int64)
    found = np.ones(len(hashes), bool)
    for at in _bits(hashes, int(filter_bits.shape[1] * 8).bit_length() - 1):
        found &= (filter_bits[part, at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
    return found
