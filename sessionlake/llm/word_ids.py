"""Exact numbers for the words of many texts, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def encode_words(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, equal for equal bytes only, and the distinct words in the order of their numbers.

    Word ``i`` is ``data[starts[i]:ends[i]]``; ``inside`` tells which bytes of ``data`` belong to words.
    """
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary
