"""Cutting spans out of texts that stand in another table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.storage import with_results
from sessionlake.llm.text_arrays import Texts, slices

#: Stands for a NULL ``doc_id``, which counts as the smallest.
NO_ID = -(1 << 63)


def document_keys(prefix: str = "") -> dict[str, Column]:
    """What tells documents apart: the id and a hash of the text. Rows alike in both are treated alike."""
    return {"of_id": F.coalesce(F.col(f"{prefix}doc_id").cast("long"), F.lit(NO_ID)), "of_text": F.xxhash64(f"{prefix}text")}


def covered(spans: pa.ListArray, offsets: np.ndarray, n: int, reach: int) -> np.ndarray:
    """Which of ``n`` places the spans cover.

    ``spans`` holds for each text numbers in pairs, first and last-but-one start of windows that are
    ``reach`` places long, counted from the text's own offset.
    """
    pairs = spans.flatten().to_numpy().reshape(-1, 2)
    text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy() // 2)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, offsets[text] + pairs[:, 0], 1)
    np.add.at(change, offsets[text] + pairs[:, 1] + reach - 1, -1)
    return np.cumsum(change[:-1]) > 0


def cut_spans(documents: DataFrame, spans: DataFrame, cut: Callable[[Texts, pa.ListArray], tuple], counts: tuple[str, ...]) -> DataFrame:
    """The documents with ``text`` cut and the columns ``counts`` added, which replace columns of those names.

    ``spans`` has ``of_id``, ``of_text`` and ``spans``, an array of integers. ``cut`` gets some texts and
    their spans and returns which bytes stay and an array for each of ``counts``. NULL texts stay NULL.
    """
    whole = documents.select(F.struct("*").alias("input"), *[c.alias(f"own_{n}") for n, c in document_keys().items()])
    joined = whole.join(spans, (F.col("own_of_id") == F.col("of_id")) & (F.col("own_of_text") == F.col("of_text")), "left") \
        .select("input", "spans")

    def rewrite(batches):
        for batch in batches:
            texts, numbers = batch["input"].field("text"), []
            parts = []
            for part in slices(texts):
                stays, *found = cut(part, batch["spans"].slice(part.first_row, len(part)))
                offsets = np.concatenate([[0], np.cumsum(stays)])[part.offsets]
                parts.append(pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(part.data[stays])]))
                numbers.append(found)
            text = pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["input"], text, *(pa.array(np.concatenate([np.zeros(0, np.int64), *(n[i] for n in numbers)]).astype(np.int64))
                                         for i in range(len(counts)))], ["input", "cut", *counts])

    schema = joined.select("input").schema.add("cut", "binary")
    for name in counts:
        schema = schema.add(name, "long")
    done = joined.mapInArrow(rewrite, schema)
    return with_results(done, documents.columns, {
        "text": F.when(F.col("input.text").isNotNull(), F.col("cut").cast("string")), **{name: F.col(name) for name in counts}})
