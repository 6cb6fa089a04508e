"""A quality classifier: random-indexing word vectors pooled per document, scored by a small network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.storage import materialize
from sessionlake.llm.text_arrays import Texts, mix, slices

ROWS, DIMENSIONS, HIDDEN = 1 << 14, 32, 32
#: Labelled documents that a model is fitted on at most.
SAMPLE = 20_000

_INDEX_VECTORS = np.random.default_rng(11).choice(np.array([-1, 0, 0, 1], np.float32), (ROWS, DIMENSIONS))


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Two tokens for every word, its letters and its form, as numbers below ``ROWS``, and each text's offsets.

    The form tells whether a word is in capitals, repeats the word before it, and which sign ends it.
    """
    starts, ends, bounds = texts.words()
    words = texts.lowered().hashes(starts, ends)
    last = texts.data[ends - 1].astype(np.uint64) if len(ends) else np.zeros(0, np.uint64)
    plain = (last >= 128) | (last >= 97) & (last <= 122)
    capitals = np.concatenate([[0], np.cumsum((texts.data >= 65) & (texts.data <= 90))])
    small = np.concatenate([[0], np.cumsum((texts.data >= 97) & (texts.data <= 122))])
    shouted = (capitals[ends] - capitals[starts] > 1) & (small[ends] == small[starts])
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[bounds[:-1][np.diff(bounds) > 0]] = False
    form = mix(np.where(plain, 0, last).astype(np.uint64) * np.uint64(4) + shouted * np.uint64(2) + again + np.uint64(1 << 32))
    return (np.stack([words, form], 1).ravel() % np.uint64(ROWS)).astype(np.int64), 2 * bounds


def _contexts(batches):
    """Sum of the index vectors of all neighbours of each token, two to either side, over a task's texts."""
    total = np.zeros((ROWS, DIMENSIONS), np.float64)
    for batch in batches:
        for texts in slices(batch["text"]):
            own, bounds = tokens(texts)
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))
            for step in (1, 2):
                same = text[step:] == text[:-step]
                left, right = own[:-step][same], own[step:][same]
                for d in range(DIMENSIONS):
                    total[:, d] += np.bincount(left, _INDEX_VECTORS[right, d], ROWS) + np.bincount(right, _INDEX_VECTORS[left, d], ROWS)
    seen = np.flatnonzero(total.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in (seen, *total[seen].astype(np.int64).T.copy())],
                                     ["token", *(f"d{d}" for d in range(DIMENSIONS))])


def word_vectors(documents: DataFrame) -> np.ndarray:
    """A vector for each token from its neighbours in all the documents. The executors add up what their tasks found."""
    names = [f"d{d}" for d in range(DIMENSIONS)]
    found = documents.select("text").mapInArrow(_contexts, ", ".join(f"{name} long" for name in ["token", *names]))
    rows = materialize(found.groupBy("token").agg(*[F.sum(name).alias(name) for name in names]), "contexts").toArrow()
    sums = np.zeros((ROWS, DIMENSIONS))
    sums[rows["token"].to_numpy()] = np.stack([rows[name].to_numpy() for name in names], 1)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """Per text: the mean vector of its words' letters and that of their forms; zeros without words."""
    own, bounds = tokens(texts)
    out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    full = np.diff(bounds) > 0
    if full.any():
        starts = bounds[:-1][full] // 2
        for half in (0, 1):
            sums = np.add.reduceat(vectors[own[half::2]], starts, axis=0)
            out[full, half * DIMENSIONS:(half + 1) * DIMENSIONS] = sums / (np.diff(bounds)[full, None] / 2)
    return out


@dataclass
class QualityModel:
    """Word vectors, the network's layers and the temperature that calibrates its probabilities."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden_weights, hidden_bias, weights, bias = self.layers
        return np.tanh((features - self.centre) / self.scale @ hidden_weights + hidden_bias) @ weights + bias

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features).astype(float) / self.temperature, -30, 30)))


def _train(model: QualityModel, x: np.ndarray, y: np.ndarray, rng: np.random.Generator, steps: int = 3000) -> None:
    """Fit the layers by Adam on small batches; a step takes 256 rows."""
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.layers]
    x = (x - model.centre) / model.scale
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), 256)
        inputs, (w1, b1, w2, b2) = x[rows], model.layers
        hidden = np.tanh(inputs @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
        back = error[:, None] * w2 * (1 - hidden ** 2)
        slopes = (inputs.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True))
        for weight, slope, (mean, square) in zip(model.layers, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            weight -= 0.005 * (1 - step / steps) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 5) -> QualityModel:
    """A model of ``labels`` (``doc_id``, ``quality`` 0 or 1), fitted on at most ``sample`` labelled documents.

    The word vectors come from all documents, labelled or not; only the network is fitted on the sample.
    Labels that are NULL or contradict each other count as missing. The sample depends on the ids alone. A
    fifth of it sets the temperature. Without labels of both kinds every score is 0.5.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id") \
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other") \
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample).select(F.col("doc_id").alias("known_id"), "quality")
    chosen = materialize(documents.select("doc_id", "text").join(known, F.col("doc_id") == F.col("known_id")).select("doc_id", "quality", "text"), "labelled")
    vectors = word_vectors(documents)

    def features(batches):
        for batch in batches:
            rows = np.concatenate([np.zeros((0, 2 * DIMENSIONS), np.float32), *(pooled(t, vectors) for t in slices(batch["text"]))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array([r.tobytes() for r in rows], pa.binary())],
                                             ["doc_id", "quality", "features"])

    rows = chosen.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text") \
        .mapInArrow(features, "doc_id long, quality int, features binary").toArrow().sort_by([("doc_id", "ascending"), ("features", "ascending")])
    x = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, 2 * DIMENSIONS)
    y = rows["quality"].to_numpy().astype(np.float32)
    rng = np.random.default_rng(seed)
    blank = QualityModel(vectors, np.zeros(x.shape[1], np.float32), np.ones(x.shape[1], np.float32),
                         [rng.normal(0, 0.1, (x.shape[1], HIDDEN)).astype(np.float32), np.zeros(HIDDEN, np.float32),
                          np.zeros(HIDDEN, np.float32), np.zeros(1, np.float32)])
    if len(np.unique(y)) < 2:
        return blank
    order = rng.permutation(len(x))
    held, used = order[::5], np.delete(order, np.s_[::5])
    blank.centre, blank.scale = x[used].mean(0), x[used].std(0) + 1e-3
    _train(blank, x[used], y[used], rng)
    logits = blank.logits(x[held]).astype(float)
    tried = np.geomspace(0.25, 8, 61)
    losses = [np.mean(np.logaddexp(0, np.where(y[held] == 1, -logits, logits) / t)) for t in tried]
    blank.temperature = float(tried[int(np.argmin(losses))])
    return blank


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents with ``score``, the probability that a text's label is 1; it replaces a column of that name.

    Only the text counts. NULL and empty texts get the score of a text without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")
    columns = [c for c in documents.columns if c != "score"]
    kept = [documents.columns.index(c) for c in columns]

    def score(batches):
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *(shared.value.scores(pooled(t, shared.value.vectors)) for t in slices(batch.column(at)))])
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(scores)], [*columns, "score"])

    schema = documents.select(*[f"`{c}`" for c in columns]).schema.add("score", "double")
    return documents.mapInArrow(score, schema)
