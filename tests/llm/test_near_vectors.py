"""Near-duplicate vectors against a comparison of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sessionlake.llm import near_vectors as nv

COLUMNS = "vec_id long, embedding array<float>, label int"


def plainly(rows):
    vectors = [np.array(v, float) if v and None not in v else np.zeros(1) for _, v, _ in rows]
    group, links = list(range(len(rows))), [0] * len(rows)

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(vectors):
        for j in range(i):
            b = vectors[j]
            if rows[i][2] == rows[j][2] is not None and a.shape == b.shape and np.isfinite([a, b]).all() and a.any() and b.any() \
                    and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i], links[j] = links[i] + 1, links[j] + 1
                group[top(i)] = top(j)
    low = {}
    for i, row in enumerate(rows):
        low[top(i)] = min(low.get(top(i), row[0]), row[0])
    return sorted((r[0], links[i], low[top(i)], low[top(i)] == r[0]) for i, r in enumerate(rows))


def found(df):
    return sorted(map(tuple, nv.near_vectors(df).select("vec_id", "n_links", "component_id", "kept").collect()))


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK", 20)
    rng, rows = np.random.default_rng(3), []
    for base in range(60):
        centre = rng.normal(size=24)
        for _ in range((1, 2, 5, 70)[base % 4 if base < 8 else base % 3]):
            rows.append((len(rows), (centre + rng.normal(size=24) * rng.choice((0, 0.05, 0.2))).tolist(), int(rng.integers(0, 3)) if base % 5 else 1))
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf"), 1.0], [None, 1.0], [1.0, 1.0], [2.0, 2.0], [1e30, 1e30]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    assert found(spark.createDataFrame(rows, COLUMNS).repartition(3)) == plainly(rows)


def test_repeated_rows_and_empty_table(spark):
    out = nv.near_vectors(spark.createDataFrame([(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (None, [1.0, 0.0], 1)], COLUMNS))
    assert sorted(map(tuple, out.collect()), key=str) == [(5, 1, 5, True), (5, 1, 5, True), (None, 0, None, True)]
    assert found(spark.createDataFrame([], COLUMNS)) == []


def test_lone_pairs_of_a_large_label_whose_vectors_are_alike(spark):
    rng, n, size = np.random.default_rng(8), 6000, 64
    common = np.full(size, size ** -0.5)

    def across(v, *others):
        for other in others:
            v = v - (v * other).sum(1, keepdims=True) * other
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    own = across(rng.normal(size=(n, size)), common)
    first = 0.6 ** 0.5 * common + 0.4 ** 0.5 * own
    second = 0.935 * first + (1 - 0.935 ** 2) ** 0.5 * across(rng.normal(size=(n, size)), common, own)
    table = pa.table({"vec_id": np.arange(2 * n), "embedding": [*np.concatenate([first, second]).astype(np.float32)], "label": np.ones(2 * n, np.int32)})
    groups = {i: component for i, _, component, _ in found(spark.createDataFrame(table))}
    assert np.mean([groups[i] == groups[i + n] for i in range(n)]) > 0.998
