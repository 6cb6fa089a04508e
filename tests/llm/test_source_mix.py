"""Mixing sources: targets by hand, words taken against them. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sessionlake.llm.source_mix import mix_sources


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= most * sizes[s]}
        target |= {s: most * sizes[s] for s in full} if full else {s: unit * weight[s] for s in free}
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    return target


def test_words_taken_meet_the_targets(documents):
    rng = random.Random(2)
    names = ["b", "a", None, "ä", "B", ""]
    rows = [(i, " ".join(["w"] * rng.choice((0, 5, 20, 60))), rng.choice(names[:2] + names)) for i in range(1500)]
    rows = [*[(i, t, s if s != "a" else "a") for i, t, s in rows], (9000, None, "b"), (9001, None, "only empty")]
    df = documents(rows).repartition(3)
    out = mix_sources(df).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in out:
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    target = plain_targets(sizes)
    assert len(out) == len(rows)
    for r in out:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
    assert all(abs(taken[s] - target[s]) <= 30.001 for s in sizes)
    assert sorted(map(str, out)) == sorted(map(str, mix_sources(df.repartition(7)).collect()))


def test_preferred_documents_are_taken_more_often(documents):
    df = documents([(i, "one two", "abc"[i % 3]) for i in range(3000)])
    out = mix_sources(df, weights=(1,), share=0.5, preference=F.when(F.col("doc_id") < 1500, 4.0).otherwise(1.0))
    copies = {r[0]: r[1] for r in out.groupBy(F.col("doc_id") < 1500).agg(F.sum("copies")).collect()}
    assert copies[True] + copies[False] == 1500 and 900 < copies[True] < 1100  # odds of 2 against 1/2


def test_columns_of_the_input_stay(documents):
    df = documents([(1, "a b", "x"), (1, "a b", "x")]).withColumns({"size": F.lit("old"), "part": F.lit(3), "step": F.lit(4)})
    out = mix_sources(df)
    assert out.columns == [*df.columns, "source_size", "target", "copies", "taken"]
    assert {(r["size"], r["part"], r["step"]) for r in out.collect()} == {(2, 3, 4)}


def test_empty_table_and_texts_without_words(documents):
    assert mix_sources(documents([])).count() == 0
    assert [(r["target"], r["taken"]) for r in mix_sources(documents([(1, None), (2, " ")])).collect()] == [(0.0, 0)] * 2
