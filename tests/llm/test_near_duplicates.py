"""Near duplicates against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sessionlake.llm import near_duplicates as nd


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plainly(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return [(i, len(sets[i]), top(i), top(i) == i) for i in ids]


def made_up(seed=3, bases=25):
    rng, rows = random.Random(seed), []
    for _ in range(bases):
        words = [rng.choice("alpha Beta gamma delta épée zeta eta theta".split()) + str(rng.randrange(60)) for _ in range(rng.choice((3, 5, 8, 40, 120)))]
        for _ in range(rng.choice((1, 2, 6))):
            copy = list(words)
            for _ in range(rng.randrange(0, 3)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
            rows.append((len(rows), rng.choice((" ", "\n", " \t")).join(copy)))
    return rows


def found(df):
    return sorted(tuple(r) for r in nd.near_duplicates(df).select("doc_id", "n_shingles", "component_id", "kept").collect())


def test_same_as_all_pairs(documents):
    rows = made_up()
    rows += [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one TWO"), (905, "two one"), (906, "word " * 30000)]
    assert found(documents(rows).repartition(4)) == plainly(rows)


def test_large_buckets_meet_block_by_block(documents, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 4)
    rows = made_up(seed=8, bases=6)
    base = [f"w{i}" for i in range(60)]
    rows += [(1000 + i, " ".join([*base[:i], "changed", *base[i + 1:]])) for i in range(0, 60, 2)]
    assert found(documents(rows)) == plainly(rows)


def test_rows_without_id_and_repeated_rows(documents):
    text = "five words make one shingle here"
    out = nd.near_duplicates(documents([(7, text), (7, text), (None, text), (3, text)]).withColumn("marks", F.lit(1)))
    assert sorted(map(tuple, out.collect()), key=str) == [(3, 2, 3, True), (7, 2, 3, False), (7, 2, 3, False), (None, 2, None, True)]


def test_empty_table(documents):
    assert found(documents([])) == []
