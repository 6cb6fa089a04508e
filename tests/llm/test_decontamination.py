"""Benchmark texts in documents, against plain edit distances. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sessionlake.llm import decontamination
from sessionlake.llm.decontamination import benchmark_leaks, without_leaks


def bare(text):
    return bytes(b for b in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode() if chr(b).isalnum() and b < 128 or b >= 128)


def best_fit(item, text):
    """Fewest edits between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[j - 1] + 1))
    return min(row)


def made_up():
    rng = random.Random(4)

    def words(n):
        return " ".join(rng.choice(("the", "then", "other", "Theta", "ether", "été", "nine")) + rng.choice(("", "s", "ing", ",")) for _ in range(n))

    items = [(i, words(rng.choice((9, 20, 45)))) for i in range(12)]
    docs = []
    for i in range(90):
        text = list(items[i % 12][1])
        for _ in range(rng.randrange(0, len(text) // 6)):
            at = rng.randrange(len(text))
            text[at:at + rng.choice((0, 1, 1, 2))] = rng.choice(("", "x", "q", " "))
        docs.append((i, words(rng.randrange(0, 20)) + "\n" + "".join(text) + words(rng.randrange(0, 20))))
    return items, docs


def test_same_as_plain_edit_distances(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 700)
    items, docs = made_up()
    items += [(50, None), (51, ""), (52, "short"), (None, "no id " * 20)]
    docs += [(900, None), (901, ""), (902, items[0][1]), (903, items[0][1].upper() + "!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = []
    for doc_id, text in docs:
        for item_id, item in items:
            want = bare(item)
            parts = [want, *(want[i:i + 160] for i in [*range(0, len(want) - 160, 80), len(want) - 160] if len(want) > 160)]
            held = [(-len(part), n, item_id) for part in parts if len(part) >= 40 and (n := best_fit(part, bare(text))) <= len(part) * 8 // 100]
            if item_id is not None and held:
                expected.append((doc_id, item_id, min(held)[1], -min(held)[0]))
    df = documents(docs).repartition(3)
    assert sorted(map(tuple, benchmark_leaks(df, benchmark).collect())) == sorted(expected)
    assert 20 < len({e[0] for e in expected}) < 80
    leaking = {e[0] for e in expected}
    assert sorted(r["doc_id"] for r in without_leaks(df, benchmark).collect()) == [d for d, _ in docs if d not in leaking]


def test_long_texts_odd_columns_and_empty_tables(spark, documents):
    items, _ = made_up()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = documents([(1, "word " * 300000 + items[3][1]), (2, "clean"), (2, "clean"), (None, "clean")]).withColumn("item_id", F.lit("own"))
    assert [(r["doc_id"], r["item_id"]) for r in benchmark_leaks(df, benchmark).collect()] == [(1, 3)]
    kept = without_leaks(df, benchmark)
    assert kept.columns == df.columns and {(r["doc_id"], r["item_id"]) for r in kept.collect()} == {(2, "own"), (None, "own")}
    assert benchmark_leaks(df, benchmark.limit(0)).count() == 0 and without_leaks(df, benchmark.limit(0)).count() == 4
    assert benchmark_leaks(documents([]), benchmark).count() == 0


def test_parts_of_long_items_and_short_ones_as_whole_words(spark, documents):
    rng = random.Random(9)
    passage = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(80))
    items = spark.createDataFrame([(1, passage + " What follows from this?"), (2, "How many moons has Mars?"), (3, "Who?")], "item_id long, text string")
    half = passage[len(passage) // 4:3 * len(passage) // 4]
    df = documents([(10, "Read: " + half), (11, "quiz - how many MOONS has mars"), (12, "show many moons has mars"), (13, "how many moons has marsh"),
                    (14, "Who? " + passage[:120]), (15, "how many moon has mars"), (16, "x" * 70 + " " + passage + " What follows from this?")])
    found = {(r["doc_id"], r["item_id"]): r for r in benchmark_leaks(df, items).collect()}
    assert set(found) == {(10, 1), (11, 2), (16, 1)}
    assert found[10, 1]["size"] == 160 and found[16, 1]["size"] == len(bare(passage + "whatfollowsfromthis"))
    assert {r["doc_id"] for r in without_leaks(df, items).collect()} == {12, 13, 14, 15}
