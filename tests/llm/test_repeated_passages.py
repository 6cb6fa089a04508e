"""Repeated passages against a plain count of word windows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sessionlake.llm.repeated_passages import drop_repeated_passages


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plainly(rows):
    first = {}
    for doc_id, text in rows:
        w = words(text)
        for i in range(len(w) - 12):
            key = tuple(w[i:i + 13])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        w = words(text)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < doc_id for j in range(i, i + 13)}
        out.append((doc_id, [x for j, x in enumerate(w) if j not in gone], len(w), len(gone)))
    return sorted(out)


def found(df):
    return sorted((r["doc_id"], words(r["text"]), r["n_words"], r["n_removed"]) for r in drop_repeated_passages(df).collect())


def made_up():
    rng = random.Random(6)
    passages = [[f"{rng.choice('abcdé')}{rng.randrange(50)}" for _ in range(rng.choice((12, 13, 14, 30, 200)))] for _ in range(25)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rng.randrange(0, 5)):
            part = list(rng.choice(passages))
            a, b = sorted((rng.randrange(len(part) + 1), rng.randrange(len(part) + 1)))
            part = part if rng.random() < 0.6 else part[a:b]
            if part and rng.random() < 0.3:
                part[rng.randrange(len(part))] = f"changed{i}"
            text += part + [f"own{i}"] * rng.randrange(0, 3)
        rows.append((i, "".join(w + rng.choice((" ", " ", "\n", "\t ")) for w in text)))
    return rows


def test_same_as_a_plain_count(documents):
    rows = made_up()
    rows += [(500, None), (501, ""), (502, " \n "), (503, "same " * 40), (504, "same " * 13), (505, "same " * 12), (506, rows[7][1] + "tail " * 90000)]
    assert found(documents(rows).repartition(4)) == plainly(rows)


def test_odd_rows_and_columns(documents):
    text = " ".join(map(str, range(20)))
    df = documents([(4, text), (4, text), (None, text), (3, "x " + text), (9, None)]).withColumns(
        {"n_words": F.lit("old"), "spans": F.lit(1), "cut": F.lit(2), "of_id": F.lit(3)})
    out = drop_repeated_passages(df)
    assert out.columns == [*df.columns, "n_removed"]
    assert sorted(((r["doc_id"], r["text"], r["n_words"], r["n_removed"], r["spans"], r["cut"], r["of_id"]) for r in out.collect()), key=str) == [
        (3, "x ", 21, 20, 1, 2, 3), (4, "", 20, 20, 1, 2, 3), (4, "", 20, 20, 1, 2, 3), (9, None, 0, 0, 1, 2, 3), (None, text, 20, 0, 1, 2, 3)]
    assert drop_repeated_passages(documents([])).count() == 0
