"""Repeated byte strings against a plain count. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from sessionlake.llm import repeated_strings
from sessionlake.llm.repeated_strings import drop_repeated_strings


def plainly(rows):
    seen = Counter(t[i:i + 400] for t in ((t or "").encode() for _, t in rows) for i in range(len(t) - 399))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone, last = [False] * len(data), 0
        for i in range(len(data) - 399):
            if seen[data[i:i + 400]] > 1:
                for j in range(max(i, last), i + 400):
                    gone[j] = True
                last = i + 400
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    return sorted(out)


def found(df):
    out = drop_repeated_strings(df).select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary"), "n_bytes", "n_removed", "n_spans")
    return sorted((r[0], bytes(r[1]), *r[2:]) for r in out.collect())


def made_up():
    rng = random.Random(12)

    def text(n):
        return "".join(rng.choice("abc déèß\n") for _ in range(n))

    shared = [text(n) for n in (390, 400, 500, 1500, 4000)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(0, 4)):
            part = rng.choice(shared)
            if rng.random() < 0.5:
                at = rng.randrange(len(part))
                part = part[:at] + rng.choice(("", "x", "é")) + part[at + 1:]
            parts.append(part[rng.choice((0, 0, 30)):])
            parts.append(text(rng.choice((0, 3, 700))))
        rows.append((i, "".join(parts)))
    return rows


def test_same_as_a_plain_count(documents):
    rows = made_up()
    rows += [(500, None), (501, ""), (502, "a" * 400), (503, "b" * 401), (504, "word " * 300), (505, "x" * 399), (506, "x" * 399)]
    assert found(documents(rows).repartition(4)) == plainly(rows)


def test_pieces_of_common_anchors_meet_block_by_block(documents, monkeypatch):
    monkeypatch.setattr(repeated_strings, "BLOCK", 2)
    rows = made_up()
    assert found(documents(rows)) == plainly(rows)


def test_odd_rows_and_columns(documents):
    text = "".join(map(str, range(200)))
    df = documents([(4, text), (4, text), (None, "own" + text[:300]), (9, None), (10, "z" * 1500000)]).withColumns(
        {"n_bytes": F.lit("old"), "spans": F.lit(1), "digest": F.lit(2)})
    out = drop_repeated_strings(df)
    assert out.columns == [*df.columns, "n_removed", "n_spans"]
    assert sorted(((r["doc_id"], r["text"], r["n_removed"], r["n_spans"], r["spans"], r["digest"]) for r in out.collect()), key=str) == [
        (10, "", 1500000, 1, 1, 2), (4, "", 490, 1, 1, 2), (4, "", 490, 1, 1, 2), (9, None, 0, 0, 1, 2), (None, "own" + text[:300], 0, 0, 1, 2)]
    assert drop_repeated_strings(documents([])).count() == 0
