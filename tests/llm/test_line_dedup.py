"""Repeated lines against a plain count over all documents. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from sessionlake.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def plainly(rows, min_docs=3, min_chars=20):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for n, (doc_id, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc_id if doc_id is not None else -1, n))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or (doc_id if doc_id is not None else -1) == max(holders[key(x)])[0]]
        out.append((doc_id, "\n".join(kept) if len(kept) < len(lines) else text, len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=str)


def test_same_as_a_plain_count(documents):
    rng = random.Random(5)
    pool = ["Subscribe to our weekly news letter", "  subscribe TO our weekly news letter\t", "short line",
            "Ünïcödé línés cöunt in cöde pöints", "ééééééééééééééééééé", "", " ", "\r", "another line that is shared by many",
            "x" * 20, "x" * 19, "İstanbul and other CAPITALS beyond ASCII"]
    rows = [(i, "\n".join(rng.choice([*pool, f"line of document {i} number {j}"]) for j in range(rng.randrange(0, 9))))
            for i in range(120)]
    rows += [(500, None), (501, ""), (502, "\n"), (503, "\n\n" + pool[0]), (None, pool[0]), (504, pool[0] + "\n" + pool[0])]
    assert found(drop_repeated_lines(documents(rows).repartition(5))) == plainly(rows)


def test_repeated_rows_and_a_very_long_text(documents):
    shared = "a line that stands in several documents"
    long = "\n".join(["lorem " * 2000] * 150 + [shared])
    rows = [(1, shared + "\nown"), (1, shared + "\nown"), (2, shared), (3, long), (3, long)]
    assert found(drop_repeated_lines(documents(rows))) == plainly(rows)


def test_columns_of_the_input_stay(documents):
    shared = "a line that stands in several documents"
    df = documents([(i, shared) for i in range(4)]).withColumns(
        {"n_lines": F.lit("replaced"), "digest": F.lit(7), "dropped": F.lit(8), "input": F.lit(9), "line": F.lit(None)})
    out = drop_repeated_lines(df)
    assert out.columns == [*df.columns, "n_dropped"]
    assert sorted((r.doc_id, r.text, r.n_lines, r.digest, r.dropped, r.input) for r in out.collect()) == [
        (0, "", 1, 7, 8, 9), (1, "", 1, 7, 8, 9), (2, "", 1, 7, 8, 9), (3, shared, 1, 7, 8, 9)]


def test_empty_table(documents):
    assert drop_repeated_lines(documents([])).count() == 0
