"""Measures and verdicts of the threshold rules against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from sessionlake.llm.quality_rules import COUNTS, STOP_WORDS, Threshold, apply_rules, keep_by_rules, words_in_repeats


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            len(lines), sum(word in STOP_WORDS for word in words))


PROSE = " ".join(f"the word{i} of line{i}" for i in range(40))
TEXTS = [None, "", " \t\n", "one", "a a a a", "a b c a b", "x y z\nx y z\n\n \nx y z", "é ü #1 <b>", PROSE, PROSE + "\n" + PROSE,
         "spam " * 3000, PROSE.upper(), " ".join(w + "%" for w in PROSE.split()), "w " * 49, " ".join(f"w{i % 700}" for i in range(30000))]


def test_counts_and_verdicts(spark):
    documents = spark.createDataFrame([(i, text, "own", 5) for i, text in enumerate([*TEXTS, *TEXTS])], "doc_id long, text string, words string, n_words int")
    result = apply_rules(documents)
    assert result.columns == ["doc_id", "text", "words", "n_words", *COUNTS[1:], "base_failed", "broken", "kept"]
    rows = {row.doc_id: row for row in result.collect()}
    assert len(rows) == 2 * len(TEXTS)
    for i, text in enumerate(TEXTS):
        counts = plain_counts(text)
        assert tuple(rows[i][name] for name in COUNTS) == counts
        assert rows[i][1:] == rows[i + len(TEXTS)][1:]
        assert rows[i].base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert rows[i].kept == (not rows[i].broken)
        assert rows[i].words == "own"
    assert [TEXTS[i] for i in range(len(TEXTS)) if rows[i].kept] == [PROSE]
    assert "symbols" in rows[TEXTS.index(" ".join(w + "%" for w in PROSE.split()))].broken
    assert rows[TEXTS.index(PROSE.upper())].broken == ["stop_words"]


def test_own_thresholds(spark):
    documents = spark.createDataFrame([(1, "a b c"), (2, "a b"), (3, None)], "doc_id long, text string")
    kept = keep_by_rules(documents, [Threshold("short", "n_words", least=2), Threshold("long", "n_words", most=2)], base=())
    assert kept.columns == ["doc_id", "text"] and [row.doc_id for row in kept.collect()] == [2]
    assert apply_rules(documents.where("false")).count() == 0


def test_runs_of_other_lengths(spark):
    row = spark.range(1).select(F.split(F.lit("a b x a b y a"), " ").alias("w")).select(
        words_in_repeats(F.col("w"), 2).alias("two"), words_in_repeats(F.col("w"), 1).alias("one"), words_in_repeats(F.col("w"), 9).alias("nine")).first()
    assert tuple(row) == (4, 5, 0)
