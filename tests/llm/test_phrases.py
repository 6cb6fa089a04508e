"""Phrase counts and collocations against a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sessionlake.llm import phrases
from sessionlake.llm.phrases import ShardIndex, collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, min_count, top):
    sizes, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        often = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= min_count}
        scored = []
        for phrase, a in often.items():
            if any(len(longer) > len(phrase) and b >= a and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer))) for longer, b in often.items()):
                continue
            score, k = min((1000 * a * sizes[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        result += [(lang, i, phrase.decode(), -a, left, right, sizes[lang], -score)
                   for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def corpus():
    """Made-up texts with set phrases among random words, and odd rows."""
    rng = random.Random(11)
    common = ["the", "Of", "a", "Éa", "x\x1fy", "in"]
    sayings = ["New York City hall", "once upon a time there", "ha ha ha ha ha ha", "é à é à"]

    def text():
        words = []
        for _ in range(rng.randrange(60)):
            words.append(rng.choice(sayings) if rng.random() < 0.2 else rng.choice(common) + rng.choice(["", "", "", ",", ".\n", "!?", "\t", "\v"]))
        return " ".join(words)
    rows = [(text(), rng.choice(["en", "en", "de", None])) for _ in range(300)]
    return rows + [(None, "en"), ("", None), (" ., ", "fr"), ("word", "fr"), *rows[:20]]


@pytest.mark.parametrize("shard_bytes", [1, 20_000, 1 << 23])
def test_equals_a_plain_count(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    rows = corpus() if shard_bytes > 1 else corpus()[:60]
    documents = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = collocations(documents, min_count=12, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(row) for row in found.collect()) == plain_collocations(rows, 12, 40)


def test_no_rows(spark):
    documents = spark.createDataFrame([], "text string, lang string")
    assert collocations(documents).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("a b", "en")], "text string, lang string")).count() == 0


def test_phrases_grow_at_both_ends():
    rng = np.random.default_rng(2)
    numbers = np.concatenate([[0], rng.integers(0, 4, 400), [0]]).astype(np.int32)
    index = ShardIndex(numbers, 5)
    found = index.single
    for length, right in enumerate([True, False, False, True], 2):
        found = index.grow(found, right)
        expected = Counter(tuple(numbers[i:i + length]) for i in range(len(numbers) - length + 1) if all(numbers[i:i + length]))
        assert dict(zip(map(tuple, found[3].tolist()), found[2].tolist())) == expected
