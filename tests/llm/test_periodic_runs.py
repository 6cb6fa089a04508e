"""Runs of repeating words against a plain search of every period."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionlake.llm.periodic_runs import WaveletTree, collapse_runs, find_runs


def plain_runs(words):
    """Every run, by trying all periods at all places; a stretch counts under its smallest period only."""
    stretches, runs = set(), []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period) and not any(a <= start and i <= b and period % p == 0 for a, b, p in stretches):
                    runs.append((start, i - start, period))
                    stretches.add((start, i, period))
                start = i - period + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def plain_collapse(words):
    gone = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return [word for i, word in enumerate(words) if i not in gone]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=14), st.integers(1, 9)), max_size=7))
def test_runs_equal_a_plain_search(parts):
    words = [word for unit, times in parts for word in unit * times]
    assert [tuple(run) for run in find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_long_periods_and_nested_runs():
    rng = np.random.default_rng(3)
    inner = [7] * 30 + rng.integers(0, 50, 70).tolist()
    words = rng.integers(0, 50, 90).tolist() + inner * 4 + inner[:41] + rng.integers(0, 50, 40).tolist()
    assert [tuple(run) for run in find_runs(np.array(words)).tolist()] == plain_runs(words)
    assert len(plain_runs(words)) == 6


def test_next_larger_number_in_a_range():
    rng = np.random.default_rng(5)
    values = rng.permutation(60)
    tree = WaveletTree(values, 6)
    low = rng.integers(0, 60, 500)
    high = np.minimum(60, low + rng.integers(0, 30, 500))
    than = rng.integers(0, 63, 500)
    expected = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, than)]
    assert tree.successor(low, high, than).tolist() == expected


def test_shorter_runs_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.zeros(30, np.int64), min_length=10)


def test_documents_with_odd_rows(spark):
    looping = "Start here. " + "again and\nagain " * 12 + "the end"
    rows = [(1, looping, "x"), (1, looping, "x"), (2, None, "x"), (3, "", None), (4, " \n ", "x"), (None, "é " * 24 + "é", "x"),
            (5, "a  plain text\n", "x"), (6, "w " * 23, "x"), (7, "w " * 23, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)
    result = collapse_runs(documents)
    assert result.columns == ["doc_id", "text", "runs"]
    found = result.collect()
    assert len(found) == len(rows)
    for (_, text, _), row in zip(rows, found):
        words = (text or "").split()
        assert [tuple(run) for run in row.runs] == plain_runs(words)
        assert (row.text or "").split() == plain_collapse(words)
        assert (row.text == text) == (not row.runs)
    assert collapse_runs(documents.where("false")).count() == 0
