"""The quality classifier on texts that it has not seen. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sessionlake.llm import quality
from sessionlake.llm.quality import fit_quality, score_quality
from sessionlake.llm.text_arrays import slices


def made_up(n):
    rng, rows = random.Random(9), []
    for i in range(n):
        words = [rng.choice("re ta mi no sol fa la si do".split()) * rng.choice((1, 2)) + rng.choice(("", "s", "n")) for _ in range(rng.randrange(20, 200))]
        junk = i % 4
        if junk == 1:
            words = [w + rng.choice(("$$$", "###")) for w in words]
        elif junk == 2 and i % 8 == 2:
            words = [w for w in words[:9] for _ in range(9)]
        elif junk == 2:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(junk in (0, 3))))
    return rows


def test_unseen_texts_are_told_apart(spark, documents):
    rows = made_up(1200)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5] + [(None, 1), (1, None), (5000, 1)], "doc_id long, quality int")
    df = documents([r[:2] for r in rows] + [(6000, None), (6001, ""), (None, "la la"), (6002, "re " * 200000)]).withColumn("score", F.lit("old"))
    model = fit_quality(df, labels)
    out = {r["doc_id"]: r["score"] for r in score_quality(df, model).collect()}
    unseen = [(out[i], q) for i, _, q in rows if not i % 5]
    assert len(out) == len(rows) + 4 and all(0 <= s <= 1 for s in out.values()) and out[6000] == out[6001]
    assert sum((s >= 0.5) == (q == 1) for s, q in unseen) > 0.97 * len(unseen)
    again = score_quality(df.repartition(3), fit_quality(df.repartition(5), labels)).agg(F.sum("score")).first()[0]
    assert abs(again - sum(out.values())) < 1


def test_without_labels_or_documents(spark, documents):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    df = documents([(1, "a b"), (2, None)])
    assert {r["score"] for r in score_quality(df, fit_quality(df, labels)).collect()} == {0.5}
    assert score_quality(documents([]), fit_quality(documents([]), labels)).count() == 0


def test_words_of_unlabelled_documents_count(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    df = documents([(1, "re mi"), (2, "fa sol")] + [(i, "solitary zebra walks") for i in range(3, 12)]).repartition(7)
    own, _ = quality.tokens(next(slices(pa.array(["zebra"]))))
    assert np.linalg.norm(fit_quality(df, labels).vectors[own[0]]) > 0.99
    assert np.array_equal(quality.word_vectors(df), quality.word_vectors(df.coalesce(1)))
