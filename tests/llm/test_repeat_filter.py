"""The filter of repeated hashes stays selective as a corpus grows."""

from __future__ import annotations

import numpy as np

from sessionlake.llm.repeat_filter import seen_again, suspects
from sessionlake.llm.text_arrays import mix


def test_hashes_that_occur_once_are_seldom_suspects(spark):
    def hashes(batch):
        ids = batch["id"].to_numpy()
        # Each row stands for 300 words of a text; the last one of them is shared by two rows.
        own = ids.repeat(299) * 1000 + np.tile(np.arange(299), len(ids))
        return [mix(np.concatenate([own, -1 - ids // 2]).astype(np.uint64))]

    repeated = seen_again(spark.range(0, 300_000, 1, 8), hashes).value
    once = mix(np.arange(100_000, dtype=np.uint64) * np.uint64(1000))
    shared = mix((-1 - np.arange(150_000)).astype(np.uint64))
    assert suspects(repeated, shared).all()
    assert suspects(repeated, once).mean() < 0.1
    assert repeated.nbytes <= 1 << 20
