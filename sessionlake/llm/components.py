"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.storage import materialize


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes ``0..n-1`` and the links ``left[i]-right[i]``: each node's smallest reachable node."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
        open_links = root[left] != root[right]
        left, right = left[open_links], right[open_links]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of the links in the first two columns, given as integers.

    ``component`` is the smallest node reachable. Each round ties every node's larger, then its
    smaller neighbours to the smallest one known ("large star, small star"), which keeps the number
    of links at or below the input's and needs a number of rounds near the logarithm of a
    component's width. Minima combine before each shuffle, so a node with very many links is no
    hot spot; each round's links are a table in the shared folder. Links to NULL or to the node
    itself are ignored.
    """
    a, b = links.columns[:2]
    links = links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v")) \
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct()
    links, before = materialize(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")) \
                .union(links.select("v", "v").distinct())
        before = now
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")) \
            .union(lowest.where("u > low").select("u", "low")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = materialize(small.union(lowest).distinct(), "links")
