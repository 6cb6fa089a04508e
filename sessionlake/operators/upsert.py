"""Keyed merge of landed session records: the latest landing wins.

The merge is an aggregate, not a window: each key keeps the maximum of one
ordering struct, which Spark reduces map-side before the shuffle. A key that
holds a large share of the rows therefore never reaches one task whole, and
merging the same batch twice gives the same table (``max`` is idempotent).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_KEY = ("fullVisitorId", "visitId")

# Tie-breakers after the landing time, most significant first; the remaining
# columns follow in table order.
_PREFERRED_ORDER = ("landed_at", "source_file", "totals", "device")


def with_key(df: DataFrame, key: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Rows whose key columns are all present; only these can be merged."""
    condition = F.lit(True)
    for column in key:
        condition = condition & F.col(column).isNotNull()
    return df.where(condition)


def without_key(df: DataFrame, key: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Rows missing a key column; they are set aside instead of merged."""
    condition = F.lit(False)
    for column in key:
        condition = condition | F.col(column).isNull()
    return df.where(condition)


def latest_by_key(df: DataFrame, key: Sequence[str] = SESSION_KEY,
                  order: Sequence[str] = _PREFERRED_ORDER) -> DataFrame:
    """One row per key: the record with the greatest ordering, all columns unchanged.

    Records are compared by ``order`` and then by every other column in table
    order; text compares by code point and NULL is lowest.
    """
    columns = df.columns
    ranking = [c for c in order if c in columns] + [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in ranking])).alias("_best")
    return (with_key(df, key)
            .groupBy(*[F.col(c) for c in key])
            .agg(best)
            .select(*[F.col(f"_best.{c}").alias(c) for c in columns]))


def merge_latest(current: DataFrame, batch: DataFrame, key: Sequence[str] = SESSION_KEY) -> DataFrame:
    """The current table after merging a batch into it, latest landing winning per key."""
    return latest_by_key(current.unionByName(batch.select(*current.columns)), key)
