"""Whole groups of rows from sorted partitions, for use inside ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of a partition sorted by the integer column ``key``, never cutting a group in two.

    With each table come the offsets of its groups. A table holds about one Arrow batch, or more only
    when a single group is longer.
    """
    def parts(table):
        keys = table[key].to_numpy()
        return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        last = parts(table)[-2]
        if not last and (not held or held[-1][key][-1] == table[key][0]):
            held.append(table)  # one group so far
            continue
        whole = pa.concat_tables([*held, table.slice(0, last)])
        if whole.num_rows:
            yield whole, parts(whole)
        held = [table.slice(last)]
    if held:
        yield (whole := pa.concat_tables(held)), parts(whole)
