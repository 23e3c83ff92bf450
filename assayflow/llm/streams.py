"""Groups of a key-sorted partition, one at a time, inside ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str = "key") -> Iterator[pa.Table]:
    """Yield the rows of each value of ``key``, which may span Arrow batches.

    Only the group being put together is held in memory.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.r_[keys[0] != last if last is not None else False, keys[1:] != keys[:-1]])
        edges = [0, *starts.tolist(), len(keys)]
        for a, b in zip(edges, edges[1:]):
            if held and (a in starts):
                yield pa.Table.from_batches(held)
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)
