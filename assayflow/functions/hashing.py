"""Seeded, partition-independent ordering keys.

A seeded shuffle is replaced by sorting on a 64-bit hash of (seed, salt, key),
with the key itself as tie-break, so a draw depends only on the seed and the
keys, never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
