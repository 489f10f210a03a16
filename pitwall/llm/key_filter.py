"""A set of hashes in a bitmap of fixed size, which every task may hold whatever the corpus.

It never misses a member and now and then lets a stranger through, so it may
only save work ahead of an exact step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The bitmap has 2 to the power of BITS bits: 4 MB.
BITS = 25


def key_filter(keys: DataFrame, key: str = "key") -> np.ndarray:
    """The bitmap of a column of evenly spread longs. Spark merges it in blocks of 64 bits, at most 2**19 rows."""
    at = F.shiftrightunsigned(key, 64 - BITS)
    blocks = keys.select(F.shiftright(at, 6).alias("block"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, {64 - BITS}) & 63 as int))").alias("bits"))
    merged = blocks.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITS - 6), dtype=np.uint64)
    bitmap[merged["block"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return bitmap


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each uint64 key may be in the set."""
    at = keys >> np.uint64(64 - BITS)
    return (bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
