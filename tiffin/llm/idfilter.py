"""A filter of fixed size for ids, so that a scan can skip most rows that a later join would drop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One bit for each remainder of an id: one megabyte, whatever the number of ids.
BITS = 1 << 23


class IdFilter:
    """Tells for integer ids whether they may be among those of ``ids``; never misses one."""

    def __init__(self, ids: DataFrame, column: str):
        bit = F.pmod(F.col(column), F.lit(BITS))
        words = ids.groupBy((bit / 32).cast("int").alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))).alias("bits"))
        table = np.zeros(BITS // 32, np.int64)
        for word, bits in words.collect():
            table[word] = bits
        self._bits = table.astype(np.uint32)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        at = np.mod(ids, BITS)
        return (self._bits[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1
