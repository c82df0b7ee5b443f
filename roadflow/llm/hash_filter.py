"""A bit table of fixed size that tells which 64-bit hashes can't be in a set.

It thins out what must be shuffled for an exact join; the join decides. A set
that fills the table makes the filter let more through and changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the number of bits: 32 MB, whatever the size of the set.
BITS = 28


class HashFilter:
    def __init__(self, hashes: DataFrame, column: str = "h"):
        """Gather the bits of ``hashes``; at most 2**22 rows of 64 bits reach the driver."""
        top = F.shiftrightunsigned(F.col(column), 64 - BITS)
        slots = hashes.select(F.shiftright(top, 6).cast("int").alias("slot"),
                              F.call_function("shiftleft", F.lit(1).cast("long"),
                                              (top % 64).cast("int")).alias("bits"))
        rows = slots.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        table = np.zeros(1 << (BITS - 6), np.int64)
        table[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy()
        self.table = table.view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        top = hashes >> np.uint64(64 - BITS)
        return (self.table[top >> np.uint64(6)] >> (top & np.uint64(63))) & np.uint64(1) == 1

