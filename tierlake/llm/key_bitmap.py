"""Bitmaps of fixed size that tell whether a 64-bit key may belong to a set; only keys outside it can be told for sure."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Eight megabytes; a fuller bitmap lets more other keys pass.
BITMAP_BITS = 26


def key_bitmap(keys: DataFrame, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap of ``2 ** bits`` places, set where the high bits of a ``key`` lead; Spark sends at most one number for 64 places."""
    cell = F.shiftrightunsigned("key", 64 - bits + 6).alias("cell")
    ones = F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - bits}) & 63 as int))")).alias("ones")
    table = keys.groupBy(cell).agg(ones).toArrow()
    cells = np.zeros(1 << (bits - 6), dtype=np.int64)
    cells[table.column("cell").to_numpy()] = table.column("ones").to_numpy()
    return cells.view(np.uint64)


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may belong to the bitmap's set."""
    place = keys.view(np.uint64) >> np.uint64(64 - (len(bitmap) * 64).bit_length() + 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
