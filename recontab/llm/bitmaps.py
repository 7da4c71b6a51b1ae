"""Bitmaps of fixed size that tell most absent keys before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26  # 2^26 bits are 8 MB
_BUCKET = 1 << 15  # bits in one value of Spark's bitmap functions


def bitmap(rows: DataFrame, hashed: Column) -> np.ndarray:
    """2^BITS bits, set for the leading bits of each 64-bit hash.  A key whose
    bit is set may still be absent, so an exact join has to follow."""
    bit = F.shiftrightunsigned(hashed, 64 - BITS)
    found = (rows.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / _BUCKET).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.col("bit") % _BUCKET).alias("bits")).collect())
    out = np.zeros(1 << BITS - 3, np.uint8)
    for r in found:
        start = r["bucket"] * _BUCKET // 8
        out[start:start + _BUCKET // 8] = np.frombuffer(r["bits"], np.uint8)
    return out


def may_have(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each unsigned 64-bit hash is set."""
    bit = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
