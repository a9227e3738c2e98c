"""Bit tables of bounded size that tell tasks which values may matter."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 8 MB each, whatever the input. Values that share a place only let some more rows through.
SLOTS = 1 << 26
# Bounds for tables sized by their values: 128 KB and 64 MB.
_FEWEST, _MOST = 1 << 20, 1 << 29
_BUCKET = 1 << 15


def slots_for(count: int) -> int:
    """Places for a table of `count` values, in which at most a sixteenth is taken as long as the bound allows."""
    return min(_MOST, max(_FEWEST, 1 << (16 * count).bit_length()))


def slot_table(values: DataFrame, column: str, slots: int = SLOTS) -> Broadcast:
    """A table of `slots` bits (a power of two), set where a value of `column` falls."""
    slot = F.pmod(column, F.lit(slots))
    rows = values.groupBy(F.shiftright(slot, 15).cast("int").alias("bucket")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(_BUCKET - 1)).alias("bits")
    )
    bits = np.zeros((slots // _BUCKET, _BUCKET // 8), np.uint8)
    # At most `slots` bits in all, so one job may bring them.
    for r in rows.collect():
        bits[r.bucket] = np.frombuffer(r.bits, np.uint8)
    return values.sparkSession.sparkContext.broadcast(bits.ravel())


def in_slots(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each 64-bit value, whether its place is set."""
    slot = values.view(np.int64) % (8 * len(bits))
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
