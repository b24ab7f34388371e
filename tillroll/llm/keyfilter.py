"""A small bitmap of hash keys that lets tasks drop rows a later join can't match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap has 2**23 bits (one megabyte) however many keys there are. With
# very many keys it lets more rows through; the join after it decides.
BITS = 23
_PIECE = 15


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """Which slots the 64-bit hashes in ``column`` fall into, as packed bits."""
    slot = F.shiftrightunsigned(F.col(column), 64 - BITS)
    pieces = keys.groupBy(F.shiftright(slot, _PIECE).alias("piece")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND((1 << _PIECE) - 1)).alias("bits"))
    bitmap = np.zeros((1 << (BITS - _PIECE), 1 << (_PIECE - 3)), dtype=np.uint8)
    for row in pieces.collect():  # at most 256 rows of 4 KB
        bitmap[row["piece"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap.ravel()


def may_match(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where an unsigned 64-bit hash is certainly not among the keys."""
    slot = keys >> np.uint64(64 - BITS)
    bit = np.uint8(1) << (slot & np.uint64(7)).astype(np.uint8)
    return (bitmap[(slot >> np.uint64(3)).astype(np.int64)] & bit) != 0
