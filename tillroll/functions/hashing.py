"""Content hashes used for repeatable choices.

A row's hash depends only on its values and a seed, never on partitioning or
on the order rows arrive in, so samples and simulated values are the same
however the data is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash(cols, seed: int, salt: str = "") -> Column:
    """64-bit hash of ``cols`` under ``seed`` (and an optional salt). The hash
    function passes over NULLs, so each value comes with whether it is one."""
    parts = [F.lit(int(seed)), F.lit(salt)]
    for c in cols:
        value = F.col(c) if isinstance(c, str) else c
        parts += [value.isNull(), value]
    return F.xxhash64(*parts)


def seeded_int(cols, seed: int, lo: int = 1, hi: int = 3) -> Column:
    """Integer in ``[lo, hi]`` that depends only on the row's values and the seed."""
    span = hi - lo + 1
    return (F.lit(lo) + F.pmod(content_hash(cols, seed, "int"), F.lit(span))).cast("int")
