"""Keeps or drops rows by a large set of ids without moving the rows.

A set of ids is stored as bitmaps, each covering 32,768 neighbouring ids in 4 KB.
For ids that are given out in order this takes about a bit per id, so the set
of a few hundred million documents can still be sent to every task while their
texts stay where they are. Spark decides by the written size; for larger or very
scattered sets it shuffles instead, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import materialize

_BITS = 15


def _joined(rows: DataFrame, id_col: str, ids: DataFrame):
    (listed,) = ids.columns
    value = F.col(listed).cast("long")
    sets = materialize(ids.filter(value.isNotNull()).groupBy(F.shiftright(value, _BITS).alias("piece")).agg(
        F.bitmap_construct_agg(value.bitwiseAND((1 << _BITS) - 1)).alias("bits")), "id-sets")
    own = rows[id_col].cast("long")
    place = own.bitwiseAND((1 << _BITS) - 1)
    byte = F.conv(F.hex(F.substring(sets["bits"], F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    inside = F.floor(byte / F.pow(F.lit(2), place.bitwiseAND(7))) % 2 == 1
    return rows.join(sets, F.shiftright(own, _BITS) == sets["piece"], "left"), F.coalesce(inside, F.lit(False))


def rows_in(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Rows whose id is among ``ids`` (one column of whole numbers)."""
    joined, inside = _joined(rows, id_col, ids)
    return joined.filter(inside).select(*[rows[c] for c in rows.columns])


def rows_not_in(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Rows whose id isn't among ``ids``, those without an id included."""
    joined, inside = _joined(rows, id_col, ids)
    return joined.filter(~inside).select(*[rows[c] for c in rows.columns])
