"""Exact money arithmetic.

Double sums depend on the order in which partitions are added, so two runs of
the same job can differ in the last bits. Amounts in the retail tables carry
a few decimals (at most five), so they are summed as decimals, which is exact and
independent of partitioning, and turned into doubles once at the end.
Rounding is half away from zero, done on decimals or integers so that
1.005 rounds to 1.01 whatever its binary form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept when a double amount is summed exactly (amounts carry
# at most four, corrected profits five).
MEASURE_SCALE = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(col: Column | str, scale: int = MEASURE_SCALE) -> Column:
    """A double amount as an exact decimal with ``scale`` places."""
    return _col(col).cast(f"decimal(18,{scale})")


def exact_sum(col: Column | str, scale: int = MEASURE_SCALE) -> Column:
    """Sum of a double amount, computed exactly; NULL when no value is present."""
    return F.sum(as_decimal(col, scale))


def round_half_away(col: Column, digits: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(col, digits).cast("double")


def mean_half_away(total: Column, count: Column, scale: int = MEASURE_SCALE,
                   digits: int = 2) -> Column:
    """Mean ``total / count`` rounded half away from zero, computed exactly.

    ``total`` is a decimal with ``scale`` places. It is taken as an integer
    number of units and rounded with integer division, so no intermediate
    value is rounded twice. NULL when ``total`` is NULL or ``count`` is zero.
    """
    if scale < digits:
        raise ValueError("scale must be at least digits")
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    step = count.cast("decimal(38,0)") * F.lit(10 ** (scale - digits))
    numerator = (F.abs(units) * 2 + step).cast("decimal(38,0)")
    denominator = (step * 2).cast("decimal(38,0)")
    quotient = F.call_function("div", numerator, denominator)
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, signed.cast("double") / F.lit(10.0 ** digits))


def round_columns(df, cols: list[str], scale: int = 2):
    """Round each column half away from zero to ``scale`` places.

    Doubles go through a decimal first, so 1.005 becomes 1.01 whatever its
    binary form; decimals keep their type with the new scale.
    """
    types = dict(df.dtypes)
    out = {}
    for c in cols:
        if types[c] in ("double", "float"):
            out[c] = F.round(F.col(c).cast(f"decimal(38,{max(scale, MEASURE_SCALE)})"), scale).cast("double")
        else:
            out[c] = F.round(F.col(c), scale)
    return df.withColumns(out)
