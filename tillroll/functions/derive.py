"""Derived columns of the retail jobs: totals, tax, price tiers, discount
corrections and load stamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import seeded_int


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(df: DataFrame, price: str, qty: str, out: str = "total_amount") -> DataFrame:
    """``out = price * qty``; NULL when either side is NULL."""
    return df.withColumn(out, _col(price) * _col(qty))


def apply_tax(df: DataFrame, col: str, factor: float = 1.18, out: str = "final_price") -> DataFrame:
    """``out = col * factor``, not rounded; NULL stays NULL."""
    return df.withColumn(out, _col(col) * F.lit(factor))


def price_tier_expr(price: Column | str, lo: float = 1000, hi: float = 3000) -> Column:
    """'Budget' below ``lo``, 'Mid-Range' from ``lo`` to ``hi`` inclusive, else
    'Premium'. A NULL price matches neither test and so is 'Premium'."""
    p = _col(price)
    return (F.when(p < F.lit(lo), F.lit("Budget"))
            .when((p >= F.lit(lo)) & (p <= F.lit(hi)), F.lit("Mid-Range"))
            .otherwise(F.lit("Premium")))


def price_tier(df: DataFrame, col: str = "unit_price", lo: float = 1000, hi: float = 3000,
               out: str = "price_tier") -> DataFrame:
    return df.withColumn(out, price_tier_expr(col, lo, hi))


def corrected_discount(discount: Column | str, step: float = 0.05, cap: float = 0.8) -> Column:
    """Discount raised by ``step`` unless that passes ``cap``, which is used
    instead. NULL stays NULL (``least`` would turn it into the cap)."""
    d = _col(discount)
    raised = d + F.lit(step)
    return F.when(d.isNull(), F.lit(None).cast("double")).when(raised <= F.lit(cap), raised).otherwise(F.lit(cap))


def apply_discount_correction(df: DataFrame, step: float = 0.05, cap: float = 0.8, margin: float = 0.3,
                        discount: str = "discount", sales: str = "sales",
                        profit: str = "profit") -> DataFrame:
    """Raise the discount up to a cap, then ``profit = sales * (1 - discount) * margin``."""
    out = df.withColumn(discount, corrected_discount(discount, step, cap))
    return out.withColumn(profit, _col(sales) * (F.lit(1.0) - _col(discount)) * F.lit(margin))


def seeded_int_column(df: DataFrame, out: str, keys, lo: int = 1, hi: int = 3, seed: int = 42) -> DataFrame:
    """A simulated integer from ``lo`` to ``hi`` that depends only on the
    row's values in ``keys`` and the seed, so reruns give the same value."""
    return df.withColumn(out, seeded_int(keys, seed, lo, hi))


def stamp_date(df: DataFrame, out: str, as_of: _dt.date | None = None) -> DataFrame:
    """Stamp rows with the load date, or a fixed ``as_of`` for repeatable runs."""
    return df.withColumn(out, F.lit(as_of) if as_of is not None else F.current_date())


def cast_columns(df: DataFrame, types: dict[str, str], safe: bool = True) -> DataFrame:
    """Cast columns to the given types. With ``safe`` a value that does not
    convert becomes NULL (``try_cast``) instead of failing the job."""
    return df.withColumns({c: (F.col(c).try_cast(t) if safe else F.col(c).cast(t)) for c, t in types.items()})
