"""Projections and filters.

These stay thin on purpose: each is one ``select`` or ``filter`` that
Catalyst pushes into the Parquet scan (column pruning and row-group skipping).
Comparisons are exact (case and spaces count) and keep SQL's three-valued
logic: a NULL never passes ``=``, ``!=``, ``>`` or ``between``.
"""

from __future__ import annotations

import re
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """All columns, or only ``cols`` in the given order."""
    return df if cols is None else df.select(*cols)


def normalize_name(name: str, lower: bool = True) -> str:
    """Header clean-up: optionally trim and lower-case, then turn each space
    and hyphen into an underscore."""
    n = name.strip().lower() if lower else name
    return re.sub(r"[ -]", "_", n)


def normalize_columns(df: DataFrame, lower: bool = True) -> DataFrame:
    """Rename every column with :func:`normalize_name`; raise if two collide."""
    names = [normalize_name(c, lower) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def rename_drop_columns(df: DataFrame, rename: dict[str, str] | None = None,
                        drop: list[str] | None = None) -> DataFrame:
    out = df.withColumnsRenamed(rename) if rename else df
    return out.drop(*drop) if drop else out


def filter_equals(df: DataFrame, col: str, value, select: list[str] | None = None,
                  ignore_case: bool = False) -> DataFrame:
    """Rows whose ``col`` equals ``value``; the column need not be kept.

    Text compares exactly by default. With ``ignore_case`` it compares under
    the case-insensitive ``UTF8_LCASE`` collation, so 'delivered' matches
    'Delivered' (trailing spaces still count).
    """
    c = F.collate(_col(col), "UTF8_LCASE") if ignore_case else _col(col)
    return project(df.filter(c == F.lit(value)), select)


def filter_greater(df: DataFrame, col: str, bound) -> DataFrame:
    """Rows strictly above ``bound``. NaN is excluded as well as NULL."""
    c = _col(col)
    cond = c > F.lit(bound)
    if dict(df.dtypes).get(col) in ("double", "float"):
        cond = cond & ~F.isnan(c)
    return df.filter(cond)


def filter_all(df: DataFrame, *preds: Column) -> DataFrame:
    """Rows where every predicate is true."""
    return df.filter(reduce(lambda a, b: a & b, preds))


def filter_any(df: DataFrame, *preds: Column) -> DataFrame:
    """Rows where at least one predicate is true; a NULL on one side does not
    stop another from matching."""
    return df.filter(reduce(lambda a, b: a | b, preds))


def filter_between(df: DataFrame, col: str, lo, hi, where: Column | None = None) -> DataFrame:
    """``lo <= col <= hi`` (both ends included), plus an optional condition."""
    cond = _col(col).between(F.lit(lo), F.lit(hi))
    return df.filter(cond if where is None else cond & where)


def filter_date_between(df: DataFrame, col: str, lo, hi, where: Column | None = None) -> DataFrame:
    """Inclusive date range. On a date column this is ``between``; on a
    timestamp column the whole last day is included (``< hi + 1 day``)."""
    if dict(df.dtypes).get(col, "").startswith("timestamp"):
        c = _col(col)
        cond = (c >= F.lit(lo)) & (c < F.date_add(F.lit(hi), 1))
        return df.filter(cond if where is None else cond & where)
    return filter_between(df, col, lo, hi, where)


def filter_date_half_open(df: DataFrame, col: str, lo, hi, where: Column | None = None) -> DataFrame:
    """``lo <= col < hi``."""
    c = _col(col)
    cond = (c >= F.lit(lo)) & (c < F.lit(hi))
    return df.filter(cond if where is None else cond & where)


def filter_year(df: DataFrame, col: str, year: int) -> DataFrame:
    """Rows whose date falls in ``year``, written as a date range so the
    Parquet reader can skip row groups by their statistics."""
    return filter_date_half_open(df, col, date(year, 1, 1), date(year + 1, 1, 1))


def filter_in(df: DataFrame, col: str, values) -> DataFrame:
    """Membership in a short literal list. For a computed key set use a semi join."""
    return df.filter(_col(col).isin(list(values)))


def filter_null(df: DataFrame, col: str, keep_null: bool = True) -> DataFrame:
    """Rows where ``col`` IS NULL (or IS NOT NULL with ``keep_null=False``)."""
    c = _col(col)
    return df.filter(c.isNull() if keep_null else c.isNotNull())
