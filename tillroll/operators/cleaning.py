"""Cleaning: missing values, copies and one-row-per-key reductions.

Reductions to one row per key use an aggregate (``min`` of a struct that
starts with the ordering column) rather than a ranking window. An aggregate
combines rows on each task before the shuffle, so a key holding a large share
of all rows costs no more than any other; a window would sort that whole key
inside a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import content_hash
from tillroll.workspace import materialize


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating columns, so both count as missing."""
    floats = [c for c, t in df.dtypes if t in ("double", "float") and (cols is None or c in cols)]
    if not floats:
        return df
    return df.withColumns({c: F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)) for c in floats})


def fill_nulls(df: DataFrame, values: dict, nan_too: bool = False) -> DataFrame:
    """Replace NULL (and NaN with ``nan_too``) with a per-column constant."""
    out = nan_to_null(df, list(values)) if nan_too else df
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(dict(out.dtypes)[c]))
                            for c, v in values.items()})


def drop_null_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop every row with a NULL in any of ``cols`` (default: all columns)."""
    return df.na.drop(how="any", subset=cols)


def drop_null_or_blank(df: DataFrame, null_col: str, blank_col: str) -> DataFrame:
    """Keep rows with ``null_col`` present and ``blank_col`` present and not ''.

    A value made only of spaces is kept: only the empty string counts as blank.
    """
    return df.filter(F.col(null_col).isNotNull() & F.col(blank_col).isNotNull()
                     & (F.col(blank_col) != F.lit("")))


def dedup_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Remove whole-row copies; NULLs equal NULLs and NaN equals NaN.

    With ``cols``, only these columns of the remaining rows are returned. Copies
    are then told by a 128-bit hash of the whole row, so that a wide row isn't
    shuffled for the few columns that are needed.
    """
    if cols is None:
        return df.dropDuplicates()
    row = [content_hash(df.columns, seed).alias(f"_row{seed}") for seed in (0, 1)]
    return df.select(*row, *cols).dropDuplicates().select(*cols)


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` no other row has, and all others; NULL keys are equal.

    Only the keys are shuffled to count them. Where few of them repeat, Spark
    sends these to every task, and the rows stay where they are.
    """
    repeated = df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    repeated = materialize(repeated.select("_repeated"), "repeated-keys")
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Remove whole-row copies, comparing only rows whose ``key`` repeats."""
    once, others = split_repeated(df, key)
    return once.unionByName(others.dropDuplicates())


def distinct_versions(df: DataFrame, key: str, cols: list[str] | None = None, out: str = "_versions") -> DataFrame:
    """Distinct rows (with ``cols``, only these columns of them) and ``out``, the
    number of distinct rows that share the row's ``key``."""
    once, others = split_repeated(df, key)
    versions = materialize(with_key_count(dedup_rows(others, cols), [key], out), "row-versions")
    return once.select(*(cols or df.columns)).withColumn(out, F.lit(1).cast("long")).unionByName(versions)


def first_by(df: DataFrame, keys: list[str], order_by: list[str],
             cols: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that is smallest by ``order_by``.

    Ties on ``order_by`` are broken by the remaining columns, so the result
    is the same however the data is partitioned. All attributes come from
    the same row.
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    rest = [c for c in cols if c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_first")
    return (df.groupBy(*keys).agg(F.min(packed).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols]))


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form a group), the survivor
    being the smallest by ``order_by``; the result keeps the input's columns."""
    return first_by(df, keys, order_by).select(*df.columns)


def extract_dimension(df: DataFrame, key: str, attrs: list[str], order_by: str) -> DataFrame:
    """One row per non-null ``key`` with ``attrs`` all taken from the single
    row with the smallest ``order_by`` (ties broken by the attributes)."""
    return first_by(df.filter(F.col(key).isNotNull()), [key], [order_by], [order_by] + attrs).select(key, *attrs)


def collapse_spaces(col: Column | str) -> Column:
    """Trim outer spaces and turn inner runs of spaces into one; case is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.trim(c), " {2,}", " ")


def with_key_count(df: DataFrame, keys: list[str], out: str = "_versions") -> DataFrame:
    """Add ``out``, the number of rows sharing each row's ``keys``.

    A two-phase count joined back on the keys, rather than a window: a
    window holds each key in one task, while the join of a very common key
    can be split by adaptive execution. NULL keys count together.
    """
    renamed = [f"_key{i}" for i in range(len(keys))]
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
              .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], out))
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    return df.join(counts, cond, "inner").drop(*renamed)
