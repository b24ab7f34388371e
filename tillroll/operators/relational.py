"""Joins, subqueries, aggregates, sorts and set operations.

Joins are plain equi-joins; the physical strategy (broadcast, shuffled hash,
sort-merge) is left to Catalyst and adaptive execution, which broadcast a side
only when its measured size is under the threshold. Aggregates run in two
phases (partial on each task, final after the shuffle), so a key holding a
large share of all rows does not overload one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import MEASURE_SCALE, as_decimal, exact_sum, mean_half_away


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- joins

def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left")


def join_right(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Right outer join on ``key`` keeping both sides' key columns, so the
    left (dimension) side's key is NULL for an unmatched right row."""
    return left.alias("l").join(right.alias("r"), F.col(f"l.{key}") == F.col(f"r.{key}"), "right")


def join_semi(df: DataFrame, keys_df: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df`` (EXISTS)."""
    return df.join(keys_df, on, "left_semi")


def join_anti(df: DataFrame, keys_df: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys_df`` (NOT EXISTS)."""
    return df.join(keys_df, on, "left_anti")


def rows_above_average(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` is strictly above its mean over all rows.

    The mean is an uncorrelated scalar subquery, evaluated once. The test
    ``value * n > sum`` is made on exact decimals, so a value equal to the
    mean is never let through by a rounded mean.
    """
    stats = df.agg(F.struct(exact_sum(measure).alias("s"), F.count(measure).alias("n")).alias("st"))
    st = stats.scalar()
    return df.filter(as_decimal(measure) * st.getField("n") > st.getField("s"))


def rows_at_group_max(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals its key's largest non-null value;
    ties and copies are all kept. Rows without a key form a group of their own.

    The maxima come from a two-phase aggregate; rows are then matched on
    (key, value), so the rows of one large key spread over many tasks.
    """
    maxima = df.groupBy(key).agg(F.max(measure).alias("_max")).filter(F.col("_max").isNotNull())
    return df.join(maxima.withColumnRenamed(key, "_k"),
                   F.col(key).eqNullSafe(F.col("_k")) & (F.col(measure) == F.col("_max")), "left_semi")


# ---------------------------------------------------------------- aggregates

def count_rows(df: DataFrame, where: Column | None = None, out: str = "row_count") -> DataFrame:
    """One row: COUNT(*) of the rows passing ``where``."""
    src = df if where is None else df.filter(where)
    return src.agg(F.count(F.lit(1)).alias(out))


def sum_where(df: DataFrame, measure: str, where: Column | None = None, out: str = "total") -> DataFrame:
    """One row: sum of ``measure`` over rows passing ``where``; NULL if none."""
    src = df if where is None else df.filter(where)
    return src.agg(F.sum(measure).alias(out))


def summary_stats(df: DataFrame, measure: str) -> DataFrame:
    """One row: min, max and the mean rounded half away from zero."""
    s = df.filter(F.col(measure).isNotNull())
    return s.agg(F.min(measure).alias("min_amount"), F.max(measure).alias("max_amount"),
                 exact_sum(measure).alias("_sum"), F.count(F.lit(1)).alias("_n")) \
        .select("min_amount", "max_amount",
                mean_half_away(F.col("_sum"), F.col("_n")).alias("avg_amount"))


def group_average(df: DataFrame, keys: list[str], measure: str, where: Column | None = None,
                  out: str = "avg_value", scale: int = MEASURE_SCALE) -> DataFrame:
    """Mean of non-null ``measure`` per group, rounded half away from zero
    exactly; NULL where a group has no value."""
    src = df if where is None else df.filter(where)
    agg = src.groupBy(*keys).agg(exact_sum(measure, scale).alias("_sum"), F.count(measure).alias("_n"))
    return agg.select(*keys, mean_half_away(F.col("_sum"), F.col("_n"), scale).alias(out))


def group_count_sum(df: DataFrame, keys: list[str], measure: str,
                    count_out: str = "row_count", sum_out: str = "total") -> DataFrame:
    """Row count and sum of ``measure`` (NULLs ignored) per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_out), F.sum(measure).alias(sum_out))


def group_min_max(df: DataFrame, keys: list[str], measure: str,
                  max_out: str = "max_value", min_out: str = "min_value") -> DataFrame:
    return df.groupBy(*keys).agg(F.max(measure).alias(max_out), F.min(measure).alias(min_out))


def having_average(df: DataFrame, keys: list[str], measure: str, bound,
                   out: str = "avg_value", scale: int = MEASURE_SCALE) -> DataFrame:
    """Groups whose *unrounded* mean is strictly above ``bound``; the mean is
    shown rounded. The test ``sum > bound * n`` is exact on decimals."""
    agg = df.groupBy(*keys).agg(exact_sum(measure, scale).alias("_sum"), F.count(measure).alias("_n"))
    keep = (F.col("_n") > 0) & (F.col("_sum") > F.lit(bound).cast("decimal(38,6)") * F.col("_n"))
    return agg.filter(keep).select(*keys, mean_half_away(F.col("_sum"), F.col("_n"), scale).alias(out))


def having_count(df: DataFrame, keys: list[str], bound: int, out: str = "row_count") -> DataFrame:
    """Groups with strictly more than ``bound`` rows (repeats counted)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).filter(F.col(out) > bound)


def conditional_counts(df: DataFrame, preds: dict[str, Column]) -> DataFrame:
    """One row with one count per named predicate; a NULL predicate counts
    in no bucket."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).cast("long").alias(n) for n, p in preds.items()])


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def group_sum(df: DataFrame, keys: list[str], measure: str, out: str = "total",
              scale: int = MEASURE_SCALE) -> DataFrame:
    """Exact decimal sum of ``measure`` per group, NULLs ignored."""
    return df.groupBy(*keys).agg(exact_sum(measure, scale).alias(out))


# ---------------------------------------------------------------- order and limits

def sort_rows(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Global sort; Spark range-partitions the rows, so no task sorts all of them."""
    return df.orderBy(*order_by)


def head_rows(df: DataFrame, n: int, order_by: list[Column | str]) -> DataFrame:
    """First ``n`` rows by ``order_by``: a distributed top-n (each task keeps
    its own ``n`` best, then one merge)."""
    return df.orderBy(*order_by).limit(n)


def tail_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """Last ``n`` rows by ``order_by``, returned in ascending order."""
    rev = [F.col(c).desc_nulls_last() for c in order_by]
    return df.orderBy(*rev).limit(n).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])


# ---------------------------------------------------------------- set operations

def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def key_intersect(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct keys present on both sides."""
    return a.select(*keys).intersect(b.select(*keys))


def key_except(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct keys of ``a`` absent from ``b``."""
    return a.select(*keys).subtract(b.select(*keys))
