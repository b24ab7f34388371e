"""Constraint checks over whole tables or batches.

A database rejects one bad statement at a time. These checks instead return
every violating row of a table or batch, with the rule it breaks, so a load
can quarantine the bad rows and go on. Each check is a grouping or an anti
join, which Spark spreads over the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct key value that is NULL or occurs more than once:
    the key columns, ``occurrences`` and ``violation`` ('null' or 'repeated')."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    flagged = counted.withColumn(
        "violation", F.when(any_null, F.lit("null")).when(F.col("occurrences") > 1, F.lit("repeated")))
    return flagged.filter(F.col("violation").isNotNull())


def check_unique(df: DataFrame, cols: list[str], existing: DataFrame | None = None,
                 out: str = "occurrences") -> DataFrame:
    """Rows whose non-null ``cols`` value is shared with another row (in the
    frame, or with ``existing`` rows). NULLs never clash; text compares exactly.
    Adds ``out``, the number of rows holding the value."""
    present = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    counts = present.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))
    if existing is not None:
        prior = existing.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_prior"))
        counts = (counts.join(prior, cols, "left")
                  .withColumn(out, F.col(out) + F.coalesce(F.col("_prior"), F.lit(0))).drop("_prior"))
    clashes = counts.filter(F.col(out) > 1)
    return present.join(clashes, cols, "inner")


def check_not_null(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per row and mandatory column that is NULL: ``key``, ``column_name``."""
    pairs = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (df.select(key, F.explode(pairs).alias("column_name"))
            .filter(F.col("column_name").isNotNull()))


def check_predicate(df: DataFrame, pred: Column) -> DataFrame:
    """Rows for which ``pred`` is false. As with SQL CHECK, a NULL result passes."""
    return df.filter(~F.coalesce(pred, F.lit(True)))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str,
                      parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose non-null ``child_key`` matches no parent key."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("_pk"))
    return (child.filter(F.col(child_key).isNotNull())
            .join(keys, F.col(child_key) == F.col("_pk"), "left_anti"))
