"""Profiling: shape, schema, missing values, copies and step audits.

Every profile is one aggregate over the data (one scan, partial aggregation
on each task) whose result is a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (repeats counted) and ``column_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.lit(len(df.columns)).cast("int").alias("column_count"))


def profile_schema(df: DataFrame) -> DataFrame:
    """Position (1-based), name and simple type string of each column; no scan."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name`` and ``null_count``.

    Empty or blank strings are values, not missing. One pass counts every
    column; the one-row result is then turned into rows with ``unpivot``.
    """
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    names = F.array(*[F.lit(c) for c in cols])
    counts = F.array(*[F.col(f"c{i}") for i in range(len(cols))])
    return (wide.select(F.posexplode(F.arrays_zip(names.alias("n"), counts.alias("v"))))
            .select(F.col("col.n").alias("column_name"), F.col("col.v").cast("long").alias("null_count")))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """One row: ``duplicate_rows``, rows that repeat an earlier identical row.

    Rows are equal when every column is equal, NULLs equal to NULLs.
    """
    return (df.groupBy(*df.columns).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicate_rows")))


def duplicate_key_count(df: DataFrame, keys: list[str], out: str = "duplicate_keys") -> DataFrame:
    """One row: rows minus distinct key values, a NULL key counting as one value.

    ``count(distinct ...)`` would skip NULL keys, so the count is taken from
    a grouping, which keeps them. 0 for an empty table.
    """
    return (df.groupBy(*keys).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias(out)))


def step_row_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``rows_before``, ``rows_after`` and ``rows_removed`` by a step.

    Both sides are counted in one job over a tagged union of empty
    projections, so no column is read and no join is needed.
    """
    tagged = (before.select(F.lit(True).alias("is_before"))
              .unionAll(after.select(F.lit(False).alias("is_before"))))
    counts = tagged.agg(F.count_if(F.col("is_before")).alias("rows_before"),
                        F.count_if(~F.col("is_before")).alias("rows_after"))
    return counts.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row with the row count of each named table, side by side."""
    names = list(tables)
    tagged = None
    for i, name in enumerate(names):
        part = tables[name].select(F.lit(i).alias("t"))
        tagged = part if tagged is None else tagged.unionAll(part)
    return tagged.agg(*[F.count_if(F.col("t") == i).cast("long").alias(n) for i, n in enumerate(names)])

