"""Rankings and running totals that stay distributed.

A window with no ``partitionBy`` sends every row through one task, and a
window partitioned by customer sends a very large customer through one task.
Here Spark sorts the rows over many tasks, each adds up its own stretch, and one
total per key and task tells what comes before it. So no task holds more than
its stretch, even when one key or one value holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import materialize


def running_totals(df: DataFrame, keys: list[str], order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """``df`` with, for each name in ``totals``, the sum of that value over the
    rows that come earlier among those with the same ``keys`` (0 for the first).

    Rows equal in ``order`` follow each other in open order. NULL keys are a key
    of their own, and no keys at all means one order over all rows. The sorted rows are
    written to the shared folder, which fixes each row's place.
    """
    by_key = [F.col(k).asc() for k in keys]
    placed = df.orderBy(*by_key, *order).withColumn("_row", F.monotonically_increasing_id())
    placed = materialize(placed.withColumns({"_task": F.spark_partition_id(), **{f"_add_{c}": v for c, v in totals.items()}}),
                         "running-totals")
    names = [f"_key{i}" for i in range(len(keys))]
    sums = placed.groupBy("_task", *[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)]).agg(
        *[F.sum(f"_add_{c}").alias(f"_sum_{c}") for c in totals])

    def earlier(value: str, window) -> Column:
        return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    tasks = Window.partitionBy(*names).orderBy("_task")  # one row for each task that holds the key
    starts = sums.select(*names, F.col("_task").alias("_in"), *[earlier(f"_sum_{c}", tasks).alias(f"_start_{c}") for c in totals])
    stretch = Window.partitionBy("_task", *keys).orderBy("_row")
    within = placed.withColumns({f"_within_{c}": earlier(f"_add_{c}", stretch) for c in totals})
    same = [F.col("_task") == F.col("_in"), *[F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names, strict=True)]]
    return within.join(starts, same).select(
        *df.columns, *[(F.col(f"_start_{c}") + F.col(f"_within_{c}")).alias(c) for c in totals])


def totals_below(df: DataFrame, value: str, totals: dict[str, Column], descending: bool = False) -> DataFrame:
    """``df`` with, for each name in ``totals``, that aggregate over all rows with a
    strictly smaller ``value`` (larger with ``descending``; 0 if there are none).

    NULL is below every value. Only distinct values are put in order, however many
    rows share one. ``df`` is read twice, so it is written to the shared folder first.
    """
    df = materialize(df, "ranked-rows")
    each = df.groupBy(F.col(value).alias("_value")).agg(*[total.alias(f"_of_{c}") for c, total in totals.items()])
    order = F.col("_value").desc_nulls_last() if descending else F.col("_value").asc_nulls_first()
    below = running_totals(each, [], [order], {c: F.col(f"_of_{c}") for c in totals})
    return df.join(below, F.col(value).eqNullSafe(F.col("_value"))).select(*df.columns, *totals)


def rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """``out`` = 1 + number of rows with a strictly larger ``value``.

    Equal values share a rank and the next rank skips (SQL ``RANK`` over a
    descending order). Rows with a NULL value rank last, sharing one rank.
    """
    ranked = totals_below(df, value, {"_larger": F.count(F.lit(1))}, descending=True)
    return ranked.select(*df.columns, (F.col("_larger") + 1).alias(out))


def dense_top_n(df: DataFrame, value: str, n: int, out: str = "dense_rank") -> DataFrame:
    """Rows whose ``value`` is among the ``n`` largest distinct non-null
    values, with ``out`` = 1 for the largest value, no gaps.

    The ``n`` values are found by a distributed top-n over the distinct
    values; the at most ``n`` rows are broadcast to the join.
    """
    top = (df.select(value).filter(F.col(value).isNotNull()).distinct()
           .orderBy(F.col(value).desc()).limit(n))
    ranked = top.withColumn(out, F.row_number().over(Window.orderBy(F.col(value).desc())).cast("long"))
    return df.join(F.broadcast(ranked), value, "inner")


def sequence_within(df: DataFrame, key: str, date_col: str, tie_col: str, out: str = "seq") -> DataFrame:
    """Number each key's rows 1, 2, ... by ``date_col`` (NULL first) then
    ``tie_col``; rows equal in both get consecutive numbers."""
    order = [F.col(date_col).asc_nulls_first(), F.col(tie_col).asc_nulls_first()]
    return running_totals(df, [key], order, {"_earlier": F.lit(1)}).select(
        *df.columns, (F.col("_earlier") + 1).cast("int").alias(out))
