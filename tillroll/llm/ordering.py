"""Places of rows within groups, worked out without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import materialize

_PARTITION_BITS = 33


def placed(rows: DataFrame, group: str, order: list[str], job: str) -> DataFrame:
    """``rows`` with ``place`` (from 0, by ``order`` within ``group``) and
    ``places``, the number of rows in the group.

    Spark sorts all rows over many tasks and numbers them in each; what is added
    to those numbers comes from one count per group and task. ``group`` must not
    be null. The sorted rows are written to the shared folder.
    """
    numbered = rows.orderBy(group, *order).withColumn("_row", F.monotonically_increasing_id())
    numbered = materialize(numbered.withColumn("_task", F.shiftright("_row", _PARTITION_BITS)), job)
    upto = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_in")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "_group", "_in", (F.coalesce(F.sum("_n").over(upto), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy("_group")).alias("places"))
    return numbered.join(starts, (F.col(group) == F.col("_group")) & (F.col("_task") == F.col("_in"))).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "places")
