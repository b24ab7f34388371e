"""Streaming jobs over the transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, round_half_away
from tillroll.plans.ingest import judge_purchases
from tillroll.sources.schemas import SCHEMAS
from tillroll.streaming.sources import read_table_stream, shuffle_partitions, use_rocksdb_state
from tillroll.workspace import new_work_dir


# The daily revenue state holds one row per (day, category), a set bounded by
# the calendar, so a few state partitions serve any volume of purchases.
DAILY_STATE_PARTITIONS = 16


def stream_purchase_dedup(spark: SparkSession, root: str, work: str | None = None,
                          source_dir: str | None = None) -> DataFrame:
    """Drop re-sent transactions: the first row of each transaction id passes.

    The ids seen so far are streaming state (RocksDB), saved with the
    checkpoint, so a restart still recognises ids sent before it. Output
    goes to a Parquet sink whose commit log makes each micro-batch appear
    exactly once. Runs until the available input is consumed and returns
    the sink's rows.
    """
    work = work or new_work_dir(spark, "stream_purchase_dedup")
    use_rocksdb_state(spark)
    stream = read_table_stream(spark, root, "purchases", source_dir)
    query = (stream.dropDuplicates(["transaction_id"]).writeStream
             .format("parquet").outputMode("append")
             .option("checkpointLocation", f"{work}/checkpoint").option("path", f"{work}/out")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(SCHEMAS["purchases"]).parquet(f"{work}/out")


def _daily_revenue(stream: DataFrame) -> DataFrame:
    typed = judge_purchases(stream).filter(F.col("event_date").isNotNull())
    return (typed.groupBy("event_date", "product_category")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 exact_sum(F.coalesce(F.col("purchase_amount"), F.lit(0.0))).alias("_revenue")))


def stream_category_revenue(spark: SparkSession, root: str, work: str | None = None,
                            source_dir: str | None = None) -> DataFrame:
    """Daily purchases and revenue per category from the transaction log
    as a stream, late rows included.

    The running totals are state keyed by (day, category), a set bounded by
    the calendar, so no watermark is needed and no late row is dropped.
    Each micro-batch writes the full result to its own folder; the newest
    finished folder is the answer, and the checkpoint makes a restart
    resume without counting a row twice.
    """
    work = work or new_work_dir(spark, "stream_category_revenue")
    use_rocksdb_state(spark)
    out = f"{work}/results"

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.select("event_date", "product_category", F.col("purchases").cast("long").alias("purchases"),
                     round_half_away(F.col("_revenue")).alias("revenue")) \
            .write.mode("overwrite").parquet(f"{out}/epoch={epoch:09d}")

    stream = read_table_stream(spark, root, "purchases", source_dir)
    with shuffle_partitions(spark, DAILY_STATE_PARTITIONS):
        query = (_daily_revenue(stream).writeStream.outputMode("complete").foreachBatch(publish)
                 .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_result(spark, out)


def latest_result(spark: SparkSession, out: str) -> DataFrame:
    """The newest epoch folder under ``out``. Files appear in an epoch folder
    only when its write has committed, so a half-written epoch is never read."""
    newest = spark.read.format("binaryFile").load(out).agg(F.max("epoch").alias("e")).first()["e"]
    return spark.read.parquet(f"{out}/epoch={int(newest):09d}")


STREAM_CATEGORY_REVENUE_SQL = """
SELECT event_date, product_category, count(*)::BIGINT AS purchases,
       round(sum(CAST(coalesce(purchase_amount, 0) AS DECIMAL(18,6))), 2)::DOUBLE AS revenue
FROM (SELECT *, coalesce(try_strptime(trim(transaction_date), '%Y-%m-%d'),
                         try_strptime(trim(transaction_date), '%m/%d/%Y'),
                         try_strptime(trim(transaction_date), '%d-%m-%Y'))::DATE AS event_date FROM purchases)
WHERE event_date IS NOT NULL GROUP BY event_date, product_category
"""
