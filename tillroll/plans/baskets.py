"""Which products are bought together.

An order is a basket of distinct products, however many lines it has. Every pair
within a basket is counted, so an order of n products gives n * (n - 1) / 2
pairs. A basket's products are dealt into groups of bounded size, and each task
pairs two groups, so a very large order is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import read_table
from tillroll.workspace import materialize

# Products of one basket that meet in a task; two groups give at most its square in pairs.
GROUP_SIZE = 1000


def pairs_in_baskets(baskets: DataFrame, basket: str, item: str, group_size: int = GROUP_SIZE) -> DataFrame:
    """``a``, ``b`` (a < b) and ``together``, the number of baskets that hold
    both, for every pair of items that share one. ``baskets`` has one row per
    basket and item; rows with a NULL in either are left out."""
    rows = baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna()
    sizes = rows.groupBy(F.col("basket").alias("_basket")).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(group_size)).cast("int").alias("groups")).filter("groups > 1")
    groups = F.coalesce("groups", F.lit(1))
    dealt = rows.join(sizes, F.col("basket") == F.col("_basket"), "left").select(
        "basket", "item", F.pmod(F.xxhash64("item"), groups).cast("int").alias("own"),
        F.sequence(F.lit(0), groups - 1).alias("others"))
    # A group on the left meets every group of the right side once.
    left = dealt.select("basket", F.col("item").alias("a"), F.col("own").alias("x"), F.explode("others").alias("y"))
    right = dealt.select("basket", F.col("item").alias("b"), F.col("own").alias("y"), F.explode("others").alias("x"))
    met = left.join(right, ["basket", "x", "y"]).filter("a < b")
    return met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products that share an order, with the number of orders
    that hold both and how much more often that is than by chance (lift)."""
    lines = read_table(spark, root, "store_lines")
    baskets = materialize(lines.select("order_ref", "product_ref").distinct(), "baskets")
    pairs = pairs_in_baskets(baskets, "order_ref", "product_ref")
    orders = baskets.groupBy("product_ref").agg(F.count("order_ref").cast("double").alias("n"))
    first, second = (orders.select(F.col("product_ref").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    total = baskets.agg(F.count_distinct("order_ref")).scalar()
    lift = F.col("together") * total / (F.col("n_a") * F.col("n_b"))
    return pairs.join(first, "a").join(second, "b").select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("together").alias("orders_together"),
        lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_ref, product_ref FROM store_lines),
holding AS (SELECT product_ref, count(*) AS n FROM baskets GROUP BY product_ref),
pairs AS (
  SELECT a.product_ref AS product_a, b.product_ref AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_ref = b.order_ref AND a.product_ref < b.product_ref
  GROUP BY a.product_ref, b.product_ref)
SELECT product_a, product_b, orders_together,
       orders_together * (SELECT count(DISTINCT order_ref) FROM store_lines) / (x.n * y.n)::DOUBLE AS lift
FROM pairs JOIN holding x ON x.product_ref = product_a JOIN holding y ON y.product_ref = product_b
"""
