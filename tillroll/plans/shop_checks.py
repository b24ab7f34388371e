"""Web shop constraint checks: keys, unique emails, mandatory values,
prices and references, reported as rows rather than rejected one by one."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import constraints
from tillroll.sources.schemas import read_table
from tillroll.workspace import new_work_dir


def check_unique_email(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose email (exact text, case counts) is used by another."""
    customers = read_table(spark, root, "web_customers")
    return constraints.check_unique(customers, ["email"]).select(
        "customer_id", "email", F.col("occurrences").cast("long").alias("occurrences"))


CHECK_UNIQUE_EMAIL_SQL = """
SELECT c.customer_id, c.email, d.n::BIGINT AS occurrences FROM web_customers c
JOIN (SELECT email, count(*) AS n FROM web_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1) d
  ON c.email = d.email
"""


def check_not_null(spark: SparkSession, root: str, cols=("email", "last_name")) -> DataFrame:
    """One row per customer and mandatory column that is missing."""
    return constraints.check_not_null(read_table(spark, root, "web_customers"), "customer_id", list(cols))


CHECK_NOT_NULL_SQL = """
SELECT customer_id, 'email' AS column_name FROM web_customers WHERE email IS NULL
UNION ALL
SELECT customer_id, 'last_name' AS column_name FROM web_customers WHERE last_name IS NULL
"""


def check_negative_price(spark: SparkSession, root: str) -> DataFrame:
    """Products priced below zero; a NULL price passes."""
    products = read_table(spark, root, "web_products")
    return constraints.check_predicate(products, F.col("unit_price") >= 0).select("product_id", "unit_price")


CHECK_NEGATIVE_PRICE_SQL = "SELECT product_id, unit_price FROM web_products WHERE unit_price < 0"


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Orders that name an unknown customer."""
    orders = read_table(spark, root, "web_orders")
    customers = read_table(spark, root, "web_customers")
    return constraints.check_foreign_key(orders, customers, "customer_id").select("order_id", "customer_id")


CHECK_FOREIGN_KEY_SQL = """
SELECT order_id, customer_id FROM web_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM web_customers c WHERE c.customer_id = o.customer_id)
"""


def _tag(df: DataFrame, table: str, rule: str, key: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.col(key).cast("long").alias("row_key"))


def shop_violations(customers: DataFrame, products: DataFrame, orders: DataFrame,
                    items: DataFrame) -> DataFrame:
    """Every key, uniqueness, not-null, price and reference violation of the
    four shop tables: ``table_name``, ``rule`` and the row's key."""
    parts = [
        _tag(constraints.check_primary_key(customers, ["customer_id"]), "web_customers", "customers_pk", "customer_id"),
        _tag(constraints.check_primary_key(products, ["product_id"]), "web_products", "products_pk", "product_id"),
        _tag(constraints.check_primary_key(orders, ["order_id"]), "web_orders", "orders_pk", "order_id"),
        _tag(constraints.check_primary_key(items, ["item_id"]), "web_order_items", "items_pk", "item_id"),
        _tag(customers.filter(F.col("email").isNull()), "web_customers", "customers_email_null", "customer_id"),
        _tag(constraints.check_unique(customers, ["email"]), "web_customers", "customers_email_unique", "customer_id"),
        _tag(constraints.check_predicate(products, F.col("unit_price") >= 0), "web_products",
             "products_price_negative", "product_id"),
        _tag(constraints.check_foreign_key(orders, customers, "customer_id"), "web_orders", "orders_customer_fk",
             "order_id"),
        _tag(constraints.check_foreign_key(items, orders, "order_id"), "web_order_items", "items_order_fk", "item_id"),
        _tag(constraints.check_foreign_key(items, products, "product_id"), "web_order_items", "items_product_fk",
             "item_id"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def check_shop_constraints(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Find every violation in the shop tables, write them as a violations
    table and return the table as written."""
    found = shop_violations(read_table(spark, root, "web_customers"), read_table(spark, root, "web_products"),
                            read_table(spark, root, "web_orders"), read_table(spark, root, "web_order_items"))
    target = out_dir or f"{new_work_dir(spark, 'shop_checks')}/violations"
    found.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


CHECK_SHOP_CONSTRAINTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'web_customers' AS table_name, 'customers_pk' AS rule, customer_id::BIGINT AS row_key FROM web_customers
    WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM web_customers GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'web_products', 'products_pk', product_id FROM web_products
    WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM web_products GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'web_orders', 'orders_pk', order_id FROM web_orders
    WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM web_orders GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'web_order_items', 'items_pk', item_id FROM web_order_items
    WHERE item_id IS NULL OR item_id IN (SELECT item_id FROM web_order_items GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'web_customers', 'customers_email_null', customer_id FROM web_customers WHERE email IS NULL
  UNION ALL
  SELECT 'web_customers', 'customers_email_unique', customer_id FROM web_customers
    WHERE email IN (SELECT email FROM web_customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'web_products', 'products_price_negative', product_id FROM web_products WHERE unit_price < 0
  UNION ALL
  SELECT 'web_orders', 'orders_customer_fk', order_id FROM web_orders o
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM web_customers c WHERE c.customer_id = o.customer_id)
  UNION ALL
  SELECT 'web_order_items', 'items_order_fk', item_id FROM web_order_items i
    WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM web_orders o WHERE o.order_id = i.order_id)
  UNION ALL
  SELECT 'web_order_items', 'items_product_fk', item_id FROM web_order_items i
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM web_products p WHERE p.product_id = i.product_id)
)
"""


def order_total_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose entered total is missing or differs from what their items
    add up to. The items are summed exactly and rounded once, half away from
    zero; an order without items is worth 0."""
    worth = F.col("quantity") * F.col("unit_price") * (100 - F.coalesce("discount_pct", F.lit(0)))
    items = read_table(spark, root, "web_order_items").groupBy(F.col("order_id").alias("_order")).agg(
        F.sum(worth.cast("decimal(38,2)")).alias("_hundredths"))
    total = F.round(F.coalesce("_hundredths", F.lit(0)).cast("decimal(34,2)") * F.lit(Decimal("0.01")), 2)
    orders = read_table(spark, root, "web_orders").select("order_id", "total_amount")
    return orders.join(items, F.col("order_id") == F.col("_order"), "left").select(
        "order_id", "total_amount", total.cast("decimal(28,2)").alias("items_total")).withColumn(
        "difference", (F.col("total_amount") - F.col("items_total")).cast("decimal(28,2)")
    ).filter("total_amount is null or difference <> 0")


ORDER_TOTAL_AUDIT_SQL = """
WITH sums AS (
  SELECT order_id, sum(CAST(quantity * unit_price * (100 - coalesce(discount_pct, 0)) AS DECIMAL(30,2))) AS hundredths
  FROM web_order_items GROUP BY order_id),
totals AS (
  SELECT o.order_id, o.total_amount,
         round(coalesce(hundredths, 0)::DECIMAL(30,2) * 0.01::DECIMAL(3,2), 2)::DECIMAL(28,2) AS items_total
  FROM web_orders o LEFT JOIN sums s ON s.order_id = o.order_id)
SELECT order_id, total_amount, items_total, (total_amount - items_total)::DECIMAL(28,2) AS difference
FROM totals WHERE total_amount IS NULL OR total_amount <> items_total
"""
