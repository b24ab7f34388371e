"""Who the customers are and whether they come back.

Shop accounts that share an email are one person. Customers of the store are
followed from the month of their first order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date
from tillroll.sources.schemas import read_table


def merge_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One row per person with the number of accounts and what their orders add
    up to; emails are compared ignoring case, and an account without an email
    is a person of its own.

    Orders are added up per account before they are joined to the accounts, so
    a heavy buyer costs one row per task; no order moves to its person.
    """
    accounts = read_table(spark, root, "web_customers").select("customer_id", F.lower("email").alias("email"))
    orders = read_table(spark, root, "web_orders").groupBy(F.col("customer_id").alias("buyer")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("total"),
        F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    own = accounts.join(orders, F.col("customer_id") == F.col("buyer"), "left")
    alone = F.when(F.col("email").isNull(), F.col("customer_id"))
    people = own.groupBy("email", alone.alias("alone")).agg(
        F.min("customer_id").alias("person_id"), F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        F.min("first").alias("first_order"), F.max("last").alias("last_order"))
    return people.drop("email", "alone")


MERGE_CUSTOMER_ACCOUNTS_SQL = """
WITH people AS (
  SELECT customer_id, CASE WHEN email IS NULL THEN customer_id
                           ELSE min(customer_id) OVER (PARTITION BY lower(email)) END AS person_id
  FROM web_customers)
SELECT person_id, count(DISTINCT customer_id) AS accounts, count(order_id) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS total_amount,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM people LEFT JOIN web_orders USING (customer_id) GROUP BY person_id
"""


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each starting month are active again in later
    months. Lines whose order date doesn't parse are left out.

    A customer becomes one row with its distinct months, however many lines it
    has; everything after that works on customers and months.
    """
    date = parse_date("order_date")
    month = F.year(date) * 12 + F.month(date) - 1
    lines = read_table(spark, root, "store_lines").select("customer_ref", month.alias("month")).dropna()
    customers = lines.groupBy("customer_ref").agg(F.collect_set("month").alias("months"))
    active = customers.select(F.array_min("months").alias("start"), F.explode("months").alias("month")).groupBy(
        "start", (F.col("month") - F.col("start")).alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    sizes = active.filter("months_later = 0").select("start", F.col("customers").alias("cohort_size"))
    first_day = F.make_date(F.floor(F.col("start") / 12).cast("int"), F.col("start") % 12 + 1, F.lit(1))
    return active.join(sizes, "start").select(first_day.alias("cohort_month"), "months_later", "customers", "cohort_size")


CUSTOMER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_ref, date_trunc('month', try_strptime(order_date, '%m/%d/%Y'))::DATE AS month
  FROM store_lines WHERE try_strptime(order_date, '%m/%d/%Y') IS NOT NULL),
started AS (SELECT *, min(month) OVER (PARTITION BY customer_ref) AS cohort_month FROM active)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later, count(*) AS customers,
       first_value(count(*)) OVER (PARTITION BY cohort_month ORDER BY date_diff('month', cohort_month, month)) AS cohort_size
FROM started GROUP BY cohort_month, month
"""
