"""Web shop analysis: revenue, prices, order filters and joins.

Tables: ``web_customers``, ``web_products``, ``web_orders`` and
``web_order_items``. Text comparisons are exact: 'delivered' and
'Delivered ' are not 'Delivered'.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.derive import price_tier_expr
from tillroll.operators import filters, profiling, relational
from tillroll.sources.schemas import read_table

DELIVERED = "Delivered"


def delivered_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue of delivered orders (NULL when there is none)."""
    orders = read_table(spark, root, "web_orders")
    return relational.sum_where(orders, "total_amount", F.col("status") == DELIVERED, out="total_revenue")


DELIVERED_REVENUE_SQL = """
SELECT CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue
FROM web_orders WHERE status = 'Delivered'
"""


def category_average_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean product price per category, rounded half away from zero."""
    products = read_table(spark, root, "web_products")
    return relational.group_average(products, ["category"], "unit_price", out="avg_price", scale=2)


CATEGORY_AVERAGE_PRICE_SQL = """
SELECT category,
       CASE WHEN count(unit_price) = 0 THEN NULL ELSE
         sign(sum(unit_price)) * ((2 * abs(CAST(sum(unit_price) * 100 AS HUGEINT)) + count(unit_price))
                                  // (2 * count(unit_price))) / 100.0 END::DOUBLE AS avg_price
FROM web_products GROUP BY category
"""


def status_count_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Order count and revenue per status as stored, largest revenue first."""
    orders = read_table(spark, root, "web_orders")
    out = relational.group_count_sum(orders, ["status"], "total_amount",
                                     count_out="order_count", sum_out="total_revenue")
    return relational.sort_rows(out, [F.col("total_revenue").desc_nulls_last(), F.col("status").asc_nulls_first()])


STATUS_COUNT_REVENUE_SQL = """
SELECT status, count(*)::BIGINT AS order_count, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue
FROM web_orders GROUP BY status ORDER BY total_revenue DESC NULLS LAST
"""


def category_price_range(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest price per category, NULLs ignored."""
    products = read_table(spark, root, "web_products")
    return relational.group_min_max(products, ["category"], "unit_price", "max_price", "min_price")


CATEGORY_PRICE_RANGE_SQL = """
SELECT category, max(unit_price) AS max_price, min(unit_price) AS min_price
FROM web_products GROUP BY category
"""


def categories_average_above(spark: SparkSession, root: str, bound: float = 2000) -> DataFrame:
    """Categories whose unrounded mean price is strictly above ``bound``."""
    products = read_table(spark, root, "web_products")
    return relational.having_average(products, ["category"], "unit_price", bound, out="avg_price", scale=2)


CATEGORIES_AVERAGE_ABOVE_SQL = """
SELECT category,
       (sign(sum(unit_price)) * ((2 * abs(CAST(sum(unit_price) * 100 AS HUGEINT)) + count(unit_price))
                                 // (2 * count(unit_price))) / 100.0)::DOUBLE AS avg_price
FROM web_products GROUP BY category
HAVING count(unit_price) > 0 AND sum(unit_price) > 2000 * count(unit_price)
"""


def delivered_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Delivered and not-delivered order counts; NULL statuses count in neither."""
    orders = read_table(spark, root, "web_orders")
    return relational.conditional_counts(orders, {
        "delivered": F.col("status") == DELIVERED,
        "not_delivered": F.col("status") != DELIVERED,
    })


DELIVERED_SPLIT_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE status = 'Delivered')::BIGINT AS delivered,
       count(*) FILTER (WHERE status <> 'Delivered')::BIGINT AS not_delivered
FROM web_orders
"""


def filter_delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status is exactly 'Delivered'."""
    return filters.filter_equals(read_table(spark, root, "web_orders"), "status", DELIVERED)


FILTER_DELIVERED_ORDERS_SQL = "SELECT * FROM web_orders WHERE status = 'Delivered'"


def filter_category_and_price(spark: SparkSession, root: str, category: str = "Electronics",
                              bound: float = 2000) -> DataFrame:
    """Products of one category priced strictly above ``bound``."""
    products = read_table(spark, root, "web_products")
    return filters.filter_all(products, F.col("category") == category,
                              F.col("unit_price") > F.lit(bound)).select("product_id", "product_name", "unit_price")


FILTER_CATEGORY_AND_PRICE_SQL = """
SELECT product_id, product_name, unit_price FROM web_products
WHERE category = 'Electronics' AND unit_price > 2000
"""


def filter_order_date_range(spark: SparkSession, root: str, lo: _dt.date = _dt.date(2024, 8, 10),
                            hi: _dt.date = _dt.date(2024, 8, 25), excluded: str = "Cancelled") -> DataFrame:
    """Orders dated from ``lo`` to ``hi`` inclusive whose status is known and
    not ``excluded``."""
    orders = read_table(spark, root, "web_orders")
    return filters.filter_date_between(orders, "order_date", lo, hi, F.col("status") != excluded)


FILTER_ORDER_DATE_RANGE_SQL = """
SELECT * FROM web_orders
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'
"""


def filter_join_year(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Customers who joined in ``year``, as a date range the scan can use."""
    return filters.filter_year(read_table(spark, root, "web_customers"), "join_date", year)


FILTER_JOIN_YEAR_SQL = "SELECT * FROM web_customers WHERE year(join_date) = 2024"


def filter_product_ids(spark: SparkSession, root: str, ids=(201, 208)) -> DataFrame:
    """Look up products by a short list of ids."""
    products = read_table(spark, root, "web_products")
    return filters.filter_in(products, "product_id", ids).select("product_id", "stock_qty")


FILTER_PRODUCT_IDS_SQL = "SELECT product_id, stock_qty FROM web_products WHERE product_id IN (201, 208)"


def price_tier(spark: SparkSession, root: str, lo: float = 1000, hi: float = 3000) -> DataFrame:
    """Each product labelled Budget, Mid-Range or Premium by its price."""
    products = read_table(spark, root, "web_products")
    return products.select("product_id", "product_name", "unit_price",
                           price_tier_expr("unit_price", lo, hi).alias("price_tier"))


PRICE_TIER_SQL = """
SELECT product_id, product_name, unit_price,
       CASE WHEN unit_price < 1000 THEN 'Budget'
            WHEN unit_price >= 1000 AND unit_price <= 3000 THEN 'Mid-Range'
            ELSE 'Premium' END AS price_tier
FROM web_products
"""


def orders_with_customers(spark: SparkSession, root: str) -> DataFrame:
    """Orders with the name of a known customer; orphan orders left out."""
    orders = read_table(spark, root, "web_orders")
    customers = read_table(spark, root, "web_customers").select("customer_id", "first_name", "last_name")
    return relational.join_inner(orders, customers, "customer_id").select(
        "order_id", "order_date", "first_name", "last_name", "total_amount")


ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount
FROM web_orders o JOIN web_customers c ON o.customer_id = c.customer_id
"""


def customers_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with each of their orders; no order gives NULL order columns."""
    customers = read_table(spark, root, "web_customers").select("customer_id", "first_name", "last_name")
    orders = read_table(spark, root, "web_orders").select("customer_id", "order_id", "order_date", "total_amount")
    # Two joins instead of one outer join: Spark can then split the orders of a
    # very active customer over several tasks.
    columns = ["customer_id", "first_name", "last_name", "order_id", "order_date", "total_amount"]
    buyers = relational.join_inner(customers, orders, "customer_id").select(*columns)
    others = relational.join_anti(customers, orders, "customer_id")
    return buyers.unionByName(others, allowMissingColumns=True).select(*columns)


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.total_amount
FROM web_customers c LEFT JOIN web_orders o ON c.customer_id = o.customer_id
"""


def orders_with_optional_customer(spark: SparkSession, root: str) -> DataFrame:
    """Every order, with the customer side's id and name (NULL for an orphan)."""
    customers = read_table(spark, root, "web_customers").select("customer_id", "first_name")
    orders = read_table(spark, root, "web_orders").select("order_id", "customer_id")
    joined = relational.join_right(customers, orders, "customer_id")
    return joined.select(F.col("l.customer_id").alias("customer_id"), F.col("l.first_name").alias("first_name"),
                         F.col("r.order_id").alias("order_id"))


ORDERS_WITH_OPTIONAL_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name, o.order_id
FROM web_customers c RIGHT JOIN web_orders o ON c.customer_id = o.customer_id
"""


def order_line_details(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of known orders and products, with the product name and
    the price charged on the line (not the catalog's)."""
    items = read_table(spark, root, "web_order_items")
    orders = read_table(spark, root, "web_orders").select("order_id")
    products = read_table(spark, root, "web_products").select("product_id", "product_name")
    known = relational.join_semi(items, orders, "order_id")
    return relational.join_inner(known, products, "product_id").select(
        "item_id", "order_id", "product_name", "quantity", "unit_price", "discount_pct")


ORDER_LINE_DETAILS_SQL = """
SELECT i.item_id, i.order_id, p.product_name, i.quantity, i.unit_price, i.discount_pct
FROM web_order_items i
JOIN web_orders o ON i.order_id = o.order_id
JOIN web_products p ON i.product_id = p.product_id
"""


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four shop tables side by side."""
    return profiling.table_row_counts({
        "customers": read_table(spark, root, "web_customers"),
        "products": read_table(spark, root, "web_products"),
        "orders": read_table(spark, root, "web_orders"),
        "order_items": read_table(spark, root, "web_order_items"),
    })


TABLE_ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM web_customers)::BIGINT AS customers,
       (SELECT count(*) FROM web_products)::BIGINT AS products,
       (SELECT count(*) FROM web_orders)::BIGINT AS orders,
       (SELECT count(*) FROM web_order_items)::BIGINT AS order_items
"""


def orders_in_window(spark: SparkSession, root: str, lo: _dt.date = _dt.date(2024, 8, 15),
                     hi: _dt.date = _dt.date(2024, 8, 31)) -> DataFrame:
    """Orders dated from ``lo`` to ``hi`` inclusive, any status: id, customer
    and total."""
    orders = read_table(spark, root, "web_orders")
    return filters.filter_date_between(orders, "order_date", lo, hi).select("order_id", "customer_id", "total_amount")


ORDERS_IN_WINDOW_SQL = """
SELECT order_id, customer_id, total_amount FROM web_orders
WHERE order_date BETWEEN DATE '2024-08-15' AND DATE '2024-08-31'
"""


def order_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of orders in the order table."""
    return relational.count_rows(read_table(spark, root, "web_orders"), out="total_orders")


ORDER_COUNT_SQL = "SELECT count(*)::BIGINT AS total_orders FROM web_orders"


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    """The distinct product categories of the catalog."""
    return relational.distinct_values(read_table(spark, root, "web_products"), ["category"])


PRODUCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM web_products"
