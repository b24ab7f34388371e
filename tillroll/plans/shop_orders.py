"""Web shop changes: stock updates, validated order inserts and all-or-nothing
order placement.

Each change returns the verdict per input row and writes the changed tables
as new files; nothing is changed in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.derive import stamp_date
from tillroll.operators import changes, ranking
from tillroll.sources import versions
from tillroll.sources.schemas import SCHEMAS, read_table
from tillroll.workspace import new_work_dir

ORDER_COLUMNS = [f.name for f in SCHEMAS["web_orders"].fields]
ITEM_COLUMNS = [f.name for f in SCHEMAS["web_order_items"].fields]
PRODUCT_COLUMNS = [f.name for f in SCHEMAS["web_products"].fields]


def _marker(keys: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct non-null keys with a true flag, for a left join that tells
    whether a key exists."""
    return keys.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def update_stock_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each product's stock minus the units in order lines (negative
    quantities add back; lines of unknown products change nothing)."""
    products = read_table(spark, root, "web_products")
    items = read_table(spark, root, "web_order_items")
    updated = changes.update_by_delta(products, items, "product_id", "stock_qty", "quantity", out_type="long")
    return updated.select("product_id", "stock_qty")


UPDATE_STOCK_BY_SALES_SQL = """
SELECT p.product_id, (p.stock_qty - coalesce(s.q, 0))::BIGINT AS stock_qty
FROM web_products p LEFT JOIN (SELECT product_id, sum(quantity) AS q FROM web_order_items GROUP BY product_id) s
  ON p.product_id = s.product_id
"""


def update_where(spark: SparkSession, root: str, ids=(201, 208), value: int = 50) -> DataFrame:
    """Set the stock of the listed products to ``value``."""
    products = read_table(spark, root, "web_products")
    return changes.update_where(products, F.col("product_id").isin(list(ids)), {"stock_qty": value})


UPDATE_WHERE_SQL = """
SELECT product_id, product_name, category, brand, unit_price,
       CASE WHEN product_id IN (201, 208) THEN 50 ELSE stock_qty END::INTEGER AS stock_qty
FROM web_products
"""


def _finished_runs(spark: SparkSession, out_dir: str) -> int:
    """How many runs have recorded their verdicts, which each does last."""
    last = versions.latest_version(spark, f"{out_dir}/verdicts")
    return 0 if last is None else last + 1


def with_appended(base: DataFrame, out_dir: str, table: str) -> DataFrame:
    """``base`` and the rows that finished runs appended to it in ``out_dir``.
    What a stopped run has written isn't among them."""
    done = _finished_runs(base.sparkSession, out_dir)
    if not done:
        return base
    runs = base.sparkSession.read.parquet(f"{out_dir}/{table}")
    return base.unionByName(runs.filter(F.col("run") < done).select(*base.columns))


def validate_order_headers(orders: DataFrame, customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Candidate order headers with ``reason``: the first failing of
    'duplicate_key' (order id already ordered, or repeated among the
    candidates: every copy), 'unknown_customer' and 'negative_total'."""
    cands = requests.select("request_id", "order_id", "customer_id",
                            F.to_date("requested_at").alias("order_date"), "status", "total_amount")
    repeats = cands.groupBy("order_id").agg(F.count(F.lit(1)).alias("_copies"))
    judged = (cands.join(repeats, "order_id", "left")
              .join(_marker(orders, "order_id", "_ordered"), "order_id", "left")
              .join(_marker(customers, "customer_id", "_known"), "customer_id", "left"))
    reason = changes.first_failure([
        ("duplicate_key", _flag("_ordered") | (F.col("_copies") > 1)),
        ("unknown_customer", ~_flag("_known")),
        ("negative_total", F.col("total_amount") < 0),
    ])
    return judged.withColumn("reason", reason)


def insert_validated(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append the valid order requests' headers to the order table; report
    each candidate as accepted or rejected with a reason.

    Only the accepted rows are written, to ``<out_dir>/web_orders/run=<n>``;
    the order table is the base table plus what finished runs appended there
    (``with_appended``), so a load costs the new rows, not a copy of the table,
    and orders that an earlier run inserted aren't inserted again.
    """
    target = out_dir or new_work_dir(spark, "insert_validated")
    run = _finished_runs(spark, target)
    orders = with_appended(read_table(spark, root, "web_orders"), target, "web_orders")
    judged = validate_order_headers(orders, read_table(spark, root, "web_customers"),
                                    read_table(spark, root, "order_requests"))
    judged.select("request_id", *ORDER_COLUMNS, "reason").write.mode("overwrite").parquet(f"{target}/judged/run={run}")
    judged = spark.read.parquet(f"{target}/judged/run={run}")
    _, verdicts = changes.insert_validated(orders, judged, F.col("reason"), ORDER_COLUMNS)
    verdicts.filter(F.col("accepted")).select(*ORDER_COLUMNS).write.mode("overwrite").parquet(
        f"{target}/web_orders/run={run}")
    verdicts = verdicts.select("request_id", "order_id", "accepted", "reason")
    versions.snapshot_load(verdicts, f"{target}/verdicts", "INSERT ORDERS")
    return verdicts


INSERT_VALIDATED_SQL = """
WITH c AS (
  SELECT request_id, order_id, total_amount,
         EXISTS (SELECT 1 FROM web_orders o WHERE o.order_id = r.order_id)
           OR count(*) OVER (PARTITION BY order_id) > 1 AS dup,
         NOT EXISTS (SELECT 1 FROM web_customers w WHERE w.customer_id = r.customer_id) AS unknown
  FROM order_requests r),
j AS (
  SELECT request_id, order_id,
         CASE WHEN dup THEN 'duplicate_key' WHEN unknown THEN 'unknown_customer'
              WHEN total_amount < 0 THEN 'negative_total' END AS reason
  FROM c)
SELECT request_id, order_id, reason IS NULL AS accepted, reason FROM j
"""


def judge_order_requests(requests: DataFrame, orders: DataFrame, products: DataFrame,
                         customers: DataFrame) -> DataFrame:
    """Each order request with ``reason`` (NULL when accepted).

    Requests are taken in (requested_at, request_id) order; the first failing
    check gives the reason: unknown_customer, duplicate_order (the order id is
    already ordered or an earlier request for it was accepted), no_items,
    unknown_product, bad_quantity, bad_total. A request's own checks do not
    depend on other requests, so the accepted request of an order id is its
    first request that passes all of them; one grouping finds it, without
    walking the requests one by one.
    """
    items = (requests.select("request_id", F.explode("items").alias("it"))
             .select("request_id", F.col("it.product_id").alias("product_id"),
                     F.col("it.quantity").alias("quantity")))
    item_checks = (items.join(_marker(products, "product_id", "_known_product"), "product_id", "left")
                   .groupBy("request_id")
                   .agg(F.bool_or(~_flag("_known_product")).alias("_unknown_product"),
                        F.bool_or(F.col("quantity").isNull() | (F.col("quantity") < 1)).alias("_bad_quantity")))
    base = (requests.withColumn("_no_items", F.col("items").isNull() | (F.size("items") == 0))
            .drop("items"))
    judged = (base.join(item_checks, "request_id", "left")
              .join(_marker(orders, "order_id", "_ordered"), "order_id", "left")
              .join(_marker(customers, "customer_id", "_known"), "customer_id", "left"))
    own_ok = (_flag("_known") & ~_flag("_ordered") & ~F.col("_no_items") & ~_flag("_unknown_product")
              & ~_flag("_bad_quantity") & ~F.coalesce(F.col("total_amount") < 0, F.lit(False)))
    arrival = F.struct(F.col("requested_at"), F.col("request_id"))
    first_ok = (judged.filter(own_ok).groupBy("order_id").agg(F.min(arrival).alias("_first_ok")))
    judged = judged.join(first_ok, "order_id", "left")
    earlier_accepted = F.col("_first_ok").isNotNull() & (F.col("_first_ok") < arrival)
    reason = changes.first_failure([
        ("unknown_customer", ~_flag("_known")),
        ("duplicate_order", _flag("_ordered") | earlier_accepted),
        ("no_items", F.col("_no_items")),
        ("unknown_product", _flag("_unknown_product")),
        ("bad_quantity", _flag("_bad_quantity")),
        ("bad_total", F.col("total_amount") < 0),
    ])
    return judged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def place_order_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Place each request with its items and stock change together or not at
    all; returns one verdict row per request.

    Each run writes to folders ``run=<n>`` of its own: accepted orders and
    their items under ``<out_dir>/web_orders`` and ``<out_dir>/web_order_items``
    (only the new rows; ``with_appended`` gives the whole tables), the catalog
    with its new stock under ``<out_dir>/web_products`` and the refused requests,
    with their reasons, under ``<out_dir>/rejected_requests``. The run counts
    once its verdicts are recorded, which comes last; a run stopped before that
    is done over by the next one. Orders placed by earlier runs exist for later
    ones, and their items are taken off the stock that the shop's table states now.
    """
    target = out_dir or new_work_dir(spark, "place_orders")
    run = _finished_runs(spark, target)
    requests = read_table(spark, root, "order_requests")
    orders = with_appended(read_table(spark, root, "web_orders"), target, "web_orders")
    products = read_table(spark, root, "web_products")
    if run:
        sold = spark.read.parquet(f"{target}/web_order_items").filter(F.col("run") < run)
        products = changes.update_by_delta(products, sold, "product_id", "stock_qty", "quantity", out_type="int")
    customers = read_table(spark, root, "web_customers")
    verdicts = judge_order_requests(requests, orders, products, customers).select(
        "request_id", "order_id", "accepted", "reason")
    verdicts.write.mode("overwrite").parquet(f"{target}/judged/run={run}")
    verdicts = spark.read.parquet(f"{target}/judged/run={run}")

    accepted = requests.join(verdicts.filter("accepted").select("request_id"), "request_id", "left_semi")
    new_orders = accepted.select("order_id", "customer_id", F.to_date("requested_at").alias("order_date"),
                                 "status", "total_amount")
    new_items = (accepted.select("order_id", F.explode("items").alias("it"))
                 .select(F.col("it.item_id").alias("item_id"), "order_id",
                         F.col("it.product_id").alias("product_id"), F.col("it.quantity").alias("quantity"),
                         F.col("it.unit_price").alias("unit_price"), F.col("it.discount_pct").alias("discount_pct")))
    new_orders.write.mode("overwrite").parquet(f"{target}/web_orders/run={run}")
    new_items.write.mode("overwrite").parquet(f"{target}/web_order_items/run={run}")
    restocked = changes.update_by_delta(products, new_items, "product_id", "stock_qty", "quantity", out_type="int")
    restocked.write.mode("overwrite").parquet(f"{target}/web_products/run={run}")
    (requests.join(verdicts.filter(~F.col("accepted")).select("request_id", "reason"), "request_id")
     .write.mode("overwrite").parquet(f"{target}/rejected_requests/run={run}"))
    versions.snapshot_load(verdicts, f"{target}/verdicts", "PLACE ORDERS")
    return verdicts


PLACE_ORDER_REQUESTS_SQL = """
WITH base AS (
  SELECT r.request_id, r.order_id, r.customer_id, r.requested_at, r.total_amount,
         (r.items IS NULL OR len(r.items) = 0) AS no_items,
         EXISTS (SELECT 1 FROM web_customers c WHERE c.customer_id = r.customer_id) AS known,
         EXISTS (SELECT 1 FROM web_orders o WHERE o.order_id = r.order_id) AS ordered
  FROM order_requests r),
its AS (SELECT request_id, unnest(items) AS it FROM order_requests),
ic AS (
  SELECT its.request_id,
         bool_or(p.product_id IS NULL) AS unknown_product,
         bool_or((its.it).quantity IS NULL OR (its.it).quantity < 1) AS bad_quantity
  FROM its LEFT JOIN (SELECT DISTINCT product_id FROM web_products) p ON p.product_id = (its.it).product_id
  GROUP BY its.request_id),
j AS (
  SELECT b.*, coalesce(ic.unknown_product, false) AS unknown_product, coalesce(ic.bad_quantity, false) AS bad_quantity
  FROM base b LEFT JOIN ic ON b.request_id = ic.request_id),
ok AS (
  SELECT order_id, min((requested_at, request_id)) AS first_ok FROM j
  WHERE known AND NOT ordered AND NOT no_items AND NOT unknown_product AND NOT bad_quantity
        AND NOT coalesce(total_amount < 0, false)
  GROUP BY order_id),
v AS (
  SELECT j.request_id, j.order_id,
         CASE WHEN NOT known THEN 'unknown_customer'
              WHEN ordered OR (ok.first_ok IS NOT NULL AND ok.first_ok < (j.requested_at, j.request_id))
                THEN 'duplicate_order'
              WHEN no_items THEN 'no_items'
              WHEN unknown_product THEN 'unknown_product'
              WHEN bad_quantity THEN 'bad_quantity'
              WHEN total_amount < 0 THEN 'bad_total' END AS reason
  FROM j LEFT JOIN ok ON j.order_id = ok.order_id)
SELECT request_id, order_id, reason IS NULL AS accepted, reason FROM v
"""


def allocate_stock(spark: SparkSession, root: str) -> DataFrame:
    """Hands out each product's stock to the items of acceptable order requests,
    first come first served, and shows what is missing.

    Items are supplied singly, the last one served perhaps in part. The units asked
    for before an item are a running total, so a product that everyone orders
    is spread over many tasks.
    """
    requests, products = read_table(spark, root, "order_requests"), read_table(spark, root, "web_products")
    judged = judge_order_requests(requests, read_table(spark, root, "web_orders"), products,
                                  read_table(spark, root, "web_customers"))
    accepted = requests.join(judged.filter("accepted").select("request_id"), "request_id", "left_semi")
    items = accepted.select("request_id", "requested_at", F.posexplode("items").alias("at", "it")).select(
        "request_id", "requested_at", (F.col("at") + 1).alias("item_no"), "it.product_id", "it.quantity")
    asked = ranking.running_totals(items, ["product_id"], [F.col("requested_at"), F.col("request_id"), F.col("item_no")],
                                   {"asked_before": F.col("quantity").cast("long")})
    stock = products.select("product_id", F.greatest(F.col("stock_qty"), F.lit(0)).alias("stock"))
    allocated = F.greatest(F.lit(0), F.least("quantity", F.coalesce("stock", F.lit(0)) - F.col("asked_before"))).cast("int")
    return asked.join(stock, "product_id").select(
        "request_id", "item_no", "product_id", "quantity", allocated.alias("allocated"),
        (F.col("quantity") - allocated).alias("missing"))


ALLOCATE_STOCK_SQL = f"""
WITH i AS (
  SELECT request_id, requested_at, unnest(items) AS it, generate_subscripts(items, 1)::INT AS item_no FROM order_requests
  WHERE request_id IN (SELECT request_id FROM ({PLACE_ORDER_REQUESTS_SQL}) WHERE accepted)),
a AS (
  SELECT request_id, item_no, it.product_id AS product_id, it.quantity AS quantity,
         coalesce(sum(it.quantity) OVER (PARTITION BY it.product_id ORDER BY requested_at, request_id, item_no
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM i),
g AS (
  SELECT a.*, greatest(0, least(quantity, greatest(stock_qty, 0) - before))::INT AS allocated
  FROM a JOIN web_products USING (product_id))
SELECT request_id, item_no, product_id, quantity, allocated, quantity - allocated AS missing FROM g
"""


def stamp_new_orders(spark: SparkSession, root: str, load_date: dt.date | None = dt.date(2025, 1, 31)) -> DataFrame:
    """Waiting order requests as new order rows, all dated with the day of the
    load. Pass None to take the current date, which Spark fixes once a query."""
    requests = read_table(spark, root, "order_requests")
    return stamp_date(requests, "order_date", load_date).select("request_id", *ORDER_COLUMNS)


STAMP_NEW_ORDERS_SQL = """
SELECT request_id, order_id, customer_id, DATE '2025-01-31' AS order_date, status, total_amount
FROM order_requests
"""
