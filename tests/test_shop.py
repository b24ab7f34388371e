import datetime as dt

import pytest

from tests.oracle import compare
from tillroll.plans import shop, shop_checks, shop_orders
from tillroll.sources.schemas import SCHEMAS, read_table

CASES = [
    (shop.delivered_revenue, shop.DELIVERED_REVENUE_SQL),
    (shop.category_average_price, shop.CATEGORY_AVERAGE_PRICE_SQL),
    (shop.status_count_revenue, shop.STATUS_COUNT_REVENUE_SQL),
    (shop.category_price_range, shop.CATEGORY_PRICE_RANGE_SQL),
    (shop.categories_average_above, shop.CATEGORIES_AVERAGE_ABOVE_SQL),
    (shop.delivered_split_counts, shop.DELIVERED_SPLIT_COUNTS_SQL),
    (shop.filter_delivered_orders, shop.FILTER_DELIVERED_ORDERS_SQL),
    (shop.filter_category_and_price, shop.FILTER_CATEGORY_AND_PRICE_SQL),
    (shop.filter_order_date_range, shop.FILTER_ORDER_DATE_RANGE_SQL),
    (shop.filter_join_year, shop.FILTER_JOIN_YEAR_SQL),
    (shop.filter_product_ids, shop.FILTER_PRODUCT_IDS_SQL),
    (shop.price_tier, shop.PRICE_TIER_SQL),
    (shop.orders_with_customers, shop.ORDERS_WITH_CUSTOMERS_SQL),
    (shop.customers_with_orders, shop.CUSTOMERS_WITH_ORDERS_SQL),
    (shop.orders_with_optional_customer, shop.ORDERS_WITH_OPTIONAL_CUSTOMER_SQL),
    (shop.order_line_details, shop.ORDER_LINE_DETAILS_SQL),
    (shop.table_row_counts, shop.TABLE_ROW_COUNTS_SQL),
    (shop.orders_in_window, shop.ORDERS_IN_WINDOW_SQL),
    (shop.order_count, shop.ORDER_COUNT_SQL),
    (shop.product_categories, shop.PRODUCT_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sql, sf001)
    assert ok, msg


CHANGE_CASES = [
    (shop_checks.check_unique_email, shop_checks.CHECK_UNIQUE_EMAIL_SQL),
    (shop_checks.check_not_null, shop_checks.CHECK_NOT_NULL_SQL),
    (shop_checks.check_negative_price, shop_checks.CHECK_NEGATIVE_PRICE_SQL),
    (shop_checks.check_foreign_key, shop_checks.CHECK_FOREIGN_KEY_SQL),
    (shop_checks.check_shop_constraints, shop_checks.CHECK_SHOP_CONSTRAINTS_SQL),
    (shop_orders.update_stock_by_sales, shop_orders.UPDATE_STOCK_BY_SALES_SQL),
    (shop_orders.update_where, shop_orders.UPDATE_WHERE_SQL),
    (shop_orders.insert_validated, shop_orders.INSERT_VALIDATED_SQL),
    (shop_orders.stamp_new_orders, shop_orders.STAMP_NEW_ORDERS_SQL),
    (shop_orders.place_order_requests, shop_orders.PLACE_ORDER_REQUESTS_SQL),
    (shop_orders.allocate_stock, shop_orders.ALLOCATE_STOCK_SQL),
]


@pytest.mark.parametrize("job,sql", CHANGE_CASES, ids=[c[0].__name__ for c in CHANGE_CASES])
def test_checks_and_changes_match_reference_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sql, sf001)
    assert ok, msg


def test_order_placement_appends_only_accepted_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "placed")
    verdicts = shop_orders.place_order_requests(spark, sf001, out_dir=out)
    accepted = verdicts.filter("accepted")
    new_orders = spark.read.parquet(f"{out}/web_orders")
    assert new_orders.count() == accepted.count()
    assert new_orders.select("order_id").exceptAll(accepted.select("order_id")).count() == 0
    requests = read_table(spark, sf001, "order_requests").join(accepted.select("request_id"), "request_id")
    n_items = requests.selectExpr("size(items) AS n").groupBy().sum("n").first()[0] or 0
    assert spark.read.parquet(f"{out}/web_order_items").count() == n_items
    stock = spark.read.parquet(f"{out}/web_products")
    assert stock.count() == read_table(spark, sf001, "web_products").count()
    rejected = spark.read.parquet(f"{out}/rejected_requests")
    assert rejected.count() == verdicts.filter("NOT accepted").count()


def _small_shop(spark, root, requests, products):
    """Order requests (request, order, items) for one customer, and a catalog of (product, stock)."""
    when = dt.datetime(2025, 1, 6)
    rows = {
        "web_customers": [(1, "A", "B", "a@b", "C", "S", None, True)], "web_orders": [], "web_order_items": [],
        "web_products": [(p, "x", "c", "b", None, stock) for p, stock in products],
        "order_requests": [(r, o, 1, when, "Pending", None, [(i, p, q, None, 0) for i, (p, q) in enumerate(items)])
                           for r, o, items in requests]}
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_later_runs_see_new_products_and_deliveries(spark, tmp_path):
    root, out = str(tmp_path), f"{tmp_path}/out"
    _small_shop(spark, root, [(1, 1, [(201, 3)]), (2, 2, [(202, 1)])], [(201, 10)])
    first = shop_orders.place_order_requests(spark, root, out)
    assert {r.request_id: r.reason for r in first.collect()} == {1: None, 2: "unknown_product"}
    _small_shop(spark, root, [(3, 3, [(201, 1), (202, 2)])], [(201, 30), (202, 5)])
    assert shop_orders.place_order_requests(spark, root, out).first().accepted
    stock = spark.read.parquet(f"{out}/web_products/run=1").select("product_id", "stock_qty").collect()
    assert sorted(map(tuple, stock)) == [(201, 26), (202, 3)]


def test_stock_goes_to_the_first_comers(spark, tmp_path):
    _small_shop(spark, str(tmp_path), [(2, 2, [(201, 4), (202, 1)]), (1, 1, [(201, 2), (201, 3)]), (3, 3, [(201, 1), (203, 2)])],
                [(201, 7), (202, -4), (203, 2)])
    got = shop_orders.allocate_stock(spark, str(tmp_path)).select("request_id", "item_no", "allocated", "missing").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 0), (1, 2, 3, 0), (2, 1, 2, 2), (2, 2, 0, 1), (3, 1, 0, 1), (3, 2, 2, 0)]
