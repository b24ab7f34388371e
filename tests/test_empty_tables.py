"""Every job on tables with no rows: it must run and give the empty or
zero answer, not fail."""

import os

import pytest

from tillroll.plans import (baskets, catalog, change_feed, customers, extract, ingest, purchases, sales_files, shop,
                            shop_checks, shop_orders, star_schema, store, store_changes)
from tillroll.sources.schemas import SCHEMAS
from tillroll.streaming import purchases as stream_purchases
from tillroll.streaming import store_changes as stream_store

JOBS = [
    shop.delivered_revenue, shop.category_average_price, shop.status_count_revenue, shop.categories_average_above,
    shop.delivered_split_counts, shop.orders_with_optional_customer, shop.order_line_details, shop.table_row_counts,
    shop_checks.check_shop_constraints, shop_orders.update_stock_by_sales, shop_orders.insert_validated,
    shop_orders.place_order_requests, purchases.count_rows, purchases.revenue_by_category, purchases.summary_stats,
    purchases.null_counts, purchases.tail_rows, purchases.approx_amount_quantiles, purchases.purchase_dedup_audit,
    store.customer_totals, store.customer_sales_rank, store.top_customers_dense, store.customers_above_average,
    store.average_customer_spend, store.order_sequence, store.customer_max_lines, store.lines_above_average,
    store.sample_exact, store.holdout_split, store.duplicate_row_count, store.duplicate_key_count,
    ingest.ingest_store_lines, ingest.monthly_sales_by_region, ingest.ingest_purchases, ingest.quarantine_report,
    star_schema.build_star_schema, extract.validate_and_copy_extract, extract.convert_formats,
    catalog.clean_catalog_export, store_changes.apply_store_changes, store_changes.merge_reconcile,
    store_changes.merge_row_trace, store_changes.incremental_load, store_changes.load_history,
    stream_purchases.stream_category_revenue, stream_purchases.stream_purchase_dedup, stream_store.stream_store_changes,
    sales_files.stage_sales_files, change_feed.check_change_deliveries, change_feed.store_line_history,
    change_feed.audit_changed_values, baskets.products_bought_together, customers.merge_customer_accounts,
    customers.customer_retention, shop_checks.order_total_audit, star_schema.dimension_conflicts,
]


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_empty_tables(spark, empty_root, job):
    assert job(spark, empty_root).count() >= 0


def test_empty_answers(spark, empty_root):
    assert purchases.count_rows(spark, empty_root).first().row_count == 0
    assert shop.delivered_revenue(spark, empty_root).first().total_revenue is None
    assert store.duplicate_row_count(spark, empty_root).first().duplicate_rows == 0
    assert store.duplicate_key_count(spark, empty_root).first().duplicate_keys == 0
    assert store.customer_sales_rank(spark, empty_root).count() == 0
    r = store_changes.merge_reconcile(spark, empty_root).first()
    assert (r.rows_before, r.rows_after, r.profit_before, r.net_change) == (0, 0, 0.0, 0.0)
