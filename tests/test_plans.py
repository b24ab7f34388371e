"""Physical-plan checks: no Python in the data path, top-n as a distributed
top-n, filters and column pruning at the scan, no line-level window in one task."""

import pytest

from tillroll.plans import catalog, purchases, shop, shop_checks, star_schema, store
from tillroll.sources.schemas import SCHEMAS, STORE_LINE_COLUMNS

LAZY_JOBS = [
    shop.delivered_revenue, shop.category_average_price, shop.status_count_revenue, shop.order_line_details,
    shop.customers_with_orders, shop_checks.check_unique_email, purchases.revenue_by_category,
    purchases.dedup_by_key, purchases.summary_stats, store.customer_totals, store.top_customers,
    store.order_sequence, store.customer_max_lines, store.lines_above_average, store.extract_customer_dimension,
    catalog.dedup_rows,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


@pytest.mark.parametrize("job", [store.top_customers, store.bottom_customers, store.head_rows, purchases.tail_rows])
def test_top_n_is_distributed(spark, sf0001, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, sf0001))


def test_year_filter_reaches_scan(spark, sf0001):
    plan = _plan(shop.filter_join_year(spark, sf0001))
    assert "PushedFilters: [IsNotNull(join_date), GreaterThanOrEqual(join_date" in plan
    assert "LessThan(join_date" in plan


def test_lookup_reads_only_needed_columns(spark, sf0001):
    plan = _plan(shop.filter_product_ids(spark, sf0001))
    assert "ReadSchema: struct<product_id:bigint,stock_qty:int>" in plan
    assert "In(product_id" in plan


@pytest.mark.parametrize("job", [store.order_sequence, store.customer_max_lines])
def test_line_level_work_never_in_one_partition(spark, sf0001, job):
    assert "SinglePartition" not in _plan(job(spark, sf0001))


def test_year_filter_skips_row_groups(spark, tmp_path):
    """The year filter, written as a date range, lets the Parquet reader skip
    row groups whose date statistics lie outside the year."""
    import datetime as dt
    import os

    start = dt.date(2021, 1, 1)
    rows = [(i, "F", "L", None, "C", "S", start + dt.timedelta(days=i // 40), None) for i in range(60_000)]
    root = str(tmp_path)
    (spark.createDataFrame(rows, SCHEMAS["web_customers"]).coalesce(1).sortWithinPartitions("join_date")
     .write.option("parquet.block.size", 64 * 1024).parquet(os.path.join(root, "web_customers.parquet")))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = shop.filter_join_year(spark, root, 2022)
        got = len(df.collect())
        plan = df._jdf.queryExecution().executedPlan()
        leaves = plan.collectLeaves()
        scanned = sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == 365 * 40
    assert got <= scanned < 60_000 / 2


@pytest.mark.parametrize("job,partial", [
    (purchases.dedup_by_key, "partial_min("),
    (store.extract_customer_dimension, "partial_min("),
    (store.customer_totals, "partial_sum("),
    (store.single_order_customers, "partial_min("),
    (store.order_sequence, "partial_sum("),
])
def test_per_key_work_is_combined_before_the_shuffle(spark, sf0001, job, partial):
    """A key holding a large share of rows is combined on each task before
    the shuffle (partial aggregation), not sent whole to one task."""
    assert partial in _plan(job(spark, sf0001))


def test_lines_stay_where_they_are_unless_their_row_id_repeats(spark):
    line = dict.fromkeys(STORE_LINE_COLUMNS) | {"order_date": "1/2/2021", "sales": 1.0}
    rows = [line | {"row_id": i} for i in [*range(50), 3, 3, 4, None, None]] + [line | {"row_id": i, "sales": 2.0} for i in (4, 5)]
    lines = spark.createDataFrame([tuple(r[c] for c in STORE_LINE_COLUMNS) for r in rows], SCHEMAS["store_lines"])
    _, _, facts, rejected = star_schema.split_star(lines)
    assert "hashpartitioning" not in _plan(facts)
    found = [r.row_id for r in facts.collect()]
    assert sorted(found, key=str) == sorted([None, *(i for i in range(50) if i not in (4, 5))], key=str)
    assert sorted((r.row_id, r.sales) for r in rejected.collect()) == [(4, 1.0), (4, 1.0), (4, 2.0), (5, 1.0), (5, 2.0)]
