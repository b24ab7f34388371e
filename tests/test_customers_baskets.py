"""Baskets, people behind accounts, retention, order totals and disputed
attributes, against reference SQL and small tables with known answers."""

import datetime as dt
from decimal import Decimal
from itertools import combinations

import pytest

from tests.oracle import compare
from tillroll.plans import baskets, customers, shop_checks, star_schema
from tillroll.sources.schemas import SCHEMAS

JOBS = [
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (customers.merge_customer_accounts, customers.MERGE_CUSTOMER_ACCOUNTS_SQL),
    (customers.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (shop_checks.order_total_audit, shop_checks.ORDER_TOTAL_AUDIT_SQL),
    (star_schema.dimension_conflicts, star_schema.DIMENSION_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_reference_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sql, sf001)
    assert ok, msg


def _write(spark, root, name, columns, rows):
    """``rows`` of made-up values for some columns of a table; the others are NULL."""
    schema = SCHEMAS[name]
    full = [tuple(dict(zip(columns, r, strict=True)).get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{root}/{name}.parquet")


def test_pairs_in_baskets_of_every_size(spark):
    held = {"one": {1}, "few": {1, 2, 3}, "many": set(range(40)), "none": set()}
    rows = [(b, i) for b, items in held.items() for i in items] + [(None, 1), (None, 2), ("few", None)]
    df = spark.createDataFrame(rows, "basket string, item int")
    expected = {}
    for items in held.values():
        for pair in combinations(sorted(items), 2):
            expected[pair] = expected.get(pair, 0) + 1
    for group_size in (3, 1000):  # however the baskets are dealt out
        got = baskets.pairs_in_baskets(df, "basket", "item", group_size).collect()
        assert len(got) == len(expected) and {(r.a, r.b): r.together for r in got} == expected


def test_lift(spark, tmp_path):
    _write(spark, str(tmp_path), "store_lines", ["order_ref", "product_ref"],
           [("o1", "b"), ("o1", "a"), ("o1", "a"), ("o2", "a"), ("o3", "c"), ("o4", "a"), ("o4", "B")])
    got = {tuple(r) for r in baskets.products_bought_together(spark, str(tmp_path)).collect()}
    assert got == {("a", "b", 1, 4 / 3), ("B", "a", 1, 4 / 3)}


def test_accounts_of_one_person(spark, tmp_path):
    root, day = str(tmp_path), dt.date(2024, 1, 1)
    _write(spark, root, "web_customers", ["customer_id", "email"],
           [(1, "Ann@x.org"), (2, "ann@X.org"), (3, None), (4, None), (5, "bo@x.org")])
    _write(spark, root, "web_orders", ["order_id", "customer_id", "order_date", "total_amount"],
           [(1, 2, day, Decimal("5.00")), (2, 1, day.replace(day=3), None), (3, 3, day, Decimal("-1.00")), (4, 99, day, None)])
    got = {tuple(r) for r in customers.merge_customer_accounts(spark, root).collect()}
    assert got == {(1, 2, 2, Decimal("5.00"), day, day.replace(day=3)), (3, 1, 1, Decimal("-1.00"), day, day),
                   (4, 1, 0, Decimal("0.00"), None, None), (5, 1, 0, Decimal("0.00"), None, None)}


def test_retention_counts_calendar_months(spark, tmp_path):
    _write(spark, str(tmp_path), "store_lines", ["customer_ref", "order_date"], [
        ("a", "12/31/2023"), ("a", "1/1/2024"), ("a", "1/9/2024"), ("b", "12/1/2023"), ("c", "2/1/2024"), ("c", "soon"),
        ("d", "soon")])
    got = {tuple(r) for r in customers.customer_retention(spark, str(tmp_path)).collect()}
    december = dt.date(2023, 12, 1)
    assert got == {(december, 0, 2, 2), (december, 1, 1, 2), (dt.date(2024, 2, 1), 0, 1, 1)}


def test_order_totals_round_once(spark, tmp_path):
    root = str(tmp_path)
    _write(spark, root, "web_orders", ["order_id", "total_amount"],
           [(1, Decimal("0.01")), (2, Decimal("3.00")), (3, None), (4, Decimal("0.00")), (5, Decimal("2.00"))])
    _write(spark, root, "web_order_items", ["order_id", "quantity", "unit_price", "discount_pct"],
           [(1, 1, Decimal("0.05"), 90), (1, 1, Decimal("0.05"), 90), (2, 3, Decimal("1.00"), None),
            (5, 1, Decimal("-0.05"), 90), (7, 1, Decimal("1.00"), 0)])
    got = {tuple(r) for r in shop_checks.order_total_audit(spark, root).collect()}
    assert got == {(3, None, Decimal("0.00"), None), (5, Decimal("2.00"), Decimal("-0.01"), Decimal("2.01"))}


def test_disputed_attributes(spark, tmp_path):
    _write(spark, str(tmp_path), "store_lines", ["customer_ref", "product_ref", "city", "segment", "product_name"], [
        ("a", "p", "Lido", "Consumer", "Café"), ("a", "p", "Lido ", "Consumer", "Café"), ("a", "q", "Sado", None, None),
        ("b", "q", None, "Consumer", "Q"), ("b", "q", "Lido", "Consumer", "Q")])
    got = {tuple(r) for r in star_schema.dimension_conflicts(spark, str(tmp_path)).collect()}
    assert got == {("customers", "a", "city", 3), ("products", "p", "product_name", 2)}
