import datetime as dt

import pytest

from tests.oracle import compare, duck
from tillroll.plans import purchases as p
from tillroll.sources.schemas import SCHEMAS

CASES = [
    (p.count_rows, p.COUNT_ROWS_SQL),
    (p.countries_over_threshold, p.COUNTRIES_OVER_THRESHOLD_SQL),
    (p.fill_nulls, p.FILL_NULLS_SQL),
    (p.drop_null_or_blank, p.DROP_NULL_OR_BLANK_SQL),
    (p.dedup_by_key, p.DEDUP_BY_KEY_SQL),
    (p.apply_tax, p.APPLY_TAX_SQL),
    (p.filter_country_or_payment, p.FILTER_COUNTRY_OR_PAYMENT_SQL),
    (p.filter_age_range, p.FILTER_AGE_RANGE_SQL),
    (p.filter_null_users, p.FILTER_NULL_USERS_SQL),
    (p.rename_and_cast, p.RENAME_AND_CAST_SQL),
    (p.revenue_by_category, p.REVENUE_BY_CATEGORY_SQL),
    (p.null_counts, p.NULL_COUNTS_SQL),
    (p.step_row_audit, p.STEP_ROW_AUDIT_SQL),
    (p.distinct_values, p.DISTINCT_VALUES_SQL),
    (p.summary_stats, p.SUMMARY_STATS_SQL),
    (p.tail_rows, p.TAIL_ROWS_SQL),
    (p.purchase_dedup_audit, p.PURCHASE_DEDUP_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sql, sf001)
    assert ok, msg


def test_approx_distinct_buyers_within_five_percent(spark, sf001):
    got = {r["country"]: r["buyers"] for r in p.approx_distinct_buyers(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT country, count(DISTINCT user_name) FROM purchases GROUP BY country").fetchall())
    assert set(got) == set(exact)
    for country, n in exact.items():
        if n == 0:
            assert got[country] == 0
        else:
            assert abs(got[country] - n) <= 0.05 * n, (country, got[country], n)


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001):
    got = p.approx_amount_quantiles(spark, sf001).collect()
    con = duck(sf001)
    for row in got:
        amounts = [a for (a,) in con.execute(
            "SELECT purchase_amount FROM purchases WHERE product_category = ? AND purchase_amount IS NOT NULL "
            "ORDER BY 1", [row["product_category"]]).fetchall()]
        n = len(amounts)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = q * n
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks, (row, q)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (row, q)


def test_country_averages_and_event_times(spark, tmp_path):
    # Made-up transactions for the test, some with deliberately broken dates.
    rows = [
        (1, "a", 30, "USA", "Toys", 1.0, "Cash", "2024-02-29"),
        (2, "b", 30, "USA", "Toys", 1.01, "Cash", "2023-02-29"),
        (3, "c", 30, "USA", "Books", None, "Cash", "01/02/2024"),
        (4, "d", 30, "usa", "Toys", 9.0, "Cash", "2024-1-2"),
        (5, "e", 30, "USA", None, 2.0, "Cash", None),
        (6, "f", 30, None, "Toys", 9.0, "Cash", "2024-01-02 "),
    ]
    spark.createDataFrame(rows, SCHEMAS["purchases"]).write.parquet(str(tmp_path / "purchases.parquet"))
    averages = p.category_average_in_country(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in averages] == [(None, 2.0), ("Toys", 1.01), ("Books", None)]
    times = p.parse_event_time(spark, str(tmp_path), f"{tmp_path}/timed")
    assert {r.transaction_id: r.event_time for r in times.collect() if r.event_time} == {1: dt.datetime(2024, 2, 29)}
    assert spark.read.parquet(f"{tmp_path}/timed/report").first().failures == 4 and dict(times.dtypes)["event_time"] == "timestamp_ntz"
