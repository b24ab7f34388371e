import pytest

from tests.oracle import compare
from tillroll.plans import store as s

CASES = [
    (s.customer_totals, s.CUSTOMER_TOTALS_SQL),
    (s.customer_sales_rank, s.CUSTOMER_SALES_RANK_SQL),
    (s.top_customers, s.TOP_CUSTOMERS_SQL),
    (s.bottom_customers, s.BOTTOM_CUSTOMERS_SQL),
    (s.top_customers_dense, s.TOP_CUSTOMERS_DENSE_SQL),
    (s.customers_above_average, s.CUSTOMERS_ABOVE_AVERAGE_SQL),
    (s.single_order_customers, s.SINGLE_ORDER_CUSTOMERS_SQL),
    (s.highest_line_by_name, s.HIGHEST_LINE_BY_NAME_SQL),
    (s.customer_max_lines, s.CUSTOMER_MAX_LINES_SQL),
    (s.lines_above_average, s.LINES_ABOVE_AVERAGE_SQL),
    (s.order_sequence, s.ORDER_SEQUENCE_SQL),
    (s.extract_customer_dimension, s.EXTRACT_CUSTOMER_DIMENSION_SQL),
    (s.extract_product_dimension, s.EXTRACT_PRODUCT_DIMENSION_SQL),
    (s.drop_null_rows, s.DROP_NULL_ROWS_SQL),
    (s.discount_correction, s.DISCOUNT_CORRECTION_SQL),
    (s.profile_shape, s.PROFILE_SHAPE_SQL),
    (s.duplicate_row_count, s.DUPLICATE_ROW_COUNT_SQL),
    (s.duplicate_key_count, s.DUPLICATE_KEY_COUNT_SQL),
    (s.head_rows, s.HEAD_ROWS_SQL),
    (s.check_primary_key, s.CHECK_PRIMARY_KEY_SQL),
    (s.average_customer_spend, s.AVERAGE_CUSTOMER_SPEND_SQL),
    (s.score_customers, s.SCORE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sql, sf001)
    assert ok, msg


def test_profile_schema_lists_change_columns(spark, sf001):
    rows = s.profile_schema(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, 24))
    assert rows[0].column_name == "row_id" and rows[0].data_type == "bigint"
    assert rows[-1].column_name == "received_at" and rows[-1].data_type == "timestamp_ntz"
