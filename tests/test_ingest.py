import pytest

from tests.oracle import compare
from tillroll.plans import catalog, extract, ingest, star_schema

CASES = [
    (ingest.ingest_store_lines, ingest.INGEST_STORE_LINES_SQL),
    (ingest.monthly_sales_by_region, ingest.MONTHLY_SALES_BY_REGION_SQL),
    (ingest.ingest_purchases, ingest.INGEST_PURCHASES_SQL),
    (ingest.quarantine_report, ingest.QUARANTINE_REPORT_SQL),
    (star_schema.build_star_schema, star_schema.BUILD_STAR_SCHEMA_SQL),
    (extract.validate_and_copy_extract, extract.VALIDATE_AND_COPY_EXTRACT_SQL),
    (extract.convert_formats, extract.CONVERT_FORMATS_SQL),
    (catalog.dedup_rows, catalog.DEDUP_ROWS_SQL),
    (catalog.filter_price_above, catalog.FILTER_PRICE_ABOVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sql, sf001)
    assert ok, msg
