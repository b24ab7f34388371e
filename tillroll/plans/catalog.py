"""Scraped jacket catalog: copies, price filters and the cleaned export.

Table: ``listings`` (the same listing may be scraped twice, identically or
with a missing discount in one copy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.derive import line_total, seeded_int_column
from tillroll.operators import cleaning, filters
from tillroll.sources.files import csv_restore, csv_sink
from tillroll.sources.schemas import SCHEMAS, read_table
from tillroll.workspace import new_work_dir

LISTING_COLUMNS = [f.name for f in SCHEMAS["listings"].fields]


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listings: all eight columns equal, NULL = NULL, NaN = NaN."""
    return cleaning.dedup_rows(read_table(spark, root, "listings"))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM listings"


def filter_price_above(spark: SparkSession, root: str, bound: float = 2000) -> DataFrame:
    """Listings priced strictly above ``bound`` (NULL and NaN prices left out)."""
    above = filters.filter_greater(read_table(spark, root, "listings"), "initial_price", bound)
    return above.select("listing_id", "title", "category", "initial_price")


FILTER_PRICE_ABOVE_SQL = """
SELECT listing_id, title, category, initial_price FROM listings
WHERE initial_price > 2000 AND NOT isnan(initial_price)
"""


def clean_catalog(listings: DataFrame, seed: int = 42) -> DataFrame:
    """Fill a missing (NULL or NaN) discount with 0, *then* drop whole-row
    copies, so copies that differed only in a missing discount become one;
    add a simulated ``quantity`` (1 to 3, from the row's values and the seed)
    and ``total_amount = initial_price * quantity``."""
    filled = cleaning.fill_nulls(listings, {"discount": 0.0}, nan_too=True)
    distinct = cleaning.dedup_rows(filled)
    with_qty = seeded_int_column(distinct, "quantity", LISTING_COLUMNS, 1, 3, seed)
    return line_total(with_qty, "initial_price", "quantity", "total_amount")


def clean_catalog_export(spark: SparkSession, root: str, out_dir: str | None = None,
                         seed: int = 42) -> DataFrame:
    """Clean the catalog, write it as CSV (header, no index column) and
    return the rows read back from the export."""
    cleaned = clean_catalog(read_table(spark, root, "listings"), seed)
    target = out_dir or f"{new_work_dir(spark, 'catalog')}/clean_catalog_csv"
    csv_sink(cleaned, target)
    schema = cleaned.schema
    return csv_restore(spark, target, schema)
