"""Declared schemas of the retail tables.

Reading with a declared schema skips inference and fixes types (postal codes stay
text, money stays decimal). A column that a delivered file lacks reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The 21 columns of a flat sales-extract line, in file order.
STORE_LINE_FIELDS = [
    T.StructField("row_id", T.LongType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("ship_date", T.StringType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_ref", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_ref", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
]
STORE_LINE_COLUMNS = [f.name for f in STORE_LINE_FIELDS]

ITEM = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount_pct", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "store_lines": T.StructType(STORE_LINE_FIELDS),
    "store_changes": T.StructType(STORE_LINE_FIELDS + [
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "change_notes": T.StructType([
        T.StructField("note_id", T.LongType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("sent_at", T.TimestampNTZType()),
    ]),
    "sales_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "purchases": T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("purchase_amount", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
    ]),
    "web_customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("is_premium", T.BooleanType()),
    ]),
    "web_products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("stock_qty", T.IntegerType()),
    ]),
    "web_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", MONEY),
    ]),
    "web_order_items": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount_pct", T.IntegerType()),
    ]),
    "order_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", MONEY),
        T.StructField("items", T.ArrayType(ITEM)),
    ]),
    "listings": T.StructType([
        T.StructField("listing_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("initial_price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one retail table with its declared schema (no inference pass)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
