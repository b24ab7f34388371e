"""Split the flat sales extract into a star schema.

Customers and products become dimension tables (one row per ref, every
attribute from one line), lines become a fact table keyed by row id with
real dates. A row id whose lines disagree goes, with all its lines, to a
reject table instead of the facts. The three tables are typed catalog tables
at locations under the job's folder, replaced on each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import parse_date
from tillroll.operators import cleaning, filters, profiling
from tillroll.plans.store import CUSTOMER_ATTRS, PRODUCT_ATTRS
from tillroll.sources import catalog
from tillroll.sources.schemas import read_table
from tillroll.workspace import new_work_dir

CUSTOMER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ["customer_ref"] + CUSTOMER_ATTRS])
PRODUCT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ["product_ref"] + PRODUCT_ATTRS])
FACT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_ref", T.StringType()),
    T.StructField("product_ref", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
])


def split_star(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(customers, products, facts, rejected lines) from flat sales lines.

    Headers are normalised first (trimmed, lower case, spaces and hyphens
    to underscores), so a raw extract with headers like ``Row ID`` works.
    """
    lines = filters.normalize_columns(raw, lower=True)
    customers = cleaning.extract_dimension(lines, "customer_ref", CUSTOMER_ATTRS, "row_id")
    products = cleaning.extract_dimension(lines, "product_ref", PRODUCT_ATTRS, "row_id")
    versions = cleaning.distinct_versions(lines, "row_id")
    facts = (versions.filter(F.col("_versions") == 1)
             .withColumns({"order_date": parse_date("order_date"), "ship_date": parse_date("ship_date")})
             .select(*[f.name for f in FACT_SCHEMA.fields]))
    conflicting = versions.filter(F.col("_versions") > 1).select("row_id").distinct()
    rejected = lines.join(conflicting, "row_id", "left_semi")
    return customers, products, facts, rejected


def build_star_schema(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Write the customer, product and fact tables (and the rejected lines)
    and return the row count of each written table."""
    work = work or new_work_dir(spark, "star_schema")
    raw = read_table(spark, root, "store_lines")
    customers, products, facts, rejected = split_star(raw)
    names = {}
    for label, df, schema in (("customers", customers, CUSTOMER_SCHEMA), ("products", products, PRODUCT_SCHEMA),
                              ("facts", facts, FACT_SCHEMA)):
        name = f"star_{label}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # external: its files stay
        catalog.table_create(spark, name, schema, f"{work}/{label}")
        catalog.insert_select(df, name)
        names[label] = name
    rejected.write.mode("overwrite").parquet(f"{work}/rejected_lines")
    counts = profiling.table_row_counts({label: spark.table(name) for label, name in names.items()})
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("table_name"), F.col(label).cast("long").alias("row_count"))
        for label in names])).alias("t")).select("t.*")


BUILD_STAR_SCHEMA_SQL = """
SELECT 'customers' AS table_name, count(DISTINCT customer_ref)::BIGINT AS row_count FROM store_lines
UNION ALL
SELECT 'products', count(DISTINCT product_ref)::BIGINT FROM store_lines
UNION ALL
SELECT 'facts', count(*)::BIGINT FROM (
  SELECT row_id FROM (SELECT DISTINCT * FROM store_lines) GROUP BY row_id HAVING count(*) = 1)
"""


def attribute_conflicts(lines: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """``ref``, ``column_name`` and ``value_count`` for every key and attribute
    with two or more distinct non-null values.

    Most keys agree with themselves, which the least and greatest value of each
    attribute show in one aggregate. Only the lines of the others, and only
    their disputed attributes, are turned into rows and counted.
    """
    disputed = F.array_compact(F.array(*[F.when(F.min(a) < F.max(a), F.lit(a)) for a in attrs]))
    keys = lines.groupBy(F.col(key).alias("ref")).agg(disputed.alias("disputed")).filter(F.size("disputed") > 0)
    values = F.create_map(*[part for a in attrs for part in (F.lit(a), F.col(a))])
    rows = lines.join(keys, F.col(key) == F.col("ref")).select("ref", values.alias("v"), F.explode("disputed").alias(
        "column_name")).select("ref", "column_name", F.col("v")[F.col("column_name")].alias("value"))
    return rows.groupBy("ref", "column_name").agg(F.count_distinct("value").alias("value_count"))


def dimension_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customer and product attributes that differ between the sales lines of
    one customer or product, before the star schema settles on one value."""
    lines = read_table(spark, root, "store_lines")
    tables = {"customers": ("customer_ref", CUSTOMER_ATTRS), "products": ("product_ref", PRODUCT_ATTRS)}
    customers, products = (attribute_conflicts(lines, *tables[t]).select(F.lit(t).alias("table_name"), "*") for t in tables)
    return customers.unionByName(products)


def _dimension_conflicts_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, {key} AS ref, '{a}' AS column_name, count(DISTINCT {a}) AS value_count "
        f"FROM store_lines GROUP BY {key} HAVING count(DISTINCT {a}) > 1"
        for table, key, attrs in (("customers", "customer_ref", CUSTOMER_ATTRS), ("products", "product_ref", PRODUCT_ATTRS))
        for a in attrs)


DIMENSION_CONFLICTS_SQL = _dimension_conflicts_sql()
