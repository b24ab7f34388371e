"""Typed loads of raw extracts, with a quarantine for lines that fail.

The raw tables keep dates as text and hold copies, conflicting keys and bad
values. Ingest reads them with a declared schema, parses the dates, writes
the valid rows as a typed table and the rejected rows, with the first rule
each one breaks, to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import PURCHASE_DATE_FORMATS, parse_date, parse_date_multi, parse_failed
from tillroll.functions.money import exact_sum, round_half_away
from tillroll.operators import changes, cleaning
from tillroll.sources.schemas import STORE_LINE_COLUMNS, read_table
from tillroll.workspace import materialize, new_work_dir


# What the rules for store lines read.
RULE_COLUMNS = ["row_id", "order_date", "ship_date", "quantity", "sales", "discount"]


def store_line_rules(order_date: Column, ship_date: Column) -> list[tuple[str, Column]]:
    """Validation rules of a store line, in the order they are reported.

    ``order_date`` and ``ship_date`` are the parsed dates. A NULL discount
    or ship date is allowed.
    """
    return [
        ("null_row_id", F.col("row_id").isNull()),
        ("bad_order_date", order_date.isNull()),
        ("bad_ship_date", F.col("ship_date").isNotNull() & ship_date.isNull()),
        ("ship_before_order", ship_date < order_date),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") < 1)),
        ("null_sales", F.col("sales").isNull()),
        ("bad_discount", (F.col("discount") < 0) | (F.col("discount") > 0.8)),
        ("conflicting_row_id", F.col("_versions") > 1),
    ]


def judge_store_lines(lines: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct store lines, typed, with ``reason`` NULL for a valid line.

    Whole-row copies collapse first; a row id that still has several
    versions is rejected with all of them. ``cols`` may name the columns to
    return besides those that the rules read.
    """
    needed = cols and [c for c in STORE_LINE_COLUMNS if c in {*RULE_COLUMNS, *cols}]
    typed = cleaning.distinct_versions(lines.select(*STORE_LINE_COLUMNS), "row_id", needed).withColumns({
        "_order_date": parse_date("order_date"),
        "_ship_date": parse_date("ship_date"),
    })
    judged = typed.withColumn("reason", changes.first_failure(store_line_rules(F.col("_order_date"),
                                                                                 F.col("_ship_date"))))
    return judged


def typed_store_lines(judged: DataFrame) -> DataFrame:
    """The accepted lines in typed form: dates as dates, customer names with
    outer spaces trimmed and inner runs of spaces made single."""
    cols = []
    for c in [c for c in STORE_LINE_COLUMNS if c in judged.columns]:
        if c == "order_date":
            cols.append(F.col("_order_date").alias(c))
        elif c == "ship_date":
            cols.append(F.col("_ship_date").alias(c))
        elif c == "customer_name":
            cols.append(cleaning.collapse_spaces(c).alias(c))
        else:
            cols.append(F.col(c))
    return judged.filter(F.col("reason").isNull()).select(*cols)


def ingest_store_lines(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load the sales extract as a typed line table keyed by row id; write the
    rejected lines with their reason to ``quarantine``."""
    work = work or new_work_dir(spark, "ingest_store_lines")
    # Both outputs come from the judged lines, so these are written once.
    judged = materialize(judge_store_lines(read_table(spark, root, "store_lines")), "judged-lines")
    judged.filter(F.col("reason").isNotNull()).select(*STORE_LINE_COLUMNS, "reason") \
        .write.mode("overwrite").parquet(f"{work}/quarantine")
    typed_store_lines(judged).write.mode("overwrite").parquet(f"{work}/store_lines_typed")
    return spark.read.parquet(f"{work}/store_lines_typed")


_STORE_ACCEPTED = """
(SELECT * FROM (
   SELECT d.*, try_strptime(order_date, '%m/%d/%Y')::DATE AS od, try_strptime(ship_date, '%m/%d/%Y')::DATE AS sd,
          count(*) OVER (PARTITION BY row_id) AS versions
   FROM (SELECT DISTINCT * FROM store_lines) d)
 WHERE row_id IS NOT NULL AND od IS NOT NULL AND NOT (ship_date IS NOT NULL AND sd IS NULL)
   AND NOT coalesce(sd < od, false) AND quantity IS NOT NULL AND quantity >= 1 AND sales IS NOT NULL
   AND NOT coalesce(discount < 0 OR discount > 0.8, false) AND versions = 1)
"""

INGEST_STORE_LINES_SQL = f"""
SELECT row_id, order_ref, od AS order_date, sd AS ship_date, ship_mode, customer_ref,
       regexp_replace(trim(customer_name), ' {{2,}}', ' ', 'g') AS customer_name, segment, country, city, state,
       postal_code, region, product_ref, category, sub_category, product_name, sales, quantity, discount, profit
FROM {_STORE_ACCEPTED}
"""


def monthly_sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales, profit (exact sums, rounded to cents) and distinct
    orders per region, over the lines that pass ingest validation."""
    judged = judge_store_lines(read_table(spark, root, "store_lines"), ["region", "order_ref", "profit"])
    accepted = typed_store_lines(judged)
    monthly = (accepted.groupBy("region", F.trunc("order_date", "month").alias("month"))
               .agg(exact_sum("sales").alias("_s"), exact_sum("profit").alias("_p"),
                    F.count_distinct("order_ref").alias("orders")))
    return monthly.select("region", "month", round_half_away(F.col("_s")).alias("sales"),
                          round_half_away(F.col("_p")).alias("profit"), "orders")


MONTHLY_SALES_BY_REGION_SQL = f"""
SELECT region, date_trunc('month', od)::DATE AS month,
       round(sum(CAST(sales AS DECIMAL(18,6))), 2)::DOUBLE AS sales,
       round(sum(CAST(profit AS DECIMAL(18,6))), 2)::DOUBLE AS profit,
       count(DISTINCT order_ref)::BIGINT AS orders
FROM {_STORE_ACCEPTED} GROUP BY region, date_trunc('month', od)
"""


def judge_purchases(purchases: DataFrame) -> DataFrame:
    """Typed transactions: ``event_date`` from the first date format that
    fits the trimmed text, ``parse_failed`` where text was present but none
    fitted, and blank or empty countries made NULL."""
    event_date = parse_date_multi("transaction_date", PURCHASE_DATE_FORMATS)
    return purchases.select(
        "transaction_id", "user_name", "age",
        F.when(F.trim(F.col("country")) == "", F.lit(None).cast("string")).otherwise(F.col("country")).alias("country"),
        "product_category", "purchase_amount", "payment_method",
        event_date.alias("event_date"),
        parse_failed("transaction_date", event_date).alias("parse_failed"))


def ingest_purchases(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load the transaction log as a typed table and record how many dates
    failed to parse (in ``report``)."""
    work = work or new_work_dir(spark, "ingest_purchases")
    judge_purchases(read_table(spark, root, "purchases")).write.mode("overwrite").parquet(f"{work}/purchases_typed")
    typed = spark.read.parquet(f"{work}/purchases_typed")
    typed.agg(F.count(F.lit(1)).alias("rows"), F.count_if("parse_failed").alias("parse_failures")) \
        .write.mode("overwrite").parquet(f"{work}/report")
    return typed


_PURCHASE_DATE = ("coalesce(try_strptime(trim(transaction_date), '%Y-%m-%d'), "
                  "try_strptime(trim(transaction_date), '%m/%d/%Y'), "
                  "try_strptime(trim(transaction_date), '%d-%m-%Y'))::DATE")

INGEST_PURCHASES_SQL = f"""
SELECT transaction_id, user_name, age, CASE WHEN trim(country) = '' THEN NULL ELSE country END AS country,
       product_category, purchase_amount, payment_method, {_PURCHASE_DATE} AS event_date,
       (transaction_date IS NOT NULL AND {_PURCHASE_DATE} IS NULL) AS parse_failed
FROM purchases
"""


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows rejected or flagged, by job and reason: store lines failing
    ingest validation, change rows refused by the upsert, and transactions
    whose date could not be parsed (kept, but flagged)."""
    from tillroll.plans.store_changes import judge_store_changes

    lines = judge_store_lines(read_table(spark, root, "store_lines")) \
        .filter(F.col("reason").isNotNull()).select(F.lit("ingest_store_lines").alias("job"), "reason")
    store_changes = judge_store_changes(read_table(spark, root, "store_changes")) \
        .filter(F.col("reason").isNotNull()).select(F.lit("apply_store_changes").alias("job"), "reason")
    dates = judge_purchases(read_table(spark, root, "purchases")).filter(F.col("parse_failed")) \
        .select(F.lit("ingest_purchases").alias("job"), F.lit("unparsed_date").alias("reason"))
    return (lines.unionByName(store_changes).unionByName(dates)
            .groupBy("job", "reason").agg(F.count(F.lit(1)).alias("rejected_rows")))


def _quarantine_report_sql() -> str:
    from tillroll.plans.store_changes import JUDGED_CHANGES_SQL

    return f"""
WITH lines AS (
  SELECT d.*, try_strptime(order_date, '%m/%d/%Y')::DATE AS od, try_strptime(ship_date, '%m/%d/%Y')::DATE AS sd,
         count(*) OVER (PARTITION BY row_id) AS versions
  FROM (SELECT DISTINCT * FROM store_lines) d),
judged AS (
  SELECT CASE WHEN row_id IS NULL THEN 'null_row_id'
              WHEN od IS NULL THEN 'bad_order_date'
              WHEN ship_date IS NOT NULL AND sd IS NULL THEN 'bad_ship_date'
              WHEN sd < od THEN 'ship_before_order'
              WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
              WHEN sales IS NULL THEN 'null_sales'
              WHEN discount < 0 OR discount > 0.8 THEN 'bad_discount'
              WHEN versions > 1 THEN 'conflicting_row_id' END AS reason
  FROM lines)
SELECT 'ingest_store_lines' AS job, reason, count(*)::BIGINT AS rejected_rows
FROM judged WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'apply_store_changes', reason, count(*)::BIGINT FROM {JUDGED_CHANGES_SQL} j
WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'ingest_purchases', 'unparsed_date', count(*)::BIGINT FROM purchases
WHERE transaction_date IS NOT NULL AND {_PURCHASE_DATE} IS NULL HAVING count(*) > 0
"""


QUARANTINE_REPORT_SQL = _quarantine_report_sql()
