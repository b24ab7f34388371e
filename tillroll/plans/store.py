"""Flat sales extract analysis: customers, rankings, lines and samples.

Table: ``store_lines`` (one row per order line, 21 columns; whole-row copies,
repeated row ids and one very large account occur). Customer totals are
exact decimal sums, so ties and ranks do not depend on how rows were added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date
from tillroll.functions.derive import apply_discount_correction
from tillroll.functions.money import exact_sum, mean_half_away, round_half_away
from tillroll.operators import cleaning, constraints, profiling, ranking, relational, sampling
from tillroll.sources.schemas import STORE_LINE_COLUMNS, read_table
from tillroll.workspace import materialize

CUSTOMER_ATTRS = ["customer_name", "segment", "country", "city", "state", "postal_code", "region"]
PRODUCT_ATTRS = ["category", "sub_category", "product_name"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_lines")


def _customer_total(lines: DataFrame, measure: str, rounded: bool) -> DataFrame:
    """Per customer_ref: ``total`` of ``measure`` over whole-row-distinct lines.

    Sales are summed exactly as decimals (then rounded to cents if asked),
    quantities as integers. NULL when a customer has no value.
    """
    distinct = cleaning.dedup_rows(lines.select(*STORE_LINE_COLUMNS), ["customer_ref", measure])
    if measure == "quantity":
        return distinct.groupBy("customer_ref").agg(F.sum("quantity").cast("double").alias("total"))
    summed = distinct.groupBy("customer_ref").agg(exact_sum(measure).alias("_t"))
    total = round_half_away(F.col("_t")) if rounded else F.col("_t").cast("double")
    return summed.select("customer_ref", total.alias("total"))


_DISTINCT_LINES = "(SELECT DISTINCT * FROM store_lines)"

_CUSTOMER_TOTAL_ROUNDED = f"""
SELECT customer_ref, round(sum(CAST(sales AS DECIMAL(18,6))), 2)::DOUBLE AS total
FROM {_DISTINCT_LINES} GROUP BY customer_ref
"""


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per customer (copies collapsed, rounded to cents) with the
    name from the customer's line with the smallest row id."""
    distinct = cleaning.dedup_rows(_lines(spark, root), ["customer_ref", "row_id", "customer_name", "sales"])
    first_line = F.min(F.struct("row_id", "customer_name")).alias("_first")
    totals = distinct.groupBy("customer_ref").agg(exact_sum("sales").alias("_t"), first_line)
    return totals.select("customer_ref", F.col("_first.customer_name").alias("customer_name"),
                         round_half_away(F.col("_t")).alias("total_sales"))


CUSTOMER_TOTALS_SQL = f"""
SELECT customer_ref,
       (list(customer_name ORDER BY row_id NULLS FIRST, customer_name NULLS FIRST))[1] AS customer_name,
       round(sum(CAST(sales AS DECIMAL(18,6))), 2)::DOUBLE AS total_sales
FROM {_DISTINCT_LINES} GROUP BY customer_ref
"""


def customer_sales_rank(spark: SparkSession, root: str, measure: str = "sales") -> DataFrame:
    """Every customer ranked by total, ties sharing a rank with gaps after
    them; customers without a total rank last."""
    totals = _customer_total(_lines(spark, root), measure, rounded=True)
    return ranking.rank_desc(totals, "total", out="sales_rank").select("customer_ref", "total", "sales_rank")


CUSTOMER_SALES_RANK_SQL = f"""
SELECT customer_ref, total, rank() OVER (ORDER BY total DESC NULLS LAST)::BIGINT AS sales_rank
FROM ({_CUSTOMER_TOTAL_ROUNDED})
"""


def top_customers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the largest totals, ties to the smaller ref."""
    totals = _customer_total(_lines(spark, root), "sales", rounded=True).filter(F.col("total").isNotNull())
    return (relational.head_rows(totals, k, [F.col("total").desc(), F.col("customer_ref").asc()])
            .select("customer_ref", F.col("total").alias("total_sales")))


TOP_CUSTOMERS_SQL = f"""
SELECT customer_ref, total AS total_sales FROM ({_CUSTOMER_TOTAL_ROUNDED})
WHERE total IS NOT NULL ORDER BY total DESC, customer_ref LIMIT 5
"""


def bottom_customers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the smallest totals among those who bought."""
    totals = _customer_total(_lines(spark, root), "sales", rounded=True).filter(F.col("total").isNotNull())
    return (relational.head_rows(totals, k, [F.col("total").asc(), F.col("customer_ref").asc()])
            .select("customer_ref", F.col("total").alias("total_sales")))


BOTTOM_CUSTOMERS_SQL = f"""
SELECT customer_ref, total AS total_sales FROM ({_CUSTOMER_TOTAL_ROUNDED})
WHERE total IS NOT NULL ORDER BY total, customer_ref LIMIT 5
"""


def top_customers_dense(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Customers whose total is among the ``n`` largest distinct totals."""
    totals = _customer_total(_lines(spark, root), "sales", rounded=True)
    return ranking.dense_top_n(totals, "total", n).select(
        "customer_ref", F.col("total").alias("total_sales"), "dense_rank")


TOP_CUSTOMERS_DENSE_SQL = f"""
SELECT customer_ref, total_sales, dr AS dense_rank FROM (
  SELECT customer_ref, total AS total_sales, dense_rank() OVER (ORDER BY total DESC)::BIGINT AS dr
  FROM ({_CUSTOMER_TOTAL_ROUNDED}) WHERE total IS NOT NULL)
WHERE dr <= 3
"""


def customers_above_average(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose (unrounded) total is strictly above the mean of all
    customer totals, each customer counted once; shown rounded to cents.

    The mean is a scalar subquery over the per-customer totals, compared as
    ``total * n > sum`` on exact decimals.
    """
    lines = cleaning.dedup_rows(_lines(spark, root), ["customer_ref", "sales"])
    totals = lines.groupBy("customer_ref").agg(exact_sum("sales").alias("t"))
    stats = totals.agg(F.struct(F.sum("t").alias("s"), F.count("t").alias("n")).alias("st")).scalar()
    above = totals.filter(F.col("t") * stats.getField("n") > stats.getField("s"))
    return above.select("customer_ref", round_half_away(F.col("t")).alias("total_sales"))


CUSTOMERS_ABOVE_AVERAGE_SQL = f"""
WITH t AS (SELECT customer_ref, sum(CAST(sales AS DECIMAL(18,6))) AS s FROM {_DISTINCT_LINES}
           GROUP BY customer_ref)
SELECT customer_ref, round(s, 2)::DOUBLE AS total_sales FROM t
WHERE s * (SELECT count(s) FROM t) > (SELECT sum(s) FROM t)
"""


def single_order_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose lines carry exactly one distinct order ref.

    ``min = max`` over the refs answers this with a plain two-phase
    aggregate, without a distinct count.
    """
    lines = _lines(spark, root).filter(F.col("order_ref").isNotNull())
    refs = lines.groupBy("customer_ref").agg(F.min("order_ref").alias("lo"), F.max("order_ref").alias("hi"))
    return refs.filter(F.col("lo") == F.col("hi")).select("customer_ref", F.col("lo").alias("order_ref"))


SINGLE_ORDER_CUSTOMERS_SQL = """
SELECT customer_ref, min(order_ref) AS order_ref FROM store_lines
GROUP BY customer_ref HAVING count(DISTINCT order_ref) = 1
"""


def highest_line_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Largest single line per customer name as stored (namesakes merge)."""
    return _lines(spark, root).groupBy("customer_name").agg(F.max("sales").alias("max_sales"))


HIGHEST_LINE_BY_NAME_SQL = "SELECT customer_name, max(sales) AS max_sales FROM store_lines GROUP BY customer_name"


def customer_max_lines(spark: SparkSession, root: str, measure: str = "sales") -> DataFrame:
    """Each customer's lines at their largest non-null ``measure``, all ties
    and copies kept."""
    lines = _lines(spark, root)
    best = relational.rows_at_group_max(lines, "customer_ref", measure)
    return best.select("customer_ref", "row_id", F.col(measure).cast("double").alias("measure_value"))


CUSTOMER_MAX_LINES_SQL = """
SELECT customer_ref, row_id, sales::DOUBLE AS measure_value FROM store_lines l
WHERE sales = (SELECT max(sales) FROM store_lines m WHERE m.customer_ref = l.customer_ref)
"""


def lines_above_average(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose sales are strictly above the mean line, largest first."""
    above = relational.rows_above_average(_lines(spark, root), "sales")
    return relational.sort_rows(above.select("row_id", "customer_ref", "sales"), [F.col("sales").desc()])


LINES_ABOVE_AVERAGE_SQL = """
SELECT row_id, customer_ref, sales FROM store_lines
WHERE CAST(sales AS DECIMAL(18,6)) * (SELECT count(sales) FROM store_lines)
      > (SELECT sum(CAST(sales AS DECIMAL(18,6))) FROM store_lines)
ORDER BY sales DESC
"""


def order_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's lines numbered by order date (unparseable first), then row id."""
    lines = _lines(spark, root).select("customer_ref", "row_id",
                                       parse_date("order_date").alias("order_date"))
    return ranking.sequence_within(lines, "customer_ref", "order_date", "row_id", out="seq") \
        .select("customer_ref", "row_id", "order_date", "seq")


ORDER_SEQUENCE_SQL = """
SELECT customer_ref, row_id, d AS order_date,
       row_number() OVER (PARTITION BY customer_ref ORDER BY d NULLS FIRST, row_id)::INTEGER AS seq
FROM (SELECT customer_ref, row_id, try_strptime(order_date, '%m/%d/%Y')::DATE AS d FROM store_lines)
"""


def extract_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer ref, every attribute from its smallest-row-id line."""
    return cleaning.extract_dimension(_lines(spark, root), "customer_ref", CUSTOMER_ATTRS, "row_id")


def _first_line_sql(key: str, attrs: list[str]) -> str:
    order = ", ".join(["row_id NULLS FIRST"] + [f"{a} NULLS FIRST" for a in attrs])
    cols = ", ".join(attrs)
    return f"""
SELECT {key}, {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
  FROM store_lines WHERE {key} IS NOT NULL)
WHERE rn = 1
"""


EXTRACT_CUSTOMER_DIMENSION_SQL = _first_line_sql("customer_ref", CUSTOMER_ATTRS)


def extract_product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per product ref, attributes from its smallest-row-id line."""
    return cleaning.extract_dimension(_lines(spark, root), "product_ref", PRODUCT_ATTRS, "row_id")


EXTRACT_PRODUCT_DIMENSION_SQL = _first_line_sql("product_ref", PRODUCT_ATTRS)


def drop_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines with no NULL in any column (empty strings are values)."""
    return cleaning.drop_null_rows(_lines(spark, root))


DROP_NULL_ROWS_SQL = "SELECT * FROM store_lines WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in STORE_LINE_COLUMNS)


def discount_correction(spark: SparkSession, root: str) -> DataFrame:
    """Discount raised by 0.05 up to 0.8, profit recomputed at a 30% margin."""
    fixed = apply_discount_correction(_lines(spark, root).select("row_id", "sales", "discount", "profit"))
    return fixed.select("row_id", "sales", "discount", "profit")


DISCOUNT_CORRECTION_SQL = """
SELECT row_id, sales, nd AS discount, sales * (1.0 - nd) * 0.3 AS profit
FROM (SELECT row_id, sales,
             CASE WHEN discount IS NULL THEN NULL
                  WHEN discount + 0.05 <= 0.8 THEN discount + 0.05 ELSE 0.8 END::DOUBLE AS nd
      FROM store_lines)
"""


def profile_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the sales extract."""
    return profiling.profile_shape(_lines(spark, root))


PROFILE_SHAPE_SQL = "SELECT count(*)::BIGINT AS row_count, 21::INTEGER AS column_count FROM store_lines"


def profile_schema(spark: SparkSession, root: str) -> DataFrame:
    """Position, name and type of each column of the change feed as stored."""
    return profiling.profile_schema(spark.read.parquet(f"{root}/store_changes.parquet"))


def duplicate_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Lines that repeat an earlier identical line."""
    return profiling.duplicate_row_count(_lines(spark, root))


DUPLICATE_ROW_COUNT_SQL = """
SELECT ((SELECT count(*) FROM store_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_lines)))::BIGINT
  AS duplicate_rows
"""


def duplicate_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Change rows that repeat a row id already seen, NULL ids included."""
    return profiling.duplicate_key_count(read_table(spark, root, "store_changes"), ["row_id"])


DUPLICATE_KEY_COUNT_SQL = """
SELECT ((SELECT count(*) FROM store_changes) - (SELECT count(*) FROM (SELECT DISTINCT row_id FROM store_changes)))
  ::BIGINT AS duplicate_keys
"""


def head_rows(spark: SparkSession, root: str, n: int = 300) -> DataFrame:
    """The first ``n`` rows of the change feed in arrival order."""
    changes = read_table(spark, root, "store_changes").select("row_id", "batch_no", "received_at")
    order = [F.col("received_at").asc_nulls_first(), F.col("batch_no").asc_nulls_first(),
             F.col("row_id").asc_nulls_first()]
    return relational.head_rows(changes, n, order)


HEAD_ROWS_SQL = """
SELECT row_id, batch_no, received_at FROM store_changes
ORDER BY received_at NULLS FIRST, batch_no NULLS FIRST, row_id NULLS FIRST LIMIT 300
"""


def sample_exact(spark: SparkSession, root: str, frac: float = 0.05, seed: int = 42) -> DataFrame:
    """Exactly ``round(frac * n)`` lines, repeatable for the same seed."""
    return sampling.sample_exact(_lines(spark, root), frac, seed).select("row_id", "sales", "discount", "profit")


def holdout_split(spark: SparkSession, root: str, frac: float = 0.15, seed: int = 42) -> DataFrame:
    """Every line once, labelled 'holdout' (exactly ``round(frac * n)``) or 'master'."""
    return sampling.holdout_split(_lines(spark, root), frac, seed).select("row_id", "split")


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Row ids that are NULL or occur more than once, with their count."""
    return constraints.check_primary_key(_lines(spark, root), ["row_id"]).select(
        "row_id", F.col("occurrences").cast("long").alias("occurrences"), "violation")


CHECK_PRIMARY_KEY_SQL = """
SELECT row_id, count(*)::BIGINT AS occurrences, CASE WHEN row_id IS NULL THEN 'null' ELSE 'repeated' END AS violation
FROM store_lines GROUP BY row_id HAVING row_id IS NULL OR count(*) > 1
"""


def average_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """One row: the mean customer total (copies collapsed, rounded to cents),
    the number of customers with a total, and how many are strictly above
    the mean."""
    lines = cleaning.dedup_rows(_lines(spark, root), ["customer_ref", "sales"])
    totals = lines.groupBy("customer_ref").agg(exact_sum("sales").alias("t"))
    stats = totals.agg(F.sum("t").alias("s"), F.count("t").alias("n"))
    st = stats.select(F.struct("s", "n")).scalar()
    above = totals.filter(F.col("t") * st.getField("n") > st.getField("s")).agg(F.count(F.lit(1)))
    return stats.select(mean_half_away(F.col("s"), F.col("n")).alias("average_spend"),
                        F.col("n").alias("customers"), above.scalar().alias("customers_above"))


AVERAGE_CUSTOMER_SPEND_SQL = f"""
WITH t AS (SELECT customer_ref, sum(CAST(sales AS DECIMAL(18,6))) AS s FROM {_DISTINCT_LINES}
           GROUP BY customer_ref)
SELECT (sign(sum(s)) * ((2 * abs(CAST(sum(s) * 1000000 AS HUGEINT)) + count(s) * 10000)
        // (2 * count(s) * 10000)) / 100.0)::DOUBLE AS average_spend,
       count(s)::BIGINT AS customers,
       (SELECT count(*) FROM t WHERE s * (SELECT count(s) FROM t) > (SELECT sum(s) FROM t))::BIGINT
         AS customers_above
FROM t
"""


def score_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers scored from 1 to 5 by their latest order, number of orders and
    sales, with the share of all sales that they and larger customers make up.

    A score tells in which fifth of all customers one stands; equal values get
    equal scores, and a missing value is below every other.
    """
    lines = cleaning.dedup_rows(_lines(spark, root), ["customer_ref", "order_ref", "order_date", "sales"])
    # Orders first, so that a very large customer is added up in many tasks.
    orders = lines.groupBy("customer_ref", "order_ref").agg(F.max(parse_date("order_date")).alias("last_order"),
                                                            exact_sum("sales").alias("t"))
    customers = orders.groupBy("customer_ref").agg(F.max("last_order").alias("last_order"), F.count("order_ref").alias("orders"),
                                                   F.round(F.sum("t"), 2).alias("t"))
    scored = ranking.totals_below(customers, "last_order", {"_earlier": F.count(F.lit(1))})
    scored = ranking.totals_below(scored, "orders", {"_fewer": F.count(F.lit(1))})
    scored = ranking.totals_below(scored, "t", {"_smaller": F.count(F.lit(1)), "_below": F.coalesce(F.sum("t"), F.lit(0))})
    scored = materialize(scored, "customer-scores")
    all_of = scored.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum("t").alias("sales")).alias("s")).scalar()

    def score(lower: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(lower) / all_of.getField("n"))).cast("int")

    total = all_of.getField("sales").cast("double")
    share = F.when(F.col("t").isNotNull() & (total != 0), (all_of.getField("sales") - F.col("_below")).cast("double") / total)
    return scored.select(
        "customer_ref", "last_order", "orders", F.col("t").cast("double").alias("total_sales"), score("_earlier").alias("recency_score"),
        score("_fewer").alias("frequency_score"), score("_smaller").alias("value_score"), share.alias("sales_share"))


SCORE_CUSTOMERS_SQL = f"""
WITH c AS (
  SELECT customer_ref, max(try_strptime(order_date, '%m/%d/%Y'))::DATE AS last_order, count(DISTINCT order_ref) AS orders,
         round(sum(CAST(sales AS DECIMAL(18,6))), 2)::DOUBLE AS total_sales
  FROM {_DISTINCT_LINES} GROUP BY customer_ref),
n AS (SELECT count(*) AS n, sum(total_sales) AS sales FROM c)
SELECT customer_ref, last_order, orders, total_sales,
       (1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales NULLS FIRST) - 1) // n)::INT AS value_score,
       CASE WHEN total_sales IS NOT NULL THEN sum(total_sales) OVER (ORDER BY total_sales DESC NULLS LAST) / nullif(sales, 0) END
         AS sales_share
FROM c, n
"""
