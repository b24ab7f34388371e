"""Transaction log analysis: filters, cleaning, dedup and revenue.

Table: ``purchases`` (one row per purchase; ``user_name`` repeats, dates are
text in several formats, whole-row copies occur).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_failed
from tillroll.functions.derive import apply_tax as _apply_tax
from tillroll.functions.money import round_half_away
from tillroll.operators import cleaning, filters, profiling, relational
from tillroll.sources.schemas import SCHEMAS, read_table
from tillroll.workspace import new_work_dir

PURCHASE_COLUMNS = [f.name for f in SCHEMAS["purchases"].fields]


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases")


def count_rows(spark: SparkSession, root: str, category: str = "Electronics") -> DataFrame:
    """Number of purchases in one product category (exact text, repeats
    counted). This is the CSV-versus-Parquet timing query."""
    return relational.count_rows(_purchases(spark, root), F.col("product_category") == category)


COUNT_ROWS_SQL = "SELECT count(*)::BIGINT AS row_count FROM purchases WHERE product_category = 'Electronics'"


def count_rows_csv(spark: SparkSession, csv_path: str, category: str = "Electronics") -> DataFrame:
    """The same category count over a CSV export of the transaction log
    (header, round-trip dialect), read with the declared schema so no
    inference pass is made. With :func:`count_rows` this compares the cost
    of the two formats on one query."""
    from tillroll.sources.files import csv_restore

    df = csv_restore(spark, csv_path, SCHEMAS["purchases"]).select("product_category")
    return relational.count_rows(df, F.col("product_category") == category)


def countries_over_threshold(spark: SparkSession, root: str, bound: int = 100) -> DataFrame:
    """Countries (exact text; NULL, '' and blanks are values) with more than
    ``bound`` purchases."""
    return relational.having_count(_purchases(spark, root), ["country"], bound)


COUNTRIES_OVER_THRESHOLD_SQL = """
SELECT country, count(*)::BIGINT AS row_count FROM purchases GROUP BY country HAVING count(*) > 100
"""


def fill_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Missing amounts become 0 and missing user names 'Unknown'."""
    return cleaning.fill_nulls(_purchases(spark, root), {"purchase_amount": 0.0, "user_name": "Unknown"})


FILL_NULLS_SQL = """
SELECT transaction_id, coalesce(user_name, 'Unknown') AS user_name, age, country, product_category,
       coalesce(purchase_amount, 0)::DOUBLE AS purchase_amount, payment_method, transaction_date
FROM purchases
"""


def drop_null_or_blank(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with a user name and a non-empty country (blanks kept)."""
    return cleaning.drop_null_or_blank(_purchases(spark, root), "user_name", "country")


DROP_NULL_OR_BLANK_SQL = """
SELECT * FROM purchases WHERE user_name IS NOT NULL AND country IS NOT NULL AND country <> ''
"""


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One purchase per (user, date text): the one with the smallest id."""
    return cleaning.dedup_by_key(_purchases(spark, root), ["user_name", "transaction_date"], ["transaction_id"])


_FIRST_PER_USER_DAY = """
SELECT transaction_id, user_name, age, country, product_category, purchase_amount, payment_method,
       transaction_date
FROM (SELECT *, row_number() OVER (
        PARTITION BY user_name, transaction_date
        ORDER BY transaction_id NULLS FIRST, age NULLS FIRST, country NULLS FIRST,
                 product_category NULLS FIRST, purchase_amount NULLS FIRST, payment_method NULLS FIRST) AS rn
      FROM purchases)
WHERE rn = 1
"""

DEDUP_BY_KEY_SQL = _FIRST_PER_USER_DAY


def apply_tax(spark: SparkSession, root: str, factor: float = 1.18) -> DataFrame:
    """Each purchase with ``final_price`` = amount * 1.18, not rounded."""
    taxed = _apply_tax(_purchases(spark, root), "purchase_amount", factor, "final_price")
    return taxed.select("transaction_id", "purchase_amount", "final_price")


APPLY_TAX_SQL = """
SELECT transaction_id, purchase_amount, purchase_amount * CAST(1.18 AS DOUBLE) AS final_price FROM purchases
"""


def filter_country_or_payment(spark: SparkSession, root: str, country: str = "India",
                              method: str = "UPI") -> DataFrame:
    """Purchases from one country or paid with one method."""
    return filters.filter_any(_purchases(spark, root), F.col("country") == country,
                              F.col("payment_method") == method)


FILTER_COUNTRY_OR_PAYMENT_SQL = """
SELECT * FROM purchases WHERE coalesce(country = 'India', false) OR coalesce(payment_method = 'UPI', false)
"""


def filter_age_range(spark: SparkSession, root: str, lo: int = 18, hi: int = 30,
                     method: str = "Credit Card") -> DataFrame:
    """Buyers aged ``lo`` to ``hi`` (inclusive) paying with ``method``."""
    return filters.filter_between(_purchases(spark, root), "age", lo, hi, F.col("payment_method") == method)


FILTER_AGE_RANGE_SQL = "SELECT * FROM purchases WHERE age BETWEEN 18 AND 30 AND payment_method = 'Credit Card'"


def filter_null_users(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with no user name (empty text is a name)."""
    return filters.filter_null(_purchases(spark, root), "user_name", keep_null=True)


FILTER_NULL_USERS_SQL = "SELECT * FROM purchases WHERE user_name IS NULL"


def rename_and_cast(spark: SparkSession, root: str) -> DataFrame:
    """``payment_method`` renamed ``mode_of_payment`` in place, and the amount
    forced through text and back to a number."""
    df = filters.rename_drop_columns(_purchases(spark, root), {"payment_method": "mode_of_payment"})
    return df.withColumn("purchase_amount", F.col("purchase_amount").cast("string").cast("double"))


RENAME_AND_CAST_SQL = """
SELECT transaction_id, user_name, age, country, product_category,
       CAST(CAST(purchase_amount AS VARCHAR) AS DOUBLE) AS purchase_amount,
       payment_method AS mode_of_payment, transaction_date
FROM purchases
"""


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category after keeping one purchase per user and day.

    Order matters: dedup first (smallest id survives), then a missing amount
    counts 0, then the exact sum is rounded half away from zero.
    """
    survivors = cleaning.dedup_by_key(_purchases(spark, root), ["user_name", "transaction_date"],
                                      ["transaction_id"])
    filled = cleaning.fill_nulls(survivors.select("product_category", "purchase_amount"), {"purchase_amount": 0.0})
    totals = relational.group_sum(filled, ["product_category"], "purchase_amount", out="_t")
    return totals.select("product_category", round_half_away(F.col("_t")).alias("total_revenue")) \
        .orderBy(F.col("total_revenue").desc(), "product_category")


REVENUE_BY_CATEGORY_SQL = f"""
SELECT product_category,
       round(sum(CAST(coalesce(purchase_amount, 0) AS DECIMAL(18,6))), 2)::DOUBLE AS total_revenue
FROM ({_FIRST_PER_USER_DAY}) GROUP BY product_category ORDER BY total_revenue DESC
"""


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the transaction log."""
    return profiling.null_counts(_purchases(spark, root))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM purchases"
    for c in PURCHASE_COLUMNS)


def step_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after dropping purchases without a user or with a
    missing or empty country, and how many were removed."""
    before = _purchases(spark, root)
    after = cleaning.drop_null_or_blank(before, "user_name", "country")
    return profiling.step_row_audit(before, after)


STEP_ROW_AUDIT_SQL = """
SELECT count(*)::BIGINT AS rows_before,
       count(*) FILTER (WHERE user_name IS NOT NULL AND country IS NOT NULL AND country <> '')::BIGINT AS rows_after,
       (count(*) - count(*) FILTER (WHERE user_name IS NOT NULL AND country IS NOT NULL AND country <> ''))::BIGINT
         AS rows_removed
FROM purchases
"""


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (country, payment method) pairs; NULL is a value."""
    return relational.distinct_values(_purchases(spark, root), ["country", "payment_method"])


DISTINCT_VALUES_SQL = "SELECT DISTINCT country, payment_method FROM purchases"


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Smallest, largest and mean (rounded) purchase amount."""
    return relational.summary_stats(_purchases(spark, root), "purchase_amount")


SUMMARY_STATS_SQL = """
SELECT min(purchase_amount) AS min_amount, max(purchase_amount) AS max_amount,
       CASE WHEN count(purchase_amount) = 0 THEN NULL ELSE
         (sign(sum(CAST(purchase_amount AS DECIMAL(18,6))))
          * ((2 * abs(CAST(sum(CAST(purchase_amount AS DECIMAL(18,6))) * 1000000 AS HUGEINT))
              + count(purchase_amount) * 10000) // (2 * count(purchase_amount) * 10000)) / 100.0)::DOUBLE
       END AS avg_amount
FROM purchases
"""


def tail_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` purchases with the largest ids, in ascending id order."""
    return relational.tail_rows(_purchases(spark, root), n, PURCHASE_COLUMNS)


TAIL_ROWS_SQL = """
SELECT * FROM (
  SELECT * FROM purchases
  ORDER BY transaction_id DESC NULLS LAST, user_name DESC NULLS LAST, age DESC NULLS LAST,
           country DESC NULLS LAST, product_category DESC NULLS LAST, purchase_amount DESC NULLS LAST,
           payment_method DESC NULLS LAST, transaction_date DESC NULLS LAST
  LIMIT 5)
ORDER BY transaction_id
"""


def approx_distinct_buyers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per country (HyperLogLog++).

    Each task keeps a fixed-size sketch per country, so memory does not grow
    with the number of buyers. ``rsd`` 0.01 keeps the error well inside 5%.
    """
    return (_purchases(spark, root).groupBy("country")
            .agg(F.approx_count_distinct("user_name", rsd).cast("long").alias("buyers")))


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the amount per category.

    The rank error is at most about 1/accuracy of the group size, well
    inside 1%; each task keeps a bounded summary per category.
    """
    q = F.percentile_approx("purchase_amount", [0.5, 0.9], accuracy)
    return (_purchases(spark, root).groupBy("product_category").agg(q.alias("_q"))
            .select("product_category", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def purchase_dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after keeping one purchase per user and day, and how
    many repeat purchases that removed."""
    before = _purchases(spark, root)
    after = cleaning.dedup_by_key(before, ["user_name", "transaction_date"], ["transaction_id"])
    return profiling.step_row_audit(before, after)


PURCHASE_DEDUP_AUDIT_SQL = """
SELECT count(*)::BIGINT AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT user_name, transaction_date FROM purchases))::BIGINT AS rows_after,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_name, transaction_date FROM purchases)))::BIGINT
         AS rows_removed
FROM purchases
"""


def category_average_in_country(spark: SparkSession, root: str, country: str = "USA") -> DataFrame:
    """Mean purchase amount of each category among the buyers of one country,
    highest first; NULL for a category without amounts there."""
    averages = relational.group_average(_purchases(spark, root), ["product_category"], "purchase_amount",
                                        F.col("country") == country, "avg_amount")
    return averages.select("product_category", F.col("avg_amount").cast("double")).orderBy(F.desc("avg_amount"))


def parse_event_time(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Transactions with ``event_time``, midnight of the day, in place of the
    text date. Only real dates written yyyy-MM-dd count; other text gives NULL.

    The rows are written to ``<work>/purchases``. How many texts failed is counted
    on the way and written to ``<work>/report`` (``failures``).
    """
    work, failures = work or new_work_dir(spark, "parse_event_time"), Observation()
    df = _purchases(spark, root)
    day = F.when(F.col("transaction_date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                 F.col("transaction_date").try_cast("date"))
    parsed = df.withColumn("event_time", day.cast("timestamp_ntz"))
    failed = F.count_if(parse_failed("transaction_date", F.col("event_time"))).alias("failures")
    parsed.observe(failures, failed).drop("transaction_date").write.mode("overwrite").parquet(f"{work}/purchases")
    spark.createDataFrame([(failures.get.get("failures", 0),)], "failures long").write.mode("overwrite").parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/purchases")
