"""Delivered extracts: check-then-copy, and CSV/Parquet format conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import profiling
from tillroll.sources import files
from tillroll.sources.schemas import SCHEMAS, STORE_LINE_COLUMNS, read_table, table_path
from tillroll.workspace import new_work_dir


def validate_and_copy(spark: SparkSession, src: str, dst: str, expected_cols: list[str],
                      fmt: str = "parquet") -> DataFrame:
    """Check that ``src`` holds data files with the expected columns
    (case-insensitive), and copy it to ``dst`` only if it does.

    One row: ``exists``, ``file_count``, ``row_count``, ``missing_columns``,
    ``extra_columns``, ``passed`` and ``copied_rows`` (0 when not passed).
    """
    check = files.file_metadata_check(spark, src, fmt, expected_cols)
    copied = files.copy_dataset(spark, src, dst, fmt) if check["passed"] else 0
    row = dict(check, copied_rows=copied)
    schema = T.StructType(files.CHECK_SCHEMA.fields + [T.StructField("copied_rows", T.LongType(), False)])
    return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)


def validate_and_copy_extract(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Check the delivered sales extract and copy it to a second location."""
    target = dst or f"{new_work_dir(spark, 'extract_copy')}/store_lines"
    return validate_and_copy(spark, table_path(root, "store_lines"), target, STORE_LINE_COLUMNS)


VALIDATE_AND_COPY_EXTRACT_SQL = """
SELECT true AS "exists", 1::BIGINT AS file_count, count(*)::BIGINT AS row_count,
       []::VARCHAR[] AS missing_columns, []::VARCHAR[] AS extra_columns, true AS passed,
       count(*)::BIGINT AS copied_rows
FROM store_lines
"""


def convert_formats(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Copy the transaction log to Parquet, read it back, drop rows without a
    user name and write the rest as CSV; return the CSV as read back.

    The CSV dialect keeps empty strings, outer spaces, quotes and non-ASCII
    text exactly. Row counts before and after the filter are written to
    ``audit``.
    """
    work = work or new_work_dir(spark, "convert_formats")
    schema = SCHEMAS["purchases"]
    files.parquet_sink(read_table(spark, root, "purchases"), f"{work}/parquet")
    staged = files.parquet_scan(spark, f"{work}/parquet", schema=schema)
    kept = staged.filter(F.col("user_name").isNotNull())
    profiling.step_row_audit(staged, kept).write.mode("overwrite").parquet(f"{work}/audit")
    files.csv_sink(kept, f"{work}/csv")
    return files.csv_restore(spark, f"{work}/csv", schema)


CONVERT_FORMATS_SQL = "SELECT * FROM purchases WHERE user_name IS NOT NULL"
