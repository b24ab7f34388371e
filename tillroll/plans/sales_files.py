"""Staging of the stores' raw sales files.

Each row of ``sales_files`` holds one delivered CSV file as bytes: Latin-1 text
with a header line whose names vary in case, spaces, hyphens and order. Spark
takes the files apart into lines, parses each line with its CSV parser and puts
the fields under their column names by the header of their own file. The
staging table is replaced by each load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.filters import normalize_name
from tillroll.sources import catalog
from tillroll.sources.schemas import STORE_LINE_COLUMNS, STORE_LINE_FIELDS, read_table
from tillroll.workspace import new_work_dir

STAGED_TABLE = "staged_sales"

_FIELDS = ", ".join([f"f{i} string" for i in range(len(STORE_LINE_COLUMNS))] + ["broken string"])
_CSV = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "broken", "maxCharsPerColumn": "-1"}


def _fields(line: Column) -> Column:
    """The fields of a CSV line as text, empty ones as NULL; NULL for a line
    that hasn't as many fields as a sales line has columns."""
    def whole(parsed: Column) -> Column:
        fields = F.array(*[parsed[f"f{i}"] for i in range(len(STORE_LINE_COLUMNS))])
        return F.when((line != "") & parsed["broken"].isNull(), fields)

    # As an element of an array, so that the line is parsed once and not for each of its fields.
    return F.transform(F.array(F.from_csv(line, _FIELDS, _CSV)), whole)[0]


def _normalized(names: Column) -> Column:
    """Header names by the rule of :func:`tillroll.operators.filters.normalize_name`."""
    return F.transform(names, lambda name: F.translate(F.lower(F.trim(name)), " -", "__"))


def read_sales_lines(files: DataFrame) -> DataFrame:
    """The data lines of ``files`` with ``file_id``, ``line_no`` (from 1), the
    ``line`` itself, its ``fields``, the ``columns`` that its file's header
    names and ``reason``: NULL if the line can be staged, else 'bad_header'
    (the header doesn't name each expected column once), 'open_quote' (the line
    breaks off within quotes) or 'field_count'."""
    lines = files.select("file_id", F.split(F.decode("content", "ISO-8859-1"), "\r?\n").alias("lines"))
    # What is the same for the whole file is worked out before its lines become rows.
    lines = lines.select("file_id", _normalized(_fields(F.get("lines", F.lit(0)))).alias("columns"),
                         (F.size("lines") - 1).alias("last"), "lines")
    data = lines.select("file_id", "columns", "last", F.posexplode("lines").alias("line_no", "line"))
    # The text behind the last line end is no line if it is empty.
    data = data.filter((F.col("line_no") > 0) & ((F.col("line_no") < F.col("last")) | (F.col("line") != "")))
    expected = F.array(*[F.lit(normalize_name(c)) for c in sorted(STORE_LINE_COLUMNS)])
    named = F.coalesce(F.sort_array("columns") == expected, F.lit(False))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    return data.select("file_id", "line_no", "line", "columns", _fields(F.col("line")).alias("fields")).withColumn(
        "reason", F.when(~named, "bad_header").when(quotes % 2 == 1, "open_quote")
        .when(F.col("fields").isNull(), "field_count"))


def typed_sales_lines(lines: DataFrame) -> DataFrame:
    """``file_id`` and the sales columns of the lines without a ``reason``.
    Text stays as it is; a number that doesn't parse becomes NULL."""
    def value(column) -> Column:
        text = F.get("fields", F.array_position("columns", column.name).cast("int") - 1)
        return text.try_cast(column.dataType).alias(column.name)

    return lines.filter("reason is null").select("file_id", *[value(c) for c in STORE_LINE_FIELDS])


def stage_sales_files(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load the raw sales files into the staging table (``staged_sales``),
    replacing what it held, and return it.

    Rejected lines go to ``rejected`` under the job's folder with their file,
    line number and reason, the number of staged rows to ``report``. The files
    are parsed once for each of the two outputs: that costs less than writing
    every line an extra time.
    """
    work = work or new_work_dir(spark, "stage_sales_files")
    lines = read_sales_lines(read_table(spark, root, "sales_files"))
    lines.filter("reason is not null").select("file_id", "line_no", "line", "reason") \
        .write.mode("overwrite").parquet(f"{work}/rejected")
    catalog.table_replace(typed_sales_lines(lines), STAGED_TABLE, f"{work}/{STAGED_TABLE}")
    staged = spark.read.parquet(f"{work}/{STAGED_TABLE}")
    staged.agg(F.count(F.lit(1)).alias("staged_rows")).write.mode("overwrite").parquet(f"{work}/report")
    return staged


def _stage_sales_files_sql() -> str:
    # A field is quoted text or text without a comma; each is found with the comma before it.
    def fields(line: str) -> str:
        return f"""regexp_extract_all(',' || {line}, ',("([^"]|"")*"|[^,"]*)', 1)"""

    columns = ", ".join(
        f"TRY_CAST(nullif(f[list_position(h, '{c.name}')], '') AS {c.dataType.simpleString()}) AS {c.name}"
        for c in STORE_LINE_FIELDS)
    return f"""
WITH files AS (
  -- Latin-1 bytes have the code points of their characters.
  SELECT file_id, string_split(replace(array_to_string(list_transform(
           regexp_extract_all(hex(content), '..'), lambda b: chr(('0x' || b)::INTEGER)), ''), chr(13), ''), chr(10)) AS lines
  FROM sales_files),
named AS (
  SELECT file_id, lines, list_transform({fields('lines[1]')}, lambda n: replace(replace(lower(trim(n)), ' ', '_'), '-', '_')) AS h
  FROM files),
data AS (SELECT file_id, h, unnest(lines[2:]) AS line FROM named),
parsed AS (
  SELECT file_id, h, list_transform({fields('line')},
           lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
  FROM data WHERE line <> '')
SELECT file_id, {columns} FROM parsed WHERE len(f) = {len(STORE_LINE_FIELDS)}
"""


STAGE_SALES_FILES_SQL = _stage_sales_files_sql()
