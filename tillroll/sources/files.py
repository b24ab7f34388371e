"""CSV and Parquet scans and sinks, and a checked copy of a delivered extract.

``csv_sink`` and ``csv_restore`` write and read one dialect that survives a
round trip exactly: quotes are escaped by doubling them, outer spaces are kept,
an empty string stays an empty string, NULL is written as ``\\N`` and a text that
starts with a backslash gets another one in front. (Spark's defaults trim
spaces, read an empty string back as NULL and keep only milliseconds.) Texts may
hold line breaks, and such a file is read by one task, so exports are written in
files of limited length. ``csv_scan`` reads files from elsewhere as they are and
in parallel; pass ``multiLine=True`` if their texts hold line breaks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spelling of an encoding name that Spark's CSV reader accepts.
ENCODING_ALIASES = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "iso8859-1": "ISO-8859-1"}

# NULL marker of the round-trip dialect.
NULL_MARKER = "\\N"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "maxRecordsPerFile": "500000",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             encoding: str = "UTF-8", **options) -> DataFrame:
    """Read a CSV with a header. With a schema no inference pass is made; without
    one, types are inferred from the whole file."""
    opts = dict(CSV_READ_OPTIONS, encoding=ENCODING_ALIASES.get(encoding.lower(), encoding), **options)
    reader = spark.read.options(**opts)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def csv_scan_encoded(spark: SparkSession, path: str, encoding: str = "latin1",
                     schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV in a single-byte encoding such as Latin-1."""
    return csv_scan(spark, path, schema, encoding=encoding)


def _with_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[change(df[c]).alias(c) if c in texts else df[c] for c in df.columns])


def csv_restore(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back what ``csv_sink`` wrote at ``path``, with the same values."""
    return _with_texts(csv_scan(spark, path, schema, multiLine=True),
                       lambda text: F.when(text.startswith("\\"), F.substr(text, F.lit(2))).otherwise(text))


def csv_sink(df: DataFrame, path: str, **options) -> None:
    """Replace the CSV folder at ``path`` (header, no index column)."""
    df = _with_texts(df, lambda text: F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text))
    df.write.mode("overwrite").options(**dict(CSV_WRITE_OPTIONS, **options)).csv(path)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def parquet_scan(spark: SparkSession, path: str, where: Column | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, optionally filtered; the filter reaches the scan."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df if where is None else df.filter(where)


def list_data_files(spark: SparkSession, path: str) -> DataFrame | None:
    """Data files under ``path`` (path and length; contents are not read), or
    None when the path does not exist. Hidden and marker files are skipped."""
    try:
        files = spark.read.format("binaryFile").load(path).select("path", "length")
        files.schema  # resolves the path now
        return files
    except AnalysisException:
        return None


CHECK_SCHEMA = T.StructType([
    T.StructField("exists", T.BooleanType(), False),
    T.StructField("file_count", T.LongType(), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("missing_columns", T.ArrayType(T.StringType(), False), False),
    T.StructField("extra_columns", T.ArrayType(T.StringType(), False), False),
    T.StructField("passed", T.BooleanType(), False),
])


def file_metadata_check(spark: SparkSession, path: str, fmt: str, expected_cols: list[str],
                        **read_options) -> dict:
    """Check a delivered extract before loading it.

    Returns a dict with ``exists`` (at least one data file), ``file_count``,
    ``row_count``, ``missing_columns`` and ``extra_columns`` (names compared
    case-insensitively, sorted) and ``passed`` (exists and nothing missing).
    A missing path gives ``exists`` false and zero counts, not an error.
    Row counts of Parquet come from file footers.
    """
    files = list_data_files(spark, path)
    file_count = files.count() if files is not None else 0
    if file_count == 0:
        return {"exists": False, "file_count": 0, "row_count": 0,
                "missing_columns": sorted(c.lower() for c in expected_cols), "extra_columns": [],
                "passed": False}
    data = spark.read.format(fmt).options(**read_options).load(path)
    actual = {c.lower() for c in data.columns}
    wanted = {c.lower() for c in expected_cols}
    missing, extra = sorted(wanted - actual), sorted(actual - wanted)
    return {"exists": True, "file_count": file_count, "row_count": data.count(),
            "missing_columns": missing, "extra_columns": extra, "passed": not missing}


def copy_dataset(spark: SparkSession, src: str, dst: str, fmt: str = "parquet", **read_options) -> int:
    """Copy a dataset to ``dst`` (same rows, same schema); returns the rows
    read back from the destination."""
    data = spark.read.format(fmt).options(**read_options).load(src)
    data.write.mode("errorifexists").format(fmt).save(dst)
    return spark.read.format(fmt).load(dst).count()
