"""Typed catalog tables: create, replace and insert by column name.

Tables are external: their files live at a location the caller chooses, so
nothing is written to a local warehouse folder. Spark does not enforce
primary, unique or check constraints on these tables; use
:mod:`tillroll.operators.constraints` before inserting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_create(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Drop ``name`` if it exists and create it empty, typed, stored as Parquet
    at ``location``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def table_replace(df: DataFrame, name: str, location: str) -> None:
    """Load a frame as table ``name`` at ``location``, replacing any old table."""
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").option("path", location).format("parquet").saveAsTable(name)


def insert_select(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, matching columns by name and casting
    each to the table's type (``insertInto`` itself matches by position)."""
    target = df.sparkSession.table(name).schema
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    aligned.write.insertInto(name)
