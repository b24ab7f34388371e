"""Tables that a job needs only for a while."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillroll.workspace import new_work_dir


@contextmanager
def temporary_table(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` written to a fresh folder under the shared root and read back; the
    folder goes when the block ends. Write whatever is derived from it inside."""
    spark = df.sparkSession
    folder = new_work_dir(spark, job)
    df.write.parquet(f"{folder}/data")
    yield spark.read.parquet(f"{folder}/data")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
