"""Where jobs write their tables.

Jobs that write (star schema tables, table versions, quarantines, exports,
stream checkpoints) put their output under the shared folder that the cluster
names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so runs
never overwrite each other and a job never writes over what it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that write tables"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/tillroll/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and read it
    back. Later steps that read it several times then reuse the written rows
    instead of recomputing their lineage, and a lost executor costs a
    re-read, not a recomputation."""
    spark = df.sparkSession
    path = f"{new_work_dir(spark, job)}/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
