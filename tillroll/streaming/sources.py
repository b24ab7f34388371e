"""Stream readers for the retail tables."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import SCHEMAS, table_path


def read_table_stream(spark: SparkSession, root: str, name: str, source_dir: str | None = None,
                      files_per_trigger: int | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` stored at ``<root>/<name>.parquet`` (one file or
    a folder of files), or every Parquet file that lands in ``source_dir``. Files are picked up in
    arrival order; ``files_per_trigger`` or else ``bytes_per_trigger`` bounds each micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    elif bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    if source_dir is not None:
        return reader.parquet(source_dir)
    table = table_path(root, name)
    if _is_folder(spark, table):
        return reader.parquet(table)
    # A table stored as one file: stream its folder, taking only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it
    (or, where the JVM is out of reach, told by listing its files)."""
    try:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(jpath).isDirectory())
    except AttributeError:
        listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
        return not (len(listed) == 1 and listed[0]["path"].rstrip("/").endswith(path.rstrip("/").split("/")[-1]))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    shared folder) instead of executor memory, so large state fits."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """Start a streaming query with ``n`` shuffle (state) partitions.

    A stateful query fixes its partition count in the checkpoint when it
    first starts; the session's own setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)
