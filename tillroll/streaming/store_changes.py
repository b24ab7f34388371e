"""Apply store line change batches as they arrive on a stream.

Rows of one batch may arrive late, out of order and across restarts. So the
stream only lands its rows, in ``landed/epoch=<n>/_bucket=<b>`` (overwritten if
an epoch is replayed), and once the available input is used up, one merge:

1. counts what has landed of each batch and compares it with the sender's
   delivery notes. A batch is applied when all announced rows are in; the others
   wait. When the input has ended, they are settled with the rows they have and
   reported as disagreeing with their notes;
2. takes the row ids of the rows that now count for the first time and recomputes
   just those keys from every row that counts, with the same rules as the batch
   upsert (exact resends dropped, conflicting or key-less rows rejected, last
   accepted batch wins, the original line kept when no change is accepted);
3. writes the rejected rows and the state of the deliveries for the next table
   version, then the table as that version, and records it in the load history
   with the batches that it applied first.

The record in the history is written last and decides what counts. A run
stopped at any point before it leaves nothing that readers see, and the next
run does the same merge again, over what had been written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import changes, cleaning
from tillroll.plans.change_feed import compare_deliveries
from tillroll.plans.store_changes import BATCH, KEY, judge_store_changes
from tillroll.sources import versions
from tillroll.sources.schemas import SCHEMAS, STORE_LINE_COLUMNS, read_table
from tillroll.streaming.sources import read_table_stream
from tillroll.workspace import materialize, new_work_dir


# Landed rows are stored in this many row-id buckets, so a merge reads only the
# buckets of the keys it touches (dynamic partition pruning on the bucket column).
KEY_BUCKETS = 64
# Bytes of files that land together, so that many small ones don't make as many micro-batches.
LANDED_AT_ONCE = 1 << 30


def _bucket() -> Column:
    return F.pmod(F.xxhash64(F.col(KEY)), F.lit(KEY_BUCKETS)).cast("int").alias("_bucket")


def _with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("_bucket", T.IntegerType())])


def _landed(spark: SparkSession, work: str) -> DataFrame | None:
    """Every change row landed so far, or None before the first."""
    schema = _with_bucket(SCHEMAS["store_changes"]).add("epoch", T.IntegerType())
    try:
        landed = spark.read.schema(schema).parquet(f"{work}/landed")
        landed.schema  # resolves the path now
        return landed
    except AnalysisException:
        return None


def _of_newest_version(spark: SparkSession, work: str, name: str) -> DataFrame | None:
    """What the last merge wrote as ``name``, or None before the first merge."""
    version = versions.latest_version(spark, f"{work}/store_lines")
    return spark.read.parquet(versions.version_path(f"{work}/{name}", version)) if version else None


def rejected_changes(spark: SparkSession, work: str) -> DataFrame | None:
    """Rejected change rows with their reasons, as of the newest table version;
    None while no changes have been merged."""
    return _of_newest_version(spark, work, "quarantine")


def applied_batches(spark: SparkSession, work: str) -> DataFrame | None:
    """The batches in the newest table version with their announced and received
    rows; ``complete`` is false where these disagree. ``epoch`` is the last one
    whose rows count. None while no changes have been merged."""
    return _of_newest_version(spark, work, "deliveries")


def _landed_in(landed: DataFrame, deliveries: DataFrame, counts: str) -> DataFrame:
    """Landed rows of the ``deliveries`` whose epoch fulfils ``counts``."""
    wanted = deliveries.select(F.col(BATCH).alias("_batch"), F.col("epoch").alias("_until"), F.col("settled").alias("_from"))
    return landed.join(wanted, F.col(BATCH).eqNullSafe(F.col("_batch")) & F.expr(counts), "left_semi")


def merge_landed_changes(spark: SparkSession, work: str, notes: DataFrame, ended: bool = True) -> None:
    """Merge the batches that are complete by their ``notes`` or, if the input has
    ``ended``, all that has landed. Does nothing when no batch has become ready."""
    table_root = f"{work}/store_lines"
    landed = _landed(spark, work)
    if landed is None:
        return
    # Reads only three narrow columns of what has landed; the merge writes the whole table.
    arrived = compare_deliveries(landed, notes, F.max("epoch").alias("last_epoch")).filter("last_epoch is not null")
    before = applied_batches(spark, work)
    if before is None:
        arrived = arrived.withColumn("settled", F.lit(None).cast("int"))
    else:
        before = before.select(F.col(BATCH).alias("_batch"), F.col("epoch").alias("settled"))
        arrived = arrived.join(before, F.col(BATCH).eqNullSafe(F.col("_batch")), "left").drop("_batch")
    ready = (F.col("settled").isNull() | (F.col("last_epoch") > F.col("settled"))) & (F.col("complete") | F.lit(ended))
    version = versions.latest_version(spark, table_root) + 1
    path = versions.version_path(f"{work}/deliveries", version)
    arrived.withColumn("epoch", F.when(ready, F.col("last_epoch")).otherwise(F.col("settled"))).drop("last_epoch").filter(
        "epoch is not null").write.mode("overwrite").parquet(path)
    deliveries = spark.read.parquet(path)
    changed = deliveries.filter("settled is null or epoch > settled")
    if changed.isEmpty():
        return
    # One entry per delivered batch, never one per row.
    batches = sorted(row[0] for row in changed.filter(f"settled is null and {BATCH} is not null").select(BATCH).collect())

    change_cols = [f.name for f in SCHEMAS["store_changes"].fields]
    new = _landed_in(landed, changed, "epoch <= _until and (_from is null or epoch > _from)")
    keys = new.filter(F.col(KEY).isNotNull()).select(KEY, "_bucket").distinct()
    touched = _landed_in(landed.join(keys, ["_bucket", KEY], "left_semi"), deliveries, "epoch <= _until")
    judged = materialize(judge_store_changes(touched.select(*change_cols)), "judged-changes")
    keyless = judge_store_changes(new.filter(F.col(KEY).isNull()).select(*change_cols))
    rejected = judged.filter(F.col("reason").isNotNull()).unionByName(keyless)
    earlier = rejected_changes(spark, work)
    if earlier is not None:
        rejected = earlier.join(keys, KEY, "left_anti").unionByName(rejected).distinct()
    rejected.write.mode("overwrite").parquet(versions.version_path(f"{work}/quarantine", version))

    base = versions.read_version(spark, table_root, 0).select(*STORE_LINE_COLUMNS)
    latest = changes.latest_changes(judged.filter(F.col("reason").isNull()), KEY, BATCH, STORE_LINE_COLUMNS)
    kept_base = base.join(keys, KEY, "left_semi").join(latest.select(KEY), KEY, "left_anti")
    table = (versions.read_version(spark, table_root).join(keys, KEY, "left_anti")
             .unionByName(kept_base).unionByName(latest).select(*STORE_LINE_COLUMNS))
    versions.snapshot_load(table, table_root, "STREAM MERGE", {"batches": batches})


def stream_store_changes(spark: SparkSession, root: str, work: str | None = None,
                         source_dir: str | None = None, files_per_trigger: int | None = None,
                         ended: bool = True) -> DataFrame:
    """Run the change stream until the available files are consumed and
    return the current table. Call again with the same ``work`` folder to
    resume after a stop: consumed files are not read again. Files land by the
    gigabyte, or ``files_per_trigger`` at a time.

    With ``ended`` false more files are to come, and batches whose delivery notes
    announce further rows wait for them. Otherwise everything that has landed is
    applied; ``applied_batches`` shows which batches disagree with their notes.
    """
    work = work or new_work_dir(spark, "stream_store_changes")
    table_root = f"{work}/store_lines"
    if versions.latest_version(spark, table_root) is None:
        base = cleaning.drop_copies(read_table(spark, root, "store_lines"), KEY)
        versions.snapshot_load(base, table_root, "WRITE", {"source": "store_lines"})

    def land(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_bucket", _bucket()).hint("rebalance", "_bucket").write.mode("overwrite") \
            .partitionBy("_bucket").parquet(f"{work}/landed/epoch={epoch:09d}")

    stream = read_table_stream(spark, root, "store_changes", source_dir, files_per_trigger, LANDED_AT_ONCE)
    query = (stream.writeStream.foreachBatch(land)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    merge_landed_changes(spark, work, read_table(spark, root, "change_notes"), ended)
    return versions.read_version(spark, table_root).select(*STORE_LINE_COLUMNS)
