"""Store line change batches: upserts, reconciliation and load history.

Change batches (``store_changes``) carry whole lines and no operation flag:
a row whose ``row_id`` exists in the table is an update, any other an
insert. Batches apply in ``batch_no`` order whatever their arrival time, so
the last accepted batch of a row id wins. Exact resends are dropped; a row
with no row id, and every row of a row id that one batch sends with
different values, are rejected and quarantined.

Every merge writes the table as a new version and records it in the load
history (see :mod:`tillroll.sources.versions`); intermediate results are
written once and read back, which cuts lineage and keeps each step from
being computed twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.derive import apply_discount_correction
from tillroll.operators import changes, cleaning, profiling, sampling
from tillroll.operators.relational import join_anti, union_all
from tillroll.sources import versions
from tillroll.sources.schemas import STORE_LINE_COLUMNS, read_table
from tillroll.workspace import new_work_dir

KEY = "row_id"
BATCH = "batch_no"


@dataclass
class StoreMerge:
    """The tables of one upsert run. ``before`` is the target as read (whole-row
    copies removed); the others are read back from where they were written."""
    before: DataFrame      # target after removing whole-row copies
    judged: DataFrame      # change rows after resend removal, with ``reason``
    source: DataFrame      # one accepted row per changed key (the last batch's)
    after: DataFrame       # the merged table (the recorded version)
    table_root: str
    version: int


def judge_store_changes(changes_df: DataFrame) -> DataFrame:
    """Change rows (exact resends removed) with ``reason`` NULL or why rejected."""
    return changes.accept_changes(changes_df, KEY, BATCH, STORE_LINE_COLUMNS)


def run_store_merge(spark: SparkSession, root: str, work: str | None = None) -> StoreMerge:
    """Upsert all change batches into the store lines, writing every step.

    Layout under ``work``: ``store_lines/`` (the merged table as a recorded
    version, with its load history), ``changes_judged/`` (every change row
    with its verdict), ``quarantine/`` (rejected rows with a reason) and
    ``changes_latest/`` (merge source). The target itself is not copied: it
    is read from the source table, so a merge writes the table once.
    """
    work = work or new_work_dir(spark, "store_merge")
    table_root = f"{work}/store_lines"
    before = cleaning.drop_copies(read_table(spark, root, "store_lines"), KEY)

    judge_store_changes(read_table(spark, root, "store_changes")) \
        .write.mode("overwrite").parquet(f"{work}/changes_judged")
    judged = spark.read.parquet(f"{work}/changes_judged")
    judged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{work}/quarantine")
    accepted = judged.filter(F.col("reason").isNull())
    changes.latest_changes(accepted, KEY, BATCH, STORE_LINE_COLUMNS) \
        .write.mode("overwrite").parquet(f"{work}/changes_latest")
    source = spark.read.parquet(f"{work}/changes_latest")

    # One row per key by construction (latest_changes groups by it), so the
    # source needs no separate validation pass.
    merged = changes.merge_upsert(before, source, [KEY], validate=False)
    version = versions.snapshot_load(merged, table_root, "MERGE", {"predicate": f"target.{KEY} = source.{KEY}"},
                                     [KEY])
    after = versions.read_version(spark, table_root, version)
    return StoreMerge(before, judged, source, after, table_root, version)


def merge_changes_into(spark: SparkSession, table_root: str, changes_df: DataFrame,
                       work: str | None = None) -> int:
    """Upsert a change batch into the newest version of a versioned store
    line table and record the result as the next version; returns it.

    The same rules as :func:`apply_store_changes` apply; rejected rows go to
    ``<work>/quarantine``. Applying the same batch again changes nothing,
    and applying batches one after another in batch order gives the same
    table as applying them together.
    """
    work = work or new_work_dir(spark, "store_merge_into")
    target = versions.read_version(spark, table_root).select(*STORE_LINE_COLUMNS)
    judge_store_changes(changes_df).write.mode("overwrite").parquet(f"{work}/changes_judged")
    judged = spark.read.parquet(f"{work}/changes_judged")
    judged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{work}/quarantine")
    source = changes.latest_changes(judged.filter(F.col("reason").isNull()), KEY, BATCH, STORE_LINE_COLUMNS)
    merged = changes.merge_upsert(target, source, [KEY], validate=False)
    return versions.snapshot_load(merged, table_root, "MERGE", {"work": work}, [KEY])


def apply_store_changes(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The store lines after upserting every accepted change, batch by batch."""
    return run_store_merge(spark, root, work).after.select(*STORE_LINE_COLUMNS)


_TARGET = "(SELECT DISTINCT * FROM store_lines)"
_CHANGES = "(SELECT DISTINCT * FROM store_changes)"
_LINE_COLS = ", ".join(STORE_LINE_COLUMNS)
JUDGED_CHANGES_SQL = f"""
(SELECT c.*,
        CASE WHEN row_id IS NULL THEN 'null_key'
             WHEN count(DISTINCT ({_LINE_COLS})) OVER (PARTITION BY batch_no, row_id) > 1
               THEN 'conflicting_rows' END AS reason
 FROM {_CHANGES} c)
"""
_SOURCE = f"""
(SELECT {_LINE_COLS} FROM (
   SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY batch_no DESC) AS rn
   FROM {JUDGED_CHANGES_SQL} WHERE reason IS NULL)
 WHERE rn = 1)
"""
_AFTER = f"""
(SELECT * FROM {_TARGET} t WHERE NOT EXISTS (SELECT 1 FROM {_SOURCE} s WHERE s.row_id = t.row_id)
 UNION ALL SELECT * FROM {_SOURCE})
"""

APPLY_STORE_CHANGES_SQL = f"SELECT * FROM {_AFTER}"


def merge_reconcile(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Counts and profit that reconcile the upsert (see
    :func:`tillroll.operators.changes.merge_reconcile`)."""
    m = run_store_merge(spark, root, work)
    return changes.merge_reconcile(m.before, m.judged, m.source, m.after, KEY, "profit")


_UPDATED = f"(SELECT DISTINCT row_id FROM {_SOURCE} WHERE row_id IN (SELECT row_id FROM {_TARGET}))"
_PROFIT_BEFORE = (f"(SELECT coalesce(sum(CAST(profit AS DECIMAL(18,6))), 0) FROM {_TARGET} "
                  f"WHERE row_id IN {_UPDATED})")
_PROFIT_AFTER = (f"(SELECT coalesce(sum(CAST(profit AS DECIMAL(18,6))), 0) FROM {_AFTER} "
                 f"WHERE row_id IN {_UPDATED})")

MERGE_RECONCILE_SQL = f"""
SELECT (SELECT count(*) FROM {_TARGET})::BIGINT AS rows_before,
       (SELECT count(*) FROM {_UPDATED})::BIGINT AS updated_keys,
       (SELECT count(DISTINCT row_id) FROM {_SOURCE} WHERE row_id NOT IN (SELECT row_id FROM {_TARGET}))::BIGINT
         AS inserted_keys,
       (SELECT count(*) FROM {JUDGED_CHANGES_SQL} WHERE reason IS NOT NULL)::BIGINT AS rejected_rows,
       (SELECT count(*) FROM {_AFTER})::BIGINT AS rows_after,
       ((SELECT count(*) FROM {_TARGET})
        + (SELECT count(DISTINCT row_id) FROM {_SOURCE} WHERE row_id NOT IN (SELECT row_id FROM {_TARGET}))
        - ((SELECT count(*) FROM {_TARGET} WHERE row_id IN {_UPDATED}) - (SELECT count(*) FROM {_UPDATED})))::BIGINT
         AS expected_rows,
       ((SELECT count(*) FROM {_AFTER}) - (SELECT count(DISTINCT row_id) FROM {_AFTER}))::BIGINT AS duplicate_keys,
       {_PROFIT_BEFORE}::DOUBLE AS profit_before,
       {_PROFIT_AFTER}::DOUBLE AS profit_after,
       ({_PROFIT_AFTER} - {_PROFIT_BEFORE})::DOUBLE AS net_change
"""


def merge_measure_delta(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Profit on the updated lines before and after the upsert, and the change."""
    m = run_store_merge(spark, root, work)
    return changes.merge_measure_delta(m.before, m.source, m.after, [KEY], "profit")


MERGE_MEASURE_DELTA_SQL = f"""
SELECT {_PROFIT_BEFORE}::DOUBLE AS profit_before, {_PROFIT_AFTER}::DOUBLE AS profit_after,
       ({_PROFIT_AFTER} - {_PROFIT_BEFORE})::DOUBLE AS net_change
"""


def merge_row_trace(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The smallest updated line before, as it arrived and after the upsert."""
    m = run_store_merge(spark, root, work)
    incoming = m.judged.filter(F.col("reason").isNull())
    return changes.merge_row_trace(m.before, incoming, m.after, m.source, KEY,
                                   ["row_id", "order_ref", "discount", "profit"])


MERGE_ROW_TRACE_SQL = f"""
WITH k AS (SELECT min(row_id) AS id FROM {_UPDATED})
SELECT 'before' AS stage, row_id, order_ref, discount, profit FROM {_TARGET} WHERE row_id = (SELECT id FROM k)
UNION ALL
SELECT 'incoming', row_id, order_ref, discount, profit FROM {JUDGED_CHANGES_SQL}
  WHERE reason IS NULL AND row_id = (SELECT id FROM k)
UNION ALL
SELECT 'after', row_id, order_ref, discount, profit FROM {_AFTER} WHERE row_id = (SELECT id FROM k)
"""


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change row with a row id, labelled 'update' or 'insert'."""
    labelled = changes.classify_changes(read_table(spark, root, "store_lines"),
                                        read_table(spark, root, "store_changes"), [KEY])
    return labelled.select(KEY, BATCH, "change")


CLASSIFY_CHANGES_SQL = """
SELECT row_id, batch_no,
       CASE WHEN EXISTS (SELECT 1 FROM store_lines l WHERE l.row_id = c.row_id) THEN 'update' ELSE 'insert' END
         AS change
FROM store_changes c WHERE row_id IS NOT NULL
"""


def union_change_batches(spark: SparkSession, root: str) -> DataFrame:
    """Change rows and extract lines stacked by column name, every row kept;
    lines get NULL ``batch_no`` and ``received_at``."""
    return union_all(read_table(spark, root, "store_changes"), read_table(spark, root, "store_lines"))


UNION_CHANGE_BATCHES_SQL = f"""
SELECT * FROM store_changes
UNION ALL
SELECT {_LINE_COLS}, CAST(NULL AS INTEGER) AS batch_no, CAST(NULL AS TIMESTAMP) AS received_at FROM store_lines
"""


def snapshot_load(spark: SparkSession, root: str, work: str | None = None,
                  operation: str = "WRITE") -> DataFrame:
    """Write the store lines as a new table version, record it, and return
    the current version as read back."""
    table_root = f"{work or new_work_dir(spark, 'snapshot')}/store_lines"
    version = versions.snapshot_load(read_table(spark, root, "store_lines"), table_root, operation)
    return versions.read_version(spark, table_root, version).select(*STORE_LINE_COLUMNS)


SNAPSHOT_LOAD_SQL = "SELECT * FROM store_lines"


# ----------------------------------------------------------------- incremental load

HOLDOUT_SEED = 42
CORRECTION_SEED = 43


def clean_lines(df: DataFrame) -> DataFrame:
    """Drop lines with any NULL, then whole-row copies, then every line of a
    row id that is still repeated (its lines disagree)."""
    return cleaning.distinct_versions(cleaning.drop_null_rows(df), KEY, out="_n").filter(F.col("_n") == 1).drop("_n")


def run_incremental_load(spark: SparkSession, root: str, work: str | None = None,
                         holdout_frac: float = 0.15, correction_frac: float = 0.05,
                         new_rows: int = 300) -> tuple[DataFrame, str]:
    """Simulate an incremental load of the store lines.

    1. Hold out ``holdout_frac`` of the lines (exact count, seeded); load the
       rest as version 0.
    2. Audit NULLs and copies, clean (:func:`clean_lines`) and reload as
       version 1.
    3. Build a batch: ``correction_frac`` of the cleaned lines with their
       discount corrected, plus the first ``new_rows`` held-out lines in
       sample order whose row id was not loaded.
    4. Upsert the batch as version 2 and reconcile.

    Returns the one-row summary and the versioned table's folder.
    """
    work = work or new_work_dir(spark, "incremental_load")
    table_root = f"{work}/store_lines"
    lines = read_table(spark, root, "store_lines")

    # The labels depend only on row contents and the seed, so the same split
    # feeds both writes: the held-out rows (with their sample keys) and the
    # loaded rows as version 0. Each row is written once.
    labelled = sampling.label_sample(lines, holdout_frac, HOLDOUT_SEED)
    labelled.filter(F.col("_chosen")).write.mode("overwrite").parquet(f"{work}/holdout")
    holdout = spark.read.parquet(f"{work}/holdout")
    versions.snapshot_load(labelled.filter(~F.col("_chosen")).select(*STORE_LINE_COLUMNS), table_root, "WRITE",
                           {"holdout_frac": holdout_frac, "seed": HOLDOUT_SEED})
    loaded = versions.read_version(spark, table_root, 0)

    profiling.null_counts(loaded).withColumn("check", F.lit("null_count")) \
        .write.mode("overwrite").parquet(f"{work}/audit_nulls")
    profiling.duplicate_row_count(loaded).write.mode("overwrite").parquet(f"{work}/audit_copies")

    versions.snapshot_load(clean_lines(loaded), table_root, "WRITE", {"cleaned": True})
    cleaned = versions.read_version(spark, table_root, 1)

    corrected = apply_discount_correction(sampling.sample_exact(cleaned, correction_frac, CORRECTION_SEED))
    corrected = corrected.filter(F.col(KEY).isNotNull())  # a merge needs keys
    fresh = join_anti(holdout.filter(F.col(KEY).isNotNull()), loaded.select(KEY), KEY)
    first_per_key = cleaning.first_by(fresh, [KEY], ["_h1", "_h2"], ["_h1", "_h2"] + STORE_LINE_COLUMNS[1:])
    inserts = first_per_key.orderBy("_h1", "_h2").limit(new_rows).select(*STORE_LINE_COLUMNS)
    batch = corrected.unionByName(inserts)
    batch.write.mode("overwrite").parquet(f"{work}/batch")
    batch = spark.read.parquet(f"{work}/batch")

    versions.snapshot_load(changes.merge_upsert(cleaned, batch, [KEY]), table_root, "MERGE",
                           {"predicate": f"target.{KEY} = source.{KEY}"})
    final = versions.read_version(spark, table_root, 2)

    def count(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    # Row counts of the three versions, as recorded in the load history.
    recorded = versions.load_history(spark, table_root).select(
        F.max(F.when(F.col("version") == 0, F.col("row_count"))).alias("loaded_rows"),
        F.max(F.when(F.col("version") == 1, F.col("row_count"))).alias("cleaned_rows"),
        F.max(F.when(F.col("version") == 2, F.col("row_count"))).alias("final_rows"))
    rec = recorded.select(F.struct(*recorded.columns)).scalar()
    upd = changes.updated_keys(cleaned, batch, [KEY])
    delta = changes.merge_measure_delta(cleaned, batch, final, [KEY], "profit")
    d = delta.select(F.struct(*delta.columns)).scalar()
    repeats = final.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n")).agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)))
    summary = spark.range(1).select(
        count(holdout).alias("holdout_rows"), rec.getField("loaded_rows").alias("loaded_rows"),
        rec.getField("cleaned_rows").alias("cleaned_rows"), count(upd).alias("updates"),
        count(batch.join(cleaned.select(KEY), KEY, "left_anti")).alias("inserts"),
        rec.getField("final_rows").alias("final_rows"),
        repeats.scalar().cast("long").alias("duplicate_keys"),
        d.getField("profit_before").alias("profit_before"), d.getField("profit_after").alias("profit_after"))
    return summary, table_root


def incremental_load(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One-row summary of the simulated incremental load."""
    summary, _ = run_incremental_load(spark, root, work)
    return summary


def load_history(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the incremental load, then list its recorded table versions, newest first."""
    _, table_root = run_incremental_load(spark, root, work)
    return versions.load_history(spark, table_root).select("version", "operation", "row_count")
