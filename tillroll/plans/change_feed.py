"""What the change feed delivered, and what it did to the store lines.

Before change batches are applied, ``compare_deliveries`` sets the rows that
arrived against the sender's delivery notes. Afterwards, the line history keeps
every state that a line has had, with the batches between which it was valid,
and the value audit lists what the batches altered. All of them judge change
rows by the rules of :mod:`tillroll.plans.store_changes`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import changes
from tillroll.plans.store_changes import (
    APPLY_STORE_CHANGES_SQL, BATCH, JUDGED_CHANGES_SQL, KEY, judge_store_changes)
from tillroll.sources.schemas import STORE_LINE_COLUMNS, STORE_LINE_FIELDS, read_table
from tillroll.workspace import new_work_dir


def compare_deliveries(received: DataFrame, notes: DataFrame, *further: Column) -> DataFrame:
    """One row per batch that arrived or was announced, with ``further``
    aggregates of its rows if asked.

    ``expected_rows`` is what the batch's notes add up to (NULL without a note),
    ``received_rows`` what arrived, exact resends included, ``complete`` whether
    both agree and ``last_received_at`` when the last row came in.
    """
    arrived = received.groupBy(F.col(BATCH).alias("_arrived")).agg(
        F.count(F.lit(1)).alias("received_rows"), F.max("received_at").alias("last_received_at"), *further)
    announced = notes.groupBy(F.col(BATCH).alias("_announced")).agg(F.sum("row_count").alias("expected_rows"))
    both = arrived.join(announced, F.col("_arrived").eqNullSafe(F.col("_announced")), "full_outer")
    expected, count = F.col("expected_rows"), F.coalesce("received_rows", F.lit(0))
    return both.select(F.coalesce("_arrived", "_announced").alias(BATCH), expected, count.alias("received_rows"),
                       F.coalesce(expected == count, F.lit(False)).alias("complete"), "last_received_at",
                       *arrived.columns[3:])


def check_change_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The change batches against their delivery notes, batch by batch."""
    return compare_deliveries(read_table(spark, root, "store_changes"), read_table(spark, root, "change_notes"))


CHECK_CHANGE_DELIVERIES_SQL = """
SELECT batch_no, expected_rows, coalesce(received_rows, 0)::BIGINT AS received_rows,
       coalesce(expected_rows = coalesce(received_rows, 0), false) AS complete, last_received_at
FROM (SELECT batch_no, count(*) AS received_rows, max(received_at) AS last_received_at
      FROM store_changes GROUP BY batch_no)
FULL JOIN (SELECT batch_no, sum(row_count)::BIGINT AS expected_rows FROM change_notes GROUP BY batch_no)
USING (batch_no)
"""


def line_states(lines: DataFrame, judged: DataFrame) -> DataFrame:
    """Every state of every line with ``valid_from`` and ``valid_to``.

    The given ``lines`` are valid from batch 0. Each batch with accepted rows
    for a row id (``judged`` rows without a reason) starts a new state, even if
    it changes no value, and ends the ones before; ``valid_to`` is NULL for the
    current state. The batches of a row id are gathered by an aggregate, which
    combines rows before the shuffle, and joined back; there is no window that
    would hold a row id's lines in one task.
    """
    accepted = judged.filter("reason is null").select(*STORE_LINE_COLUMNS, F.col(BATCH).alias("valid_from")).distinct()
    first = lines.select(*STORE_LINE_COLUMNS).distinct().withColumn("valid_from", F.lit(0))
    batches = accepted.groupBy(F.col(KEY).alias("_key")).agg(F.collect_set("valid_from").alias("_batches"))
    states = first.unionByName(accepted).join(batches, F.col(KEY) == F.col("_key"), "left")
    later = F.filter("_batches", lambda batch: batch > F.col("valid_from"))
    return states.select(*STORE_LINE_COLUMNS, "valid_from", F.array_min(later).alias("valid_to"))


def lines_as_of(history: DataFrame, batch: int) -> DataFrame:
    """The table as it stood after ``batch`` (0: before the first), from its history."""
    valid = (F.col("valid_from") <= batch) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch))
    return history.filter(valid).select(*STORE_LINE_COLUMNS)


def store_line_history(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Write the history of the store lines across all change batches and return it."""
    work = work or new_work_dir(spark, "store_line_history")
    states = line_states(read_table(spark, root, "store_lines"),
                         judge_store_changes(read_table(spark, root, "store_changes")))
    states.write.mode("overwrite").parquet(f"{work}/store_line_history")
    return spark.read.parquet(f"{work}/store_line_history")


_LINE_COLS = ", ".join(STORE_LINE_COLUMNS)

STORE_LINE_HISTORY_SQL = f"""
WITH accepted AS (SELECT DISTINCT {_LINE_COLS}, batch_no AS valid_from FROM {JUDGED_CHANGES_SQL} WHERE reason IS NULL),
states AS (SELECT DISTINCT {_LINE_COLS}, 0 AS valid_from FROM store_lines UNION ALL SELECT * FROM accepted)
SELECT s.*, (SELECT min(a.valid_from) FROM accepted a WHERE a.row_id = s.row_id AND a.valid_from > s.valid_from) AS valid_to
FROM states s
"""

_AUDITED = [f for f in STORE_LINE_FIELDS if f.name != KEY]


def changed_values(before: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per row id, column and distinct value in ``before`` that differs
    from the row id's value in ``latest`` (one row for each changed row id).

    Texts are in ``old_text`` and ``new_text``, numbers in ``old_number`` and
    ``new_number``. NULL counts as a value. Only changed lines are compared,
    and only the columns that differ become rows.
    """
    old = before.select(F.col(KEY), F.struct(*[f.name for f in _AUDITED]).alias("o"))
    new = latest.select(F.col(KEY), F.struct(*[f.name for f in _AUDITED]).alias("n"))

    def entry(field) -> Column:
        text = field.dataType.simpleString() == "string"
        o, n = F.col(f"o.{field.name}"), F.col(f"n.{field.name}")
        nothing = F.lit(None).cast("string" if not text else "double")
        values = [o, n, nothing, nothing] if text else [nothing, nothing, o.cast("double"), n.cast("double")]
        names = ["old_text", "new_text", "old_number", "new_number"]
        return F.when(~o.eqNullSafe(n), F.struct(F.lit(field.name).alias("column_name"),
                                                 *[v.alias(name) for v, name in zip(values, names, strict=True)]))

    differing = F.array_compact(F.array(*[entry(f) for f in _AUDITED]))
    return old.join(new, KEY).select(KEY, F.inline(differing)).distinct()


def audit_changed_values(spark: SparkSession, root: str) -> DataFrame:
    """Every value that the change batches altered in existing store lines."""
    judged = judge_store_changes(read_table(spark, root, "store_changes"))
    latest = changes.latest_changes(judged.filter("reason is null"), KEY, BATCH, STORE_LINE_COLUMNS)
    return changed_values(read_table(spark, root, "store_lines"), latest)


def _audit_changed_values_sql() -> str:
    def compared(field) -> str:
        c = field.name
        text = field.dataType.simpleString() == "string"
        values = (f"b.{c}, a.{c}, NULL::DOUBLE, NULL::DOUBLE" if text
                  else f"NULL::VARCHAR, NULL::VARCHAR, b.{c}::DOUBLE, a.{c}::DOUBLE")
        return (f"SELECT DISTINCT b.row_id, '{c}', {values} FROM store_lines b JOIN latest a USING (row_id) "
                f"WHERE b.{c} IS DISTINCT FROM a.{c}")

    parts = "\nUNION ALL ".join(compared(f) for f in _AUDITED)
    return f"""
WITH merged AS ({APPLY_STORE_CHANGES_SQL}),
latest AS (SELECT * FROM merged WHERE row_id IN (SELECT row_id FROM {JUDGED_CHANGES_SQL} WHERE reason IS NULL)),
changed(row_id, column_name, old_text, new_text, old_number, new_number) AS ({parts})
SELECT * FROM changed
"""


AUDIT_CHANGED_VALUES_SQL = _audit_changed_values_sql()
