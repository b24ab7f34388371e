"""Incremental changes: validated inserts, updates, change classification,
upserts and their reconciliation.

Parquet tables cannot be updated in place, so each change is a function from
the old table to the new one; the caller writes the result as a new version
(see :mod:`tillroll.sources.versions`). Change batches carry no operation
flag: a row whose key exists is an update, any other row an insert.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum
from tillroll.operators.relational import key_except, key_intersect


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition is true, else NULL.

    A NULL condition counts as no failure.
    """
    out = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def insert_validated(target: DataFrame, candidates: DataFrame, reason: Column,
                     cols: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Append the candidates whose ``reason`` is NULL; a rejected row changes
    nothing. Returns (new table, candidates with ``accepted`` and ``reason``)."""
    judged = candidates.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    cols = cols or target.columns
    table = target.unionByName(judged.filter(F.col("accepted")).select(*cols))
    return table, judged


def update_by_delta(df: DataFrame, deltas: DataFrame, key: str, col: str, delta: str,
                    out_type: str = "long") -> DataFrame:
    """Relative update: ``col`` minus the summed ``delta`` of its key.

    Deltas are summed per key first (partial aggregation), so the join sees
    at most one delta row per key; keys without deltas keep their value and
    deltas for unknown keys change nothing.
    """
    summed = deltas.groupBy(key).agg(F.sum(delta).alias("_delta"))
    joined = df.join(summed, key, "left")
    return joined.withColumn(col, (F.col(col).cast(out_type) - F.coalesce(F.col("_delta"), F.lit(0)).cast(out_type))) \
        .select(*df.columns)


def update_where(df: DataFrame, pred: Column, assignments: dict) -> DataFrame:
    """Absolute update: set columns to values on the rows where ``pred`` holds."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.when(F.coalesce(pred, F.lit(False)), F.lit(v).cast(types[c])).otherwise(F.col(c))
                           for c, v in assignments.items()})


def classify_changes(target: DataFrame, source: DataFrame, keys: list[str], out: str = "change") -> DataFrame:
    """Each source row with a non-null key, labelled 'update' when its key is
    in the target and 'insert' otherwise. Repeats are kept."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    known = target.select(*keys).distinct().withColumn("_known", F.lit(True))
    return (source.filter(present).join(known, keys, "left")
            .withColumn(out, F.when(F.col("_known"), F.lit("update")).otherwise(F.lit("insert")))
            .drop("_known"))


def accept_changes(changes: DataFrame, key: str, batch: str, line_cols: list[str]) -> DataFrame:
    """Judge the rows of change batches, after removing exact resends.

    Adds ``reason``: 'null_key' for a NULL key, 'conflicting_rows' for every
    row of a key that appears in one batch with different line values, NULL
    for an accepted row. Conflicts are found by comparing the smallest and
    largest line values per (batch, key), a two-phase aggregate joined back.
    """
    resends_removed = changes.dropDuplicates()
    packed = F.struct(*[F.col(c) for c in line_cols])
    groups = (resends_removed.filter(F.col(key).isNotNull()).groupBy(batch, key)
              .agg((F.min(packed) == F.max(packed)).alias("_consistent")))
    judged = resends_removed.join(groups, [batch, key], "left")
    return judged.withColumn(
        "reason", F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(~F.col("_consistent"), F.lit("conflicting_rows")).otherwise(F.lit(None).cast("string"))) \
        .drop("_consistent").select(*changes.columns, "reason")


def latest_changes(accepted: DataFrame, key: str, batch: str, line_cols: list[str]) -> DataFrame:
    """One row per key: the line values of its last batch (largest ``batch``).

    Accepted rows of one key in one batch agree on the line values, so the
    winner is well defined. This is a two-phase aggregate: a key changed in
    many batches is combined on each task before the shuffle.
    """
    others = [c for c in line_cols if c != key]
    last = F.max(F.struct(F.col(batch), *[F.col(c) for c in others])).alias("_last")
    return accepted.groupBy(key).agg(last).select(key, *[F.col(f"_last.{c}").alias(c) for c in others]) \
        .select(*line_cols)


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], validate: bool = True) -> DataFrame:
    """Upsert: target rows whose key is in ``source`` are replaced whole (NULLs
    in the source included), new keys inserted, other rows kept.

    ``source`` must hold at most one row per key and no NULL key (use
    :func:`latest_changes` to get there) and the target's columns and types;
    with ``validate`` a breach raises ``ValueError`` (one aggregate over the
    source). Target rows are read once, through an anti join on the key.
    """
    if validate:
        check_merge_source(target, source, keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def check_merge_source(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    """Raise ``ValueError`` if the source's schema differs from the target's or
    a source key is NULL or repeated; the anti-join upsert equals MERGE only
    when neither happens."""
    wanted = {f.name: f.dataType for f in target.schema.fields}
    got = {f.name: f.dataType for f in source.schema.fields}
    if any(got.get(name) != dtype for name, dtype in wanted.items()):
        raise ValueError(f"merge source schema {source.schema.simpleString()} does not match "
                         f"target {target.schema.simpleString()}")
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    bad = (source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .filter(null_key | (F.col("_n") > 1)).limit(1).collect())
    if bad:
        raise ValueError(f"merge source has a NULL or repeated key: {bad[0].asDict()}")


def updated_keys(before: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct source keys already present in the target."""
    return key_intersect(source, before, keys)


def merge_measure_delta(before: DataFrame, source: DataFrame, after: DataFrame, keys: list[str],
                        measure: str) -> DataFrame:
    """One row: ``measure`` summed over the updated keys before and after the
    merge, and the net change. NULLs count 0; empty sums are 0."""
    upd = updated_keys(before, source, keys)

    def total(df: DataFrame) -> Column:
        s = df.join(upd, keys, "left_semi").agg(F.coalesce(exact_sum(measure), F.lit(0)).alias("s"))
        return s.scalar()

    b, a = total(before), total(after)
    return before.sparkSession.range(1).select(
        b.cast("double").alias(f"{measure}_before"), a.cast("double").alias(f"{measure}_after"),
        (a - b).cast("double").alias("net_change"))


def merge_reconcile(before: DataFrame, judged: DataFrame, source: DataFrame, after: DataFrame,
                    key: str, measure: str) -> DataFrame:
    """One row reconciling an upsert.

    ``judged`` is the change batch with its ``reason`` column, ``source`` the
    one-row-per-key changes that were merged. Law: ``rows_after`` equals
    ``expected_rows`` = rows_before + inserted_keys - (target rows of
    updated keys - updated_keys).
    """
    spark = before.sparkSession
    upd = updated_keys(before, source, [key])
    ins = key_except(source, before, [key])

    def count(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar()

    rows_before = count(before)
    updated = count(upd)
    inserted = count(ins)
    rejected = count(judged.filter(F.col("reason").isNotNull()))
    rows_after = count(after)
    target_rows_of_updated = count(before.join(upd, key, "left_semi"))
    distinct_after = count(after.groupBy(key).agg(F.lit(1)))
    delta = merge_measure_delta(before, source, after, [key], measure)
    d = delta.select(F.struct(*delta.columns)).scalar()
    return spark.range(1).select(
        rows_before.alias("rows_before"), updated.alias("updated_keys"), inserted.alias("inserted_keys"),
        rejected.alias("rejected_rows"), rows_after.alias("rows_after"),
        (rows_before + inserted - (target_rows_of_updated - updated)).alias("expected_rows"),
        (rows_after - distinct_after).alias("duplicate_keys"),
        d.getField(f"{measure}_before").alias(f"{measure}_before"),
        d.getField(f"{measure}_after").alias(f"{measure}_after"),
        d.getField("net_change").alias("net_change"))


def merge_row_trace(before: DataFrame, incoming: DataFrame, after: DataFrame, source: DataFrame,
                    key: str, cols: list[str]) -> DataFrame:
    """The smallest updated key as it was ('before'), as it arrived
    ('incoming': one row per distinct accepted change, which the caller
    passes) and as it ended ('after')."""
    first = updated_keys(before, source, [key]).agg(F.min(key)).scalar()
    pick = F.col(key) == first
    parts = [before.filter(pick).select(F.lit("before").alias("stage"), *cols),
             incoming.filter(pick).select(F.lit("incoming").alias("stage"), *cols),
             after.filter(pick).select(F.lit("after").alias("stage"), *cols)]
    return reduce(lambda a, b: a.unionByName(b), parts)
