"""Token totals by source, language and tokenizer version, kept up by changes.

The store is a folder of batches. A batch holds signed rows: plus one for a
document's new count and minus one for the count that it replaces or deletes.
Totals are the sums over all batches, so a new batch groups only the rows of its own
documents and never recounts the corpus.

A batch counts only once its row in ``commits`` is written, which is the last
step, and only one commit of each batch id counts. A batch that broke off, was
repeated or was written twice therefore changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokens import TokenizerFile, shared_tokenizer

KEYS = ["source", "lang", "tokenizer"]
COMMITS = "batch_id string, attempt string, committed_at timestamp"
LEDGER = "doc_id long, source string, lang string, tokenizer string, tokens long, sign int"
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens`` for every
    row of ``docs`` (columns doc_id, source, lang, text). A null text has none."""
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared_tokenizer(file.value)
        for batch in batches:
            for first, _, counts in pieces.encode(batch.column(3)):
                rows = batch.slice(first, len(counts))
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(counts)],
                                                 ["doc_id", "source", "lang", "tokens"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
                          F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, source string, lang string, tokens long").select(
        "doc_id", "source", "lang", F.lit(tokenizer.version).alias("tokenizer"), "tokens")


def _committed(spark: SparkSession, store: str) -> dict[str, str]:
    """The attempt that counts for each batch id (a batch is a load, not a document)."""
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{store}/commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    first = commits.groupBy("batch_id").agg(F.min(F.struct("committed_at", "attempt")).alias("c"))
    return {r["batch_id"]: r["attempt"] for r in first.select("batch_id", "c.attempt").collect()}


def _read(spark: SparkSession, store: str, attempts: dict[str, str], part: str, schema: str) -> DataFrame:
    paths = [f"{store}/batches/{attempt}/{part}" for attempt in attempts.values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def commit_batch(spark: SparkSession, store: str, batch_id: str, counts: DataFrame,
                 deleted: DataFrame | None = None) -> bool:
    """Apply a batch of new or revised ``counts`` (as from ``count_tokens``) and
    ``deleted`` documents (column doc_id); returns whether it was new.

    A document has one count for each tokenizer version. Where a batch names it
    more than once for a version, the largest row (by source, language, count)
    holds; a deletion in the same batch is applied before the new count.
    Rows whose doc_id is null are added each time and can't be revised. One
    writer at a time.
    """
    done = _committed(spark, store)
    if batch_id in done:
        return False
    attempt = uuid.uuid4().hex
    folder = f"{store}/batches/{attempt}"
    counts = counts.select("doc_id", *KEYS, "tokens")
    new = counts.filter("doc_id is not null").groupBy("doc_id", "tokenizer").agg(
        F.max(F.struct("source", "lang", "tokens")).alias("c")
    ).select("doc_id", "c.source", "c.lang", "tokenizer", "c.tokens")
    ledger = new.union(counts.filter("doc_id is null")).withColumn("sign", F.lit(1))
    if done:
        named = new.select("doc_id") if deleted is None else new.select("doc_id").union(deleted.select("doc_id"))
        own = _read(spark, store, done, "ledger", LEDGER).join(named.distinct(), "doc_id", "left_semi")
        current = own.groupBy("doc_id", *KEYS, "tokens").agg(F.sum("sign").alias("held")).filter("held > 0").drop("held")
        replaced = current.join(new.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi")
        if deleted is not None:
            gone = deleted.select(F.col("doc_id").cast("long"))
            replaced = replaced.union(current.join(gone, "doc_id", "left_semi").select(*replaced.columns)).distinct()
        ledger = ledger.unionByName(replaced.withColumn("sign", F.lit(-1)))
    ledger.write.parquet(f"{folder}/ledger")
    written = spark.read.schema(LEDGER).parquet(f"{folder}/ledger")
    written.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
                               ).write.parquet(f"{folder}/totals")
    spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"),
                          F.current_timestamp().alias("committed_at")).write.mode("append").parquet(f"{store}/commits")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` as of
    the committed batches; groups without documents are left out."""
    parts = _read(spark, store, _committed(spark, store), "totals", TOTALS)
    return parts.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
                                    ).filter("documents > 0")
