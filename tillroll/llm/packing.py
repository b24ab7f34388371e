"""Packs tokenized documents into training sequences of one length.

Documents are laid end to end and cut every ``length`` tokens, so only the
last sequence needs padding. Two passes make this a distributed job: the first
tokenizes and writes each document's ids with its place among its partition's
tokens; the partitions' totals, summed up, then give every document a place
among all tokens, and the second pass cuts at the multiples of the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tokens import TokenizerFile, shared_tokenizer
from tillroll.workspace import materialize, new_work_dir


def _tokenize(file, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = shared_tokenizer(file.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, ids, counts in tokenizer.encode(batch.column(1)):
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype("<u4")  # after each text's own ids
                counts = counts + 1
                ends = np.cumsum(counts)
                offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(counts)), pa.array(np.full(len(counts), part, dtype=np.int32)),
                    pa.array(start + ends - counts), pa.array(counts),
                    pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    ["id", "part", "start", "n", "ids"])
                start += int(ends[-1])
    return run


def pack_documents(docs: DataFrame, tokenizer: TokenizerFile, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents with their places in sequences of ``length`` tokens.

    Returns per piece ``id_col``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids`` (binary: unsigned little-endian 32-bit ids). Every
    document ends with ``end_id``; a null or empty text is that id alone. Each
    row is packed once, also rows that repeat or have a null id. Other columns
    are ignored, and no documents give no pieces.
    """
    spark = docs.sparkSession
    file = spark.sparkContext.broadcast(tokenizer)
    path = f"{new_work_dir(spark, 'packing-tokens')}/data"
    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _tokenize(file, end_id), "id long, part int, start long, n long, ids binary"
    ).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)

    # One row per partition of the first pass, hence the single window.
    totals = tokens.groupBy("part").agg(F.sum("n").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = materialize(totals.select("part", before.alias("before")), "packing-places")

    placed = tokens.join(places, "part").withColumn("at", F.col("before") + F.col("start"))
    pieces = placed.selectExpr("id", "n", f"""inline(transform(
        sequence(at div {length}, (at + n - 1) div {length}),
        s -> named_struct(
            'sequence_id', s,
            'start', greatest(s * {length} - at, 0L),
            'length', least((s + 1) * {length} - at, n) - greatest(s * {length} - at, 0L),
            'offset', greatest(at - s * {length}, 0L),
            'ids', substring(ids, cast(4 * greatest(s * {length} - at, 0L) + 1 as int),
                             cast(4 * (least((s + 1) * {length} - at, n) - greatest(s * {length} - at, 0L)) as int)))))""")
    return pieces.select(F.col("id").alias(id_col), "start", "length", F.col("n").alias("doc_tokens"),
                         "sequence_id", "offset", "ids")
