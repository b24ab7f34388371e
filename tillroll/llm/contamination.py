"""Finds benchmark items inside documents, whole or nearly so.

An item is a short set of word shingles and a document may be thousands of
times longer, so their similarity as sets says nothing; what counts is how much
of the item the document contains. Items are partitioned by size. For each size
class present, documents are covered by overlapping windows twice as long as
the class's largest item, so an item always meets a window of about its own
size, for which MinHash works: an item and a window that share one of
``HASHES`` minima become candidates. Windows of larger classes take their
minima from those of smaller ones, so that a text is hashed once.

Each candidate is then checked on the whole texts: the share of the item's
distinct shingles that the document contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.keyfilter import key_bitmap, may_match
from tillroll.llm.words import LETTERS_AND_DIGITS, WordReader, Words, mix
from tillroll.workspace import materialize

# Minima per window. A window holding three quarters of an item shares at
# least a sixth of all distinct shingles with it, so that 32 minima miss a
# candidate less than once in 300 times and a whole item once in 30,000.
HASHES = 32

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))
_FACTORS = mix(np.arange(1001, 1001 + HASHES, dtype=np.uint64)) | np.uint64(1)


def _key(minima: np.ndarray, j: int, length: int, size_class: int) -> np.ndarray:
    """One hash of a minimum with its hash function, run length and size class."""
    tag = ((j * 8 + length) * 64 + size_class + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
    return mix(minima + np.uint64(tag))


def _item_keys(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(LETTERS_AND_DIGITS)
        for batch in batches:
            for words in reader.read(batch.column(1)):
                h, text = words.shingles(k)
                if not len(h):
                    continue
                present, first, positions = np.unique(text, return_index=True, return_counts=True)
                size_class = np.ceil(np.log2(positions)).astype(np.int64)
                length = np.minimum(words.counts[present], k)
                ids = batch.column(0).slice(words.first, len(words.counts)).take(pa.array(present))
                for j in range(HASHES):
                    minima = np.minimum.reduceat((h ^ _SEEDS[j]) * _FACTORS[j], first)
                    keys = np.array([_key(m, j, int(n), int(c)) for m, n, c in zip(
                        minima[:, None], length, size_class, strict=True)]).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(keys.view(np.int64)), pa.array(length), pa.array(size_class)],
                        ["item_id", "key", "length", "size_class"])
    return run


def _window_keys(words: Words, length: int, classes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts and keys of all windows, for runs of ``length`` words."""
    h, text, at = words.runs(length)
    if not len(h):
        return
    # Blocks of the smallest class; a window is a block and the one after it.
    block = at >> classes[0]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (block[1:] != block[:-1])]))
    for j in range(HASHES):
        minima, owner, number = np.minimum.reduceat((h ^ _SEEDS[j]) * _FACTORS[j], first), text[first], block[first]
        for size_class in range(classes[0], classes[-1] + 1):
            if size_class > classes[0]:
                number = number >> 1
                start = np.flatnonzero(np.concatenate(
                    [[True], (owner[1:] != owner[:-1]) | (number[1:] != number[:-1])]))
                minima, owner, number = np.minimum.reduceat(minima, start), owner[start], number[start]
            if size_class in classes:
                windows = minima.copy()
                joined = np.flatnonzero(owner[1:] == owner[:-1])
                windows[joined] = np.minimum(minima[joined], minima[joined + 1])
                yield owner, _key(windows, j, length, size_class)


def _candidates(sizes: list[tuple[int, list[int]]], bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(LETTERS_AND_DIGITS)
        for batch in batches:
            for words in reader.read(batch.column(1)):
                found = [(owner[kept], keys[kept]) for length, classes in sizes
                         for owner, keys in _window_keys(words, length, classes)
                         for kept in [may_match(bitmap.value, keys)]]
                if found:
                    owner, keys = (np.concatenate(x) for x in zip(*found, strict=True))
                    ids = batch.column(0).slice(words.first, len(words.counts)).take(pa.array(owner))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(keys.view(np.int64))], ["id", "key"])
    return run


def _contained(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(LETTERS_AND_DIGITS)
        for batch in batches:
            shared, sizes = [], []
            for document, item in zip(batch.column(1), batch.column(3), strict=True):
                (own,) = reader.read(pa.array([item.as_py()]))
                (other,) = reader.read(pa.array([document.as_py()], pa.large_string()))
                wanted = np.unique(own.shingles(k)[0])
                runs = other.runs(int(min(k, own.counts[0])))[0]
                shared.append(int(np.isin(wanted, runs).sum()))
                sizes.append(len(wanted))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(shared, pa.int64()), pa.array(sizes, pa.int64())],
                ["id", "item_id", "shared", "n_shingles"])
    return run


def find_contamination(docs: DataFrame, items: DataFrame, shingle: int = 5, containment: float = 0.75,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that contain an item of ``items`` (columns item_id, text).

    One row per document and item: ``id_col``, ``item_id``, ``shared`` (the
    item's distinct shingles that the document contains), ``n_shingles`` (all
    of the item's) and ``containment``, their ratio, at least as large as asked.

    Words are runs of letters and digits, A-Z lower-cased. An item of fewer
    than ``shingle`` words has its whole sequence as its only shingle. Items and
    documents without words or with a null id match nothing. Rows that repeat
    count once; where an id names several texts, the best one counts. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    items = items.select(F.col("item_id").cast("long"), F.col("text").alias("item")).filter("item_id is not null")
    keys = materialize(items.mapInArrow(_item_keys(shingle), "item_id long, key long, length long, size_class long"),
                       "contamination-items")
    # A handful of rows: run lengths up to the shingle's, and powers of two.
    present = keys.groupBy("length").agg(F.sort_array(F.collect_set("size_class")).alias("classes")).collect()
    sizes = [(r["length"], list(r["classes"])) for r in present]
    bitmap = spark.sparkContext.broadcast(key_bitmap(keys, "key"))
    windows = texts.mapInArrow(_candidates(sizes, bitmap), "id long, key long")
    candidates = materialize(windows.join(keys.select("key", "item_id"), "key").select("id", "item_id").distinct(),
                             "contamination-candidates")
    both = candidates.join(texts, "id").join(items, "item_id").select("id", "text", "item_id", "item")
    checked = both.mapInArrow(_contained(shingle), "id long, item_id long, shared long, n_shingles long")
    best = checked.groupBy("id", "item_id").agg(F.max("shared").alias("shared"), F.max("n_shingles").alias("n_shingles"))
    share = F.col("shared") / F.col("n_shingles")
    return best.select(F.col("id").alias(id_col), "item_id", "shared", "n_shingles", share.alias("containment")
                       ).filter(F.col("containment") >= containment)
