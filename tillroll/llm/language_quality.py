"""Rates documents by how well a language model of trusted text predicts them.

The model is an interpolated modified Kneser-Ney model over pairs of words: how
likely is a word after the one before it? The most frequent words of trusted text
have symbols of their own. All others share one in pairs, and how likely each of
them is among these follows from its own count, whatever their number. A further
symbol stands for a word said twice in a row, which usual text hardly does.

Pairs are counted in all trusted text. One seen only once tells nothing about any
text but the one it's from, which it would favour, so it is left to the single words.

What frequent words and the most frequent pairs tell is known to every task. Other
words and pairs are looked up by joining their counts in shards: each task packs
those of its texts by shard, each shard answers with a sum for every text, and the
sums are added up. Texts themselves aren't moved, and no task holds more than a
shard of the counts.

A document's score is its mean surprise per word, the logarithm of the perplexity.
Each language has its own limits, found from the quartiles of its documents, so
languages with few trusted texts are judged by the same rule as others.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.id_sets import rows_in
from tillroll.llm.words import BETWEEN_SPACES, WordReader, Words
from tillroll.workspace import materialize

BITS = 16
SYMBOLS = 1 << BITS
# Symbols for the beginning of a text, for less frequent words and for a repeated word; frequent words come after them.
START, OTHER, AGAIN, FIRST_WORD = range(4)
FREQUENT_WORDS = SYMBOLS - FIRST_WORD
# The most frequent pairs, this many at most, are known to every task.
KNOWN_PAIRS = 1 << 19
# Counts that a shard of the model holds on average at most, and words counted at once.
SHARD_SIZE = 1 << 21
COUNTED_AT_ONCE = 1 << 20
# Less frequent words are looked up by their hash with this bit set, pairs by a smaller number.
WORD_KEY = 1 << 61


@dataclass
class Vocabulary:
    """Word hashes in order, and the symbol of each."""
    hashes: np.ndarray
    symbols: np.ndarray

    def pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word its text, the symbol before it and its own."""
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        symbol = np.full(len(text), OTHER, dtype=np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
            symbol = np.where(self.hashes[at] == words.hashes, self.symbols[at], OTHER)
        inside = text[1:] == text[:-1]
        symbol[1:][inside & (words.hashes[1:] == words.hashes[:-1])] = AGAIN
        before = np.full(len(text), START, dtype=np.int64)
        before[1:][inside] = symbol[:-1][inside]
        return text, before, symbol


def _counted(values: Callable[[Words], np.ndarray]):
    """How often each value occurs, for many texts at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, waiting, size = WordReader(BETWEEN_SPACES, slice_bytes=1 << 18), [], 0

        def counts() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["value", "n"])

        for batch in batches:
            for words in reader.read(batch.column(0)):
                waiting.append(values(words))
                size += len(waiting[-1])
                if size >= COUNTED_AT_ONCE:
                    yield counts()
                    waiting, size = [], 0
        if waiting:
            yield counts()
    return run


def _discounts(seen: list[int]) -> tuple[float, float, float]:
    """What modified Kneser-Ney takes off counts of one, two and more, from how
    many counts are one, two, three and four."""
    n = [max(1, x) for x in seen]
    y = n[0] / (n[0] + 2 * n[1])
    one, two, more = (min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.05), i - 0.05) for i in (1, 2, 3))
    return one, two, more


def _counts_of(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each count ``n`` in order, and how many rows have it."""
    found = counts.groupBy("n").agg(F.count("*").alias("rows")).orderBy("n").toArrow()
    return found["n"].to_numpy(), found["rows"].to_numpy()


def _held(n: Column, discounts: tuple[float, float, float]) -> Column:
    """What is left of a count after its discount."""
    one, two, more = discounts
    return F.when(n == 1, 1 - one).when(n == 2, 2 - two).otherwise(n - more)


@dataclass
class WordModel:
    """What every task knows of the model: ``base[0]`` is the surprise at falling
    back from each context to single words, ``base[1]`` that at each single word,
    and ``gains`` how much less surprising the most frequent ``pairs`` are."""
    vocabulary: Vocabulary
    base: np.ndarray
    pairs: np.ndarray
    gains: np.ndarray


def _other_words(words: DataFrame, frequent: np.ndarray) -> tuple[float, DataFrame, int]:
    """How surprising a word that trusted text lacks is among the less frequent
    ones, how much less each of these is (``key``, ``gain``), and their number."""
    listed = words.sparkSession.createDataFrame(pa.table({"value": frequent.view(np.int64)}))
    others = words.join(F.broadcast(listed), "value", "left_anti")
    n, rows = _counts_of(others)
    if not len(n):
        return 0.0, others.select(F.col("value").alias("key"), F.lit(0.0).alias("gain")), 0
    discounts = _discounts([int(rows[n == i].sum()) for i in range(1, 5)])
    said = int((n * rows).sum())
    unseen = float((np.array(discounts)[np.minimum(n, 3) - 1] * rows).sum()) / said / (int(rows.sum()) + 1)
    key = F.shiftrightunsigned("value", 3).bitwiseOR(F.lit(WORD_KEY))
    gain = F.log1p(_held(F.col("n"), discounts) / said / unseen)
    return -math.log(unseen), others.select(key.alias("key"), gain.alias("gain")), int(rows.sum())


def train(texts: DataFrame) -> tuple[WordModel, DataFrame, int]:
    """The model of all ``texts`` (one column): what every task knows, all other
    words and pairs as a table of ``key`` and ``gain``, how much less surprising
    they are, and the number of its rows."""
    spark = texts.sparkSession
    words = materialize(texts.mapInArrow(_counted(lambda words: words.hashes.view(np.int64)), "value long, n long")
                        .groupBy("value").agg(F.sum("n").alias("n")), "quality-words")
    frequent = words.orderBy(F.desc("n"), "value").limit(FREQUENT_WORDS).toArrow().column(0).to_numpy().view(np.uint64)
    unseen, other_words, n_others = _other_words(words, frequent)
    order = np.argsort(frequent)
    vocabulary = Vocabulary(frequent[order], order + FIRST_WORD)
    shared = spark.sparkContext.broadcast(vocabulary)

    def pairs(words: Words) -> np.ndarray:
        _, before, symbol = shared.value.pairs(words)
        return (before << BITS) | symbol

    counts = materialize(texts.mapInArrow(_counted(pairs), "value long, n long")
                         .groupBy(F.col("value").alias("key")).agg(F.sum("n").alias("n")), "quality-pairs")
    counts = counts.withColumns({"context": F.shiftright("key", BITS), "word": F.col("key").bitwiseAND(SYMBOLS - 1)})
    n, rows = _counts_of(counts)
    discounts = _discounts([int(rows[n == i].sum()) for i in range(1, 5)])
    # A pair seen once is no part of the model, and its share goes to single words.
    counts = counts.withColumn("held", F.when(F.col("n") == 1, 0.0).otherwise(_held(F.col("n"), discounts)))

    # One row for each symbol at most.
    contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), (1 - F.sum("held") / F.sum("n")).alias("rest")).toArrow()
    after = counts.groupBy("word").agg(F.count("*").alias("contexts")).toArrow()
    rest, single = np.ones(SYMBOLS), np.zeros(SYMBOLS)
    rest[contexts["context"].to_numpy()] = contexts["rest"].to_numpy()
    single[after["word"].to_numpy()] = after["contexts"].to_numpy()
    off = np.array([0.0, *_discounts([int((single == i).sum()) for i in range(1, 5)])])[np.minimum(single, 3).astype(int)]
    total = max(1.0, single.sum())
    size = FIRST_WORD + len(frequent)
    single = (single - off) / total + (off.sum() / total if off.any() else 1.0) / size
    singles = spark.createDataFrame(pa.table({"word": np.arange(size), "single": single[:size]}))
    gains = counts.filter("n > 1").join(F.broadcast(spark.createDataFrame(contexts)), "context").join(
        F.broadcast(singles), "word").select(
        "key", "n", F.log1p(F.col("held") / F.col("total") / (F.col("rest") * F.col("single"))).alias("gain"))

    # Pairs as frequent as this are known to every task.
    least = max(2, int(n[np.cumsum(rows[::-1])[::-1] > KNOWN_PAIRS].max(initial=0)) + 1)
    known = gains.filter(F.col("n") >= least).select("key", F.col("gain").cast("float")).toArrow()
    pair = known["key"].to_numpy().astype(np.uint32)
    order = np.argsort(pair)
    base = -np.log(np.array([rest, single]))
    base[1, OTHER] += unseen
    model = WordModel(vocabulary, base, pair[order], known["gain"].to_numpy()[order])
    others = gains.filter(F.col("n") < least).select("key", "gain").union(other_words)
    return model, others, int(rows[(n > 1) & (n < least)].sum()) + n_others


def _found(keys: np.ndarray, gains: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The gain of each key that is asked for, 0 for those that aren't in ``keys``."""
    if not len(keys):
        return np.zeros(len(asked))
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, gains[at], 0.0)


# Arrays travel as bytes: Spark measures a batch with list columns anew for every row.
_ROWS = {"shard": pa.int32(), "block": pa.int64(), "key": pa.int64(), "gain": pa.float64(), "asked": pa.binary(),
         "about": pa.binary()}
_ROWS_SCHEMA = "shard int, block long, key long, gain double, asked binary, about binary"
_ANSWERS = {"block": pa.int64(), "about": pa.binary(), "pairs": pa.binary(), "words": pa.binary()}
_ANSWERS_SCHEMA = "block long, about binary, pairs binary, words binary"


def _batch(rows: list[dict], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row.get(c) for row in rows], t) for c, t in types.items()], list(types))


def _small(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _lookups(shard: np.ndarray, text: np.ndarray, key: np.ndarray, texts: int) -> Iterator[tuple[int, bytes]]:
    """For each shard its keys in the order of the texts, how many of them each
    text has, and how often it has each."""
    if not len(key):
        return
    order = np.lexsort((key, text, shard))
    shard, text, key = shard[order], text[order], key[order]
    first = np.flatnonzero((np.diff(key, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    times = np.diff(first, append=len(key))
    shard, text, key = shard[first], text[first], key[first]
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(key)], strict=True):
        keys = key[start:end] if key[start] >= WORD_KEY else key[start:end].astype(np.uint32)
        yield int(shard[start]), pickle.dumps(
            (keys, _small(np.bincount(text[start:end], minlength=texts)), _small(times[start:end])))


def _asked(model, pair_shards: int, word_shards: int):
    """For each slice of texts a row on the texts, with what the task's own part
    of the model says, and one row for each shard with what to look up there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, block, known = WordReader(BETWEEN_SPACES), TaskContext.get().partitionId() << 32, model.value
        for batch in batches:
            for words in reader.read(batch.column(1)):
                texts = len(words.counts)
                text, before, symbol = known.vocabulary.pairs(words)
                surprise = known.base[0, before] + known.base[1, symbol]
                singly = np.bincount(text, surprise, texts)
                pair = (before << BITS) | symbol
                gain = _found(known.pairs, known.gains, pair.astype(np.uint32))
                mean = np.bincount(text, surprise - gain, texts)
                ids, langs = (batch.column(i).slice(words.first, texts).to_pylist() for i in (0, 2))
                rows = [{"shard": block % pair_shards, "block": block,
                         "about": pickle.dumps((ids, langs, words.counts, singly, mean))}]

                far, other = gain == 0, symbol == OTHER
                pair, word = pair[far], (words.hashes[other] >> np.uint64(3)).astype(np.int64) | WORD_KEY
                for shard, where, key in (((pair + 31 * (pair >> BITS)) % pair_shards, text[far], pair),
                                          (pair_shards + word % word_shards, text[other], word)):
                    rows += [{"shard": i, "block": block, "asked": asked} for i, asked in _lookups(shard, where, key, texts)]
                block += 1
                yield _batch(rows, _ROWS)
    return run


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's keys come first; the rows that ask for them are answered one by one."""
    shard, held, keys, gains = None, [], np.zeros(0, dtype=np.int64), np.zeros(0)
    for batch in batches:
        shards = batch.column(0).to_numpy()
        asks = np.asarray(batch.column(1).is_valid())
        starts = np.flatnonzero(np.diff(2 * shards + asks, prepend=-1))
        out = []
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            if shards[start] != shard:
                shard, held, keys, gains = shards[start], [], np.zeros(0, dtype=np.int64), np.zeros(0)
            part = batch.slice(start, end - start)
            if not asks[start]:
                held.append((part["key"].to_numpy(), part["gain"].to_numpy()))
                continue
            if held:
                keys, gains = (np.concatenate(x) for x in zip(*held, strict=True))
                held = []
            for i in range(len(part)):
                row = {c: part[c][i].as_py() for c in ("block", "about", "asked")}
                if row["asked"] is not None:
                    asked, counts, times = pickle.loads(row["asked"])
                    text = np.repeat(np.arange(len(counts)), counts)
                    sums = np.bincount(text, _found(keys, gains, asked.astype(np.int64)) * times, len(counts))
                    row["words" if asked[0] >= WORD_KEY else "pairs"] = sums.astype(np.float32).tobytes()
                out.append(row)
        if out:
            yield _batch(out, _ANSWERS)


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text from the answers to its slice."""
    block, about, gains = None, None, {}

    def texts() -> pa.RecordBatch:
        ids, langs, words, singly, mean = about
        n = np.maximum(words, 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(langs, pa.string()), pa.array(words), pa.array((singly - gains["words"]) / n),
             pa.array((mean - gains["words"] - gains["pairs"]) / n)], ["id", "lang", "n", "singly", "mean"])

    for batch in batches:
        for row in batch.to_pylist():
            if row["block"] != block:
                if block is not None:
                    yield texts()
                block, gains = row["block"], {"pairs": 0.0, "words": 0.0}
            if row["about"] is not None:
                about = pickle.loads(row["about"])
            for kind in gains:
                if row[kind] is not None:
                    gains[kind] = gains[kind] + np.frombuffer(row[kind], dtype=np.float32)
    if block is not None:
        yield texts()


def surprise(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``id``, ``lang``, ``n`` (words) and ``mean`` (surprise per word) for every
    row of ``docs`` (id, text, lang) by the model of all ``texts`` (one column)."""
    spark = docs.sparkSession
    model, gains, size = train(texts)
    pair_shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_SIZE))
    word_shards = -(-pair_shards // 4)  # there are fewer words to look up than pairs
    asked = docs.select("id", "text", "lang").mapInArrow(
        _asked(spark.sparkContext.broadcast(model), pair_shards, word_shards), _ROWS_SCHEMA)
    key = F.col("key")
    shard = F.when(key < WORD_KEY, (key + 31 * F.shiftright(key, BITS)) % pair_shards).otherwise(pair_shards + key % word_shards)
    held = gains.select(shard.cast("int").alias("shard"), "key", "gain")
    rows = held.unionByName(asked, allowMissingColumns=True).select(*_ROWS)
    answers = rows.repartition(pair_shards + word_shards, "shard").sortWithinPartitions("shard", "block", "key").mapInArrow(
        _answered, _ANSWERS_SCHEMA)
    return answers.repartition("block").sortWithinPartitions("block").mapInArrow(
        _added_up, "id long, lang string, n long, singly double, mean double")


def rate_documents(docs: DataFrame, trusted: DataFrame, reach: float = 2.0, margin: float = 0.2, weight: int = 300,
                   id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Rates every row of ``docs``; ``trusted`` has the ids of trusted documents
    (column ``id_col``), all of which train the model.

    Returns ``id_col``, ``lang_col``, ``n_words``, ``perplexity`` (per word),
    ``high`` (the highest usual one for long texts of the language),
    ``word_perplexity`` (by single words), ``low`` (the lowest usual one) and
    ``accepted``. Text is rejected when it surprises too much, or when even its
    single words are too predictable. Copies of trusted texts make pairs of words
    predictable too, so pairs don't count for the lower limit.

    Scores are compared with the median of their language. Those of short texts
    vary more and count less: a text of ``weight`` words counts about 0.7 times as
    much as a very long one. The usual range goes beyond the quartiles of all the
    language's documents by ``reach`` times their distance from the median and by
    ``margin``. Null and empty texts have perplexity 1 and are accepted. Rows
    without a language form one of their own. Without trusted texts no word is more
    surprising than another. Other columns are ignored.
    """
    known = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    scores = materialize(surprise(known, rows_in(known, "id", trusted.select(id_col)).select("text")), "quality-scores")
    filled = scores.filter("n > 0")
    usual = materialize(filled.groupBy(F.col("lang").alias("l")).agg(
        *[F.percentile_approx(c, 0.5, 10_000).alias(f"usual_{c}") for c in ("singly", "mean")]), "quality-usual")

    def away(score: str) -> Column:
        return (F.col(score) - F.col(f"usual_{score}")) * F.sqrt(F.col("n") / (F.col("n") + weight))

    ranges = filled.join(usual, F.col("lang").eqNullSafe(F.col("l"))).groupBy("l", "usual_singly", "usual_mean").agg(
        F.percentile_approx(away("singly"), [0.25, 0.5], 10_000).alias("s"),
        F.percentile_approx(away("mean"), [0.5, 0.75], 10_000).alias("m"))
    ranges = materialize(ranges.selectExpr("l", "usual_singly", "usual_mean", f"s[0] - {reach} * (s[1] - s[0]) - {margin} as least",
                                           f"m[1] + {reach} * (m[1] - m[0]) + {margin} as most"), "quality-ranges")
    return scores.join(ranges, F.col("lang").eqNullSafe(F.col("l")), "left").select(
        F.col("id").alias(id_col), F.col("lang").alias(lang_col), F.col("n").alias("n_words"),
        F.exp("mean").alias("perplexity"), F.exp(F.col("usual_mean") + F.col("most")).alias("high"),
        F.exp("singly").alias("word_perplexity"), F.exp(F.col("usual_singly") + F.col("least")).alias("low"),
        ((F.col("n") == 0) | ((away("singly") >= F.col("least")) & (away("mean") <= F.col("most")))).alias("accepted"))
