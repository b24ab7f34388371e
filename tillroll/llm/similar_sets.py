"""Groups of near-duplicate texts: an exact join of word-shingle sets.

A text's set holds the hashes of its runs of ``shingle`` words. Two texts are
linked when their sets share at least ``percent`` percent of their union; a
group is what can be reached over links. The join is exact, and it follows two
relations between sets to skip work:

* *Between a set and a list.* Sets are indexed by their rarest shingles only
  (two sets as similar as asked must share one of those). The list of a shingle
  is cut into blocks by size and by the shingle's position in the set, which
  bounds how much two sets can still share. Pairs of blocks whose bound is too
  low are skipped whole, and only what is left is opened into groups and pairs.
* *Between similar sets.* The sets of each list are first compared with two of
  its members only. A set found similar to one takes over that member's group
  and with it the answers already known, so that only comparisons which could
  still join two groups are made. Thousands of near copies cost a comparison
  or two each instead of one for every pair.

Each set also has a small mark of about three bits a shingle. Two marks tell how
many shingles one set surely lacks of the other, which settles most pairs that
aren't linked; whole sets are brought together for the remaining ones only.

How rare a shingle is comes from a table of counts of fixed size over all
texts. It only decides the order of shingles, and any order gives the same
groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.id_sets import rows_not_in
from tillroll.llm.keyfilter import key_bitmap, may_match
from tillroll.llm.words import BETWEEN_SPACES, WordReader, mix
from tillroll.llm.scratch import temporary_table
from tillroll.workspace import materialize

COUNT_BITS = 19


def _sets(words, k: int):
    """Distinct shingles of each text in order, with sizes, and one id per set."""
    h, text = words.shingles(k)
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    h, text = h[new], text[new]
    sizes = np.bincount(text, minlength=len(words.counts))
    ends = np.cumsum(sizes)
    total = np.zeros(len(h) + 1, dtype=np.uint64)
    np.cumsum(mix(h ^ np.uint64(0xA0761D6478BD642F)), out=total[1:])
    ids = mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64))
    return h, text, sizes, ids.view(np.int64)


def _slot(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _marks(h: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """For each text a bitmap of the slots its shingles fall into, as 64-bit
    words. It has a power of two of bits, from two to four for each shingle."""
    bits = np.where(sizes > 0, np.maximum(64, 1 << np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64)), 0)
    ends = np.cumsum(bits)
    taken = np.zeros(int(bits.sum()), dtype=bool)
    taken[(ends - bits)[text] + (h & (bits[text] - 1).astype(np.uint64)).astype(np.int64)] = True
    offsets = np.concatenate([[0], ends // 64]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.packbits(taken, bitorder="little").view(np.int64)))


def _profiles(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = WordReader(BETWEEN_SPACES), np.zeros(1 << COUNT_BITS, dtype=np.int64)
        names = ["id", "n", "set_id", "marks", "counts"]
        for batch in batches:
            for words in reader.read(batch.column(1)):
                h, text, sizes, ids = _sets(words, k)
                counts += np.bincount(_slot(h), minlength=len(counts))
                rows = batch.column(0).slice(words.first, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(sizes, pa.int64()), pa.array(ids), _marks(h, text, sizes),
                     pa.nulls(len(ids), pa.binary())], names)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.array([-1], pa.int64()), pa.array([0], pa.int64()),
             pa.nulls(1, pa.list_(pa.int64())), pa.array([counts.tobytes()], pa.binary())], names)
    return run


def _rarity(profiles: DataFrame) -> np.ndarray:
    """A coarse level of frequency for each slot, counted over all texts. The
    tables of the tasks are added up a tree; each has the same fixed size."""
    tables = profiles.filter("n = -1").select("counts").rdd.map(lambda r: np.frombuffer(r[0], dtype=np.int64))
    total = tables.treeAggregate(np.zeros(1, dtype=np.int64), np.add, np.add, depth=3)
    total = np.broadcast_to(total, 1 << COUNT_BITS)  # no tasks, no tables
    return np.floor(2 * np.log2(total / max(1.0, total.mean()) + 1)).astype(np.uint8)


def _index(k: int, percent: int, levels):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(BETWEEN_SPACES)
        for batch in batches:
            for words in reader.read(batch.column(1)):
                h, text, sizes, _ = _sets(words, k)
                ids = batch.column(0).slice(words.first, len(sizes))
                order = np.lexsort((levels.value[_slot(h)], text))  # stable: ties stay in hash order
                h, n = h[order], sizes[text]
                place = np.arange(len(h)) - (np.cumsum(sizes) - sizes)[text]
                kept = place <= n - (percent * n + 99) // 100
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h[kept].view(np.int64)), ids.take(pa.array(text[kept])), pa.array(n[kept].astype(np.int32)),
                     pa.array((n - place)[kept].astype(np.int32))], ["shingle", "id", "n", "reach"])
    return run


def _members(k: int, needed):
    """The sets of texts whose ids may be among those needed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(BETWEEN_SPACES)
        for batch in batches:
            key = batch.column(2).to_numpy().view(np.uint64)
            batch = batch.filter(pa.array(may_match(needed.value, key)))
            for words in reader.read(batch.column(1)):
                h, _, sizes, _ = _sets(words, k)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(sizes)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(h.view(np.int64)))], ["id", "members"])
    return run


def _linked(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are as similar as asked."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = texts.sparkSession.sparkContext.broadcast(key_bitmap(ids.select(F.xxhash64("id").alias("key")), "key"))
    # The few sets let through by chance find no pair below.
    sets = materialize(texts.withColumn("key", F.xxhash64("id")).mapInArrow(
        _members(k, needed), "id long, members array<long>"), "similar-sets")
    left, right = (sets.select(F.col("id").alias(x), F.col("members").alias(f"m{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("ma", "mb")).alias("shared"), (F.size("ma") + F.size("mb")).alias("sum"))
    return materialize(both.filter(f"100 * shared >= {percent} * (sum - shared)").select("a", "b").distinct(),
                       "similar-links")


def _still_possible(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Pairs whose overlap can still be large enough by their marks. A slot taken
    in one mark only stands for at least one shingle that the other set lacks."""
    one, other = (marks.select(F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("marks").alias(f"m{x}")) for x in "ab")

    def halved(own: str, its: str) -> str:
        """The longer of two marks at the length of the shorter (sizes of pairs differ by less than half)."""
        half = f"size({own}) div 2"
        return (f"if(size({own}) > size({its}), zip_with(slice({own}, 1, {half}), "
                f"slice({own}, {half} + 1, {half}), (x, y) -> x | y), {own})")

    def surely_shared_at_most(n: str, own: str, its: str) -> str:
        return f"{n} - aggregate(zip_with({own}, {its}, (x, y) -> bit_count(x & ~y)), 0, (sum, x) -> sum + x)"

    both = pairs.join(one, "a").join(other, "b").selectExpr(
        "a", "b", "na", "nb", f"{halved('ma', 'mb')} as ma", f"{halved('mb', 'ma')} as mb")
    most = f"least({surely_shared_at_most('na', 'ma', 'mb')}, {surely_shared_at_most('nb', 'mb', 'ma')})"
    return materialize(both.filter(f"{100 + percent} * {most} >= {percent} * (na + nb)").select("a", "b").distinct(),
                       "similar-pairs")


def _enough(n1: str, reach1: str, n2: str, reach2: str, percent: int) -> str:
    """Whether sets of these sizes can be linked if their first shared shingle
    leaves them this many shingles each, itself included."""
    return f"{100 + percent} * least({reach1}, {reach2}) >= {percent} * ({n1} + {n2})"


def _probes(lists: DataFrame, percent: int) -> DataFrame:
    """Each list's members paired with its first and last one, where their
    positions allow a link. Pairs missed here are found in ``_open_pairs``."""
    ends = lists.groupBy("shingle").agg(*[
        pick(column, "id").alias(f"{end}_{column}") for end, pick in (("low", F.min_by), ("high", F.max_by))
        for column in ("id", "n", "reach")])
    return lists.join(ends, "shingle").selectExpr("id", "n", "reach", """inline(array(
        named_struct('other', low_id, 'm', low_n, 'left', low_reach),
        named_struct('other', high_id, 'm', high_n, 'left', high_reach)))""").filter(
        f"id <> other and 100 * least(n, m) >= {percent} * greatest(n, m) and " + _enough("n", "reach", "m", "left", percent)
    ).selectExpr("least(id, other) as a", "greatest(id, other) as b").distinct()


def _open_pairs(lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets from different groups that may still be linked.

    A list is cut into cells of sets with nearly the same size and position, so
    two cells are skipped in one comparison however many sets they hold."""
    at = F.coalesce("component", "id").alias("grp")
    size = F.floor(F.log("n") / float(np.log(1.02))).alias("size")
    zone = F.floor(64 * F.col("reach") / F.col("n")).alias("zone")
    entries = materialize(lists.join(groups.withColumnRenamed("node", "id"), "id", "left")
                          .select("shingle", size, zone, at, "id", "n", "reach"), "similar-entries")

    cell = ["shingle", "size", "zone"]
    blocks = materialize(entries.groupBy(*cell, "grp").agg(F.min("n").alias("n"), F.max("reach").alias("reach")), "similar-blocks")
    cells = blocks.groupBy(*cell).agg(F.min("n").alias("n"), F.max("reach").alias("reach"), F.min("grp").alias("low"),
                                      F.max("grp").alias("high"))
    open_cells = cells.alias("x").join(cells.alias("y"), F.expr(
        "x.shingle = y.shingle and x.low < y.high and " + _enough("x.n", "x.reach", "y.n", "y.reach", percent))
    ).selectExpr("x.shingle", "x.size", "x.zone", "y.size as other_size", "y.zone as other_zone")
    first = open_cells.join(blocks, cell).selectExpr(
        "shingle", "size as other_size", "zone as other_zone", "other_size as size", "other_zone as zone", "grp as other_grp",
        "n as m", "reach as left")
    open_blocks = first.join(blocks, cell).filter(F.expr("other_grp < grp and " + _enough("n", "reach", "m", "left", percent)))
    # Each block is opened in turn: first one side's sets, then the other's.
    one = open_blocks.select(*cell, "grp", "other_size", "other_zone", "other_grp").join(entries, [*cell, "grp"]).selectExpr(
        "shingle", "other_size as size", "other_zone as zone", "other_grp as grp", "id as a", "n as an", "reach as areach")
    return one.join(entries, [*cell, "grp"]).filter(F.expr(_enough("an", "areach", "n", "reach", percent))).selectExpr(
        "least(a, id) as a", "greatest(a, id) as b").distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 5, percent: int = 75) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Words are what stands between white space, with A-Z lower-cased. A text of
    fewer than ``shingle`` words has its whole sequence as its only shingle; a
    null or blank text has none and is linked with nothing. ``component_id`` is
    the smallest id in the row's group. Repeated rows are all returned, and
    texts that share an id count as linked; a row whose id is null has a null
    ``component_id``. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = materialize(texts.mapInArrow(_profiles(shingle), "id long, n long, set_id long, marks array<long>, counts binary"),
                           "similar-profiles")
    levels = spark.sparkContext.broadcast(_rarity(profiles))
    rows = profiles.filter("n >= 0").select("id", "n", "set_id")
    marks = profiles.filter("n > 0 and id is not null").select("id", "n", "marks")
    filled = rows.filter("n > 0 and id is not null")
    firsts = materialize(filled.groupBy("set_id").agg(F.min("id").alias("first_id")), "similar-firsts")

    # Exact copies share a set; only the first of them is indexed.
    copies = filled.join(firsts, "set_id").filter("id <> first_id").select("id")
    single = rows_not_in(texts.filter("id is not null"), "id", copies)
    rarest = single.mapInArrow(_index(shingle, percent, levels), "shingle long, id long, n int, reach int")
    with temporary_table(rarest, "similar-index") as index:
        shared = index.groupBy("shingle").count().filter("count > 1").select("shingle")
        lists = materialize(index.join(shared, "shingle"), "similar-lists")

    probes = materialize(_probes(lists, percent), "similar-probes")
    links = _linked(_still_possible(probes, marks, percent), texts, shingle, percent)
    groups = materialize(connected_components(links), "similar-groups")
    rest = materialize(_open_pairs(lists, groups, percent), "similar-open")
    more = _linked(_still_possible(rest, marks, percent), texts, shingle, percent)
    groups = connected_components(links.union(more))

    labels = firsts.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_id", F.coalesce("component", "first_id").alias("smallest"))
    labels = materialize(labels, "similar-labels")
    return rows.join(labels, "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNull(), None).when(F.col("n") == 0, F.col("id")).otherwise(F.col("smallest"))
        .alias("component_id"))
