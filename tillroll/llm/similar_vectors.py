"""Groups of near-duplicate vectors, found by binary codes and checked exactly.

*Codes.* Iterative quantisation turns the vectors about their mean until they lie
as close as possible to the corners of a cube; the signs of the turned components
are a balanced binary code, in which similar vectors differ in few bits. Several
rotations, each learned from another start, give codes as long as needed.

*Tables.* Codes are cut into pieces, with one table of buckets for each piece. Two
codes that differ in fewer bits than there are pieces agree in one whole piece, so
they meet in a bucket. Pieces get longer with the number of vectors, which keeps
buckets small, and the number of tables follows from the recall asked for.

*Links.* Vectors that meet are compared by their cosine in double precision. A
crowd of near copies isn't compared pair by pair: its vectors gather around their
mean, and those within half the allowed angle of it are all linked with one
another. Such a ball is then compared as a whole with the vectors and balls that
it meets, by its centre and radius, and only opened where that leaves a doubt.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.workspace import materialize

MARK_BITS = 64
# Angles are certain up to this much (radians).
SLACK = 1e-6


def learn_rotation(x: np.ndarray, start: np.ndarray, steps: int = 30) -> np.ndarray:
    """The rotation that brings the rows of ``x`` nearest to corners of a cube,
    improved step by step from the rotation ``start``."""
    rotation = start
    for _ in range(steps):
        corners = np.where(x @ rotation >= 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(x.T @ corners)
        rotation = u @ v
    return rotation


def learn_codes(sample: np.ndarray, bits: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The mean of ``sample`` and ``bits`` directions, whose signs make the code."""
    random, mean = np.random.default_rng(seed), sample.mean(axis=0)
    x, size = sample - mean, sample.shape[1]
    starts = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-bits // size))]
    return mean, np.hstack([learn_rotation(x, start) for start in starts])[:, :bits]


def _units(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _encode(model, piece: int):
    """Unit vectors with the bucket of each table and the first bits of the code."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, directions = model.value
        tables = directions.shape[1] // piece
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = batch.slice(start, 1000)
                x = _units(rows.column(1))
                bits = (x - mean) @ directions >= 0
                keys = bits[:, :tables * piece].reshape(len(x), tables, piece) @ (1 << np.arange(piece, dtype=np.int64))
                keys += np.arange(tables, dtype=np.int64) << piece
                mark = np.packbits(bits[:, :MARK_BITS], axis=1, bitorder="little").view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays([rows.column(0), _lists(x), _lists(keys), pa.array(mark)],
                                                 ["row", "unit", "keys", "mark"])
    return run


def _lists(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel()))


def _cosine(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _angle(cosine: Column) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def _crowds(codes: DataFrame, alike: str) -> DataFrame:
    """``row`` and ``leader`` for vectors that met another one with a similar code.
    The leader is the first of those that come first in one of the vector's buckets."""
    entries = codes.select(F.explode("keys").alias("key"), "row", "mark")
    firsts = entries.groupBy("key").agg(F.min(F.struct("row", "mark")).alias("first"), F.count("*").alias("n")).filter(
        "n > 1").select("key", F.col("first.row").alias("leader"), F.col("first.mark").alias("other"))
    led = entries.join(firsts, "key").filter(f"row <> leader and {alike}").select("row", "leader")
    led = materialize(led.groupBy("row").agg(F.min("leader").alias("leader")), "vector-leaders")
    own = led.select("leader", "leader").distinct()
    return led.union(own).groupBy("row").agg(F.min("leader").alias("leader"))


def _balls(codes: DataFrame, crowds: DataFrame, widest: float) -> tuple[DataFrame, DataFrame]:
    """The vectors of each crowd that lie within half the ``widest`` angle of its
    mean (``row``, ``ball``, ``away``), and these balls (``ball``, ``n``,
    ``radius``, ``centre``). Their numbers are negative."""
    led = materialize(codes.select("row", "unit").join(crowds, "row"), "vector-crowds")
    means = led.select("leader", F.posexplode("unit").alias("at", "x")).groupBy("leader", "at").agg(F.avg("x").alias("x"))
    means = means.groupBy("leader").agg(F.sort_array(F.collect_list(F.struct("at", "x")))["x"].alias("mean"),
                                        F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"))
    # Written first, so that the length isn't worked out again for every component.
    means = materialize(means.filter("norm > 0"), "vector-means")
    centres = materialize(means.select("leader", F.transform("mean", lambda x: x / F.col("norm")).alias("centre")),
                          "vector-centres")
    near = led.join(centres, "leader").select("row", (-1 - F.col("leader")).alias("ball"),
                                              _angle(_cosine("unit", "centre")).alias("away"))
    near = materialize(near.filter(F.col("away") <= widest / 2 - SLACK), "vector-balls")
    balls = near.groupBy("ball").agg(F.count("*").alias("n"), F.max("away").alias("radius")).join(
        centres.select((-1 - F.col("leader")).alias("ball"), "centre"), "ball")
    return near, materialize(balls, "vector-balls")


def _meetings(codes: DataFrame, near: DataFrame, balls: DataFrame, alike: str, cosine: float) -> DataFrame:
    """Pairs of balls that share a bucket and hold linked vectors or may do so;
    ``surely`` tells whether all vectors of one are linked with all of the other.
    Vectors outside the balls take part as balls of one, numbered by row."""
    widest = acos(cosine)
    placed = codes.select("row", "keys", "mark").join(near.select("row", "ball"), "row", "left")
    entries = placed.select(F.explode("keys").alias("key"), F.coalesce("ball", "row").alias("ball"), "mark")
    entries = materialize(entries.groupBy("key", "ball").agg(F.min("mark").alias("mark")), "vector-entries")
    other = entries.select("key", F.col("ball").alias("its_ball"), F.col("mark").alias("other"))
    met = entries.join(other, "key").filter(f"ball < its_ball and {alike}").select("ball", "its_ball").distinct()
    met = materialize(met, "vector-meetings")

    one = balls.select("ball", "n", "radius", "centre").union(
        codes.select("row", F.lit(1).cast("long"), F.lit(0.0), "unit"))
    its = one.select(*[F.col(c).alias(f"its_{c}") for c in one.columns])
    pairs = met.join(one, "ball").join(its, "its_ball").select(
        "ball", "n", "its_ball", "its_n", (F.col("radius") + F.col("its_radius")).alias("reach"),
        _cosine("centre", "its_centre").alias("cosine"))
    pairs, apart = materialize(pairs, "vector-pairs"), _angle(F.col("cosine"))
    single = F.col("ball") >= 0  # and so is the other, whose number is larger
    surely = F.when(single, F.col("cosine") >= cosine).otherwise(apart + F.col("reach") <= widest - SLACK)
    maybe = ~single & (apart - F.col("reach") <= widest + SLACK)
    return pairs.withColumn("surely", surely).filter(F.col("surely") | maybe).drop("reach", "cosine")


def _opened(codes: DataFrame, near: DataFrame, balls: DataFrame, doubtful: DataFrame, cosine: float) -> DataFrame:
    """``row``, ``ball``, ``its_ball`` and ``links`` for the vectors of doubtful
    pairs of balls: how many vectors of the other ball each is linked with."""
    widest = acos(cosine)
    both = doubtful.select("ball", "its_ball").union(doubtful.select("its_ball", "ball"))
    members = codes.select("row", "unit").join(near, "row", "left").select(
        F.coalesce("ball", "row").alias("ball"), "row", "unit", F.coalesce("away", F.lit(0.0)).alias("away"))
    members = materialize(members.join(both.select("ball").distinct(), "ball"), "vector-members")
    its = balls.select("ball", "n", "radius", "centre").union(
        members.filter("ball >= 0").select("ball", F.lit(1).cast("long"), F.lit(0.0), "unit")
    ).toDF("its_ball", "its_n", "its_radius", "its_centre")
    seen = materialize(both.join(members, "ball").join(its, "its_ball").select(
        "row", "ball", "its_ball", "its_n", "its_radius", "unit", _angle(_cosine("unit", "its_centre")).alias("apart")),
        "vector-doubts")
    whole = F.col("apart") + F.col("its_radius") <= widest - SLACK
    none = F.col("apart") - F.col("its_radius") > widest + SLACK
    other = members.select(F.col("ball").alias("its_ball"), F.col("unit").alias("its_unit"), F.col("away").alias("its_away"))
    # Where the ball's rim leaves a doubt, its vectors are compared one by one.
    linked = (F.col("apart") + F.col("its_away") <= widest - SLACK) | (_cosine("unit", "its_unit") >= cosine)
    pairs = seen.filter(~whole & ~none).join(other, "its_ball").filter(linked)
    return seen.filter(whole).select("row", "ball", "its_ball", F.col("its_n").alias("links")).union(
        pairs.groupBy("row", "ball", "its_ball").agg(F.count("*").alias("links")))


def _usable(vectors: DataFrame) -> DataFrame:
    """``row``, ``vec_id`` and ``vector``, which is null where it can't be compared."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    good = F.col("vec_id").isNotNull() & ~bad & F.exists(vector, lambda v: v != 0)
    return vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"),
                          F.when(good, vector).alias("vector"))


def duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.99, sample: int = 20_000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of
    ``vectors`` (vec_id, embedding).

    Two vectors are linked when their cosine is at least ``cosine``. ``n_links``
    counts a vector's links, ``component_id`` is the smallest id that can be
    reached over them, and ``kept`` is true where that is the vector's own id, so
    one vector of each group is kept. No vectors below ``cosine`` are linked. Of
    pairs exactly at it, a share of ``recall`` is expected to meet, and more of
    closer ones; equal vectors always do. The codes are learned from at most
    ``sample`` vectors, and all vectors are compared.

    Repeated rows are vectors of their own. Vectors that are null, empty or zero,
    hold null or non-finite components or have another length than most are linked
    with nothing, nor are rows without an id, whose ``component_id`` is null.
    """
    spark = vectors.sparkSession
    rows = materialize(_usable(vectors), "vectors")
    sizes = rows.filter("vector is not null").groupBy(F.size("vector").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), "size").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if usual is None:
        return alone
    known = rows.filter(F.size("vector") == usual["size"]).select("row", "vector")
    chosen = known.orderBy(F.xxhash64("row"), "row").limit(sample).select("vector").toArrow()

    differs = acos(cosine) / pi  # how often one bit differs between vectors just similar enough
    piece = max(8, ceil(log2(usual["count"] + 1)))
    tables = ceil(log(1 - recall) / log(1 - (1 - differs) ** piece))
    model = spark.sparkContext.broadcast(
        learn_codes(_units(chosen.column(0).combine_chunks()), max(MARK_BITS, tables * piece)))
    codes = materialize(known.mapInArrow(_encode(model, piece), "row long, unit array<double>, keys array<long>, mark long"),
                        "vector-codes")
    most = MARK_BITS * differs + 6 * sqrt(MARK_BITS * differs * (1 - differs))
    alike = f"bit_count(mark ^ other) <= {int(most)}"

    near, balls = _balls(codes, _crowds(codes, alike), acos(cosine))
    pairs = _meetings(codes, near, balls, alike, cosine)
    sure = pairs.filter("surely")
    opened = materialize(_opened(codes, near, balls, pairs.filter("not surely"), cosine), "vector-opened")
    edges = sure.select("ball", "its_ball").union(opened.select("ball", "its_ball"))
    groups = connected_components(edges)

    # What all vectors of a ball have in common: their links with whole balls, and the group.
    common = balls.select("ball", F.col("n") - 1).union(sure.select("ball", "its_n")).union(sure.select("its_ball", "n")).union(
        opened.select("ball", F.lit(0).cast("long")).distinct()).toDF("ball", "links").groupBy("ball").agg(F.sum("links").alias("links"))
    common = materialize(common.join(groups, F.col("ball") == F.col("node"), "left").select(
        "ball", "links", F.coalesce("component", "ball").alias("grp")), "vector-groups")
    placed = rows.select("row", "vec_id").join(near.select("row", "ball"), "row", "left").select(
        "row", "vec_id", F.coalesce("ball", "row").alias("ball"))
    labels = materialize(placed.join(common, "ball").groupBy("grp").agg(F.min("vec_id").alias("component_id")), "vector-labels")
    single = opened.groupBy("row").agg(F.sum("links").alias("more"))
    found = placed.join(common.join(labels, "grp"), "ball", "left").join(single, "row", "left")
    smallest = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n_links"),
                        smallest.alias("component_id"), smallest.eqNullSafe(F.col("vec_id")).alias("kept"))
