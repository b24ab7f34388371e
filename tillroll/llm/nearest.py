"""Nearest vectors by inner product, searched with a forest of random projections.

Each tree splits the vectors by random directions, at the median, down to its
leaves. The trees are fitted on a bounded sample and have a fixed number of
leaves, so the forest is small and every task gets it; all vectors are then
put into their leaves. A query walks all trees at once with one priority queue:
the leaf that it would miss by the smallest margin comes next, whichever tree
it is in, until the leaves reached hold the asked share of all vectors. All
vectors in those leaves are reranked by their exact inner products.

Queries and vectors meet in blocks of bounded size, and only each block's best
go on to the final ranking. So no task gets more for one leaf, or for one
vector that occurs very often.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import materialize

DEPTH = 8
LEAVES = 1 << DEPTH
ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 4_000


@dataclass
class Forest:
    """Split ``n`` of tree ``t`` sends x to its right child, 2n + 2, when
    ``x @ directions[t, n] >= offsets[t, n]``. Vectors get one more component
    that makes them equally long, so that the largest inner product is the
    smallest distance."""
    directions: np.ndarray
    offsets: np.ndarray
    longest: float

    def stretched(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - np.einsum("ij,ij->i", x, x), 0))
        return np.column_stack([x, rest])

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        x, out = self.stretched(x), np.zeros((len(x), len(self.offsets)), dtype=np.int16)
        for t, (directions, offsets) in enumerate(zip(self.directions, self.offsets, strict=True)):
            right, node = x @ directions.T >= offsets, np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + right[np.arange(len(x)), node]
            out[:, t] = node - (LEAVES - 1)
        return out

    def search(self, query: np.ndarray, held: np.ndarray, share: float) -> np.ndarray:
        """Marks leaves, nearest first over all trees, until they hold ``share``
        of all vectors. ``held`` is the share in each leaf of each tree; the
        trees are independent, so what none has reached is the product of what
        each has left."""
        margins = self.directions @ np.append(query, 0.0) - self.offsets
        reached = np.zeros(held.shape, dtype=bool)
        left = np.ones(len(held))
        queue = [(0.0, t, 0) for t in range(len(held))]
        while queue and 1 - left.prod() < share:
            missed_by, t, node = heapq.heappop(queue)
            while node < LEAVES - 1:
                margin = margins[t, node]
                near = 2 * node + 1 + (margin >= 0)
                heapq.heappush(queue, (max(missed_by, abs(margin)), t, 4 * node + 3 - near))
                node = near
            reached[t, node - (LEAVES - 1)] = True
            left[t] = max(0.0, left[t] - held[t, node - (LEAVES - 1)])
        return reached


def fit_forest(sample: np.ndarray, longest: float, trees: int, seed: int = 7) -> Forest:
    """Fit ``trees`` trees on the rows of ``sample``."""
    random = np.random.default_rng(seed)
    directions = random.standard_normal((trees, LEAVES - 1, sample.shape[1] + 1))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    forest = Forest(directions, np.zeros((trees, LEAVES - 1)), longest)
    x = forest.stretched(sample)
    for t in range(trees):
        members = {0: np.arange(len(x))}
        for node in range(LEAVES - 1):
            rows = members.pop(node)
            along = x[rows] @ directions[t, node]
            forest.offsets[t, node] = np.median(along) if len(rows) else 0.0
            right = along >= forest.offsets[t, node]
            members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
    return forest


def share_needed(forest: Forest, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> float:
    """The smallest share of the vectors that a search must cover to find
    ``recall`` of the true neighbours, measured within the sample."""
    held = np.array([np.bincount(leaf, minlength=LEAVES) for leaf in forest.leaves(sample).T]) / len(sample)
    leaves, asked = forest.leaves(sample).astype(np.int64), np.arange(min(queries, len(sample)))
    scores = sample[asked] @ sample.T
    scores[asked, asked] = -np.inf
    k = min(k, len(sample) - 1)
    best = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else np.zeros((len(asked), 0), dtype=np.int64)
    for share in (0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9):
        found = 0
        for query, own in zip(sample[asked], best, strict=True):
            reached = forest.search(query, held, share)
            found += reached[np.arange(len(held)), leaves[own]].any(axis=1).sum()
        if best.size and found >= recall * best.size:
            return share
    return 1.0


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """Each query's ``k`` best among the rows that share a leaf it reached."""
    rows = rows.sort_values("vec_id", kind="stable")
    x, ids = np.stack(rows["vector"]), rows["vec_id"].to_numpy()
    leaves = np.stack(rows["leaves"]).astype(np.int64)
    for query_id, query, reached in zip(queries["vec_id"], queries["vector"], queries["reached"], strict=True):
        reached = np.unpackbits(np.frombuffer(reached, dtype=np.uint8)).reshape(-1, LEAVES).astype(bool)
        near = reached[0, leaves[:, 0]]
        for t in range(1, len(reached)):
            near |= reached[t, leaves[:, t]]
        at = np.flatnonzero(near & (ids != query_id))
        scores = x[at] @ query
        if len(at) > k:
            least = np.partition(scores, len(at) - k)[len(at) - k]
            at = at[scores >= least - 1e-9 * (1 + abs(least))]
        # Summed the same way wherever a row stands, so copies of a vector tie.
        scores = (x[at] * query).sum(axis=1)
        best = np.lexsort((ids[at], -scores))[:k]
        yield pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": scores[best]})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 8,
                    recall: float = 0.95, sample: int = 20_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of
    ``queries`` (both with vec_id and embedding), without the query's own id.

    Returns ``query_id``, ``rank`` (from 1, ties by vec_id), ``vec_id`` and
    ``score``, the exact inner product in double precision. The trees are fitted
    on at most ``sample`` rows; all rows are indexed. How much of them each search
    covers is measured on the sample, so that ``recall`` of the true neighbours are
    found: vectors without any structure need most of the table, clustered ones a
    small part. Vectors that are null, zero or of another
    length than most, or that hold null or non-finite components, take no part,
    nor do rows without an id. Each distinct row counts once.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        rows = rows.select(F.col("vec_id").cast("long"), vector.alias("vector")).filter("vec_id is not null")
        return rows.filter(~bad & F.exists("vector", lambda v: v != 0)).distinct()

    rows = materialize(usable(vectors), "nearest-vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == sizes["size"])
    longest = rows.select(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)))).first()[0]
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toPandas()
    chosen = np.stack(chosen["vector"])
    forest = spark.sparkContext.broadcast(fit_forest(chosen, longest, trees))
    share = share_needed(forest.value, chosen, k, recall)

    @F.pandas_udf("array<short>")
    def leaves(x: pd.Series) -> pd.Series:
        return pd.Series(list(forest.value.leaves(np.stack(x)))) if len(x) else pd.Series([], dtype=object)

    total = sizes["count"]
    blocks, query_blocks = -(-total // ROWS_PER_BLOCK), None
    placed = materialize(rows.withColumn("leaves", leaves("vector")), "nearest-leaves")
    held = np.zeros((trees, LEAVES))
    for tree, leaf, n in placed.select(F.posexplode("leaves").alias("tree", "leaf")).groupBy("tree", "leaf").count().collect():
        held[tree, leaf] = n / total  # one row for each leaf of the forest

    @F.pandas_udf("binary")
    def reached(x: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(forest.value.search(q, held, share)).tobytes() for q in x], dtype=object)

    asked = usable(queries).filter(F.size("vector") == sizes["size"])
    asked = materialize(asked.withColumn("reached", reached("vector")), "nearest-queries")
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")

    # Every block of queries meets every block of vectors in a task of its own.
    one = asked.select("*", block(query_blocks).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"))
    other = placed.select("*", block(blocks).alias("b"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = list(_best(left, right, k)) if len(left) and len(right) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    best = one.groupBy("q", "b").cogroup(other.groupBy("q", "b")).applyInPandas(
        meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
