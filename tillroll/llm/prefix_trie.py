"""The trie of conversations: how many share each beginning, and what that saves.

Every distinct sequence of first turns is a node. Conversations are dealt into
shards by ranges of their paths, so a shard is a sorted run of neighbouring
paths and holds all members of nearly every node that occurs in it. Only the
beginnings of the paths at which one shard ends and the next begins can go on
over several shards. These splitter paths form a small trie, the skeleton, which
every task gets.

Each task walks its shard once, with the open nodes of the current path on a
stack, and finishes all nodes outside the skeleton. For skeleton nodes it gives
what it knows, and those partial results are added up by a reduction. So a
beginning shared by a third of all conversations is spread over many tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import materialize

# A turn's part of a path: the first bytes of the SHA-256 of its role and text.
STEP = 16
# Conversations looked at for each splitter.
SAMPLED = 40
# Ids of conversations that end in a skeleton node travel in texts of about this length.
PIECE = 64_000

_NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string, length long, shard long, piece long, ids string")
_ARROW = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
_TYPES = {name: _ARROW[kind] for name, kind in (field.split(" ") for field in _NODES.split(", "))}


def conversation_paths(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` and ``lengths`` for each conversation of ``everyone``.

    A path holds 16 bytes for each turn, so paths compare like sequences of turns
    and beginnings of paths are beginnings of conversations. ``lengths`` are the
    turns' texts in code points."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    step = F.struct("turn", F.substr(digest, F.lit(1), F.lit(STEP)).alias("step"), F.char_length(text).alias("length"))
    told = turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("_conv")).agg(
        F.sort_array(F.collect_list(step)).alias("steps"))
    ids = everyone.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct()
    return ids.join(told, F.col("conv_id") == F.col("_conv"), "left").select(
        "conv_id", F.coalesce(F.aggregate("steps.step", F.lit(b""), lambda path, one: F.concat(path, one)), F.lit(b"")).alias("path"),
        F.coalesce("steps.length", F.array().cast("array<int>")).alias("lengths"))


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    if a == b:
        return len(a) // STEP
    most = min(len(a), len(b))
    low, high = 0, most // STEP
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * STEP] == b[:middle * STEP] else (low, middle - 1)
    return low


class _Node:
    """An open node with what its members and finished children add up to."""
    __slots__ = ("depth", "length", "skeleton", "convs", "first", "children", "leaves", "saved", "ends", "pieces", "waiting")

    def __init__(self, depth: int, length: int, skeleton: bool):
        self.depth, self.length, self.skeleton = depth, length, skeleton
        self.convs = self.children = self.leaves = self.saved = self.pieces = 0
        self.first = None
        self.ends: list[str] = []           # members that end here and aren't hashed or given out yet
        self.waiting: list[dict] = []       # finished children, which need this node's smallest member


class _Walk:
    """Walks shards of sorted paths and collects rows for finished nodes in ``out``."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters, self.shard, self.borders = splitters, None, []
        self.open: list[_Node] = []
        self.path, self.out = b"", []

    def _key(self, depth: int) -> bytes:
        return sha256(self.path[:depth * STEP]).digest()

    def _close(self) -> None:
        """Finish the deepest open node."""
        node = self.open.pop()
        above = self.open[-1] if self.open else None
        if above:
            above.convs += node.convs
            above.first = node.first if above.first is None else min(above.first, node.first)
        row = {"depth": node.depth, "conv_id": node.first, "n_convs": node.convs}
        if node.skeleton:
            self._give_out(node)
            self.out.append(row | {
                "node": self._key(node.depth), "parent": self._key(node.depth - 1) if above else None, "length": node.length,
                "n_children": node.children, "n_leaves": node.leaves, "saved_tokens": node.saved})
            return
        node.saved += (node.convs - 1) * node.length
        node.leaves += not node.children
        above.children, above.leaves, above.saved = above.children + 1, above.leaves + node.leaves, above.saved + node.saved
        row |= {"n_children": node.children, "n_leaves": node.leaves, "saved_tokens": node.saved,
                "ends_sha256": sha256(",".join(node.ends).encode()).hexdigest()}
        self.out += [child | {"parent_conv_id": node.first} for child in node.waiting]
        if above.skeleton:
            self.out.append(row | {"parent": self._key(node.depth - 1)})
        else:
            above.waiting.append(row)

    def _give_out(self, node: _Node) -> None:
        """The ids that end in a skeleton node so far, as a piece of the text to be hashed."""
        if node.ends:
            self.out.append({"node": self._key(node.depth), "shard": self.shard, "piece": node.pieces, "ids": ",".join(node.ends)})
            node.ends, node.pieces = [], node.pieces + 1

    def finish(self) -> None:
        while self.open:
            self._close()

    def add(self, shard: int, path: bytes, conv_id: int, lengths: list[int]) -> None:
        if shard != self.shard:
            self.finish()
            self.shard, self.path, self.open = shard, b"", [_Node(0, 0, True)]
            self.borders = [border for border, _ in self.splitters[max(0, shard - 1):shard + 1]]
        common = _shared(self.path, path)
        while len(self.open) > common + 1:
            self._close()
        if len(lengths) > common:
            skeleton = max((_shared(path, border) for border in self.borders), default=0)
            self.open += [_Node(d, lengths[d - 1], d <= skeleton) for d in range(common + 1, len(lengths) + 1)]
        self.path, node = path, self.open[-1]
        node.convs += 1
        node.first = conv_id if node.first is None else min(node.first, conv_id)
        node.ends.append(str(conv_id))
        if node.skeleton and len(node.ends) >= PIECE:
            self._give_out(node)


def _batch(rows: list[dict], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row.get(c) for row in rows], t) for c, t in types.items()], list(types))


def _walk(splitters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = _Walk(splitters.value)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                walk.add(*row)
            if walk.out:
                yield _batch(walk.out, _TYPES)
                walk.out = []
        walk.finish()
        if walk.out:
            yield _batch(walk.out, _TYPES)
    return run


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes each node's pieces in order, one piece at a time."""
    types = {"ended": pa.binary(), "ends_sha256": pa.string()}
    node, state = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if own == node:
                state.update(b",")
            else:
                if node is not None:
                    done.append({"ended": node, "ends_sha256": state.hexdigest()})
                node, state = own, sha256()
            state.update(ids.encode())
        if done:
            yield _batch(done, types)
    if node is not None:
        yield _batch([{"ended": node, "ends_sha256": state.hexdigest()}], types)


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds skeleton nodes to the ones above them, the deepest first."""
    nodes = {row["node"]: row for batch in batches for row in batch.to_pylist()}
    for row in sorted(nodes.values(), key=lambda row: -row["depth"]):
        row["n_leaves"] += not row["n_children"]
        row["saved_tokens"] += (row["n_convs"] - 1) * row["length"]
        above = nodes.get(row["parent"])
        if above:
            row["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    if nodes:
        yield _batch(list(nodes.values()), _TYPES)


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Where shards begin, from a sample of the conversations."""
    sample = paths.select("path", "conv_id").orderBy(F.xxhash64("conv_id")).limit(SAMPLED * shards).collect()
    sample = sorted((bytes(row["path"]), row["conv_id"]) for row in sample)
    return sorted({sample[i * len(sample) // shards] for i in range(1, shards)}) if sample else []


def prefix_trie(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations in ``turns`` (conv_id, turn,
    role, text).

    Returns for each node ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (that of its parent; the root has none), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children among it and
    those below), ``saved_tokens`` (text of its own turn and those below that is
    the same as in another member, in code points) and ``ends_sha256``, the hash
    of the ids of members that end here.

    Turns are taken by ``turn``, null first, and equal numbers in the order of
    their hashes; a null role or text counts as empty, and repeated rows as
    repeated turns. ``everyone`` may list further conversations (conv_id), which
    have no turns and end in the root. Turns without a conv_id are left out. Without
    conversations there are no nodes.
    """
    spark = turns.sparkSession
    everyone = turns.select("conv_id") if everyone is None else everyone.select("conv_id").union(turns.select("conv_id"))
    paths = materialize(conversation_paths(turns, everyone), "trie-paths")
    splitters = spark.sparkContext.broadcast(_splitters(paths, int(spark.conf.get("spark.sql.shuffle.partitions"))))

    @F.arrow_udf("int")
    def shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        keys = zip(path.to_pylist(), conv_id.to_pylist(), strict=True)
        return pa.array([bisect_right(splitters.value, key) for key in keys], pa.int32())

    dealt = paths.select(shard("path", "conv_id").alias("shard"), "path", "conv_id", "lengths")
    rows = materialize(dealt.repartition("shard").sortWithinPartitions("shard", "path", "conv_id").mapInArrow(
        _walk(splitters), _NODES), "trie-nodes")

    pieces = rows.filter("piece is not null").repartition("node").sortWithinPartitions("node", "shard", "piece")
    ended = pieces.select("node", "ids").mapInArrow(_hash_ends, "ended binary, ends_sha256 string")
    partial = rows.filter("node is not null and piece is null").groupBy("node", "parent", "depth", "length").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    skeleton = partial.join(ended, F.col("node") == F.col("ended"), "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())))
    # At most one path for each shard, so one task can join it up.
    skeleton = materialize(skeleton.drop("ended").repartition(1).mapInArrow(_join_up, _NODES), "trie-skeleton")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = skeleton.select(F.col("node").alias("_parent"), F.col("conv_id").alias("_first"))
    local = rows.filter("node is null").join(parents, F.col("parent") == F.col("_parent"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_first"))
    return local.select(*columns).union(skeleton.select(*columns))
