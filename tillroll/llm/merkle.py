"""A Merkle tree over a dataset, and proofs that fold rows back to its root.

Rows are leaves. Within each group (such as a source) leaves stand in order, and
every 16 neighbours become one parent, the SHA-256 of their digests, until one
node is left; the groups' roots are joined into the dataset's root in the same way.

To check a row, its digest replaces the one in its parent's run, and the parent
is hashed again, and so on up to the root. A parent keeps a copy of its hash
state from before each child, so this never reads the siblings to the left
again: it resumes the copied state with the replacement and the siblings to the
right.

Tasks work on blocks of neighbouring nodes, several levels of the tree at a time
(4,096 nodes for three levels). A block's way from its top to the root is the same for all its leaves and
is sent to it once. So the work grows with the number of rows, a group of any
size is spread over many tasks, and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ordering import placed
from tillroll.workspace import materialize

ARITY = 16

_NODES = "grp string, place long, places long, digest string"
_WAYS = "grp string, place long, way array<string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of the values: ``-`` for a null, else the length in UTF-8
    bytes, a colon and the value as text, one after the other."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _tree(block: list[dict], levels: int) -> list[list[str]]:
    """The block's nodes, level by level from its leaves to its top. Runs are
    joined as long as the whole group has more than one node."""
    tree, nodes = [[row["digest"] for row in block]], block[0]["places"]
    while nodes > 1 and len(tree) <= levels:
        below, nodes = tree[-1], -(-nodes // ARITY)
        tree.append([_digest(below[i:i + ARITY]) for i in range(0, len(below), ARITY)])
    return tree


class _Parent:
    """A parent's children with the hash state from before each of them."""
    __slots__ = ("children", "before")

    def __init__(self, children: list[str]):
        self.children, self.before, state = "".join(children), [], sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())

    def left(self, slot: int) -> str:
        return self.children[:64 * slot]

    def right(self, slot: int) -> str:
        return self.children[64 * (slot + 1):]

    def folded(self, slot: int, replacement: str) -> str:
        state = self.before[slot].copy()
        state.update((replacement + self.right(slot)).encode())
        return state.hexdigest()


def _by_block(nodes: DataFrame, levels: int, run: Callable, schema: str) -> DataFrame:
    """``run`` on each block of ``nodes`` under ``levels`` of parents, whole and in order.

    A task gets many blocks one after the other and holds one of them at a time.
    """
    names, size = nodes.columns, ARITY ** levels
    group, place = names.index("grp"), names.index("place")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        block, key = [], None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = row[group], row[place] // size
                if own != key:
                    if block:
                        yield block
                    block, key = [], own
                block.append(row)
        if block:
            yield block

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for block in chain(blocks(batches), [None]):
            if out and (block is None or len(out) >= 4096):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types.values(), strict=True)],
                                                 list(types))
                out = []
            if block is not None:
                out += run([dict(zip(names, row, strict=True)) for row in block], levels)

    arrow = {"string": pa.string(), "long": pa.int64(), "array<string>": pa.list_(pa.string())}
    types = {name: arrow[kind] for name, kind in (field.split(" ") for field in schema.split(", "))}
    dealt = nodes.repartition("grp", F.floor(F.col("place") / size)).sortWithinPartitions("grp", "place")
    return dealt.mapInArrow(work, schema)


def _top(block: list[dict], levels: int) -> list[tuple]:
    first, size = block[0], ARITY ** levels
    return [(first["grp"], first["place"] // size, -(-first["places"] // size), _tree(block, levels)[-1][0])]


def _ways(block: list[dict], levels: int) -> list[tuple]:
    """Each node's way to the root: the siblings to its left and to its right,
    level by level. ``way`` stands in the first row and leads on from the block's top."""
    tree = _tree(block, levels)
    out = []
    for i, row in enumerate(block):
        way = []
        for level in tree[:-1]:
            run = i // ARITY * ARITY
            way += ["".join(level[run:i]), "".join(level[i + 1:run + ARITY])]
            i //= ARITY
        out.append((row["grp"], row["place"], way + block[0]["way"]))
    return out


def _proofs(block: list[dict], levels: int) -> list[tuple]:
    parents = [[_Parent(level[i:i + ARITY]) for i in range(0, len(level), ARITY)] for level in _tree(block, levels)[:-1]]
    way = block[0]["way"]
    above = [(sha256(left.encode()), right.encode()) for left, right in zip(way[::2], way[1::2], strict=True)]
    siblings_above = "".join(way)
    out = []
    for i, row in enumerate(block):
        folded, siblings = row["presented"], []
        for level in parents:
            parent, slot = level[i // ARITY], i % ARITY
            siblings += [parent.left(slot), parent.right(slot)]
            folded = parent.folded(slot, folded)
            i //= ARITY
        for before, right in above:
            state = before.copy()
            state.update(folded.encode() + right)
            folded = state.hexdigest()
        out.append((row["grp"], row["id"], row["digest"], _digest([*siblings, siblings_above]), folded))
    return out


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, again and again until every group has one."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("places")).first()[0] or 1) > 1:
        rounds.append(materialize(_by_block(rounds[-1], levels, _top, _NODES), "merkle-nodes"))
    return rounds


def _with_ways(nodes: DataFrame, ways: DataFrame, levels: int) -> DataFrame:
    """The way from each block's top, in the row of the block's first node."""
    ways = ways.select(F.col("grp").alias("_grp"), (F.col("place") * ARITY ** levels).alias("_place"), "way")
    return nodes.join(ways, (F.col("grp") == F.col("_grp")) & (F.col("place") == F.col("_place")), "left").drop("_grp", "_place")


def _down(rounds: list[DataFrame], ways: DataFrame, levels: int) -> DataFrame:
    """The ways of the tops of the lowest blocks, from those of the groups' roots."""
    for nodes in rounds[-2:0:-1]:
        ways = materialize(_by_block(_with_ways(nodes, ways, levels), levels, _ways, _WAYS), "merkle-ways")
    return ways


def merkle_proofs(leaves: DataFrame, levels: int = 3) -> DataFrame:
    """Builds the tree of ``leaves`` and folds every presented digest to the root.

    ``leaves`` has ``id`` (long), ``grp`` (string), ``leaf`` (a digest in hex) and
    ``presented``, the digest that the row has now (null: the same). Returns
    ``id``, ``grp``, ``leaf``, ``subroot`` (of the group), ``root``,
    ``proof_sha256`` (of the siblings on the way to the root) and ``folded_root``,
    which equals ``root`` only where the presented digest does.

    Leaves stand by id within their group, those without one first and equal ids
    by digest; groups stand by name, the null one first. A task works on up to
    16 ** ``levels`` neighbouring nodes at a time, whatever the result. Every row is returned,
    repeated ones included; an empty table has no tree and gives no rows.
    """
    # A null group needs a name that stands before all others.
    named = leaves.select(F.col("id").cast("long"), F.coalesce(F.concat(F.lit("="), "grp"), F.lit("")).alias("grp"),
                          F.col("leaf").alias("digest"), F.coalesce("presented", "leaf").alias("presented"))
    nodes = placed(named, "grp", ["id", "digest", "presented"], "merkle-leaves")
    groups = _rounds(nodes.drop("id", "presented"), levels)
    subroots = groups[-1].select(F.lit("").alias("grp"), F.col("grp").alias("name"), "digest")
    subroots = placed(subroots, "grp", ["name"], "merkle-subroots")
    tops = _rounds(subroots.drop("name"), levels)

    # From the root down to each subroot, and from there on to the blocks of leaves.
    root = tops[-1].select("grp", "place", F.array().cast("array<string>").alias("way"))
    ways = _by_block(_with_ways(subroots.drop("name"), _down(tops, root, levels), levels), levels, _ways, _WAYS)
    ways = subroots.join(ways.select(F.col("place").alias("_place"), "way"), F.col("place") == F.col("_place")).select(
        F.col("name").alias("grp"), F.lit(0).cast("long").alias("place"), "way")
    ways = _down(groups, materialize(ways, "merkle-ways"), levels)
    proofs = _by_block(_with_ways(nodes, ways, levels), levels, _proofs,
                       "grp string, id long, leaf string, proof_sha256 string, folded_root string")
    above = subroots.select(F.col("name").alias("_grp"), F.col("digest").alias("subroot")).crossJoin(
        tops[-1].select(F.col("digest").alias("root")))
    return proofs.join(above, F.col("grp") == F.col("_grp")).select(
        "id", F.when(F.col("grp") != "", F.substr("grp", F.lit(2))).alias("grp"), "leaf", "subroot", "root", "proof_sha256",
        "folded_root")


def verify_documents(docs: DataFrame, presented_col: str = "presented_text") -> DataFrame:
    """Checks the texts in ``presented_col`` against a tree built over ``docs``
    (doc_id, source, lang, n_chars, text), with one group for each source.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``,
    ``folded_root`` and ``verified``, whether the row still leads to the root.
    """
    def leaf(text: str) -> Column:
        return row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])

    changed = ~F.col("text").eqNullSafe(F.col(presented_col))
    leaves = docs.select(F.col("doc_id").alias("id"), F.col("source").alias("grp"), leaf("text").alias("leaf"),
                         F.when(changed, leaf(presented_col)).alias("presented"))
    return merkle_proofs(leaves).select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                                        (F.col("folded_root") == F.col("root")).alias("verified"))
