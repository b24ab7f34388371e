"""The Merkle tree against a plain recursive one."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm import merkle


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def _siblings(nodes, i):
    found = []
    while len(nodes) > 1:
        run = i // 16 * 16
        found += nodes[run:i] + nodes[i + 1:run + 16]
        nodes = [_h(*nodes[j:j + 16]) for j in range(0, len(nodes), 16)]
        i //= 16
    return found


def _expected(leaves):
    """``leaves``: (id, group, leaf, presented) as the operator gets them."""
    def first(value):
        return (value is not None, value if value is not None else 0)

    groups = {}
    for row in sorted(leaves, key=lambda r: (first(r[0]), r[2], r[3] or r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = [_root([r[2] for r in groups[g]]) for g in names]
    out = []
    for at, g in enumerate(names):
        digests = [r[2] for r in groups[g]]
        for i, (id_, _, leaf, presented) in enumerate(groups[g]):
            changed = digests[:i] + [presented or leaf] + digests[i + 1:]
            folded = _root(subroots[:at] + [_root(changed)] + subroots[at + 1:])
            out.append((id_, g, leaf, subroots[at], _root(subroots), _h(*_siblings(digests, i), *_siblings(subroots, at)), folded))
    return out


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16, "b": 17}, {"a": 300, None: 3, "é": 1, "z": 33}, {f"s{i}": 1 + i % 3 for i in range(20)}])
def test_against_a_plain_tree(spark, sizes):
    leaves = [(i * 7 % 1009, g, _h(str(g), str(i)), _h("changed") if i % 5 == 0 else None)
              for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(leaves, "id long, grp string, leaf string, presented string").repartition(5)
    got = [tuple(r) for r in merkle.merkle_proofs(df, levels=1).collect()]  # a few rows need several rounds
    assert sorted(got, key=repr) == sorted(_expected(leaves), key=repr)


def test_blocks_of_several_levels(spark):
    leaves = [(i, "a" if i < 4100 else "b", _h(str(i)), None) for i in range(4400)]
    df = spark.createDataFrame(leaves, "id long, grp string, leaf string, presented string")
    got = {r.id: r for r in merkle.merkle_proofs(df).collect()}
    a, b = ([x[2] for x in leaves if x[1] == g] for g in "ab")
    root = _h(_root(a), _root(b))
    assert len(got) == 4400 and {r.root for r in got.values()} == {r.folded_root for r in got.values()} == {root}
    for i in (0, 17, 4095, 4096, 4099):
        assert got[i].proof_sha256 == _h(*_siblings(a, i), _root(b))


def test_odd_documents(spark):
    """Nulls in every column, an empty and a long text, repeated rows and extra columns."""
    rows = [(None, None, None, None, None), (1, "s", "en", 0, ""), (2, "s", None, 5, "Zoë A"), (2, "s", None, 5, "Zoë A"),
            (3, None, "en", 400_000, "Long " * 80_000), (4, "", "en", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").selectExpr(
        "*", "if(doc_id = 2, 'zoë a', text) as presented_text", "1 as grp", "2 as id", "3 as place")
    got = merkle.verify_documents(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.verified) for r in got) == [
        (False, 1, True), (False, 2, False), (False, 2, False), (False, 3, True), (False, 4, True), (True, 0, True)]
    leaf = {r.doc_id: r.leaf for r in got}
    assert leaf[2] == _h("1:21:s-1:56:Zoë A") and leaf[None] == _h("-----") and leaf[4] == _h("1:40:2:en--")
    assert merkle.verify_documents(docs.filter(F.lit(False))).count() == 0
