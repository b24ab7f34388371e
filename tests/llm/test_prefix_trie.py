"""The trie of conversations against a plain dictionary of all beginnings."""

import random
from hashlib import sha256

import pytest

from tillroll.llm.prefix_trie import prefix_trie


def _plain(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path):
        yield path
        for child in children.get(path, ()):
            yield from below(child)

    rows = []
    for path, convs in members.items():
        ends = sorted(c for c in convs if conversations[c] == path)
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children.get(path, ())),
                     sum(p not in children for p in below(path)),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below(path) if p),
                     sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


def _table(spark, conversations):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    return turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")


# Made-up chat turns; one conversation is copied very often, and few turns are common.
@pytest.mark.parametrize("shards", [1, 3, 40])
def test_against_a_plain_trie(spark, shards):
    pick = random.Random(shards)
    turns = [("user", "hi"), ("assistant", "héllo"), ("user", ""), ("user", "what now?"), ("assistant", "hi")]
    conversations = {i: tuple(pick.choices(turns, weights=[9, 4, 2, 1, 1], k=pick.randrange(6))) for i in range(-5, 300)}
    conversations |= {i: tuple(turns[:3]) for i in range(1000, 1400)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = sorted(map(tuple, prefix_trie(*_table(spark, conversations)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == _plain(conversations)


def test_odd_turns(spark):
    long = "x" * 300_000
    rows = [(1, None, "user", "first"), (1, 2, None, None), (1, 2, None, None), (2, 0, "user", "first"), (2, 5, "", ""),
            (None, 0, "user", "nobody"), (3, 0, "user", long), (4, 0, "user", long)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "1 as path", "2 as depth", "3 as shard")
    expected = _plain({1: (("user", "first"), ("", ""), ("", "")), 2: (("user", "first"), ("", "")), 3: (("user", long),),
                       4: (("user", long),)})
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=repr) == expected
    assert prefix_trie(turns.limit(0)).count() == 0
    only = prefix_trie(turns.limit(0), spark.createDataFrame([(7,), (7,), (8,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(7, 0, None, 2, 0, 1, 0)]
