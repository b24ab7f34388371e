"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from tillroll.llm.similar_vectors import duplicate_vectors, learn_codes

SCHEMA = "vec_id long, embedding array<double>"


def _plain(ids, x):
    """Links and smallest reachable id of each vector, from all cosines."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, True)
    groups = np.array(ids)
    while True:
        least = np.where(linked, groups, max(ids) + 1).min(axis=1)
        if (least == groups).all():
            return {i: (n - 1, g) for i, n, g in zip(ids, linked.sum(axis=1).tolist(), groups.tolist(), strict=True)}
        groups = least


def _found(spark, rows):
    return {r.vec_id: (r.n_links, r.component_id) for r in duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}


# From crowds in a small ball to chains of vectors whose links are all doubtful.
@pytest.mark.parametrize("spread", [0.05, 0.15, 0.25])
def test_crowds_and_single_vectors(spark, spread):
    random = np.random.default_rng(3)
    middles = np.repeat(random.standard_normal((6, 32)), [400, 100, 30, 5, 2, 2], axis=0)
    middles /= np.linalg.norm(middles, axis=1, keepdims=True)
    crowd = middles + spread * random.standard_normal(middles.shape) / np.sqrt(32)
    x = np.vstack([crowd, random.standard_normal((500, 32)), np.tile(crowd[-1] * 3, (50, 1))])
    ids = random.permutation(len(x)).tolist()
    got, expected = _found(spark, [(i, v.tolist()) for i, v in zip(ids, x, strict=True)]), _plain(ids, x)
    assert got.keys() == expected.keys()
    assert all(got[i][0] <= expected[i][0] for i in ids)
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in expected.values())
    assert sum(got[i] == expected[i] for i in ids) >= (0.98 if spread < 0.25 else 0.8) * len(ids)


def test_pairs_at_the_limit(spark):
    """Pairs of a cosine just over the limit are found, those just below aren't linked."""
    random = np.random.default_rng(5)
    a, b = random.standard_normal((2, 3000, 24))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = np.where(np.arange(3000) % 2 == 0, 0.9501, 0.9499)[:, None]
    x = np.vstack([a, cosine * a + np.sqrt(1 - cosine ** 2) * b])
    got = _found(spark, [(i, v.tolist()) for i, v in enumerate(x)])
    linked = [got[i + 3000][1] == i for i in range(3000)]
    assert np.mean(linked[::2]) >= 0.95 and not any(linked[1::2])


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 2.0]), (3, [2.0, 4.0]), (3, [2.0, 4.0]), (9, [1e200, 2e200]), (None, [1.0, 2.0]), (1, None), (2, []),
            (4, [0.0, 0.0]), (6, [1.0, None]), (7, [nan, 1.0]), (8, [inf, 1.0]), (10, [1.0, 2.0, 0.0]), (11, [-1.0, -2.0])]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as row", "2 as ball", "3 as kept")
    got = sorted(map(tuple, duplicate_vectors(df).collect()), key=repr)
    alone = [(i, 0, i, True) for i in (None, 1, 2, 4, 6, 7, 8, 10, 11)]
    assert got == sorted([*alone, (5, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (9, 3, 3, False)], key=repr)
    assert duplicate_vectors(df.limit(0)).count() == 0
    assert [tuple(r) for r in duplicate_vectors(df.filter("vec_id = 4")).collect()] == [(4, 0, 4, True)]


def test_codes_are_balanced():
    x = np.random.default_rng(1).standard_normal((4000, 16)) * np.linspace(0.2, 3, 16) + 5
    mean, directions = learn_codes(x, 32)
    assert directions.shape == (16, 32)
    assert np.abs(((x - mean) @ directions >= 0).mean(axis=0) - 0.5).max() < 0.05
