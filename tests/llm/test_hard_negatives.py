"""Cover-tree search against a comparison of all pairs, over small vectors that the tests build."""

import numpy as np
import pytest

from retailvault.llm import hard_negatives as h

SCHEMA = "id long, label long, vector array<double>, score string"


def expected(rows, anchors, positives=5, negatives=5):
    usable = {}
    for i, label, v, _ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    out = set()
    for a in set(anchors) & set(usable):
        ranked = sorted((-score(a, b), b) for b in usable if b != a)
        for p, i in [x for x in ranked if usable[x[1]][0] == usable[a][0]][:positives]:
            near = [(n, j) for n, j in ranked if usable[j][0] != usable[a][0] and -80 * p <= -100 * n <= -100 * p]
            out |= {(a, i, r, j, -p, -n) for r, (n, j) in enumerate(near[:negatives], 1)}
    return out


@pytest.mark.parametrize("tree,leaf", [(8192, 128), (90, 8)])
def test_equals_all_pairs(spark, tree, leaf):
    random = np.random.default_rng(5)
    middles = random.normal(size=(12, 6)) * 30
    vectors = np.floor(middles[random.integers(0, 12, 700)] + random.normal(size=(700, 6)) * 9)
    vectors[100:200] = vectors[100]  # many equal vectors
    rows = [(i, int(random.integers(0, 4)), [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(900, None, [1.0], ""), (901, 1, None, ""), (902, 1, [None, 1.0], ""), (903, 1, [float("nan")], ""), (904, 1, [float("inf")], ""),
             (905, 1, [], ""), (906, 2, [50.0, 9.0], ""), (7, 9, [1.0] * 6, ""), rows[30], (None, 1, [1.0], "")]
    anchors = [*range(0, 700, 23), 110, 905, 906, 900, 5000]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = h.hard_negatives(frame, spark.createDataFrame([(a,) for a in anchors * 2], "id long"), tree=tree, leaf=leaf)
    assert {tuple(r) for r in got.collect()} == expected(rows, anchors)


def test_balls_cover_their_points():
    points, norm = h.augmented(np.random.default_rng(2).normal(size=(3000, 5)))
    centres, radii, parents, leaf_of = h.cover_tree(points, norm)
    ball = leaf_of.copy()
    while (ball >= 0).any():
        inside = ball >= 0
        away = np.linalg.norm(points[inside] - points[centres[ball[inside]]], axis=1)
        assert (away <= radii[ball[inside]] + 1e-6).all()
        ball[inside] = parents[ball[inside]]
    assert np.bincount(leaf_of).max() <= h.LEAF


def test_search_leaves_out_most_balls_of_clustered_points():
    random = np.random.default_rng(3)
    clusters = random.normal(size=(40, 8)) * 50
    points, norm = h.augmented(np.repeat(clusters, 100, axis=0) + random.normal(size=(4000, 8)))
    centres, radii, parents, leaf_of = h.cover_tree(points, norm)
    leaves = np.unique(leaf_of)
    lower, upper = h.bounds(points[:1], points[centres[leaves]], radii[leaves], norm)
    best = np.sort(points[:1] @ points.T)[0, -5]
    assert (upper[0] >= best).mean() < 0.2


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert h.hard_negatives(none, none).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], "")], SCHEMA)
    assert h.hard_negatives(one, one).count() == 0
