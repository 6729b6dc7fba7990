"""Clusters by pivot bounds against comparing every vector with every centroid."""

import hashlib
import math

import numpy as np

from cellflow.llm import centroid_clusters as cc

SHAPE = "vec_id long, embedding array<float>, cluster string"


def brute_force(rows, dims, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in e]) for i, e in rows
            if e is not None and len(e) == dims and all(x is not None and math.isfinite(x) for x in e)]
    order = sorted((r for r in kept if r[0] is not None), key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in kept]
        for c in range(len(centroids)):
            own = [v for (_, v), n in zip(kept, near) if n == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    sums = {c: sum(d for _, n, d in found if n == c) for c in range(k)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((str(i), c, d, sums[c], sum(sums.values()), digest[c]) for i, c, d in found))


def test_clusters_equal_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(5, 8))
    rows = [(i, (middles[i % 5] + rng.normal(size=8) * 0.1).astype("f4").tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(150)]  # a third of all rows alike
    rows += [rows[3], rows[3], (None, rows[4][1]), (2000, None), (2001, [0.0] * 7), (2002, [0.0] * 7 + [None]), (2003, [])]
    rows += [(2004, [0.0] * 7 + [math.nan]), (2005, [0.0] * 7 + [math.inf]), (2006, [0.0] * 8)]
    table = spark.createDataFrame([(*r, "own column") for r in rows], SHAPE).repartition(5)
    got = cc.clustered(table, dims=8, k=12)
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == brute_force(rows, 8, 12, 3)


def test_bounds_never_exceed_the_distance_and_rule_out_most_far_centroids():
    rng = np.random.default_rng(5)
    middles = rng.integers(-4000, 4000, (8, 6))
    v = middles[rng.integers(0, 8, 2000)] + rng.integers(-40, 40, (2000, 6))
    search = cc.PivotSearch(middles, middles + 3)
    low = search.bounds(cc.distances(v, middles))
    exact = np.stack([((v - c) ** 2).sum(1) for c in search.centroids], axis=1)
    assert (low <= exact).all()
    assert (low <= exact.min(1)[:, None]).mean() < 0.3


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, -0.25], None), (None, [0.5, 1.0], None), (3, [1e9, 0.0], None)], SHAPE)
    got = cc.clustered(table, dims=2)
    assert sorted((str(r.vec_id), r.distance) for r in got.collect()) == [("1", 0), ("None", 0)]
    assert cc.clustered(table.limit(0), dims=2).columns == got.columns
    assert cc.clustered(table.limit(0), dims=2).count() == 0
