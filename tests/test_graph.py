"""Call-graph jobs against brute-force versions."""

import numpy as np
import pytest

from cellflow.functions.decode import decode_cdrs
from cellflow.operators.graph import call_edges, connected_components, link_rank


def brute_components(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def brute_rank(edges):
    links = sorted({(a, b) for a, b in edges if a != b})
    vertices = sorted({x for e in links for x in e})
    idx = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    out = np.zeros(n)
    for a, _ in links:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        c = np.zeros(n)
        for a, b in links:
            c[idx[b]] += r[idx[a]] / out[idx[a]]
        new = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
        done = np.abs(new - r).sum() < 1e-15
        r = new
        if done:
            break
    return {v: r[idx[v]] for v in vertices}


# A made-up graph: a long chain (slow for plain label propagation), a star, a self-call and a pair.
MADE_UP = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40, 0, -1)] + [
    ("hub", f"s{i}") for i in range(5)] + [("solo", "solo"), ("x", "y"), ("y", "x")]


@pytest.fixture(scope="module")
def table_edges(spark, data_root):
    cdrs = decode_cdrs(spark.read.parquet(f"{data_root}/sf0.001/cdr_feed.parquet"))
    return call_edges(cdrs)


@pytest.mark.parametrize("source", ["made_up", "table"])
def test_components(spark, table_edges, source):
    edges = spark.createDataFrame(MADE_UP, "src string, dst string") if source == "made_up" else table_edges
    pairs = [(r.src, r.dst) for r in edges.collect()]
    got = {r.number: (r.component, r.component_size) for r in connected_components(edges).collect()}
    assert got == brute_components(pairs)


@pytest.mark.parametrize("source", ["made_up", "table"])
def test_rank(spark, table_edges, source):
    edges = spark.createDataFrame(MADE_UP, "src string, dst string") if source == "made_up" else table_edges
    want = brute_rank([(r.src, r.dst) for r in edges.collect()])
    got = {r.number: r.rank for r in link_rank(edges).collect()}
    assert set(got) == set(want)
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9
