"""Near-duplicate embeddings by a subspace pigeonhole join.

Vectors are scaled to length 1, so a cosine of at least ``c`` means a squared
distance of at most ``2 - 2c``.  They are rotated, which spreads each vector
evenly, and split into blocks of ``BLOCK`` dimensions.  Squared distances add
up over the blocks, so two linked vectors are, in one block at least, within
that block's share of the distance.  Each block is range-joined under its own
share; the union of what the blocks find are the candidates, which the exact
cosine of the whole vectors confirms.  No link is lost.

Where vectors are compared.  Each vector has its home in the cell of its
nearest pivot; the pivots are drawn from the data.  If ``x`` has its home at
``q`` and a partner within ``r`` has its home at ``p``, then

    |x - p|^2 - |x - q|^2  <=  2 r |p - q|,

because the left side is linear in ``x`` and not positive at the partner.  A
vector meets the cells for which this holds and no others, and each pair meets
in one place, that of its two homes.

Scale.  Vectors in groups meet few other cells.  Vectors without any structure
are within reach of most cells, and comparing them takes the square of their
number.  Cells are cut into tiles, and each pair of tiles is a task's worth of
work, so a huge group of near copies is spread over many tasks.  Links are
counted where they are found and never written as rows: a tile gives each
vector's number of links and one edge per vector.  Equal vectors are folded
into one before the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.frames import settled
from cellflow.operators.graph import connected_components

MIN_COSINE = 0.9
#: Dimensions of a block.
BLOCK = 16
#: More than single precision can take from a block's squared distance.
ROUNDING = 1e-4
MAX_PIVOTS = 4096
#: Vectors that a tile has at most, but for chance.
TILE = 4096
#: Rows of a tile that are compared at a time.
STRIP = 512


def _unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for vec_id, values in zip(batch["vec_id"], batch["embedding"]):
            node = unit = None
            if values is not None and len(values):
                v = np.array([np.nan if x is None else x for x in values], np.float64)
                top = np.abs(v).max()
                if np.isfinite(v).all() and top > 0:
                    v = v / top + 0.0  # no negative zeros, and no overflow in the norm
                    unit = v / np.sqrt(v @ v)
                    node = xxhash.xxh3_128_digest(unit.tobytes())
            rows.append((vec_id, node, unit))
        yield pd.DataFrame(rows, columns=["vec_id", "node", "unit"]).astype({"vec_id": "Int64"})


def _homes(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances to all pivots, and the nearest pivot."""
    far = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
    return far, far.argmin(axis=1)


def _home_cells(pivots: np.ndarray):
    """How many vectors have their home in each cell."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(len(pivots), np.int64)
        for batch in batches:
            if len(batch):
                n += np.bincount(_homes(np.array(batch["unit"].tolist()), pivots)[1], minlength=len(pivots))
        yield pd.DataFrame({"cell": np.flatnonzero(n), "n": n[n > 0]})

    return run


def _meetings(pivots: np.ndarray, tiles: np.ndarray, min_cosine: float):
    """Adds to each vector its own tile and all tiles that can hold a partner, its own included."""
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine))
    first = np.concatenate(([0], np.cumsum(tiles)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apart = np.sqrt(np.maximum(_homes(pivots, pivots)[0], 0))
        of_cell = np.repeat(np.arange(len(tiles)), tiles)
        for batch in batches:
            if not len(batch):
                continue
            far, home = _homes(np.array(batch["unit"].tolist()), pivots)
            near = far - far.min(axis=1)[:, None] <= 2 * reach * apart[home] + 1e-6  # more than rounding can take away
            near[np.arange(len(home)), home] = True
            part = np.array([int.from_bytes(node[:8], "little") for node in batch["node"]], np.uint64) % tiles[home].astype(np.uint64)
            yield batch.assign(
                tile=(first[home] + part.astype(np.int64)).astype(np.int32),
                others=[np.flatnonzero(row).astype(np.int32) for row in near[:, of_cell]],
            )

    return run


def _first_linked(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column a number that those connected over links share, the place of one of the rows."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    turned = np.ascontiguousarray(linked.T)
    for start in np.flatnonzero(linked.any(axis=1)):
        if rows[start] >= 0:
            continue
        new = np.array([start])
        while len(new):
            rows[new] = start
            reached = np.flatnonzero(linked[new].any(axis=0) & (columns < 0))
            columns[reached] = start
            new = np.flatnonzero(turned[reached].any(axis=0) & (rows < 0))
    return rows, columns


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same one in every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _candidates(u: np.ndarray, v: np.ndarray, min_cosine: float) -> np.ndarray:
    """Whether each row of ``u`` and each of ``v`` are within a block's share of the distance in some block."""
    size = u.shape[1]
    u, v = ((x @ _rotation(size)).astype(np.float32) for x in (u, v))
    found = np.zeros((len(u), len(v)), bool)
    for at in range(0, size, BLOCK):
        x, y = u[:, at : at + BLOCK], v[:, at : at + BLOCK]
        share = (2 - 2 * min_cosine) * x.shape[1] / size + ROUNDING
        # With these two columns more, products are minus half the squared distances.
        x = np.column_stack([x, (x * x).sum(axis=1) / -2, np.ones(len(x), np.float32)])
        y = np.column_stack([y, np.ones(len(y), np.float32), (y * y).sum(axis=1) / -2]).T
        for i in range(0, len(x), STRIP):
            found[i : i + STRIP] |= x[i : i + STRIP] @ y >= np.float32(share / -2)
    return found


def _linked(u: np.ndarray, v: np.ndarray, min_cosine: float) -> np.ndarray:
    """Whether each row of ``u`` and each of ``v`` link: candidates that the exact cosine confirms."""
    found = _candidates(u, v, min_cosine)
    columns = np.flatnonzero(found.any(axis=0))
    rows = np.flatnonzero(found.any(axis=1))
    for i in range(0, len(rows), STRIP):
        places = np.ix_(rows[i : i + STRIP], columns)
        found[places] &= u[places[0].ravel()] @ v[columns].T >= min_cosine
    return found


def _tile_links(min_cosine: float):
    """Links between the vectors of two tiles, or of a tile with itself."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node", kind="stable")
        first, second = part[part["side"] != 1], part[part["side"] != 0]
        same = bool((part["side"] == 2).all())  # a tile with itself
        none = pd.DataFrame({"node": [], "links": [], "root": []})
        if not len(first) or not len(second):
            return none
        u, v = np.array(first["unit"].tolist()), np.array(second["unit"].tolist())
        linked = _linked(u, v, min_cosine)
        if same:
            linked |= linked.T  # rounding may tell the two apart
            np.fill_diagonal(linked, False)
        i, j = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if not len(i):
            return none
        linked, first, second = linked[np.ix_(i, j)], first.iloc[i], second.iloc[j]
        label_u, label_v = _first_linked(linked | np.eye(len(linked), dtype=bool) if same else linked)
        nodes = first["node"].to_numpy()
        out = [(nodes, linked @ second["times"].to_numpy(dtype=np.int64), nodes[label_u])]
        if not same:
            out.append((second["node"].to_numpy(), first["times"].to_numpy(dtype=np.int64) @ linked, nodes[label_v]))
        return pd.concat(pd.DataFrame({"node": n, "links": k, "root": r}) for n, k, r in out)

    return run


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding) with its links and component.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable over links, itself included) and kept.  Vectors
    that are NULL, empty or zero, or that hold NULL or non-finite values, are
    linked with nothing; so are vectors of different lengths.
    """
    shape = "vec_id long, node binary, unit array<double>"
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    rows = settled(plain.mapInPandas(_unit, shape), "vector-links")
    nodes = rows.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("times"), F.first("unit").alias("unit")
    )
    nodes = settled(nodes, "vector-links")
    found = None
    sizes = nodes.groupBy(F.size("unit").alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()  # a few vector lengths
    for size, n in sorted(map(tuple, sizes)):
        links = _links(nodes.where(F.size("unit") == size), n, min_cosine)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = settled(found, "vector-links")
    label = connected_components(found.select(F.col("root").alias("src"), F.col("node").alias("dst")).distinct())
    label = label.select(F.col("number").alias("node"), F.col("component").alias("part"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = nodes.select("node", "vec_id", "times").join(counts, "node", "left").join(label, "node", "left")
    parts = parts.withColumn("part", F.coalesce("part", "node"))
    first = parts.groupBy("part").agg(F.min("vec_id").alias("component_id"))
    links = (F.coalesce("links", F.lit(0)) + F.col("times") - 1).cast("long")
    parts = parts.join(first, "part").select("node", links.alias("n_links"), "component_id")
    out = rows.select("vec_id", "node").join(parts, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(nodes: DataFrame, n: int, min_cosine: float) -> DataFrame:
    """Links of vectors of one length: node, links (weighted by copies) and root, by tile."""
    wanted = min(MAX_PIVOTS, math.ceil(n / TILE))
    draw = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(min(1.0, 1.2 * wanted / n + 1e-9) * (1 << 30)) + 1
    pivots = nodes.where(draw).select("node", "unit").orderBy("node").limit(wanted).collect()
    pivots = pivots or nodes.select("node", "unit").orderBy("node").limit(1).collect()
    centres = np.array([r["unit"] for r in pivots])
    homes = nodes.select("unit").mapInPandas(_home_cells(centres), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    tiles = np.ones(len(centres), np.int64)
    for cell, count in homes.collect():  # a row per pivot
        tiles[cell] = math.ceil(count / TILE)
    shape = "node binary, times long, unit array<double>, tile int, others array<int>"
    placed = nodes.select("node", "times", "unit").mapInPandas(_meetings(centres, tiles, min_cosine), shape)
    paired = placed.withColumn("other", F.explode("others")).select(
        F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"),
        F.when(F.col("tile") == F.col("other"), 2).when(F.col("tile") < F.col("other"), 0).otherwise(1).alias("side"),
        "node", "times", "unit",
    )
    return paired.groupBy("a", "b").applyInPandas(_tile_links(min_cosine), "node binary, links long, root binary")
