"""Exact k-means over integer vectors, with Ptolemaic bounds in place of most distances.

For any pivots p and s, vector x and centroid c, Ptolemy's inequality gives

    d(x, c) >= |d(x, p) d(c, s) - d(x, s) d(c, p)| / d(p, s).

The pivots are the starting centroids, taken in fixed pairs.  A vector's
distances to them never change, so they are computed once and kept beside it;
each round then needs only the centroids' own pivot distances to bound every
pair.  Bounds are rounded down by more than the error of double precision, and
every centroid whose bound doesn't exceed the best distance known so far is
checked in whole numbers, so the result equals a full comparison, ties
included.

Scale.  A round is one pass over the kept vectors.  Each partition sends one
row of sums per cluster, so a cluster that holds most vectors is no hot key;
the driver holds ``k`` centroids and nothing that grows with the vectors.

Odd rows.  Vectors that are NULL, of another length, or hold a NULL or
non-finite component belong to no cluster and are left out, as are those with
a component beyond ``MAX_COMPONENT`` after scaling, whose squared distances
would not fit in 64 bits.  Repeated rows each count.  A vector without an id
starts no cluster unless there are fewer than ``k`` others.  With fewer than
``k`` vectors there are as many clusters as vectors, and none for an empty
table.  Columns other than ``vec_id`` and ``embedding`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.frames import settled

MAX_COMPONENT = 2**27
# Relative error allowed for in a bound; products and roots of doubles stay far below it.
SLACK = 1e-12


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id`` and ``v``: the usable vectors, each component x as floor(scale * x)."""
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < MAX_COMPONENT, F.lit(False)))
    return vectors.where((F.size("embedding") == dims) & fits).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v")
    )


def starting_vectors(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.select("v", drawn.alias("drawn")).orderBy(F.asc_nulls_last("drawn"), "v").limit(k).collect()
    return np.array([r["v"] for r in first], np.int64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of every row of ``a`` to every row of ``b``, which is short."""
    return np.sqrt(np.stack([((a - row) ** 2).sum(1) for row in b], axis=1).astype(np.float64))


class PivotSearch:
    """Nearest centroids by fixed pivot pairs; made anew for each round's ``centroids``."""

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray):
        self.centroids = centroids
        self.theirs = distances(centroids, pivots)
        between = distances(pivots, pivots)
        self.pairs = [(p, p + 1, between[p, p + 1]) for p in range(0, len(pivots) - 1, 2) if between[p, p + 1] > 0]

    def bounds(self, own: np.ndarray) -> np.ndarray:
        """Lower bounds of squared distances, from the vectors' ``own`` distances to the pivots."""
        low = np.zeros((len(own), len(self.centroids)))
        for p, s, apart in self.pairs:
            one = own[:, p, None] * self.theirs[None, :, s]
            other = own[:, s, None] * self.theirs[None, :, p]
            np.maximum(low, (np.abs(one - other) - SLACK * (one + other)) / apart, out=low)
        return low**2 * (1 - SLACK)

    def nearest(self, v: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid (the smaller number on ties) and its squared distance."""
        low = self.bounds(own)
        near = low.argmin(1)
        best = ((v - self.centroids[near]) ** 2).sum(1)
        guessed = near.copy()
        for c, centroid in enumerate(self.centroids):
            rows = np.flatnonzero((low[:, c] <= best) & (guessed != c))
            exact = ((v[rows] - centroid) ** 2).sum(1)
            closer = (exact < best[rows]) | ((exact == best[rows]) & (c < near[rows]))
            near[rows[closer]], best[rows[closer]] = c, exact[closer]
        return near, best


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(dtype)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with ``own``, their distances to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = distances(_matrix(batch["v"], np.int64), pivots)
                ends = np.arange(len(own) + 1, dtype=np.int32) * own.shape[1]
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(own.ravel()))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], column], ["vec_id", "v", "own"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(measure, f"vec_id {id_type}, v array<int>, own array<double>")


def cluster_sums(vectors: DataFrame, search: PivotSearch) -> dict[int, np.ndarray]:
    """Per non-empty cluster, the floor of its vectors' mean."""
    k, dims = search.centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            v = _matrix(batch["v"], np.int64)
            near, _ = search.nearest(v, _matrix(batch["own"], np.float64))
            n += np.bincount(near, minlength=k)
            for c in np.unique(near):
                sums[c] += v[near == c].sum(0)
        full = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"cluster": full.astype(np.int32), "n": n[full], "sums": list(sums[full])})

    parts = vectors.mapInArrow(add, "cluster int, n long, sums array<long>")
    total = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))) for i in range(dims)])
    return {row[0]: np.array([s // row[1] for s in row[2:]], np.int64) for row in total.collect()}  # k rows at most


def clustered(
    vectors: DataFrame, dims: int = 64, k: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Each usable vector's cluster after ``rounds`` rounds of k-means.

    Returns vec_id, cluster, distance (squared, to the cluster's centroid),
    cluster_inertia and inertia (distance summed over the cluster and over
    all; NULL beyond 64 bits) and centroid_sha256.
    """
    spark = vectors.sparkSession
    vectors = whole_vectors(vectors, dims, scale)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    shape = f"vec_id {id_type}, cluster int, distance long"
    centroids = pivots = starting_vectors(vectors, k, seed)
    if not len(pivots):
        return spark.createDataFrame([], f"{shape}, cluster_inertia long, inertia long, centroid_sha256 string")
    vectors = settled(with_pivot_distances(vectors, pivots), "clusters")
    for _ in range(rounds):
        moved = cluster_sums(vectors, PivotSearch(pivots, centroids))
        centroids = np.array([moved.get(c, old) for c, old in enumerate(centroids)])
    search = PivotSearch(pivots, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, best = search.nearest(_matrix(batch["v"], np.int64), _matrix(batch["own"], np.float64))
            columns = [batch["vec_id"], pa.array(near.astype(np.int32)), pa.array(best)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = settled(vectors.mapInArrow(assign, shape), "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.try_sum("distance")).collect())  # k rows at most
    total = None if None in sums.values() or sum(sums.values()) >= 2**63 else sum(sums.values())
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    about = spark.createDataFrame(
        [(c, sums[c], total, digests[c]) for c in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
