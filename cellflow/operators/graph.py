"""Call-graph analytics: connected communities and link-based ranking.

Both are iterative Spark jobs over edge and vertex DataFrames.  Each round is
a few aggregations and joins; the lineage is cut every round with a reliable
``checkpoint()`` into the session's checkpoint folder, so a lost executor
only recomputes the current round.  A hub number (a contact centre called by
everyone) is handled by partial aggregation of the per-vertex minimum and
sums, and by adaptive skew splitting of the edge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 100


def call_edges(cdrs: DataFrame) -> DataFrame:
    """Calls with both numbers known, as (src, dst) in call direction (repeats kept)."""
    calls = cdrs.where(
        (F.col("billingType") == "call") & F.col("fromNumber").isNotNull() & F.col("toNumber").isNotNull()
    )
    return calls.select(F.col("fromNumber").alias("src"), F.col("toNumber").alias("dst"))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return int(row[0]), row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    bigger = both.where(F.col("v") > F.col("u")).join(low, "u")
    return bigger.select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("b").agg(F.min("a").alias("m"))
    joined = edges.join(low, "b")
    to_min = joined.where(F.col("a") != F.col("m")).select(F.col("m").alias("a"), F.col("a").alias("b"))
    centre = low.select(F.col("m").alias("a"), F.col("b"))
    return to_min.unionByName(centre).distinct()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label every vertex with the smallest vertex (code-point order) of its component.

    ``edges`` has columns ``src`` and ``dst`` (direction ignored, self-links
    allowed).  Returns (number, component, component_size).  Uses alternating
    large-star and small-star rounds, which turn each component into a star
    around its minimum in O(log^2 n) rounds.
    """
    vertices = edges.select(F.col("src").alias("number")).unionByName(edges.select(F.col("dst").alias("number")))
    vertices = vertices.distinct().checkpoint()
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct().checkpoint()
    seen = _fingerprint(links)
    for _ in range(max_rounds):
        links = _small_star(_large_star(links)).checkpoint()
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    label = links.groupBy("b").agg(F.min("a").alias("component"))
    labelled = vertices.join(label, vertices["number"] == label["b"], "left").select(
        "number", F.coalesce("component", "number").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("number", "component", "component_size")


def link_rank(
    edges: DataFrame, damping: float = 0.85, max_change: float = 1e-7, max_rounds: int = 200
) -> DataFrame:
    """The standard link-ranking score (PageRank) of a directed graph; ranks sum to 1.

    ``edges`` has columns ``src`` and ``dst``; duplicate edges and self-links
    are dropped.  Rank mass of vertices without outgoing edges is spread
    evenly over all vertices.  Power iteration stops once no rank changes by
    more than ``max_change`` of itself, a bound that doesn't depend on the
    size of the graph, and raises if ``max_rounds`` don't suffice.
    """
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    vertices = links.select(F.col("src").alias("v")).unionByName(links.select(F.col("dst").alias("v"))).distinct()
    out_degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    links = links.join(out_degree, "src").checkpoint()
    vertices = vertices.join(out_degree, vertices["v"] == out_degree["src"], "left").select(
        "v", F.coalesce("out", F.lit(0)).alias("out")
    ).checkpoint()
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("v").alias("number"), F.lit(None).cast("double").alias("rank"))
    ranks = vertices.select("v", "out", F.lit(1.0 / n).alias("rank")).checkpoint()
    for _ in range(max_rounds):
        contrib = links.join(ranks.select(F.col("v").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") / F.col("out")).alias("c")
        )
        dangling = ranks.where(F.col("out") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        updated = ranks.join(contrib, ranks["v"] == contrib["dst"], "left").select(
            "v",
            "out",
            F.col("rank").alias("_old"),
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dangling / F.lit(n))).alias(
                "rank"
            ),
        ).checkpoint()
        change = updated.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank"))).first()[0]
        ranks = updated.select("v", "out", "rank")
        if change < max_change:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
    return ranks.select(F.col("v").alias("number"), "rank")
