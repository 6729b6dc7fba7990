"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold.  Candidates share a table key, and table keys are
formed by *pairing* the keys of two small collections: with ``tables`` bands
in each collection, ``2 * tables`` bands give ``tables ** 2`` table keys, so
the MinHash work is about the square root of what independent tables need.
Every link is confirmed on the full shingle sets.

Scale.  Documents with equal sets are folded into one class before anything
else, so a huge group of copies costs one row.  A text is first
compared with one leader of its table keys only; what this connects needs no
further comparison, and only pairs that lie in one key but in different
components are compared afterwards.  No key is capped or skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.frames import settled
from cellflow.llm.shingles import shingle_set
from cellflow.operators.graph import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Bands per collection and MinHash values per band.  At similarity 0.8 a pair
#: meets in some table key with probability (1 - (1 - 0.8**4)**14)**2 = 0.9988.
TABLES, BAND = 14, 4
#: 64-bit words of a set's parity sketch.
PARITY_WORDS = 16
#: Shingle sets handed to Spark at once.  A set takes more memory than its text, so they go in smaller batches.
SETS = 1000


def _band_keys(shingles: np.ndarray, odd: np.ndarray, add: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of MinHash values."""
    low = np.full(len(odd), 0xFFFFFFFF, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(x), 1 << 14):
        np.minimum(low, (x[i : i + (1 << 14)] * odd[:, None] + add[:, None]).min(axis=1), out=low)
    mix = np.random.default_rng(5).integers(1, 2**63, BAND, dtype=np.uint64) | np.uint64(1)
    return (low.reshape(-1, BAND).astype(np.uint64) * mix).sum(axis=1).view(np.int64)


def _signatures(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng(11)
        odd = rng.integers(1, 2**31, 2 * TABLES * BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        add = rng.integers(0, 2**32, 2 * TABLES * BAND, dtype=np.uint32)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, width)
                if len(s):
                    keys = _band_keys(s, odd, add)
                    rows.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()), keys[:TABLES], keys[TABLES:]))
                else:
                    rows.append((doc_id, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "node", "first", "second"]).astype(
                {"doc_id": "Int64"}
            )

    return run


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of shingles falls on them.

    Each shingle in which two sets differ flips one bit, so the sketches of
    two sets never differ in more bits than the sets do in shingles.
    """
    bits = np.bincount((shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), SETS):
                sets = [shingle_set(text, width) for text in batch["text"].iloc[i : i + SETS]]
                yield pd.DataFrame(
                    {
                        "node": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                        "shingles": [s.view(np.int64) for s in sets],
                        "parity": [_parity(s) for s in sets],
                    }
                )

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Those of the (src, dst) pairs whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("src"), F.col("shingles").alias("_s"))
    right = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("_d"))
    both = F.size(F.array_intersect("_s", "_d"))
    joined = pairs.join(left, "src").join(right, "dst").select(
        "src", "dst", both.alias("_both"), (F.size("_s") + F.size("_d")).alias("_all")
    )
    return joined.where(100 * F.col("_both") >= min_percent * (F.col("_all") - F.col("_both"))).select("src", "dst")


def _still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members, with their component (part), of the keys that hold several components."""
    label = connected_components(links).select(F.col("number").alias("node"), F.col("component").alias("part"))
    placed = members.join(label, "node", "left").withColumn("part", F.coalesce("part", "node"))
    split = placed.groupBy("key").agg(F.min("part").alias("_a"), F.max("part").alias("_b")).where("_a != _b").select("key")
    return settled(placed.join(split, "key"), "near-duplicates")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its near-duplicate component.

    Returns doc_id, n_shingles, node (the digest of the shingle set; NULL for
    a text without words), component_id (the smallest doc_id reachable over
    links, itself included) and kept (``doc_id`` is its ``component_id``).
    NULL, empty and all-blank texts have no shingles and are linked with
    nothing.  Repeated rows give repeated result rows; rows that share a
    doc_id but not their text are compared as separate texts.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = settled(
        texts.mapInPandas(
            _signatures(shingle_words),
            "doc_id long, n_shingles long, node binary, first array<long>, second array<long>",
        ),
        "near-duplicates",
    )
    classes = settled(
        rows.where(F.col("node").isNotNull()).groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("first").alias("first"),
            F.first("second").alias("second"),
        ),
        "near-duplicates",
    )
    bands = classes.select("node", "size", "second", F.posexplode("first").alias("i", "k")).withColumn(
        "band", F.xxhash64("i", "k")
    ).drop("i", "k")
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    tabled = bands.join(shared, "band").select("node", "size", "band", F.posexplode("second").alias("j", "k"))
    tabled = tabled.select("node", "size", F.xxhash64("band", "j", "k").alias("key"))
    # A key is led by its most central text, the one that meets most others over all its keys:
    # of an original and its edited copies that is mostly the original, to which all copies are close.
    met = tabled.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = settled(tabled.join(met, "key"), "near-duplicates")
    central = met.groupBy("node").agg(F.sum("n").alias("weight"))
    met = met.join(central, "node").select("key", "node", "size", "weight")
    leaders = met.groupBy("key").agg(F.max(F.struct("weight", "node", "size")).alias("lead"))
    leaders = leaders.select("key", F.col("lead.node").alias("src"), F.col("lead.size").alias("src_size"), F.col("lead.weight").alias("src_weight"))
    members = settled(met.drop("weight").join(leaders, "key"), "near-duplicates")

    wanted = members.select("node").distinct().join(classes.select("node", "doc_id"), "node")
    wanted = wanted.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"))
    sets = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi").dropDuplicates(["text"])
    sets = settled(
        sets.select("text").mapInPandas(_sets(shingle_words), "node binary, shingles array<long>, parity array<long>").dropDuplicates(["node"]),
        "near-duplicates",
    )

    similar = lambda a, b: 100 * F.least(a, b) >= min_percent * F.greatest(a, b)
    led = members.where((F.col("node") != F.col("src")) & similar("size", "src_size"))
    # First one leader for each text, which connects most of every large group.
    first = led.groupBy(F.col("node").alias("dst")).agg(F.max(F.struct("src_weight", "src"))["src"].alias("src")).select("src", "dst")
    links = settled(_confirmed(first, sets, min_percent), "near-duplicates")
    # Then the leaders of the keys whose members aren't connected yet.
    placed = _still_apart(members, links)
    leads = placed.where(F.col("node") == F.col("src")).select("key", F.col("part").alias("_part"))
    second = placed.join(leads, "key").where((F.col("part") != F.col("_part")) & similar("size", "src_size"))
    second = second.select("src", F.col("node").alias("dst")).distinct()
    links = settled(links.unionByName(_confirmed(second, sets, min_percent)), "near-duplicates")
    # At last every pair that shares a key but no component.
    placed = _still_apart(placed.drop("part"), links)
    # Sketches that differ in too many bits rule a pair out within the join; the rest is confirmed in full.
    words = [F.col("parity")[i].alias(f"w{i}") for i in range(PARITY_WORDS)]
    placed = placed.select("key", "size", "node", "src", "part").join(sets.select("node", *words), "node")
    other = placed.select("key", *[F.col(c).alias(f"_{c}") for c in placed.columns if c not in ("key", "src")])
    differing = sum((F.bit_count(F.col(f"w{i}").bitwiseXOR(F.col(f"_w{i}"))) for i in range(PARITY_WORDS)), F.lit(0))
    apart = placed.join(other, (placed["key"] == other["key"]) & (F.col("part") < F.col("_part")) & (
        (F.col("node") != F.col("src")) & (F.col("_node") != F.col("src")) & similar("size", "_size")
        & (differing * (100 + min_percent) <= (F.col("size") + F.col("_size")) * (100 - min_percent))
    ))
    apart = apart.select(F.col("node").alias("src"), F.col("_node").alias("dst")).distinct()
    links = settled(links.unionByName(_confirmed(apart, sets, min_percent)), "near-duplicates")

    label = connected_components(links).select(F.col("number").alias("node"), F.col("component").alias("part"))
    parts = classes.select("node", "doc_id").join(label, "node", "left").select(
        "node", "doc_id", F.coalesce("part", "node").alias("part")
    )
    first = parts.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    parts = parts.join(first, "part").select("node", "component_id")
    out = rows.select("doc_id", "n_shingles", "node").join(parts, "node", "left").select(
        "doc_id", "n_shingles", "node",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, columns unchanged.

    The document with the smallest doc_id stays.  Of repeated rows of that
    document one stays; texts without words are linked with nothing and all stay.
    """
    kept = near_duplicates(docs, shingle_words, min_percent).where("kept")
    keep = kept.where(F.col("node").isNotNull()).select("doc_id", "node").distinct()
    sized = docs.withColumn("_words", F.coalesce(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False)))
    keep = keep.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    full = sized.where("_words").join(keep, sized["doc_id"].eqNullSafe(keep["_id"]), "left_semi")
    full = full.dropDuplicates(["doc_id", "text"])
    return full.unionByName(sized.where("NOT _words")).select(*docs.columns)
