"""Mixing sources of text to target weights.

Each source's words are packed into a stream of fixed-length blocks.  Output
shards of ``SHARD_BLOCKS`` slots draw how many blocks they take of each source
from a multinomial, the slots of a source are mapped through pseudorandom
permutations of its block numbers (a new one for each pass over the source),
and blocks are joined by number.  A source is thus read in full before any
block of it repeats, and any shard can be computed alone.

Draws vary, so a source can get a few slots more or less than its target; the
surplus slots of some sources are handed to those that fell short, which makes
every source's total exact to a block.

Scale.  Word counts and block numbers are shuffled, not texts.  A source is
cut into chunks of documents for its running word count, so a source that
holds most rows is no single task.  One row per *source* reaches the driver,
as the weights themselves are set per source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.llm.frames import settled

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
CHUNK_ROWS = 20_000


def share_out(sizes: list[int], weights: list[float], max_passes: float = MAX_PASSES) -> list[float]:
    """Targets by weight that add up to all of ``sizes``, none above ``max_passes`` times its size.

    What a full source can't take is shared among the others by weight, again
    and again, until none is above its limit.
    """
    limits = [max_passes * s for s in sizes]
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_ and left > 0:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= limits[i]}
        for i in full or open_:
            targets[i] = limits[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(limits[i] for i in full)
        open_ -= full
    return targets


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a keyed pseudorandom permutation of 0 .. n-1 sends each of ``index``.

    A four-round Feistel network over the next even number of bits, repeated
    for values that land outside the range.
    """
    half = max(1, ((max(n - 1, 1)).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * k
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _sized(docs: DataFrame, key: bool) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    columns = [F.md5(F.concat_ws("|", F.col("doc_id").cast("string"), F.col("source"), text)).alias("key")] if key else []
    return docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), *columns)


class Mix:
    """A mix of ``docs`` (doc_id, source, text): its sources, placed documents and drawn blocks.

    ``weights`` repeat over the sources in code-point order, NULL last.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7, keyed: bool = False):
        self.spark, self.seed = docs.sparkSession, seed
        rows = settled(_sized(docs, keyed), "mixing")
        sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
        sources.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8")))
        self.names = [r["source"] for r in sources]
        self.sizes = [r["size"] for r in sources]
        self.targets = share_out(self.sizes, [weights[i % len(weights)] for i in range(len(sources))])
        self.blocks = [-(-s // BLOCK_WORDS) for s in self.sizes]
        # Slots by the mean length of the source's blocks, as its last block can be short.
        self.slots = [
            min(MAX_PASSES * b, round(t * b / s)) if s else 0 for t, b, s in zip(self.targets, self.blocks, self.sizes)
        ]
        listed = [(i, r["source"], r["size"], t) for i, (r, t) in enumerate(zip(sources, self.targets))]
        self.sources = self.spark.createDataFrame(listed, "source_no int, _source string, source_size long, target double")
        self.documents = self._placed(rows, sum(r["n"] for r in sources))

    def _placed(self, rows: DataFrame, n: int) -> DataFrame:
        """Documents with the place of their first word in the source's stream."""
        named = rows.join(F.broadcast(self.sources), rows["source"].eqNullSafe(F.col("_source"))).drop("_source")
        chunks = -(-n // CHUNK_ROWS) or 1
        named = named.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "size"), F.lit(chunks)))
        before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        starts = named.groupBy("source_no", "chunk").agg(F.sum("size").alias("_size"))
        starts = starts.select("source_no", "chunk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
        inside = Window.partitionBy("source_no", "chunk").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
        placed = named.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        placed = placed.join(starts, ["source_no", "chunk"]).withColumn("start", F.col("_start") + F.col("_before"))
        return placed.drop("chunk", "_start", "_before")

    def draws(self) -> DataFrame:
        """Slots by output shard: shard, source_no, first (slot number in the source), n."""
        slots, seed, total = np.array(self.slots, np.int64), self.seed, int(sum(self.slots))
        shape = "shard long, source_no int, n long"

        def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for shard in batch["id"]:
                    size = min(SHARD_BLOCKS, total - shard * SHARD_BLOCKS)
                    n = np.random.default_rng([seed, shard]).multinomial(size, slots / total)
                    yield pd.DataFrame({"shard": shard, "source_no": np.flatnonzero(n), "n": n[n > 0]})

        drawn = self.spark.range(-(-total // SHARD_BLOCKS)).mapInPandas(draw, shape)
        before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        drawn = settled(drawn.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), "mixing")
        got = np.zeros(len(slots), np.int64)
        for source_no, n in drawn.groupBy("source_no").agg(F.sum("n")).collect():  # one row per source
            got[source_no] = n
        short = np.maximum(slots - got, 0)
        limit = F.array(*[F.lit(int(s)) for s in slots]).cast("array<bigint>") if len(slots) else F.array().cast("array<bigint>")
        drawn = drawn.withColumn("kept", F.greatest(F.lit(0), F.least("n", F.get(limit, F.col("source_no")) - F.col("first"))))
        # Only the last shards of a source have surplus slots, so these are few rows.
        over = drawn.where("n > kept").select("shard", "source_no", (F.col("n") - F.col("kept")).alias("n"))
        order = Window.orderBy("source_no", "shard").rowsBetween(Window.unboundedPreceding, -1)
        over = over.select("shard", "n", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("at"))

        def hand_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ends = np.cumsum(short)
            for batch in batches:
                rows = []
                for shard, n, at in zip(batch["shard"], batch["n"], batch["at"]):
                    for i in range(int(np.searchsorted(ends, at, "right")), len(ends)):
                        low, high = max(at, ends[i] - short[i]), min(at + n, ends[i])
                        if low >= at + n:
                            break
                        if high > low:
                            rows.append((shard, i, got[i] + low - (ends[i] - short[i]), high - low))
                yield pd.DataFrame(rows, columns=["shard", "source_no", "first", "n"])

        handed = over.mapInPandas(hand_on, "shard long, source_no int, first long, n long")
        return drawn.where("kept > 0").select("shard", "source_no", "first", F.col("kept").alias("n")).unionByName(handed)

    def taken_blocks(self) -> DataFrame:
        """Every slot's block: shard, source_no, block, pass (how often the source was read before)."""
        blocks, seed = self.blocks, self.seed

        def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for shard, source_no, first, n in zip(*(batch[c] for c in ("shard", "source_no", "first", "n"))):
                    slot = np.arange(first, first + n)
                    passes, index = slot // blocks[source_no], slot % blocks[source_no]
                    block = np.empty_like(index)
                    for p in np.unique(passes):
                        at = passes == p
                        block[at] = permuted(index[at], blocks[source_no], hash((seed, int(source_no), int(p))) & (2**63 - 1))
                    yield pd.DataFrame({"shard": shard, "source_no": source_no, "block": block, "pass": passes})

        return self.draws().mapInPandas(mapped, "shard long, source_no int, block long, pass int")

    def taken_parts(self, *keep: str) -> DataFrame:
        """Parts of documents in each block, with the passes that take them.

        Columns: the document's, from_word and to_word (in the document, end
        exclusive) and passes (array; empty for a block that no slot took).
        """
        last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
        parts = self.documents.where("size > 0").withColumn(
            "block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), last))
        )
        parts = parts.withColumn("from_word", F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("start")))
        parts = parts.withColumn("to_word", F.least("size", (F.col("block") + 1) * BLOCK_WORDS - F.col("start")))
        passes = self.taken_blocks().groupBy("source_no", "block").agg(F.collect_list("pass").alias("passes"))
        # Spark sizes the blocks by the few rows they are drawn from, and would broadcast them at any size.
        joined = parts.join(passes.hint("merge"), ["source_no", "block"], "left")
        return joined.withColumn("passes", F.coalesce("passes", F.array().cast("array<int>"))).drop("block")


def mix_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How many words the mix takes of each row of ``docs``, repeats counted.

    Returns doc_id, source, size, source_size, target (its source's) and
    taken.  NULL and empty texts have size 0 and give 0 words; a NULL source
    is a source of its own.  The same input gives the same mix.
    """
    mix = Mix(docs, weights, seed)
    row = ["doc_id", "source", "size", "source_size", "target"]
    words = F.size("passes") * (F.col("to_word") - F.col("from_word"))
    taken = mix.taken_parts().groupBy(*row, "start").agg(F.sum(words).cast("long").alias("taken")).drop("start")
    return taken.unionByName(mix.documents.where("size = 0").select(*row, F.lit(0).cast("long").alias("taken")))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The mix as rows with the columns of ``docs``: one row per document and pass over its source.

    ``text`` holds the words that this pass takes of the document: the text
    as it is if that is all of them, else its runs of words, a line each.
    ``n_chars``, if there is one, is counted anew.  Texts without words are in
    no block and leave the mix.
    """
    parts = Mix(docs, weights, seed, keyed=True).taken_parts().where(F.size("passes") > 0)
    parts = parts.select("key", "start", "size", "from_word", "to_word", F.explode("passes").alias("pass"))
    runs = parts.groupBy("key", "start", "size", "pass").agg(F.sort_array(F.collect_list(F.struct("from_word", "to_word"))).alias("runs"))
    keyed = docs.withColumn(
        "_key", F.md5(F.concat_ws("|", F.col("doc_id").cast("string"), F.col("source"), F.coalesce("text", F.lit(""))))
    ).dropDuplicates(["_key"])
    joined = keyed.join(runs.select(F.col("key").alias("_key"), F.col("size").alias("_size"), F.col("runs").alias("_runs")), "_key")

    @F.pandas_udf("string")
    def cut(text: pd.Series, size: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for t, n, parts in zip(text, size, runs):
            merged: list[list[int]] = []
            for part in parts:
                a, b = part["from_word"], part["to_word"]
                if merged and merged[-1][1] == a:
                    merged[-1][1] = b
                else:
                    merged.append([a, b])
            if merged != [[0, n]]:
                words = [m.span() for m in re.finditer(WORD, t)]
                t = "\n".join(t[words[a][0] : words[b - 1][1]] for a, b in merged)
            out.append(t)
        return pd.Series(out, dtype=object)

    out = joined.withColumn("text", cut("text", "_size", "_runs"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*docs.columns)
