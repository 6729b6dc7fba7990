"""Draw documents that resemble a target text collection, by importance resampling.

A text's features are its runs of one to three consecutive words, hashed into
buckets.  A bucket's gain is the logarithm of how much likelier it is in the
target than in the documents; a document's weight is the sum of its features'
gains.  Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, in proportion to their importance.

Hashing.  Texts are taken a few megabytes of words at a time.  The distinct
features of such a piece are grouped by length in bytes; each group is a matrix
with a feature in each row, and the CRC-32 of all its rows is advanced column
by column.  Buckets are then dealt back to every place a feature stands.

Scale.  Two passes over the texts, neither of which shuffles them: bucket
counts (a fixed number of rows for each partition), then weights.  Scores are
ranked by sorting short rows into ranges and counting rows before each range,
so no task sees all documents.

Odd rows.  A NULL text or one without words has no features and weight 0.
Repeated rows each count and each can be drawn; ties go to the smaller
``doc_id``.  A document without an id has no score and is never drawn.  With an
empty table, on either side, all buckets count as unseen there.  Columns other
than ``doc_id`` and ``text`` are ignored, unless ``drawn`` returns them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.llm.frames import settled

BUCKETS = 10_000
MAX_WORDS = 3
MIN_WORDS = 20
PERCENT = 5
PIECE_BYTES = 2 << 20
# Longer features are rare, and each is hashed by itself.
LONGEST_ROW = 128

#: Lower-cases A-Z and blanks every ASCII byte that is neither a letter nor a digit.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: The register after one byte, by the register's low byte.
CRC_STEP = np.array([zlib.crc32(bytes([i ^ 0xFF])) ^ 0xFF000000 for i in range(256)], np.uint32)


class Piece:
    """Words of several texts, or of a part of a long one, and the features that end in it.

    ``owner`` is each word's text number, or -1 for a word repeated from the
    piece before, whose features count there; ``reach`` is the most words a
    feature ending at the word can have.
    """

    def __init__(self, words: list[bytes], owner: np.ndarray, reach: np.ndarray):
        self.bytes = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)
        word = pd.factorize(np.array(words, object))[0]
        run = word  # the distinct run of n words that ends at each word
        self.owner, self.which, first, length, known = [], [], [], [], 0
        for n in range(1, MAX_WORDS + 1):
            if n > 1:
                run = np.append(0, run[:-1]) * len(words) + word
            at = np.flatnonzero(reach >= n)
            which, distinct = pd.factorize(run[at])
            example = np.empty(len(distinct), np.int64)
            example[which[::-1]] = at[::-1]
            first.append(starts[example - n + 1])
            length.append(ends[example] - first[-1])
            new = owner[at] >= 0
            self.owner.append(owner[at[new]])
            self.which.append(which[new] + known)
            known += len(distinct)
            run = np.zeros(len(words), np.int64)
            run[at] = which
        self.owner, self.which = np.concatenate(self.owner), np.concatenate(self.which)
        self.first, self.length = np.concatenate(first), np.concatenate(length)

    def buckets(self, buckets: int = BUCKETS) -> np.ndarray:
        """The bucket of each feature, in the order of ``owner``."""
        return (checksums(self.bytes, self.first, self.length) % np.uint32(buckets)).astype(np.int64)[self.which]


def checksums(data: bytes, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of each slice of ``data``, by matrices of slices of one length."""
    found = np.empty(len(first), np.uint32)
    letters = np.frombuffer(data, np.uint8)
    order = np.argsort(length, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else ():
        size = int(length[rows[0]])
        if size > LONGEST_ROW:
            found[rows] = [zlib.crc32(data[a : a + size]) for a in first[rows]]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(letters, size)[first[rows]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = CRC_STEP[(crc ^ column) & 0xFF] ^ (crc >> 8)
        found[rows] = ~crc
    return found


def pieces(texts: Iterable[str | None]) -> Iterator[Piece]:
    """All words of ``texts``, about ``PIECE_BYTES`` at a time."""
    words, owner, reach, held = [], [], [], 0
    for number, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)
        at, before = 0, []
        while at < len(data):
            end = data.find(b" ", at + PIECE_BYTES)
            end = len(data) if end < 0 else end
            new = data[at:end].split()
            words += before + new
            owner += [np.full(len(before), -1), np.full(len(new), number)]
            reach.append(np.minimum(np.arange(len(before) + len(new)) + 1, MAX_WORDS))
            before, held, at = (before + new)[1 - MAX_WORDS :], held + end - at, end
            if held >= PIECE_BYTES and words:
                yield Piece(words, np.concatenate(owner), np.concatenate(reach))
                words, owner, reach, held = [], [], [], 0
    if words:
        yield Piece(words, np.concatenate(owner), np.concatenate(reach))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in pieces(batch["text"]):
                n += np.bincount(piece.buckets(buckets), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(n), "n": n[n > 0]})

    found = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # as many rows as buckets at most
        total[bucket] = n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its likelihood in the target over that in the documents, floored."""
    s, t = documents.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = len(batch)
            n_words, n_features, weight = (np.zeros(size, np.int64) for _ in range(3))
            for piece in pieces(batch["text"]):
                worth = gains[piece.buckets(len(gains))]
                n_features += np.bincount(piece.owner, minlength=size)
                weight += np.bincount(piece.owner, worth, minlength=size).astype(np.int64)
            # A text of n words has n + (n - 1) + (n - 2) features.
            n_words = np.where(n_features < 3, (n_features + 1) // 2, n_features // 3 + 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": n_words, "n_features": n_features, "weight": weight})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def ranked(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """``scored`` with the rank of the drawn documents: the ``percent`` highest scores of those long enough."""
    able = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    order = [F.desc("able"), F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")]
    # Ranges of the final order; written once, as a second run could cut them elsewhere.
    ranges = settled(
        scored.withColumn("able", able).repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranks"
    )
    # One row per range: rows in the ranges before it, and how many documents are drawn in all.
    every = Window.orderBy("part")
    sizes = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count_if("able").alias("n_able")).select(
        "part",
        F.coalesce(F.sum("n").over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n_able").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n_all"),
    )
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    placed = ranges.withColumn("place", place).join(F.broadcast(sizes), "part")
    rank = F.col("before") + F.col("place")
    return placed.withColumn("rank", F.when(rank <= F.floor(F.col("n_all") * percent / 100), rank))


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
    buckets: int = BUCKETS, seed: int = 42,
) -> DataFrame:
    """Every document's n_features, weight, score and, if it is drawn, rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn.  The noise depends on ``seed`` and ``doc_id`` alone.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((drawn.cast("long") + 0.5) / 2.0**32)))
    scored = settled(weighed(docs, gains).withColumn("score", F.col("weight") + noise), "resampling")
    return ranked(scored, percent, min_words).select("doc_id", "n_features", "weight", "score", "rank")


def drawn(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns; ``options`` are those of :func:`resampled`."""
    chosen = resampled(docs, target, **options).where("rank IS NOT NULL").select("doc_id")
    return docs.join(chosen, "doc_id", "left_semi")
