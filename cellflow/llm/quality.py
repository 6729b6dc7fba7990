"""Text quality scores learnt from trusted positives and unlabelled text.

Trusted good texts are the positives; ordinary corpus text is *unlabelled*, a
mixture of good and bad.  The classifier minimises the non-negative unbiased
risk: the loss of calling unlabelled text bad, less the part that good text
causes there by the class prior.  Where that difference turns negative (the
model has begun to memorise), the step is taken the other way.  The prior,
the share of good text in the corpus, is estimated from the judged rows.

A text is described by how it is written, not by what it says: letter case,
symbols, word lengths, repetition and line shape, each cut into bands.

Scale.  Scoring is one pass without a shuffle.  The fit uses a bounded sample
(``sample`` texts for each of the two sets), whose few numbers per text the
Spark driver holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000
BANDS = 12
EPOCHS, RATE, L2 = 400, 0.05, 1e-4
DEFAULT_PRIOR = 0.8

_kinds: np.ndarray | None = None


def _kind_table() -> np.ndarray:
    """For each code point: 0 space, 1 lower-case or caseless letter, 2 capital, 3 digit, 4 sentence mark, 5 other."""
    global _kinds
    if _kinds is None:
        table = np.full(0x110000, 5, np.uint8)
        for i, c in enumerate(map(chr, range(0x110000))):
            if c.isalpha():
                table[i] = 2 if c.isupper() else 1
            elif c.isspace():
                table[i] = 0
            elif c.isdigit():
                table[i] = 3
        table[[ord(c) for c in ".,;:?'\"-()"]] = 4
        _kinds = table
    return _kinds


def traits(text: str | None) -> np.ndarray:
    """Numbers that describe how ``text`` is written; all 0 for a NULL, empty or blank one."""
    text = text or ""
    words = text.split()
    if not words:
        return np.zeros(14, np.float32)
    kinds = _kind_table()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    n = np.bincount(kinds, minlength=6)
    solid = max(1, len(kinds) - n[0])
    letters = max(1, n[1] + n[2])
    counts = Counter(words)
    lines = text.split("\n")
    pairs = len(set(zip(words, words[1:])))
    return np.array([
        np.log1p(len(words)), solid / len(words), n[2] / letters, n[3] / solid, n[4] / solid, n[5] / solid,
        letters / solid, len(counts) / len(words), max(counts.values()) / len(words),
        sum(a == b for a, b in zip(words, words[1:])) / len(words), (pairs + 1) / len(words),
        len(words) / len(lines), len(set(lines)) / len(lines), np.count_nonzero(np.diff(kinds == 5)) / len(words),
    ], np.float32)


def _trait_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"role": batch["role"], "traits": [traits(text) for text in batch["text"]]})


class QualityModel:
    """An additive model over banded traits."""

    def __init__(self, prior: float, edges: np.ndarray):
        self.prior, self.edges = prior, edges
        self.weights = np.zeros(1 + edges.shape[0] * (edges.shape[1] + 1))
        self.slope, self.shift = 1.0, 0.0

    def bands(self, x: np.ndarray) -> np.ndarray:
        """The column of each trait's band, one row per text."""
        width = self.edges.shape[1] + 1
        return np.stack(
            [np.searchsorted(e, x[:, i], side="left") + 1 + i * width for i, e in enumerate(self.edges)], axis=1
        )

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.weights[0] + self.weights[self.bands(x)].sum(axis=1)

    def fit(self, good: np.ndarray, unlabelled: np.ndarray) -> None:
        """Full-batch steps on the non-negative risk with the logistic loss."""
        good, unlabelled = self.bands(good), self.bands(unlabelled)
        m, v = np.zeros_like(self.weights), np.zeros_like(self.weights)
        sigmoid = lambda s: 1 / (1 + np.exp(-np.clip(s, -30, 30)))

        def slope(bands: np.ndarray, by: np.ndarray) -> np.ndarray:
            g = np.bincount(bands.ravel(), np.repeat(by, bands.shape[1]), len(self.weights)) / len(bands)
            g[0] = by.mean()
            return g

        for step in range(1, EPOCHS + 1):
            g_score, u_score = (self.weights[0] + self.weights[b].sum(axis=1) for b in (good, unlabelled))
            rest = np.logaddexp(0, u_score).mean() - self.prior * np.logaddexp(0, g_score).mean()
            away = slope(unlabelled, sigmoid(u_score)) - self.prior * slope(good, sigmoid(g_score))
            if rest >= 0:
                g = self.prior * slope(good, sigmoid(g_score) - 1) + away
            else:
                g = -away
            g = g + L2 * self.weights
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            self.weights -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, good: np.ndarray, bad: np.ndarray) -> None:
        """Set the slope and shift that turn margins into probabilities, from judged texts (Platt scaling)."""
        x = self.margin(np.concatenate([good, bad]))
        y = np.repeat([(len(good) + 1) / (len(good) + 2), 1 / (len(bad) + 2)], [len(good), len(bad)])
        x = np.stack([x, np.ones_like(x)], axis=1)
        w = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w -= np.clip(np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (p - y)), -1, 1)
        if w[0] > 0:
            self.slope, self.shift = w

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(x) + self.shift, -30, 30)))


def train(texts: DataFrame, judged: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """A model from ``texts`` (doc_id, text) and what is known of some: ``judged`` (doc_id, quality).

    Quality 1 marks trusted text.  Texts judged 0 belong to the unlabelled set
    like all others; besides that they only serve the estimate of the prior
    and the calibration of the finished model's scores.  A document judged
    both ways counts as unjudged.  None when there is no trusted text.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    part = lambda n: int(min(1.0, sample / max(n, 1)) * (1 << 20)) + 1
    judged = judged.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_max"))
    judged = judged.where("quality = _max").drop("_max")
    known = texts.select("doc_id").distinct().join(judged, "doc_id")
    counts = dict(map(tuple, known.groupBy("quality").count().collect()))
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good:
        return None
    prior = min(0.98, max(0.02, good / (good + bad))) if bad else DEFAULT_PRIOR
    # About ``sample`` rows of either kind, so they can go to every task.
    drawn = judged.where(draw < F.when(F.col("quality") == 1, part(good)).otherwise(part(bad)))
    picked = texts.join(F.broadcast(drawn), "doc_id").select("text", F.when(F.col("quality") == 1, "good").otherwise("bad").alias("role"))
    picked = picked.unionByName(texts.where(draw < part(texts.count())).select("text", F.lit("any").alias("role")))
    rows = picked.mapInPandas(_trait_rows, "role string, traits array<float>").toPandas()
    x = {name: np.array(rows.traits[rows.role == name].tolist(), np.float32) for name in ("good", "bad", "any")}
    if not len(x["good"]) or not len(x["any"]):
        return None
    model = QualityModel(prior, np.quantile(x["any"], np.linspace(0, 1, BANDS + 1)[1:-1], axis=0).T)
    model.fit(x["good"], x["any"])
    if len(x["bad"]):
        model.calibrate(x["good"], x["bad"])
    return model


def with_quality(texts: DataFrame, model: QualityModel | None) -> DataFrame:
    """``texts`` with ``score``, the probability that a text is good.

    NULL, empty and blank texts are scored like a text of no words.  Without
    a model (no trusted text to learn from) every score is 0.5.
    """

    @F.pandas_udf("double")
    def scored(text: pd.Series) -> pd.Series:
        if model is None or not len(text):
            return pd.Series(np.full(len(text), 0.5))
        return pd.Series(model.score(np.array([traits(x) for x in text])).astype(float))

    return texts.withColumn("score", scored("text"))
