"""Importance resampling against a plain Python version, on texts made up here."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from cellflow.llm import resampling

SHAPE = "doc_id long, text string, weight string"


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def counts(texts):
    n = [0] * 10000
    for text in texts:
        for f in features(text)[1]:
            n[zlib.crc32(f.encode()) % 10000] += 1
    return n


def brute_force(rows, target):
    s, t = counts(r[1] for r in rows), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    found = []
    for i, text in rows:
        n, own = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10000] for f in own)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        found.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n])
    able = sorted((r for r in found if r[4] >= 20), key=lambda r: (-r[3], r[0], r[1]))
    rank = {id(r): k + 1 for k, r in enumerate(able[: 5 * len(able) // 100])}
    return [(*r[:4], rank.get(id(r))) for r in found]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    letters = "Kalo mipu, tere-sona WILU brochst Ärger Été x1 7 中文 \U0001f600 it's a_b".split(" ")
    rows = [(i, " ".join(rng.choice(letters) for _ in range(rng.randrange(1, 90)))) for i in range(300)]
    odd = [None, "", " .,;\n", "one", "one two", "x" * 5000, "no\x00break \x7f~ here", "Ä" * 300 + " end", "w " * 30000]
    return rows + [(1000 + i, text) for i, text in enumerate(odd)] + [(5000 + i, rows[9][1]) for i in range(150)]


def test_scores_and_ranks_equal_the_plain_version(spark, rows, monkeypatch):
    target = ["Ärger mipu x1 it's", None, "KALO mipu tere"] * 4
    table = spark.createDataFrame([(*r, "own column") for r in rows], SHAPE).repartition(6)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resampled(table, wanted)
    assert sorted(got.collect()) == sorted(brute_force(rows, target))
    chosen = resampling.drawn(table, wanted)
    assert chosen.columns == table.columns and 0 < chosen.count() == got.where("rank IS NOT NULL").count()


def test_repeated_rows_and_missing_ids(spark, rows):
    table = spark.createDataFrame([(*r, None) for r in [*rows, rows[3], rows[3], (None, rows[3][1])]], SHAPE)
    got = resampling.resampled(table, table.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 1 + sum(r["rank"] is not None for r in got)))
    assert sum(r.doc_id == 3 for r in got) == 3
    assert [(r.score, r["rank"]) for r in got if r.doc_id is None] == [(None, None)]
    assert resampling.resampled(table.limit(0), table).count() == 0


def test_pieces_cut_long_texts_without_losing_features(rows, monkeypatch):
    whole = [np.bincount(p.buckets(), minlength=10000) for p in resampling.pieces(t for _, t in rows)]
    monkeypatch.setattr(resampling, "PIECE_BYTES", 50)
    cut = [np.bincount(p.buckets(), minlength=10000) for p in resampling.pieces(t for _, t in rows)]
    assert len(cut) > 100 and (sum(whole) == sum(cut)).all() and sum(whole).tolist() == counts(t for _, t in rows)
