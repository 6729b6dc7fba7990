"""Reports that split hot numbers stay exact when one number holds a third of the feed."""

import datetime as dt
import random

import pytest

from cellflow.operators.usage import multi_handset_subscribers, subscriber_tower_transitions
from cellflow.schemas import DECODED_COLUMNS

BASE = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up records: number "hot" holds a third of them; times cluster on ten-minute edges.
    rng = random.Random(11)
    rows = []
    for seq in range(3000):
        number = "hot" if seq % 3 == 0 else f"n{rng.randrange(40)}"
        minute = rng.choice([rng.randrange(0, 600), 10 * rng.randrange(60)])
        event = BASE + dt.timedelta(minutes=minute, seconds=rng.choice([0, 0, 59]))
        arrival = event + dt.timedelta(seconds=rng.randrange(0, 5))
        tower = f"T{rng.randrange(4)}"
        imei = f"35{rng.randrange(3) if number == 'hot' else 0}"
        rows.append((seq % 4, seq, arrival, tower, event, imei, number, None, "call", 1, None, None, None, None, 0.1))
    schema = ", ".join(f"{c} {t}" for c, t in zip(DECODED_COLUMNS, [
        "int", "bigint", "timestamp", "string", "timestamp", "string", "string", "string", "string",
        "int", "int", "int", "int", "string", "double"]))
    return spark.createDataFrame(rows, schema), rows


def brute_transitions(rows):
    by_number = {}
    for r in rows:
        by_number.setdefault(r[6], []).append(r)
    counts, numbers = {}, {}
    for number, recs in by_number.items():
        recs.sort(key=lambda r: (r[4], r[2], r[0], r[1]))
        for a, b in zip(recs, recs[1:]):
            if a[3] != b[3]:
                key = (a[3], b[3])
                counts[key] = counts.get(key, 0) + 1
                numbers.setdefault(key, set()).add(number)
    return {k: (counts[k], len(numbers[k])) for k in counts}


def test_transitions_exact_under_skew(skewed):
    df, rows = skewed
    got = {(r.from_tower, r.to_tower): (r.transitions, r.subscribers)
           for r in subscriber_tower_transitions(df).collect()}
    assert got == brute_transitions(rows)


def test_transitions_do_not_depend_on_bucket_size(skewed):
    df, _ = skewed
    a = sorted(tuple(r) for r in subscriber_tower_transitions(df, bucket_seconds=60).collect())
    b = sorted(tuple(r) for r in subscriber_tower_transitions(df, bucket_seconds=86_400).collect())
    assert a == b


def test_multi_handset_exact_under_skew(skewed):
    df, rows = skewed
    got = {r.fromNumber: (r.handsets, r.records, r.first_seen_second) for r in multi_handset_subscribers(df).collect()}
    hot = [r for r in rows if r[6] == "hot"]
    first = min((r[4], r[5]) for r in hot)
    second = min(r[4] for r in hot if r[5] != first[1])
    assert got == {"hot": (3, len(hot), second)}
