"""Approximate statistics stay within their stated error bounds of the exact values."""

import math

import pytest
from pyspark.sql import functions as F

from cellflow.functions.decode import decode_cdrs
from cellflow.operators import approx


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def cdrs(request, spark, data_root):
    return decode_cdrs(spark.read.parquet(f"{data_root}/{request.param}/cdr_feed.parquet")).cache()


def test_distinct_callers_within_five_percent(cdrs):
    exact = {r.towerId: r.n for r in cdrs.where(F.col("towerId").isNotNull() & F.col("fromNumber").isNotNull())
             .groupBy("towerId").agg(F.countDistinct("fromNumber").alias("n")).collect()}
    for r in approx.approx_distinct_callers_per_tower(cdrs).collect():
        assert abs(r.callers - exact[r.towerId]) <= 0.05 * exact[r.towerId]


def test_duration_quantiles_within_rank_bound(cdrs):
    calls = cdrs.where((F.col("billingType") == "call") & F.col("towerId").isNotNull() & F.col("duration").isNotNull())
    values = {}
    for r in calls.select("towerId", "duration").collect():
        values.setdefault(r.towerId, []).append(r.duration)
    for r in approx.approx_call_duration_quantiles(cdrs).collect():
        ordered = sorted(values[r.towerId])
        n = len(ordered)
        assert r.calls == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target, slack = math.ceil(q * n), max(1, math.ceil(0.01 * n))
            allowed = set(ordered[max(0, target - 1 - slack): target + slack])
            assert got in allowed


def test_heavy_hitters(cdrs):
    data = cdrs.where((F.col("billingType") == "data") & F.col("uri").isNotNull())
    total = data.count()
    counts = {r.uri: r["count"] for r in data.groupBy("uri").count().collect()}
    got = {r.uri: r.data_rows for r in approx.heavy_hitter_uris(cdrs).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[u] >= 0.005 * total and abs(got[u] - counts[u]) <= 0.005 * total for u in got)


def test_ingest_latency_quantiles_within_rank_bound(cdrs):
    rows = cdrs.where(F.col("eventDate").isNotNull()).select(
        F.date_trunc("hour", "enqueued_time").alias("h"),
        ((F.unix_micros("enqueued_time") - F.unix_micros("eventDate")) / 1e6).alias("d"),
    ).collect()
    delays = {}
    for r in rows:
        delays.setdefault(r.h, []).append(r.d)
    for r in approx.ingest_latency_quantiles(cdrs).collect():
        ordered = sorted(delays[r.arrival_hour])
        n = len(ordered)
        assert r.records == n
        for q, got in ((0.5, r.p50_seconds), (0.99, r.p99_seconds)):
            target, slack = math.ceil(q * n), max(1, math.ceil(0.01 * n))
            window = ordered[max(0, target - 1 - slack): target + slack]
            assert any(abs(got - v) < 1e-6 for v in window)


def test_distinct_callers_per_hour_within_five_percent(cdrs):
    rows = cdrs.where(F.col("fromNumber").isNotNull() & F.col("eventDate").isNotNull())
    exact = {r.h: r.n for r in rows.groupBy(F.date_trunc("hour", "eventDate").alias("h"))
             .agg(F.countDistinct("fromNumber").alias("n")).collect()}
    got = approx.approx_distinct_subscribers_per_hour(cdrs).collect()
    assert {r.hour for r in got} == set(exact)
    for r in got:
        assert abs(r.active_numbers - exact[r.hour]) <= 0.05 * exact[r.hour]
