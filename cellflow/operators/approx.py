"""Bounded-error statistics computed in one pass with mergeable sketches.

* distinct counts: HyperLogLog++ (``approx_count_distinct``); the relative
  standard deviation is a parameter (1% by default, so a 5% error bound
  holds with a wide margin);
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) whose rank
  error is at most ``n / accuracy``;
* heavy hitters: exact per-URI counts with partial aggregation, compared
  with the total from a scalar subquery.

Sketches merge across tasks, so one key holding a large share of the rows is
folded into a fixed-size buffer per task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.timeutil import utc_hour_start
from cellflow.operators.quality import arrival_delay_seconds

DEFAULT_RSD = 0.01
DEFAULT_ACCURACY = 10_000


def approx_distinct_callers_per_tower(cdrs: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Records and estimated distinct calling numbers per tower."""
    rows = cdrs.where(F.col("towerId").isNotNull() & F.col("fromNumber").isNotNull())
    return rows.groupBy("towerId").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("fromNumber", rsd).alias("callers"),
    )


def approx_distinct_subscribers_per_hour(cdrs: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Records and estimated distinct calling numbers per UTC event hour."""
    rows = cdrs.where(F.col("fromNumber").isNotNull() & F.col("eventDate").isNotNull())
    return rows.groupBy(utc_hour_start("eventDate").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("fromNumber", rsd).alias("active_numbers"),
    )


def approx_call_duration_quantiles(cdrs: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Calls and approximate median and 95th-percentile call duration per tower."""
    calls = cdrs.where(
        (F.col("billingType") == "call") & F.col("towerId").isNotNull() & F.col("duration").isNotNull()
    )
    q = calls.groupBy("towerId").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("duration", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select(
        "towerId", "calls", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95")
    )


def ingest_latency_quantiles(decoded: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate median and 99th-percentile arrival delay (seconds) per arrival hour."""
    rows = decoded.where(F.col("eventDate").isNotNull()).select(
        utc_hour_start("enqueued_time").alias("arrival_hour"), arrival_delay_seconds().alias("_delay")
    )
    q = rows.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("_delay", [0.5, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "arrival_hour",
        "records",
        F.col("_q")[0].cast("double").alias("p50_seconds"),
        F.col("_q")[1].cast("double").alias("p99_seconds"),
    )


def heavy_hitter_uris(cdrs: DataFrame, share: float = 0.01) -> DataFrame:
    """URIs holding at least ``share`` of all data records, with their record counts."""
    data = cdrs.where((F.col("billingType") == "data") & F.col("uri").isNotNull())
    counts = data.groupBy("uri").agg(F.count(F.lit(1)).alias("data_rows"))
    total = counts.agg(F.sum("data_rows")).scalar()
    return counts.where(F.col("data_rows") >= total * F.lit(share))
