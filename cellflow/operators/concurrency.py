"""Calls in progress at once on each tower."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 600


def peak_concurrent_calls(cdrs: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Per tower: calls, their summed seconds, the most in progress at once, and since when.

    A call occupies its tower from ``eventDate`` up to, but not including, the
    instant ``duration`` seconds later.  Calls without a tower, a time or a
    positive duration don't count.

    Every call adds one at its start and takes one away at its end.  These
    changes are summed per instant and run through in slices of time, each
    with its own peak; the calls already in progress when a slice begins are
    added afterwards.  So a busy tower is shared out over many tasks, and only
    one row per slice is put in order for a whole tower.
    """
    calls = cdrs.where("billingType = 'call' AND towerId IS NOT NULL AND eventDate IS NOT NULL AND duration > 0")
    start, seconds = F.unix_micros("eventDate"), F.col("duration").cast("long")

    def change(at, by, count, length):
        return F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(count).alias("calls"), length.alias("seconds"))

    ends = start + seconds * 1_000_000
    changes = calls.select("towerId", F.inline(F.array(change(start, 1, 1, seconds), change(ends, -1, 0, F.lit(0).cast("long")))))
    sums = [F.sum(c).alias(c) for c in ("change", "calls", "seconds")]
    part = F.floor(F.col("at") / (slice_seconds * 1_000_000)).alias("slice")
    instants = changes.groupBy("towerId", part, "at").agg(*sums)
    within = Window.partitionBy("towerId", "slice").orderBy("at")
    levels = instants.withColumn("level", F.sum("change").over(within))
    slices = levels.groupBy("towerId", "slice").agg(
        *sums, F.max(F.struct("level", (-F.col("at")).alias("before"))).alias("top")
    )
    earlier = Window.partitionBy("towerId").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = slices.select("towerId", "calls", "seconds", F.struct((F.col("top.level") + carried).alias("level"), "top.before").alias("top"))
    return peaks.groupBy("towerId").agg(
        F.sum("calls").alias("calls"), F.sum("seconds").alias("call_seconds"), F.max("top").alias("top")
    ).select("towerId", "calls", "call_seconds", F.col("top.level").alias("peak_calls"),
             F.timestamp_micros(-F.col("top.before")).alias("peak_start"))
